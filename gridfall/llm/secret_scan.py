"""Secret scan with a trigram index.

Each rule is a regular expression. Before any runs, its trigram query is derived: which
groups of three characters a text must hold for the rule to match at all. The index lists
the documents of every trigram that some rule asks for; intersecting its postings leaves
the candidates, and only there the expression itself runs. A rule without a mandatory
trigram runs over all texts.

All of it is DataFrame expressions. Places are counted in code points, ends exclusive.
Null and empty texts have no spans. Each document counts on its own, repeated or not,
with an id or without.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfall.llm.runtime import table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what matches, and how long the given group must be at least."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Assigned passwords, cloud access keys and long hexadecimal keys.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Tokens of well-known services, signed web tokens and private keys.
SERVICE_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"sk_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def literal_runs(parsed) -> list[list[str]]:
    """The ways through an expression, each as the runs of fixed characters on it.

    An empty run marks a place where anything may stand.
    """
    ways = [[""]]
    for kind, value in parsed:
        if kind is op.LITERAL:
            parts = [[chr(value)]]
        elif kind is op.SUBPATTERN:
            parts = literal_runs(value[-1])
        elif kind is op.BRANCH:
            parts = [way for branch in value[1] for way in literal_runs(branch)]
        elif kind is op.MAX_REPEAT and value[:2] == (0, 1) and value[2][0][0] is op.LITERAL:
            parts = [[""], *literal_runs(value[2])]
        else:
            parts = [["", ""]]
        ways = [[*way[:-1], way[-1] + part[0], *part[1:]] for way in ways for part in parts]
    return ways


def trigram_query(pattern: str) -> list[list[str]]:
    """Trigrams that a lower-cased text must hold: all of one of the lists. Empty: any text may match."""
    query = []
    for way in literal_runs(_parser.parse(pattern)):
        grams = {run[i : i + 3].lower() for run in way for i in range(len(run) - 2)}
        if not grams:
            return []
        query.append(sorted(grams))
    return query


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``doc_id, kinds``: the rules with mandatory trigrams whose query a document meets."""
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    grams = sorted({g for query in queries.values() for way in query for g in way})
    text = F.lower("text")
    postings = docs.select(F.explode(F.array_compact(F.array(*[F.when(F.contains(text, F.lit(g)), g) for g in grams]))).alias("gram"), "doc_id")
    held = postings.groupBy("doc_id").agg(F.collect_set("gram").alias("grams"))

    def meets(query: list[list[str]]) -> Column:
        met = F.lit(False)
        for way in query:
            every = F.lit(True)
            for g in way:
                every = every & F.array_contains("grams", g)
            met = met | every
        return met

    kinds = F.array_compact(F.array(*[F.when(meets(query), kind) for kind, query in queries.items()]))
    return held.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def spans_of(text: Column, rule: Rule, number: int) -> Column:
    """Where ``rule`` matches: array of (start, number, end, kind), from left to right."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("before"), found.alias("match"), F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("part"))
    none = "array<struct<start: bigint, number: int, end: bigint, kind: string>>"

    def step(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.length(x["before"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(number).alias("number"), end.alias("end"), F.lit(rule.kind).alias("kind")))
        return F.struct(end.alias("at"), F.when(F.length(x["part"]) >= rule.least, F.concat(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(none).alias("spans"))
    return F.aggregate(parts, start, step, lambda acc: acc["spans"])


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + SERVICE_RULES) -> DataFrame:
    """``doc_id, spans`` of every document of ``docs`` (doc_id, text).

    ``spans`` has ``start, number, end, kind`` (``number`` is the rule's place in
    ``rules``), ordered by start and then by rule.
    """
    # Texts without an id are indexed by a hash. Should two share one, both are searched for what either may hold.
    name = F.coalesce("doc_id", F.xxhash64("text"))
    known = candidates(docs.select(name.alias("doc_id"), "text"), rules).withColumnRenamed("doc_id", "candidate_id")
    both = docs.select("doc_id", "text").join(known, name == F.col("candidate_id"), "left")
    none = F.array().cast("array<struct<start: bigint, number: int, end: bigint, kind: string>>")
    found = []
    for number, rule in enumerate(rules):
        possible = F.array_contains("kinds", rule.kind) if trigram_query(rule.pattern) else F.col("text").rlike(rule.pattern)
        found.append(F.when(possible, spans_of(F.col("text"), rule, number)).otherwise(none))
    return both.select("doc_id", F.array_sort(F.concat(*found)).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the base rules' spans, and all spans as text."""
    found = scan_secrets(table(spark, data_dir, "documents"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    told = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    base = F.filter("spans", lambda s: s["number"] < len(BASE_RULES))
    return found.select("doc_id", *[of(r.kind).alias(f"n_{r.kind}") for r in BASE_RULES], F.sha2(told(base), 256).alias("base_sha256"), told(F.col("spans")).alias("spans"))
