"""Language identification by fusing several kinds of evidence with Bayes' rule.

The text gives a likelihood for each language, from the frequencies of three bytes in a
row. The language that a page or record declares and the one in its address each count as
a witness that is right most of the time. The prior comes from the host: how much of each
language its other texts hold, smoothed towards the host's group, and that towards the
whole corpus.

A text is judged by what other texts taught: the labelled rows are dealt into folds by a hash
of their text, and each fold is scored with the counts of the others. So a record's label
doesn't come back through the text model, not even by way of an exact copy.

Texts without letters (null and empty ones too) and texts that look like none of the
languages are rejected: their ``kept`` is false. Null declarations, addresses and hosts
say nothing, or form a host of their own. Without labelled rows there are no languages,
and every row is rejected. Repeated rows each get the same answer.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfall.llm.runtime import map_arrow, stored, table
from gridfall.llm.words import byte_views

_SLOTS = 1 << 16
_LETTER = np.zeros(256, dtype=np.uint32)
_LETTER[97:123] = _LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def trigrams(text: np.ndarray) -> np.ndarray:
    """Slots of all three-byte runs of the lower-cased text that hold two letters or more."""
    b = np.concatenate([[np.uint32(0)], _LETTER[text], [np.uint32(0)]])
    codes = ((b[:-2] << 16) | (b[1:-1] << 8) | b[2:])[(b[1:-1] > 0) & ((b[:-2] > 0) | (b[2:] > 0))]
    return (codes * np.uint32(2654435761)) >> np.uint32(16)


def _fold(folds: int) -> Column:
    return F.coalesce(F.pmod(F.xxhash64("text", F.lit("fold")), F.lit(folds)), F.lit(0)).cast("int")


class LanguageModel:
    """Log-probabilities of trigrams for each language, once for each fold of texts: ``table[fold, trigram, language]``."""

    def __init__(self, languages: list[str], table_: np.ndarray):
        self.languages, self.table = languages, table_

    @classmethod
    def fit(cls, labelled: DataFrame, texts: int = 4000, least: int = 5, folds: int = 4) -> LanguageModel:
        """Learn from ``labelled`` (doc_id, text, language): about ``texts`` rows of each language, chosen by a hash of the id.

        Labels with fewer than ``least`` rows in all are taken for mistakes. Rare languages
        are learned from all their rows, however many rows the others have.
        """
        labelled = labelled.where("language is not null and text is not null")
        sizes = stored(labelled.groupBy(F.col("language").alias("name")).agg(F.count("*").alias("rows")).where(F.col("rows") >= least), "language-sizes")
        place = F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(1 << 40))
        sample = labelled.join(sizes, F.col("language") == F.col("name")).where(place < F.lit(float(texts << 40)) / F.col("rows"))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts: dict[tuple[str, int], np.ndarray] = {}
            for batch in batches:
                for language, fold, text in zip(batch["language"].to_pylist(), batch["fold"].to_pylist(), byte_views(batch["text"])):
                    held = counts.setdefault((language, fold), np.zeros(_SLOTS, np.int64))
                    held += np.bincount(trigrams(text), minlength=_SLOTS)
            for (language, fold), held in counts.items():
                slots = np.flatnonzero(held)
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(slots), pa.string()), pa.array(np.full(len(slots), fold, np.int32)), pa.array(slots.astype(np.int32)), pa.array(held[slots])], ["language", "fold", "slot", "n"])

        # At most 2**16 rows a language and fold reach the driver, however many tasks count.
        counted = map_arrow(sample.select("language", _fold(folds).alias("fold"), "text"), count, "language string, fold int, slot int, n bigint")
        found = counted.groupBy("language", "fold", "slot").agg(F.sum("n").alias("n")).toArrow()
        languages = sorted(set(found["language"].unique().to_pylist()))
        if not languages:
            return cls([], np.zeros((folds, _SLOTS, 0), np.float32))
        column = pc.index_in(found["language"], pa.array(languages, pa.string())).to_numpy()
        counts = np.zeros((folds, _SLOTS, len(languages)), np.float32)
        counts[found["fold"].to_numpy(), found["slot"].to_numpy(), column] = found["n"].to_numpy()
        others = np.maximum(counts.sum(axis=0) - counts, 0) + np.float32(0.01)
        return cls(languages, np.log(others / others.sum(axis=1, keepdims=True)))

    def score(self, docs: DataFrame, others: Sequence[str], weight: float = 0.2, most: float = 40.0) -> DataFrame:
        """``scores`` and ``fit`` of each text, beside the columns ``others``.

        ``scores`` are the logarithms of each language's share, if all are equally likely before.

        Neighbouring trigrams aren't independent, so each counts ``weight``, and all of a
        text no more than ``most`` trigrams' worth. ``fit`` is how much likelier a trigram
        is in the best language than if all were equally frequent; null without letters.
        """
        model = docs.sparkSession.sparkContext.broadcast(self.table)  # 2**16 rows a fold
        folds, _, width = self.table.shape
        kept = docs.select(*others, "text")
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "text")

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            step = max(1, (1 << 22) // max(1, width))
            for batch in batches:
                scores, fits = [], []
                for text, fold in zip(byte_views(batch["text"]), batch["fold_of_text"].to_pylist()):
                    slots, table_ = trigrams(text), model.value[fold]
                    if not len(slots) or not width:
                        scores.append([0.0] * width)
                        fits.append(None)
                        continue
                    mean = np.zeros(width)
                    for i in range(0, len(slots), step):
                        mean += table_[slots[i : i + step]].sum(axis=0, dtype=np.float64)
                    mean /= len(slots)
                    logs = mean * min(most, weight * len(slots))
                    logs -= logs.max()
                    scores.append((logs - np.log(np.exp(logs).sum())).tolist())
                    fits.append(float(mean.max() + np.log(_SLOTS)))
                columns = [batch[name] for name in others]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(scores, pa.list_(pa.float64())), pa.array(fits, pa.float64())], [*others, "scores", "fit"])

        return map_arrow(kept.withColumn("fold_of_text", _fold(folds)), score, f"{schema}, scores array<double>, fit double")


def _likeliest(names: Column, logs: Column) -> Column:
    return F.element_at(names, F.array_position(logs, F.array_max(logs)).cast("int"))


def identify(docs: DataFrame, model: LanguageModel, declared: str | None = None, address: str | None = None, hosts: Sequence[str] = (), trust: float = 0.9, inertia: float = 10.0, pages: DataFrame | None = None) -> DataFrame:
    """Language of each row of ``docs`` (doc_id, text and the named columns).

    ``declared`` and ``address`` name columns with language codes, each right with
    probability ``trust``. ``hosts`` names columns from the widest group to the host
    itself; a group counts as much as ``inertia`` texts against what is below it.
    ``pages`` comes from :func:`page_evidence` and meets the scores, so that no text is shuffled:
    markup goes before the declared language, and the site is one more host, below the others.
    Returns ``doc_id, language, probability, text_language, kept``.
    """
    names = model.languages
    if not names:
        return docs.select("doc_id", F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("probability"), F.lit(None).cast("string").alias("text_language"), F.lit(False).alias("kept"))
    facts = {"doc_id": F.col("doc_id"), "text": F.col("text")}
    facts |= {f"host_{i}": F.coalesce(F.col(c).cast("string"), F.lit("")) for i, c in enumerate(hosts)}
    known = F.array(*[F.lit(name) for name in names])
    facts |= {k: F.lower(F.col(c)) if c else F.lit(None).cast("string") for k, c in (("declared", declared), ("address", address))}
    scored = model.score(docs.select(*[v.alias(k) for k, v in facts.items()]), [k for k in facts if k != "text"])
    if pages is not None:
        site = F.coalesce("site", F.lit("")).alias(f"host_{len(hosts)}")
        hosts = [*hosts, "site"]
        told = {"declared": F.coalesce("markup", "declared"), "address": F.coalesce("in_address", "address")}
        scored = scored.join(pages, F.col("doc_id") == F.col("page_of"), "left").select(*[c for c in scored.columns if c not in told], site, *[v.alias(k) for k, v in told.items()])
    scored = stored(scored.withColumns({k: F.array_position(known, F.col(k)) for k in ("declared", "address")}), "language-scores")

    # Languages stay in arrays, so that plans don't grow with the square of their number.
    shares = scored.where("fit > 0")
    sums = [F.count("*").alias("n"), F.array(*[F.sum(F.exp(F.col("scores")[i])) for i in range(len(names))]).alias("sums")]
    whole = shares.agg(*sums).first()
    overall = F.array(*[F.lit(((x or 0.0) + 1) / (whole.n + len(names))) for x in whole.sums])
    prior, above = overall, None
    for depth in range(len(hosts)):  # from the widest group down, each smoothed by the one above
        keys = [f"host_{i}" for i in range(depth + 1)]
        groups = shares.groupBy(*keys).agg(*sums)
        groups = groups.withColumn("prior", overall) if above is None else groups.join(above, keys[:-1])
        smoothed = F.zip_with("sums", "prior", lambda x, up: (x + inertia * up) / (F.col("n") + inertia))
        above = stored(groups.select(*keys, smoothed.alias("prior")), "language-priors")
    if above is not None:
        scored = scored.join(above, [f"host_{i}" for i in range(len(hosts))], "left")
        prior = F.coalesce("prior", overall)
    logs = F.zip_with(prior, "scores", lambda p, x: F.log(p) + x)
    right, wrong = float(np.log(trust)), float(np.log((1 - trust) / max(1, len(names) - 1)))
    for witness in ("declared", "address"):
        told = F.col(witness)
        logs = F.transform(logs, lambda x, i: x + F.when(told == i + 1, right).when(told > 0, wrong).otherwise(0.0))
    scored = scored.select("doc_id", "fit", "scores", logs.alias("logs"))
    total = F.aggregate("logs", F.lit(0.0), lambda acc, x: acc + F.exp(x))
    kept = F.coalesce(F.col("fit") > 0, F.lit(False))
    return scored.select("doc_id", _likeliest(known, F.col("logs")).alias("language"), (F.exp(F.array_max("logs")) / total).alias("probability"), F.when(kept, _likeliest(known, F.col("scores"))).alias("text_language"), kept.alias("kept"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """What the first page (url, html) of each document tells about its language.

    A page's address holds the language and then its document's number. Returns ``page_of``
    (the document), ``markup`` (the language that the html element declares), ``in_address``
    and ``site``; null where a page doesn't say.
    """
    told = lambda column, pattern, group=1: F.nullif(F.lower(F.regexp_extract(column, pattern, group)), F.lit(""))
    address = r"^[^:]*://[^/?#]*/([A-Za-z]{2})/([0-9]+)"
    found = pages.select(
        "url",
        told("url", address, 2).try_cast("bigint").alias("page_of"),
        told("html", r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]+)").alias("markup"),
        told("url", address).alias("in_address"),
        told("url", r"://(?:[^/?#]*\.)?([^./?#]+\.[^./?#]+)").alias("site"),
    ).where("page_of is not null")
    first = found.groupBy("page_of").agg(F.min(F.struct("url", "markup", "in_address", "site")).alias("page"))
    return first.select("page_of", "page.markup", "page.in_address", "page.site")


def documents_with_language(docs: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Languages of documents (doc_id, text, lang, source), with the model learned from the ``lang`` of other texts.

    With ``pages`` (url, html), a document's page adds the language in its address and the
    site as a part of the source, and the page's markup goes before ``lang`` as declaration.
    """
    docs = docs.select("doc_id", "text", "lang", "source")
    model = LanguageModel.fit(docs.select("doc_id", "text", F.lower("lang").alias("language")))
    return identify(docs, model, declared="lang", hosts=["source"], pages=None if pages is None else page_evidence(pages))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, from its text, its record, its page's markup and address, and its source and site."""
    return documents_with_language(table(spark, data_dir, "documents"), table(spark, data_dir, "pages"))
