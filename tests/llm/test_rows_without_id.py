"""Documents with a null id, in each operator and stage. All texts and secrets are made up."""

import random

import corpus_pipeline
from gridfall.llm.decontaminate import contamination
from gridfall.llm.line_dedup import remove_repeated_passages
from gridfall.llm.mixture import mix
from gridfall.llm.ngram_join import similar_groups
from gridfall.llm.secret_scan import scan_secrets

RNG = random.Random(11)
A, B, C, D = (" ".join("".join(RNG.choice("abcdefgh") for _ in range(5)) for _ in range(40)) for _ in range(4))
TEXTS = [(2**63 - 100, A), (None, A), (None, B), (None, B), (None, C), (None, ""), (7, D)]


def found(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def in_order(data):
    return sorted(data, key=repr)


def test_operators(rows):
    docs = rows(TEXTS, "doc_id long, text string")
    top = 2**63 - 100
    assert found(similar_groups(docs), "doc_id", "component_id") == in_order([(top, top), (None, top), (7, 7)] + [(None, None)] * 4)
    assert found(remove_repeated_passages(docs), "doc_id", "text") == in_order([(top, A), (None, ""), (None, B), (None, ""), (None, C), (None, ""), (7, D)])
    items = rows([("item", B)], "item_id string, text string")
    assert found(contamination(docs, items), "doc_id", "contaminated") == in_order([(None, True)] * 2 + [(None, False)] * 3 + [(top, False), (7, False)])
    assert mix(docs.selectExpr("*", "'web' as source")).count() == len(TEXTS)
    secrets = rows([(None, "token=abcdefgh1"), (None, "AKIAABCDEFGHIJKLMN"), (1, "token=abcdefgh1"), (None, None)], "doc_id long, text string")
    assert found(scan_secrets(secrets).selectExpr("doc_id", "size(spans) as n"), "doc_id", "n") == in_order([(None, 1), (None, 1), (1, 1), (None, 0)])


def test_stages(rows, spark, tmp_path):
    rows([("item", C)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = rows([(i, t, "en", "web", len(t)) for i, t in TEXTS], "doc_id long, text string, lang string, source string, n_chars long")
    kept = {name: found(stage(spark, docs, str(tmp_path)), "doc_id", "text") for name, stage in corpus_pipeline.STAGES}
    top = 2**63 - 100
    assert kept["language"] == in_order([x for x in TEXTS if x[1]])
    assert kept["repeated passages"] == kept["near copies"] == in_order([(top, A), (None, B), (None, C), (None, ""), (7, D)])
    assert kept["benchmark passages"] == in_order([x for x in TEXTS if x[1] != C])
    assert {x for x in kept["source mixture"] if x[1]} == {x for x in TEXTS if x[1]}
