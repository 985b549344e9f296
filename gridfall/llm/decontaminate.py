"""Benchmark decontamination by winnowing.

Every window of ``span`` consecutive words of a benchmark item is looked for in the
documents. Both sides keep only winnowed fingerprints: of the hashes of ``seed`` words
in a row, the smallest of each group of ``span - seed + 1`` neighbours. Two texts that
share ``span`` words thereby share a fingerprint for certain. Documents and items meet in
a join on fingerprints, and each hit is extended word by word to both sides.

Items with fewer than ``span`` words are one window as a whole; for each such length all
runs of that many words serve as fingerprints.

Rows with null or empty texts have no words and never match. Documents with a null id
count one by one. Items with a null id mark
words, but can't be named. Repeated items count once for each distinct id. Other columns
of the inputs are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfall.llm.runtime import KeyFilter, map_arrow, rows_without_id, stored, table
from gridfall.llm.words import LETTERS, byte_views, mixed, ngram_hashes, word_hashes

_ITEM_ROWS = "item_id string, n_words int, key bigint, starts array<int>, around array<bigint>"
_DOC_ROWS = "doc_id bigint, n_words bigint, found array<struct<key: bigint, starts: array<int>, around: array<bigint>>>"


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash (the last of equals) of every ``window`` neighbours."""
    if len(hashes) < window or not len(hashes):
        return np.zeros(0, dtype=np.int64)
    views = np.lib.stride_tricks.sliding_window_view(hashes[::-1], window)
    return np.unique(len(hashes) - 1 - (np.arange(len(views)) + views.argmin(axis=1)))


def _fingerprints(words: np.ndarray, span: int, seed: int, short: list[int], keep: KeyFilter | None) -> list[tuple]:
    """(key, starts, words around) of the fingerprints that ``keep`` lets pass."""
    found = []
    hashes = ngram_hashes(words, seed)
    at = winnow(hashes, span - seed + 1)
    if keep is not None:
        at = at[keep.may_hold(hashes[at])]
    if len(at):
        reach = span - seed
        padded = np.concatenate([np.zeros(reach, np.uint64), words, np.zeros(reach, np.uint64)])
        around = padded[at[:, None] + np.arange(span + reach)]
        found += [(int(k), [int(p)], a) for k, p, a in zip(hashes[at].view(np.int64), at, around.view(np.int64).tolist())]
    for length in short:
        hashes = mixed(ngram_hashes(words, length) + np.uint64(length))
        at = np.arange(len(hashes)) if keep is None else np.flatnonzero(keep.may_hold(hashes))
        keys, group = np.unique(hashes[at], return_inverse=True)
        order = np.argsort(group, kind="stable")
        cuts = np.searchsorted(group[order], np.arange(1, len(keys)))
        found += [(int(k), p.tolist(), None) for k, p in zip(keys.view(np.int64), np.split(at[order], cuts))] if len(keys) else []
    return found


def _items(span: int, seed: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch["item_id"].to_pylist(), byte_views(batch["text"])):
                words = word_hashes(text, LETTERS)
                if len(words):
                    rows += [(item, len(words), *x) for x in _fingerprints(words, span, seed, [len(words)] if len(words) < span else [], None)]
            yield pa.RecordBatch.from_pylist([dict(zip(("item_id", "n_words", "key", "starts", "around"), r)) for r in rows], schema=_ITEMS)

    return read


_ITEMS = pa.schema([("item_id", pa.string()), ("n_words", pa.int32()), ("key", pa.int64()), ("starts", pa.list_(pa.int32())), ("around", pa.list_(pa.int64()))])
_DOCS = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("found", pa.list_(pa.struct([("key", pa.int64()), ("starts", pa.list_(pa.int32())), ("around", pa.list_(pa.int64()))])))])


def _documents(span: int, seed: int, short: list[int], keep):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = [], []
            for text in byte_views(batch["text"]):
                words = word_hashes(text, LETTERS)
                counts.append(len(words))
                found.append([dict(zip(("key", "starts", "around"), x)) for x in _fingerprints(words, span, seed, short, keep.value)])
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(found, _DOCS.field("found").type)], schema=_DOCS)

    return read


@rows_without_id("doc_id")
def contamination(docs: DataFrame, benchmark: DataFrame, span: int = 10, seed: int = 5) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): which of its words lie in windows of benchmark items.

    Returns ``doc_id, n_words, n_hit, n_items, item_ids`` (sorted strings) and
    ``contaminated``. ``benchmark`` has item_id and text.
    """
    spark = docs.sparkSession
    items = stored(map_arrow(benchmark.select(F.col("item_id").cast("string"), "text"), _items(span, seed), _ITEM_ROWS), "benchmark-fingerprints")
    short = sorted(r[0] for r in items.where(F.col("n_words") < span).select("n_words").distinct().collect())  # fewer than span values
    keep = spark.sparkContext.broadcast(KeyFilter.of(items, "key"))
    read = map_arrow(docs.select("doc_id", "text"), _documents(span, seed, short, keep), _DOC_ROWS)
    # A document without fingerprints gets a key of its own, so that such rows spread over all tasks.
    probes = read.select("doc_id", "n_words", F.explode_outer("found").alias("f")).select(
        "doc_id", "n_words", F.coalesce("f.key", F.xxhash64("doc_id")).alias("key"), F.col("f.starts").alias("starts"), F.col("f.around").alias("around")
    )
    # Equal places of equal items are looked up once.
    known = items.groupBy("key", F.col("n_words").alias("length"), F.col("around").alias("item_around")).agg(F.collect_set("item_id").alias("ids"))
    known = known.withColumn("length", F.when(F.col("length") < span, F.col("length"))).groupBy("key", "length", "item_around").agg(F.array_distinct(F.flatten(F.collect_list("ids"))).alias("ids"))
    hits = probes.join(known, "key", "left")
    reach = span - seed
    same = lambda i: F.col("around")[i] == F.col("item_around")[i]
    left, right, core = F.lit(0), F.lit(0), F.lit(True)
    for i in range(reach):  # from the far end to the seed: an unequal word ends the run
        left = F.when(same(i) & (F.col("around")[i] != 0), left + 1).otherwise(0)
        right = F.when(same(span + reach - 1 - i) & (F.col("around")[span + reach - 1 - i] != 0), right + 1).otherwise(0)
    for i in range(reach, span):
        core = core & same(i)
    hits = hits.withColumns({"before": left, "after": right, "core": core})
    spans = (
        F.when(F.col("length").isNotNull() & F.col("around").isNull(), F.transform("starts", lambda s: F.struct(s.alias("at"), (s + F.col("length")).alias("end"))))
        .when(F.col("core") & (F.col("before") + F.col("after") + seed >= span), F.transform("starts", lambda s: F.struct((s - F.col("before")).alias("at"), (s + F.col("after") + seed).alias("end"))))
    )
    hits = hits.withColumn("spans", spans).select("doc_id", "n_words", "spans", F.when(F.col("spans").isNotNull(), F.col("ids")).alias("ids"))
    grouped = hits.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("spans")))).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("ids")))).alias("item_ids"))
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("end")),
        lambda acc, s: F.struct((acc["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["at"], acc["end"]))).alias("n"), F.greatest(acc["end"], s["end"]).alias("end")),
        lambda acc: acc["n"],
    )
    return grouped.select("doc_id", "n_words", covered.alias("n_hit"), F.size("item_ids").cast("bigint").alias("n_items"), "item_ids", (F.size("spans") > 0).alias("contaminated"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of every document by the benchmark, with a digest of the items found."""
    found = contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")
