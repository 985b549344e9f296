"""Similarity join of texts on the Jaccard index of their word n-grams, with signature trees.

Texts with equal n-gram sets form one node. MinHash bands bring nodes that may be similar
into families; at the threshold itself a pair is missed once in a million, and above it
less often. Within a family a signature tree finds the links: its leaves hold a bitmap
and the size of each set, its inner nodes the OR of their bitmaps and the range of their
sizes. Comparing the tree with itself skips node pairs whose largest possible overlap is
too small, and counts the overlap of the sets that are left exactly.

Only components matter, so sets that are linked already aren't compared again. Large
families are cut into blocks: each block links its own sets, then a few sets of every
component so far meet, and at last all sets outside the family's largest component are
compared with all others, so that no link is lost.

Texts shorter than n words are one n-gram as a whole. Null and empty texts have no
n-grams and no links. A text without an id is one of its own; a group in which no text has
an id has a null ``component_id``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridfall.llm.components import connected_components
from gridfall.llm.runtime import KeyFilter, map_arrow, rows_without_id, stored, table
from gridfall.llm.words import BLANKS, byte_views, mixed, ngram_hashes, word_hashes

_BITS = 2048
_FAN = 16


def ngram_set(text: np.ndarray, n: int) -> np.ndarray:
    """Distinct n-gram hashes of a text, sorted."""
    words = word_hashes(text, BLANKS)
    return np.unique(ngram_hashes(words, min(n, len(words)))) if len(words) else words


def banding(percent: int, missed: float = 1e-6) -> tuple[int, int]:
    """Bands and hashes per band, so that a pair at the threshold is missed with probability ``missed``."""
    rows = max(1, round(math.log(0.35) / math.log(percent / 100))) if percent < 100 else 1
    return math.ceil(math.log(missed) / math.log1p(-min(1 - 1e-9, (percent / 100) ** rows))), rows


class MinHash:
    def __init__(self, bands: int, rows: int):
        seeds = mixed(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64))
        self.flip = (seeds[::2] >> np.uint64(32)).astype(np.uint32)[:, None]
        self.factor = (seeds[1::2] >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
        self.shape = (bands, rows)

    def bands(self, hashes: np.ndarray) -> np.ndarray:
        """One key for each band of a set that isn't empty."""
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.flip), 0xFFFFFFFF, dtype=np.uint32)
        for i in range(0, len(short), 1024):
            np.minimum(least, ((short[i : i + 1024] ^ self.flip) * self.factor).min(axis=1), out=least)
        keys = np.arange(1, self.shape[0] + 1, dtype=np.uint64)
        for column in least.reshape(self.shape).T:
            keys = mixed(keys ^ column)
        return keys


class SignatureTree:
    """Sets as leaves, groups of ``_FAN`` as inner nodes, up to a single root."""

    def __init__(self, sets: list[np.ndarray]):
        bits = np.zeros((len(sets), _BITS), dtype=bool)
        for row, hashes in zip(bits, sets):
            row[(hashes & np.uint64(_BITS - 1)).astype(np.int64)] = True
        maps = np.packbits(bits, axis=1).view(np.uint64)
        sizes = np.array([len(s) for s in sets])
        # grams that share a bit with others of their set: an overlap may exceed the common bits by so many
        hidden = sizes - np.bitwise_count(maps).sum(axis=1)
        self.levels = [(maps, sizes, sizes, hidden)]
        while len(self.levels[-1][0]) > 1:
            maps, low, high, hidden = self.levels[-1]
            cuts = np.arange(0, len(maps), _FAN)
            self.levels.append((np.bitwise_or.reduceat(maps, cuts), np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts), np.maximum.reduceat(hidden, cuts)))

    def possible(self, level: int, one: int, others: np.ndarray, percent: int) -> np.ndarray:
        """Those of ``others`` below which some set may be similar to one below ``one``."""
        maps, low, high, hidden = self.levels[level]
        overlap = np.bitwise_count(maps[others] & maps[one]).sum(axis=1) + np.minimum(hidden[others], hidden[one])
        overlap = np.minimum(overlap, np.minimum(high[others], high[one]))
        return others[(100 + percent) * overlap >= percent * (low[others] + low[one])]


def link_sets(sets: list[np.ndarray], component: np.ndarray, seeking: np.ndarray, percent: int) -> np.ndarray:
    """Merge components that a link joins; ``component`` holds each set's number so far.

    Only pairs with a set that is ``seeking`` are compared. Returns the new numbers.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets, seeking = [sets[i] for i in order], seeking[order]
    labels = component[order].copy()
    tree = SignatureTree(sets)

    def visit(level: int, one: int, others: np.ndarray) -> None:
        others = tree.possible(level, one, others, percent)
        if level:
            below = len(tree.levels[level - 1][0])
            children = (others[:, None] * _FAN + np.arange(_FAN)).ravel()
            children = children[children < below]
            for child in range(one * _FAN, min(below, (one + 1) * _FAN)):
                if len(children):
                    visit(level - 1, child, children)
            return
        if seeking[one]:
            others = others[(others > one) | ~seeking[others]]
        else:
            return
        for other in others:
            if labels[other] != labels[one]:
                a, b = sets[one], sets[other]
                common = len(a) + len(b) - len(np.union1d(a, b))
                if 100 * common >= percent * (len(a) + len(b) - common):
                    labels[labels == labels[other]] = labels[one]

    if len(sets) > 1:
        visit(len(tree.levels) - 1, 0, np.array([0]))
    result = np.empty_like(labels)
    result[order] = labels
    return result


def _link_blocks(percent: int):
    def link(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, block in group.groupby("block", sort=False):
            if len(block) > 1:
                sets = [np.asarray(x, dtype=np.int64).view(np.uint64) for x in block["grams"]]
                before, start = pd.factorize(block["component"])
                after = link_sets(sets, before, block["seeking"].to_numpy(dtype=bool), percent)
                first = pd.Series(np.asarray(start)).reindex(after).to_numpy()
                found.append(pd.DataFrame({"a": block["component"].to_numpy(), "b": first}).query("a != b").drop_duplicates())
        return pd.concat(found) if found else pd.DataFrame({"a": [], "b": []}, dtype="int64")

    return link


def _links(blocks: DataFrame, percent: int, rows: int) -> DataFrame:
    """Links between components found in each ``block`` of sets; small blocks share a task."""
    tasks = max(1, blocks.select("block").count() // rows)
    return blocks.withColumn("task", F.pmod("block", F.lit(tasks))).groupBy("task").applyInPandas(_link_blocks(percent), "a bigint, b bigint")


@rows_without_id("doc_id", "component_id")
def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80, block_rows: int = 256) -> DataFrame:
    """Groups of similar texts of ``docs`` (doc_id, text): ``doc_id, n_grams, component_id``.

    Two texts are linked if the Jaccard index of their n-gram sets is ``percent`` / 100 or
    more; ``component_id`` is the smallest doc_id that links lead to, the text's own included.
    """
    docs = docs.select("doc_id", "text")
    bands, rows = banding(percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = MinHash(bands, rows)
        for batch in batches:
            sizes, nodes, keys = [], [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), byte_views(batch["text"])):
                grams = ngram_set(text, n)
                # the sum names a set; an empty text is a node of its own
                name = grams.sum(dtype=np.uint64) if len(grams) else np.uint64(doc_id % (1 << 64)) ^ np.uint64(0xA5A5A5A5A5A5A5A5)
                sizes.append(len(grams))
                nodes.append(name)
                keys.append(minhash.bands(grams).view(np.int64) if len(grams) else np.zeros(0, np.int64))
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            flat = pa.array(np.concatenate(keys) if keys else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(mixed(np.array(nodes, dtype=np.uint64)).view(np.int64)), pa.ListArray.from_arrays(pa.array(ends), flat)],
                ["doc_id", "n_grams", "node", "bands"],
            )

    described = stored(map_arrow(docs, describe, "doc_id bigint, n_grams bigint, node bigint, bands array<bigint>"), "ngram-nodes")
    texts = described.select("doc_id", "n_grams", "node")
    banded = described.select("node", F.explode("bands").alias("band"))
    leads = banded.groupBy("band").agg(F.min("node").alias("lead"), F.max("node").alias("last")).where("lead < last").select("band", "lead")
    families = connected_components(banded.join(stored(leads, "band-leads"), "band").select(F.col("node").alias("a"), F.col("lead").alias("b")))

    # The sets of all nodes in families, each read from the first of its texts.
    members = families.join(texts, "node").groupBy("node", F.col("component").alias("family")).agg(F.min("doc_id").alias("member_id"))
    members = stored(members, "family-members")
    keep = docs.sparkSession.sparkContext.broadcast(KeyFilter.of(members, "member_id"))

    def grams_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].cast(pa.int64())
            chosen = batch.filter(pa.array(keep.value.may_hold(ids.to_numpy())))
            sets = [ngram_set(text, n).view(np.int64) for text in byte_views(chosen["text"])]
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([chosen["doc_id"].cast(pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets) if sets else np.zeros(0, np.int64)))], ["doc_id", "grams"])

    sizes = members.groupBy("family").agg(F.ceil(F.count("*") / block_rows).alias("parts"))
    members = members.join(sizes, "family").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    sets = stored(map_arrow(docs, grams_of, "doc_id bigint, grams array<bigint>").join(members, F.col("doc_id") == F.col("member_id")).select("family", "parts", "part", "node", "grams"), "family-sets")

    alone = sets.select(F.xxhash64("family", "part").alias("block"), F.col("node").alias("component"), F.lit(True).alias("seeking"), "grams")
    links = stored(_links(alone, percent, block_rows), "set-links")
    large = sets.where("parts > 1")
    if not large.isEmpty():
        links = _link_across(large, links, percent, block_rows)
    groups = connected_components(links).withColumnRenamed("node", "linked")
    named = texts.join(groups, F.col("node") == F.col("linked"), "left").select("doc_id", "n_grams", F.coalesce("component", "node").alias("component"))
    # Stored apart, so that the join below may split a component with very many texts.
    first = stored(named.groupBy(F.col("component").alias("name")).agg(F.min("doc_id").alias("component_id")), "component-names")
    return named.join(first, F.col("component") == F.col("name")).select("doc_id", "n_grams", "component_id")


def _link_across(large: DataFrame, links: DataFrame, percent: int, block_rows: int) -> DataFrame:
    """Add the links between the blocks of large families to those within blocks."""

    def labelled(links: DataFrame) -> DataFrame:
        groups = connected_components(links).withColumnRenamed("node", "linked")
        return large.join(groups, F.col("node") == F.col("linked"), "left").withColumn("component", F.coalesce("component", "node")).drop("linked")

    # A few sets of each component meet, so that the large ones of all blocks join.
    some = labelled(links).withColumn("nth", F.row_number().over(Window.partitionBy("family", "part", "component").orderBy(F.xxhash64("node")))).where("nth <= 4")
    meeting = some.select(F.xxhash64("family", F.pmod(F.xxhash64("component", "nth"), F.ceil(F.sqrt("parts")))).alias("block"), "component", F.lit(True).alias("seeking"), "grams")
    links = stored(links.union(_links(meeting, percent, block_rows)), "set-links")
    # Every set outside its family's largest component is compared with all others.
    sets = stored(labelled(links), "labelled-sets")
    largest = sets.groupBy("family", "component").count().groupBy("family").agg(F.max(F.struct("count", "component"))["component"].alias("largest"))
    outside = sets.join(largest, "family").where("component <> largest")
    outside = stored(outside.withColumn("seekers", F.pmod(F.xxhash64("node", F.lit(1)), "parts")), "sets-outside")
    seekers = outside.select("component", "grams", F.lit(True).alias("seeking"), "family", "seekers", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"))
    groups = outside.select("family", "seekers").distinct()
    sought = sets.join(groups, "family").select("component", "grams", F.lit(False).alias("seeking"), "family", "seekers", "part")
    cells = seekers.unionByName(sought).withColumn("block", F.xxhash64("family", "seekers", "part"))
    return stored(links.union(_links(cells.select("block", "component", "seeking", "grams"), percent, block_rows)), "set-links")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    found = similar_groups(table(spark, data_dir, "documents"), n=3, percent=90)
    return found.withColumnRenamed("n_grams", "n_shingles")
