"""Mixing sources to target weights by entropy balancing.

Sources get target token counts from their weights; each document then gets a rate, the
number of times that the mix takes it. Among all rates that meet the targets, entropy
balancing picks those nearest to one copy of every document (in relative entropy, each
document weighted by its tokens). They are exponential tilts, ``exp(lambda)`` with one
``lambda`` per source, and Newton's method on the convex dual finds them. Rates are then
rounded to whole copies.

Rounding works on small groups of documents of one source, dealt by a hash of the id. In
each group, from the largest document to the smallest, what rounding has taken too much
or too little is carried on, so a source misses its target by a few short documents.

Null or blank texts have size 0 and add nothing. A null source is a source of its own,
after all others. Repeated texts and rows without an id count each time. Results depend on the rows alone.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridfall.llm.runtime import rows_without_id, stored, table
from gridfall.session import ship_package


def source_targets(sizes: DataFrame, weights: Sequence[float], cap: float) -> DataFrame:
    """Target tokens per source: shares by weight, at most ``cap`` times what the source has.

    ``sizes`` has source and size. What a capped source can't take goes to the others by
    weight. Returns one row per source: ``source, source_no, source_size, n_docs, weight, target``.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1  # one row per source here
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    sources = stored(totals.withColumn("source_no", number).withColumn("weight", weight), "sources")
    most = F.col("source_size") * float(cap)
    level = 0.0
    while True:  # tokens per unit of weight; it only rises, each time with one more capped source at least
        free = F.col("weight") * level < most
        total, held, weight_left = sources.agg(F.sum("source_size"), F.sum(F.when(~free, most)), F.sum(F.when(free, F.col("weight")))).first()
        if not total or not weight_left:
            break
        raised = (total - (held or 0.0)) / weight_left
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return sources.withColumn("target", F.least(most, F.col("weight") * level))


def balanced_rates(sources: DataFrame, cap: float, tolerance: float = 1e-9, steps: int = 8) -> DataFrame:
    """Add ``rate`` to each source: Newton's method on the dual of entropy balancing.

    The dual's gradient for a source is its tilted tokens minus its target. All sources
    step at once, starting above the solution, from where Newton's method descends to it.
    """
    wanted = F.col("target") / F.nullif("source_size", F.lit(0))
    state = sources.withColumn("tilt", F.when(F.col("target") > 0, float(np.log(cap))))
    while True:
        for _ in range(steps):
            state = state.withColumn("tilt", F.col("tilt") - 1 + wanted * F.exp(-F.col("tilt")))
        state = stored(state, "tilts")
        miss = state.agg(F.max(F.abs(F.exp("tilt") / wanted - 1))).first()[0]
        if miss is None or miss <= tolerance:
            return state.withColumn("rate", F.coalesce(F.exp("tilt"), F.lit(0.0))).drop("tilt")


def _round_group(cap: int):
    def round_group(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "doc_id"], ascending=[False, True])
        carried, copies = 0.0, []
        for size, rate in zip(group["size"].tolist(), group["rate"].tolist()):
            wanted = rate * size + carried
            taken = min(cap, max(0, round(wanted / size))) if size else int(rate >= 0.5)
            carried = wanted - taken * size
            copies.append(taken)
        return group.assign(copies=np.array(copies, dtype=np.int64))[["doc_id", "size", "source_size", "target", "rate", "copies"]]

    return round_group


@rows_without_id("doc_id")
def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), cap: int = 3, group_rows: int = 1000) -> DataFrame:
    """How often the mix takes each document of ``docs`` (doc_id, text, source).

    ``weights`` repeat over the sources in the order of their names. No document is taken
    more than ``cap`` times. ``group_rows`` is the usual number of documents that are
    rounded together. Returns ``doc_id, size, source_size, target, rate, copies``.
    """
    ship_package(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    sizes = stored(docs.select("doc_id", "source", size.alias("size")), "sizes")
    rates = balanced_rates(source_targets(sizes, weights, cap), cap)
    groups = F.ceil(F.col("n_docs") / group_rows)
    dealt = sizes.withColumnRenamed("source", "name").join(rates, F.col("name").eqNullSafe(F.col("source"))).withColumn("part", F.pmod(F.xxhash64("doc_id"), groups))
    return dealt.groupBy("source_no", "part").applyInPandas(_round_group(cap), "doc_id bigint, size bigint, source_size bigint, target double, rate double, copies bigint")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all documents with source weights 5, 2, 1 takes of each."""
    found = mix(table(spark, data_dir, "documents"))
    return found.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "rate", "copies")
