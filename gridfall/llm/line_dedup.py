"""Removal of passages that stand in several documents, found line by line.

A line of ``least_words`` words or more is a passage of its own. Among the shorter lines
between two such lines, every run that just reaches ``least_words`` words is looked for,
once from each of its ends. These runs depend on their own lines alone, and together they
cover each line of any longer passage, wherever it stands. Short lines that don't reach
``least_words`` words together go only if the long lines around them are the same too.

Passages that occur in more than one document are compared byte by byte and stay only in
the document with the smallest id. Blank lines belong to the line before.

Short common lines stay. Null texts stay null and empty ones empty. A passage repeated
within one document alone stays. Rows without an id are documents of their own, after all
others. Other columns pass unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfall.llm.runtime import KeyFilter, map_arrow, rows_without_id, stored, table

_LINE = re.compile(rb"[^\n]*\n(?:[ \t\r\f\v]*\n)*|[^\n]+")


def chunks(text: bytes, least_words: int, lines_each: int) -> list[tuple[int, bytes]]:
    """Cut ``text`` after line ends; each chunk with its number of words.

    A long line is a chunk of its own. About every ``lines_each``-th of the others ends
    one, chosen by a hash of that line alone.
    """
    found: list[tuple[int, bytes]] = []
    held: list[bytes] = []
    words = 0
    for line in _LINE.findall(text):
        n = len(line.split())
        if held and n >= least_words:
            found.append((words, b"".join(held)))
            held, words = [], 0
        held.append(line)
        words += n
        if n >= least_words or lines_each == 1 or xxhash.xxh3_64_intdigest(line.rstrip(b"\r\n")) % lines_each == 0:
            found.append((words, b"".join(held)))
            held, words = [], 0
    if held:
        found.append((words, b"".join(held)))
    return found


def _runs(sizes: list[int], at: int, end: int, least_words: int) -> set[tuple[int, int]]:
    """The shortest run of ``least_words`` words from each chunk on, and up to each chunk."""
    found = set()
    stop, held = at, 0
    for start in range(at, end):
        while stop < end and held < least_words:
            held += sizes[stop]
            stop += 1
        if held < least_words:
            break
        found.add((start, stop))
        held -= sizes[start]
    start, held = at, 0
    for stop in range(at, end):
        held += sizes[stop]
        while held - sizes[start] >= least_words:
            held -= sizes[start]
            start += 1
        if held >= least_words:
            found.add((start, stop + 1))
    return found


def passages(parts: list[tuple[int, bytes]], least_words: int) -> list[tuple[int, bytes, int, int]]:
    """Passages to look for in other documents: key, bytes, and the chunks (from, to) that go if it is found."""
    sizes = [words for words, _ in parts]
    found = []

    def add(start: int, stop: int, first: int, end: int) -> None:
        body = b"".join([part for _, part in parts[start:stop]]).rstrip(b"\r\n")  # the last line of a text has no line end
        found.append((xxhash.xxh3_64_intdigest(body) - (1 << 63), body, first, end))

    at = 0
    while at < len(parts):
        end = at + 1
        if sizes[at] >= least_words:
            add(at, end, at, end)
        else:
            while end < len(parts) and sizes[end] < least_words:
                end += 1
            if sum(sizes[at:end]) >= least_words:
                for start, stop in _runs(sizes, at, end, least_words):
                    add(start, stop, start, stop)
            elif end - at < len(parts):
                add(max(0, at - 1), end + 1, at, end)
        at = end
    return found


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch["text"].cast(pa.large_binary()).to_pylist()


@rows_without_id("doc_id")
def remove_repeated_passages(docs: DataFrame, least_words: int = 25, lines_each: int = 1) -> DataFrame:
    """``docs`` (doc_id, text and others) with repeated passages cut from ``text``.

    Adds ``n_chunks_removed``, in place of a column of that name. A document that is nothing but repeated passages gets an
    empty text. With more ``lines_each`` there are fewer keys to compare, but lines at the
    ends of a passage may stay.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_chunks_removed")

    def passages_of(text: bytes | None) -> list[tuple[int, bytes, int, int]]:
        return passages(chunks(text or b"", least_words, lines_each), least_words)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, k) for i, text in zip(batch["doc_id"].to_pylist(), _texts(batch)) for k in {p[0] for p in passages_of(text)}]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64())], ["doc_id", "key"])

    texts = docs.select("doc_id", "text")
    places = stored(map_arrow(texts, keys, "doc_id bigint, key bigint"), "passage-keys")
    repeated = stored(places.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("key"), "repeated-keys")
    keep = spark.sparkContext.broadcast(KeyFilter.of(repeated, "key", 26))

    def bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, text in zip(batch["doc_id"].to_pylist(), _texts(batch)):
                found = passages_of(text)
                passed = np.flatnonzero(keep.value.may_hold(np.array([p[0] for p in found], dtype=np.int64)))
                rows += [(i, *found[at][:2]) for at in passed]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.binary())], ["doc_id", "key", "body"])

    # Grouping by the bytes compares them. Should two different passages share a key, both stay.
    same = map_arrow(texts, bodies, "doc_id bigint, key bigint, body binary").groupBy("key", "body").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    owners = same.groupBy("key").agg(F.count("*").alias("bodies"), F.min("first").alias("owner"), F.max("last").alias("last")).where("bodies = 1 and owner < last")
    dropped = places.join(owners.select("key", "owner"), "key").where("doc_id <> owner").groupBy(F.col("doc_id").alias("dropped_id")).agg(F.collect_list("key").alias("dropped_keys"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, keys_ in zip(_texts(batch), batch["dropped_keys"].to_pylist()):
                gone = set(keys_ or ())
                parts = chunks(text, least_words, lines_each) if gone else []
                cut_off = {at for k, _, first, end in passages(parts, least_words) if k in gone for at in range(first, end)}
                kept = [body for at, (_, body) in enumerate(parts) if at not in cut_off]
                counts.append(len(parts) - len(kept))
                texts.append(b"".join(kept).rstrip(b"\n") if gone else text)
            cut_texts = pa.array(texts, pa.large_binary()).cast(pa.large_string()).cast(batch["text"].type)
            yield pa.RecordBatch.from_arrays([batch["others"], cut_texts, pa.array(counts, pa.int64())], ["others", "text", "n_chunks_removed"])

    packed = docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("others"))
    both = packed.join(dropped, F.col("doc_id") == F.col("dropped_id"), "left").select("others", "text", "dropped_keys")
    schema = both.select("others", "text", F.lit(0).cast("bigint").alias("n_chunks_removed")).schema
    columns = [F.col("text") if c == "text" else F.col("others").getField(c).alias(c) for c in docs.columns]
    return map_arrow(both, cut, schema).select(*columns, "n_chunks_removed")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds too."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs)
