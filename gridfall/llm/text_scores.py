"""Scores texts by a language model that is learned from some of them.

Words are counted over all training texts. The most frequent ones are symbols of their own;
every other word counts as one of a few kinds by its last two bytes. A log-bilinear model
(:mod:`log_bilinear`) predicts the next symbol from the last two. A word within its kind has the
probability of its count; words that no training text has share what their kind expects of
new words. So the probabilities after each pair of symbols add up to one.

Each task trains on its own texts, starting from shared weights that are averaged after each
of a few rounds. Every training text takes part in one round. Counts of the most frequent words
go to all tasks, as many as a parameter allows; the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfall.llm.log_bilinear import LogBilinear
from gridfall.llm.runtime import map_arrow, stored, table
from gridfall.llm.words import BLANKS, word_hashes

#: Stands for the end of a text among the hashes of words.
END = np.uint64(0x5851F42D4C957F2D)
_SLICE_BYTES = 2_000_000
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.int64)


class Tokens:
    """The words of some whole texts, each text closed by ``END``."""

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts, "")
        lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts), " ")
        text = np.frombuffer(joined.buffers()[2], dtype=np.uint8)[: int(lengths.sum()) + len(texts) - 1]
        inside = np.zeros(len(text) + 2, dtype=bool)
        inside[1:-1] = BLANKS.inside[text]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        first, after = edges[::2], edges[1::2]
        owner = np.searchsorted(np.cumsum(lengths + 1), first, side="right")
        counts = np.bincount(owner, minlength=len(texts))
        ends = np.cumsum(counts)
        endings = _LOWER[text[after - 1]] + 256 * np.where(after - 2 >= first, _LOWER[text[after - 2]], 0)
        self.words = np.insert(word_hashes(text, BLANKS), ends, END)
        self.endings = np.insert(endings, ends, 0)
        self.starts = np.concatenate([[0], np.cumsum(counts + 1)[:-1]])
        self.sizes = counts + 1


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Tokens]]:
    """Batches cut into pieces of about equally much text; a long text is a piece of its own."""
    for batch in batches:
        if len(batch):
            size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // _SLICE_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(size)) + 1), len(batch)]
            for a, b in zip(cuts, cuts[1:]):
                yield batch.slice(a, b - a), Tokens(batch["text"].slice(a, b - a))


class Symbols:
    """Frequent words and kinds of other words. ``words`` are sorted, ``END`` among them."""

    def __init__(self, words: np.ndarray, endings: np.ndarray):
        self.words, self.count = words, len(words) + len(endings) + 1
        self.kinds = np.full(1 << 16, len(words))
        self.kinds[endings] = len(words) + 1 + np.arange(len(endings))

    def of(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, self.kinds[endings]).astype(np.int32)

    def pairs_before(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The last symbol and the one before it at every place; texts start as if after an end."""
        end = np.int32(np.searchsorted(self.words, END))
        last = np.concatenate([[end], symbols[:-1]])
        before = np.concatenate([[end], last[:-1]])
        return last, np.where(last == end, end, before)


def _counts(training: DataFrame) -> DataFrame:
    """``word, ending, n`` of every word of the training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens in slices(batches):
            words, first, n = np.unique(tokens.words, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(tokens.endings[first].astype(np.int32)), pa.array(n)], ["word", "ending", "n"])

    found = map_arrow(training.select("text"), count, "word bigint, ending int, n bigint")
    return stored(found.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "word-counts")


def _trained(training: DataFrame, symbols: Symbols, model: LogBilinear, rounds: int) -> LogBilinear:
    """Train on all texts of ``training`` (text, round), averaging the weights of all tasks after each round."""
    for number in range(rounds):

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            places = 0
            for _, tokens in slices(batches):
                found = symbols.of(tokens.words, tokens.endings)
                model.learn(*symbols.pairs_before(found), found, seed=len(found))
                places += len(found)
            if places:
                weight, seen = (np.concatenate([x.ravel() for x in part]).astype(np.float64) for part in (model.weights, model.seen))
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(weight))), pa.array(weight * places), pa.array(seen * places), pa.array(np.full(len(weight), places))], ["slot", "weight", "seen", "places"])

        parts = map_arrow(training.where(F.col("round") == number).select("text"), learn, "slot bigint, weight double, seen double, places bigint")
        mean = parts.groupBy("slot").agg(*[(F.sum(c) / F.sum("places")).alias(c) for c in ("weight", "seen")]).orderBy("slot").toArrow()  # one row a weight
        if len(mean):
            model = model.with_values(mean["weight"].to_numpy(), mean["seen"].to_numpy())
    return model


def _normalisers(spark: SparkSession, model: LogBilinear) -> np.ndarray:
    """The model's normaliser after every pair of symbols."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                logs = model.log_normalisers(batch["id"].to_numpy())
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array([x.tobytes() for x in logs], pa.binary())], ["id", "logs"])

    count = len(model.shares)
    found = map_arrow(spark.range(0, count, 1, 16), measure, "id bigint, logs binary").orderBy("id").toArrow()
    return np.frombuffer(b"".join(found["logs"].to_pylist()), dtype=np.float32).reshape(count, count)


def score_texts(docs: DataFrame, training: Column, words: int = 768, kinds: int = 256, rounds: int = 3, shared_words: int = 1 << 18) -> DataFrame:
    """Log-probabilities (base 10) of all texts of ``docs`` (doc_id, text).

    ``training`` picks the rows to learn from; null counts as no. Tokens are runs without white
    space, A-Z in lower case, and one end for each text. Returns one row for each of
    ``docs``: ``doc_id, trained, n_tokens, n_known`` (tokens that training texts have),
    ``train_tokens``, ``base_score`` by smoothed counts alone, and ``score`` by the model.

    ``words`` frequent words and ``kinds`` kinds of others are its symbols. A null text counts as
    empty, so it holds an end only. Repeated rows count each. Without training texts both
    scores know nothing but that there are tokens.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.coalesce(training, F.lit(False)).alias("trained"))
    learned = docs.where("trained").withColumn("round", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(rounds)))
    counts = _counts(learned)
    n, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    # The words whose counts all tasks hold; the most frequent of them are symbols.
    end = F.col("word") == int(END.view(np.int64))
    head = counts.orderBy(F.desc(end), F.desc("n"), "word").limit(shared_words).toArrow()
    head_words, head_n = head["word"].to_numpy().view(np.uint64), head["n"].to_numpy()
    own = np.unique(np.concatenate([[END], head_words[:words]]))
    kept = spark.createDataFrame(pa.table({"own": own.view(np.int64)}))
    others = counts.join(F.broadcast(kept), F.col("word") == F.col("own"), "left_anti")
    by_ending = others.groupBy("ending").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("n") == 1, 1).otherwise(0)).alias("once")).orderBy(F.desc("n"), "ending").toArrow()  # 65536 rows at most
    symbols = Symbols(own, by_ending["ending"].to_numpy()[: kinds - 1])
    totals, once = (np.bincount(symbols.kinds[by_ending["ending"].to_numpy()], by_ending[c].to_numpy(), symbols.count) for c in ("n", "once"))
    fresh = (once + 0.5) / (totals + 1)  # the chance that a word of the kind is new
    among = np.flatnonzero(np.isin(head_words, own))
    totals[np.searchsorted(own, head_words[among])] = head_n[among]
    fresh[: len(own)] = 0

    model = _trained(learned, symbols, LogBilinear(np.maximum(totals, 0.5)), rounds)
    order = np.argsort(head_words)
    shared = spark.sparkContext.broadcast((symbols, model, _normalisers(spark, model), head_words[order], head_n[order], totals, fresh))
    unit = 0.5 * (distinct + 1) + n

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, model, normalisers, known, known_n, totals, fresh = shared.value
        with np.errstate(divide="ignore"):
            if_new, if_old = np.where(fresh > 0, np.log10(fresh), 0), np.log10((1 - fresh) / np.maximum(totals, 1))
        for batch, tokens in slices(batches):
            found = symbols.of(tokens.words, tokens.endings)
            last, before = symbols.pairs_before(found)
            logs = model.scores(last, before, found) - normalisers[last, before]
            at = np.minimum(np.searchsorted(known, tokens.words), max(len(known) - 1, 0))
            is_known = known[at] == tokens.words if len(known) else np.zeros(len(found), dtype=bool)
            count = np.where(is_known, known_n[at] if len(known) else 0, 0)
            within = np.where(found < len(symbols.words), 0, np.where(is_known, if_old[found] + np.log10(np.maximum(count, 1)), if_new[found]))
            total = lambda values: pa.array(np.add.reduceat(values, tokens.starts))
            missing = ~is_known
            held = np.add.reduceat(missing.astype(np.int64), tokens.starts)
            rare = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(held)]).astype(np.int32)), pa.array(tokens.words[missing].view(np.int64)))
            columns = [batch["doc_id"], batch["trained"], pa.array(tokens.sizes), total(is_known.astype(np.int64)), total(np.log10((count + 0.5) / unit)), total(logs.astype(np.float64) / np.log(10) + within), rare]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "trained", "n_tokens", "n_known", "base_score", "score", "rare"])

    schema = "doc_id bigint, trained boolean, n_tokens bigint, n_known bigint, base_score double, score double, rare array<bigint>"
    first = stored(map_arrow(docs, score, schema).withColumn("row", F.monotonically_increasing_id()), "text-scores")

    # Words that are known, but not to all tasks, were taken for new ones; this is the difference.
    if distinct > len(head_words):
        bound = (int(head_n[-1]), int(head_words[-1:].view(np.int64)[0]))
        rest = _rare_gains(counts, bound, symbols, totals, fresh)
        gains = first.select("row", F.explode("rare").alias("word")).join(rest, "word").groupBy(F.col("row").alias("at")).agg(F.count("*").alias("more"), F.sum("base_gain").alias("base_gain"), F.sum("gain").alias("gain"))
        first = first.join(gains, F.col("row") == F.col("at"), "left").withColumns(
            {"n_known": F.col("n_known") + F.coalesce("more", F.lit(0)), "base_score": F.col("base_score") + F.coalesce("base_gain", F.lit(0.0)), "score": F.col("score") + F.coalesce("gain", F.lit(0.0))}
        )
    return first.select("doc_id", "trained", "n_tokens", "n_known", F.lit(int(n)).cast("bigint").alias("train_tokens"), "base_score", "score")


def _rare_gains(counts: DataFrame, bound: tuple[int, int], symbols: Symbols, totals: np.ndarray, fresh: np.ndarray) -> DataFrame:
    """What each word after ``bound`` (count, word) adds to the scores of a new word in its place."""
    endings = np.arange(1 << 16)
    kind = symbols.kinds[endings]
    with np.errstate(divide="ignore"):
        gain = np.log10((1 - fresh[kind]) / np.maximum(totals[kind], 1)) - np.log10(fresh[kind])
    by_ending = counts.sparkSession.createDataFrame(pa.table({"last": endings.astype(np.int32), "by_kind": gain}))
    n, word = bound
    rest = counts.where((F.col("n") < n) | (F.col("n") == n) & (F.col("word") > word))
    return rest.join(F.broadcast(by_ending), F.col("ending") == F.col("last")).select("word", F.log10(2 * F.col("n") + 1).alias("base_gain"), (F.col("by_kind") + F.log10("n")).alias("gain"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model of four fifths of them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 1
    found = score_texts(table(spark, data_dir, "documents"), ~held_out)
    return found.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
