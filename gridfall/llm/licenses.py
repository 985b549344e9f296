"""License scan: short notices found with a bounded number of errors.

A notice with at most ``e`` edits, cut into ``e + 1`` pieces, has one piece without any
(the pigeonhole principle). All pieces of all notices are looked for at once as exact
seeds; around each seed the regex library matches the whole notice with its error bound
and reports where it stands.

Texts are compared as lower-case words with single spaces between, so punctuation and
line breaks don't matter. Null and empty texts have no words and no labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfall.llm.runtime import map_arrow, table
from gridfall.llm.words import LETTERS, byte_views

#: Phrases whose words mark a license wherever they stand in a row.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Short notices, found also with errors: text, label, most edits, and the words that must stand
#: exactly because they tell one license from another.
NOTICES = [
    ("licensed under the apache license version 2 0", "apache", 4, "apache"),
    ("released under the mit license", "mit", 2, "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit", 6, ""),
    ("licensed under the gnu general public license", "gpl", 4, "gnu general"),
    ("gnu lesser general public license", "lgpl", 2, "lesser"),
    ("gnu affero general public license", "agpl", 2, "affero"),
    ("mozilla public license", "mpl", 2, "mozilla"),
    ("eclipse public license", "epl", 2, "eclipse"),
    ("redistribution and use in source and binary forms with or without modification", "bsd", 6, ""),
    ("permission to use copy modify and or distribute this software for any purpose", "isc", 6, ""),
    ("licensed under cc by nc", "cc-by-nc", 1, "cc by nc"),
    ("licensed under cc by nd", "cc-by-nd", 1, "cc by nd"),
    ("licensed under cc by sa", "cc-by-sa", 1, "cc by sa"),
    ("licensed under cc by 4 0", "cc-by", 0, ""),
    ("creative commons attribution", "cc-by", 2, ""),
    ("this is free and unencumbered software released into the public domain", "unlicense", 5, ""),
]

_SPACED = np.where(LETTERS.inside, np.arange(256) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90)), 32).astype(np.uint8).tobytes()
_FIELDS = [
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("score", pa.float64()),
    ("spans", pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("end", pa.int64()), ("edits", pa.int32())]))),
]


def pieces(notice: str, edits: int) -> list[tuple[int, str]]:
    """Cut ``notice`` into ``edits + 1`` pieces of nearly equal length, each with its place."""
    cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:])]


def notice_pattern(text: str, edits: int, exact: str) -> regex.Pattern:
    """Matches ``text`` between spaces with up to ``edits`` edits on each side of ``exact``, and none in it."""
    fuzzy = lambda part: f"(?:{regex.escape(part, literal_spaces=True)}){{e<={edits}}}" if part else ""
    before, _, after = text.partition(exact) if exact else (text, "", "")
    key = f"(?<= ){regex.escape(exact, literal_spaces=True)}(?= )" if exact else ""
    return regex.compile(f"(?b)(?<= ){fuzzy(before)}{key}{fuzzy(after)}(?= )")


class NoticeFinder:
    """Finds phrases and notices in one text at a time."""

    def __init__(self, phrases: dict[str, str], notices: list[tuple[str, str, int, str]]):
        self.notices = [(len(text), label, edits, notice_pattern(text, edits, exact)) for text, label, edits, exact in notices]
        seeds: dict[str, list] = {f" {phrase} ": [(label, None)] for phrase, label in phrases.items()}
        for number, (text, _, edits, _) in enumerate(notices):
            for place, piece in pieces(text, edits):
                seeds.setdefault(piece, []).append((number, place))
        self.seeds = ahocorasick.Automaton()
        for piece, uses in seeds.items():
            self.seeds.add_word(piece, (len(piece), uses))
        self.seeds.make_automaton()
        self.checked: dict[tuple[int, str], tuple | None] = {}

    def _check(self, number: int, around: str) -> tuple[int, int, int] | None:
        """Place and edits of a notice within ``around``; repeated surroundings are matched once."""
        if (number, around) not in self.checked:
            if len(self.checked) > 10_000:
                self.checked.clear()
            match = self.notices[number][3].search(around)
            edits = sum(match.fuzzy_counts) if match else 0
            self.checked[number, around] = (match.start(), match.end(), edits) if match and edits <= self.notices[number][2] else None
        return self.checked[number, around]

    def find(self, text: np.ndarray) -> dict:
        words = text.tobytes().translate(_SPACED).split()
        line = f" {b' '.join(words).decode('latin-1')} "
        base, fuzzy = [], {}
        for last, (length, uses) in self.seeds.iter(line):
            for what, place in uses:
                if place is None:
                    base.append((last - length + 1, what))
                    continue
                size, label, edits, _ = self.notices[what]
                start = max(0, last - length - place - edits)
                if hit := self._check(what, line[start : start + size + 2 * edits + 2]):
                    fuzzy[label, start + hit[0]] = (start + hit[1], hit[2], 1 - hit[2] / size)
        ends = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32) if base or fuzzy else None
        number = lambda at: int(np.searchsorted(ends, at, side="right")) - 1  # the word that starts after the space at or before it
        firsts = [number(at) for at, _ in base]
        return {
            "n_words": len(words),
            "n_base": len(base),
            "first_word": min(firsts, default=None),
            "last_word": max(firsts, default=None),
            "base_labels": sorted({label for _, label in base}),
            "labels": sorted({label for _, label in base} | {label for label, _ in fuzzy}),
            "score": 1.0 if base else max((x[2] for x in fuzzy.values()), default=0.0),
            "spans": [{"label": label, "first": number(at), "end": number(end - 1) + 1, "edits": edits} for (label, at), (end, edits, _) in sorted(fuzzy.items(), key=lambda x: x[0][1])],
        }


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str, int, str]] = NOTICES) -> DataFrame:
    """Licenses named in each document of ``docs`` (doc_id, text).

    Returns ``doc_id, n_words, n_base`` (places of phrases), ``first_word, last_word``
    (their smallest and largest word number, or null), ``base_labels`` and ``labels``
    (sorted), ``score`` (1 for an exact phrase, less with edits, 0 if nothing is found)
    and ``spans`` (notices as ranges of words, with their edits).
    """
    schema = pa.schema([("doc_id", pa.int64()), *_FIELDS])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(phrases, notices)
        for batch in batches:
            found = [{"doc_id": doc_id, **finder.find(text)} for doc_id, text in zip(batch["doc_id"].to_pylist(), byte_views(batch["text"]))]
            yield pa.RecordBatch.from_pylist(found, schema=schema)

    return map_arrow(
        docs.select("doc_id", "text"),
        scan,
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels array<string>, labels array<string>, score double, "
        "spans array<struct<label: string, first: bigint, end: bigint, edits: int>>",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses of every document, labels joined by commas."""
    return scan_licenses(table(spark, data_dir, "documents")).withColumns({c: F.concat_ws(",", c) for c in ("base_labels", "labels")})
