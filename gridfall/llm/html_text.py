"""Main text of web pages: the page's own markup, and what repeats on a host.

Text inside ``article`` or ``main`` is the main text. Elements that are menus, headers,
footers, sidebars, notices, adverts, forms or reader comments by their name, class, id or
role are not. On pages without text in a marked place, the rest is judged by repetition: the
token streams of a host's pages are joined, a suffix array over them finds long runs that
stand on several pages, those are removed and the unique runs stay.

A suffix array covers all pages of a host with up to ``group_tokens`` tokens. On a larger
host the pages of each run are counted by the run's hash, over the whole host too, so the
work is shared out and the result is the same.

Null and empty pages give an empty text. A null address is a host of its own. Pages are
judged one by one, so a repeated row gives the same text, unless it has no marked main
text and so counts as repetition.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfall.llm.runtime import KeyFilter, map_arrow, stored, table
from gridfall.llm.words import mixed, ngram_hashes

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|head|svg|iframe|select|textarea)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_ASIDE = frozenset("nav footer aside form button dialog menu".split())
#: Elements that end an open paragraph.
_BLOCKS = frozenset("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section table ul".split())
#: Names such as with-sidebar tell of a neighbour, not of the element itself.
_ASIDE_NAMES = re.compile(
    r"(?:^|(?<!\bwith)(?<!\bwithout)(?<!\bno)(?<!\bhas)(?<!\bhide)(?<!\bshow)[_-]|\s)(?:ad|ads|advert\w*|banner|sponsor\w*|promo\w*|nav|navbar|navigation|menu|breadcrumbs?|sidebar|side|footer|header|masthead|cookies?|consent|notice|alert|"
    r"comments?|replies|share|sharing|social|subscribe|newsletter|signup|login|search|related|complementary|contentinfo|popup|modal)(?=$|[\s_-])",
    re.IGNORECASE,
)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_MARKED = re.compile(r"<(?:article|main)\b(?!-)", re.IGNORECASE)
_MAIN_ROLE = re.compile(r"""(?:^|\s)role\s*=\s*["']?main\b""", re.IGNORECASE)


def blocks_of(html: str, wrappers: bool = False) -> tuple[list[str], list[str]]:
    """The text blocks inside the marked main text, and those neither there nor set aside.

    With ``wrappers``, an element's name doesn't set aside a marked main text within it.
    """
    blocks: dict[bool, list[str]] = {True: [], False: []}
    held: list[str] = []
    open_: list[tuple[str, bool, bool]] = []  # tag, in main text, set aside
    main = aside = False
    at = 0

    def close() -> None:
        if held:
            if text := " ".join("".join(held).split()):
                blocks[main].append(text)
            held.clear()

    def end_paragraph(name: str) -> tuple[bool, bool]:
        """A block ends the paragraph that it stands in, with the inline elements there."""
        if name in _BLOCKS:
            depth = len(open_) - 1
            while depth >= 0 and open_[depth][0] in _INLINE:
                depth -= 1
            if depth >= 0 and open_[depth][0] == "p":
                del open_[depth:]
        return open_[-1][1:] if open_ else (False, False)

    for tag in _MARKUP.finditer(html):
        if tag.start() > at and not aside:
            text = html[at : tag.start()]
            held.append(unescape(text) if "&" in text else text)
        at = tag.end()
        name = tag[3]
        if not name:
            continue
        name = name.lower()
        if name not in _INLINE:
            close()
        if tag[2]:
            for depth in range(len(open_) - 1, -1, -1):
                if open_[depth][0] == name:
                    del open_[depth:]
                    break
        elif name not in _VOID and not tag[4].endswith("/"):
            main, aside = end_paragraph(name)
            names = " ".join(x.strip("\"'") for x in _NAMES.findall(tag[4])) if tag[4] else ""
            if wrappers and name in ("article", "main"):
                aside = any(x[0] in _ASIDE for x in open_)
            set_aside = aside or name in _ASIDE or name == "header" and not main or name != "body" and bool(names and _ASIDE_NAMES.search(names))
            open_.append((name, main or name in ("article", "main") or bool(names and _MAIN_ROLE.search(tag[4])), set_aside))
        main, aside = open_[-1][1:] if open_ else (False, False)
    if not aside:
        held.append(unescape(html[at:]))
    close()
    return blocks[True], blocks[False]


def repeated_tokens(tokens: np.ndarray, pages: np.ndarray, length: int, least_pages: int) -> np.ndarray:
    """Which tokens lie in a run of ``length`` tokens that stands on ``least_pages`` pages.

    ``tokens`` are the numbered tokens of all pages one after another, ``pages`` says whose
    each is. Suffixes are sorted by prefix doubling, as far as their first ``length`` tokens.
    """
    covered = np.zeros(len(tokens) + 1, dtype=np.int64)
    rank, reached, starts = tokens.astype(np.int64), 1, np.arange(len(tokens))
    while reached < length:
        step = min(reached, length - reached)
        starts = starts[: max(0, len(tokens) - reached - step + 1)]
        pair = rank[starts] * (int(rank.max(initial=0)) + 1) + rank[starts + step]
        rank = np.unique(pair, return_inverse=True)[1]
        reached += step
    starts = np.arange(len(rank))
    starts = starts[pages[starts] == pages[starts + length - 1]]  # runs within one page
    order = starts[np.lexsort((pages[starts], rank[starts]))]  # the suffix array
    if not len(order):
        return covered[:-1] > 0
    group = np.concatenate([[0], np.cumsum(rank[order][1:] != rank[order][:-1])])
    new_page = np.concatenate([[True], (group[1:] != group[:-1]) | (pages[order][1:] != pages[order][:-1])])
    found = order[np.bincount(group, weights=new_page)[group] >= least_pages]
    np.add.at(covered, found, 1)
    np.add.at(covered, found + length, -1)
    return np.cumsum(covered[:-1]) > 0


def _unique_runs(length: int, least_pages: int):
    def clean(group: pd.DataFrame) -> pd.DataFrame:
        words = [rest.split(" ") for rest in group["rest"]]
        sizes = [len(w) for w in words]
        flat = np.array([w for page in words for w in page], dtype=object)
        covered = repeated_tokens(pd.factorize(flat)[0], np.repeat(np.arange(len(words)), sizes), length, least_pages)
        cuts = np.cumsum(sizes)[:-1]
        texts = [" ".join(w[~c]) for w, c in zip(np.split(flat, cuts), np.split(covered, cuts))]
        return pd.DataFrame({"page_id": group["page_id"], "url": group["url"], "text": texts})

    return clean


def _run_keys(host: str, words: list[str], length: int) -> np.ndarray:
    """A key for the run of ``length`` words that starts at each word, different on every host."""
    runs = ngram_hashes(pd.util.hash_array(np.array(words, dtype=object)), length)
    return mixed(runs ^ np.uint64(xxhash.xxh3_64_intdigest(host))).view(np.int64)


def _without_repeated_runs(pages: DataFrame, length: int, least_pages: int) -> DataFrame:
    """``page_id, url, text`` of ``pages`` (row, page_id, url, host, rest) without runs that stand on ``least_pages`` pages of the host."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for host, rest in zip(batch["host"].to_pylist(), batch["rest"].to_pylist()):
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(_run_keys(host, rest.split(" "), length)))], ["key"])

    repeated = stored(map_arrow(pages.select("host", "rest"), keys, "key bigint").groupBy("key").count().where(F.col("count") >= least_pages).select("key"), "repeated-runs")
    keep = pages.sparkSession.sparkContext.broadcast(KeyFilter.of(repeated, "key", 26))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, host, rest in zip(batch["row"].to_pylist(), batch["host"].to_pylist(), batch["rest"].to_pylist()):
                found = np.unique(_run_keys(host, rest.split(" "), length))
                found = found[keep.value.may_hold(found)]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), row, dtype=np.int64)), pa.array(found)], ["found_row", "key"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for host, rest, gone in zip(batch["host"].to_pylist(), batch["rest"].to_pylist(), batch["gone"].to_pylist()):
                if gone:
                    words = np.array(rest.split(" "), dtype=object)
                    starts = np.flatnonzero(np.isin(_run_keys(host, words, length), gone))
                    stays = np.ones(len(words), dtype=bool)
                    stays[(starts[:, None] + np.arange(length)).ravel()] = False
                    rest = " ".join(words[stays])
                texts.append(rest)
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    found = map_arrow(pages.select("row", "host", "rest"), places, "found_row bigint, key bigint").join(repeated, "key").groupBy("found_row").agg(F.collect_list("key").alias("gone"))
    both = pages.join(found, F.col("row") == F.col("found_row"), "left").select("page_id", "url", "host", "rest", "gone")
    return map_arrow(both, cut, "page_id bigint, url string, text string")


def main_text(pages: DataFrame, run_tokens: int = 8, least_pages: int = 3, group_tokens: int = 200_000) -> DataFrame:
    """``page_id, url, text`` of every page of ``pages`` (page_id, url, html).

    Where no main text is marked, runs of ``run_tokens`` tokens that stand on
    ``least_pages`` pages of the host are removed.
    """
    pages = pages.select("page_id", "url", "html")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, rests = [], []
            for html in batch["html"]:
                html = html.as_py() or ""
                text, rest = (" ".join(blocks) for blocks in blocks_of(html))
                if not text and _MARKED.search(html):  # perhaps all of it stands in an element named after its sidebar
                    text = " ".join(blocks_of(html, wrappers=True)[0])
                texts.append(text)
                rests.append(None if text or not rest else rest)
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(rests, pa.string())], ["page_id", "url", "text", "rest"])

    # ``rest`` is what repetition has to judge: the text of a page without any in a marked place.
    parsed = stored(map_arrow(pages, parse, "page_id bigint, url string, text string, rest string").withColumn("row", F.monotonically_increasing_id()), "page-texts")
    told = parsed.where("rest is null").select("page_id", "url", "text")
    open_ = parsed.where("rest is not null").select("row", "page_id", "url", "rest", (F.regexp_count("rest", F.lit(" ")) + 1).alias("tokens"))
    open_ = open_.withColumn("host", F.coalesce(F.lower(F.regexp_extract("url", "://([^/?#]*)", 1)), F.lit("")))
    sizes = stored(open_.groupBy(F.col("host").alias("name")).agg((F.sum("tokens") > group_tokens).alias("large")), "host-sizes")
    sized = open_.join(sizes, F.col("host") == F.col("name"))
    judged = sized.where("not large").groupBy("host").applyInPandas(_unique_runs(run_tokens, least_pages), "page_id bigint, url string, text string")
    if not sizes.where("large").isEmpty():
        judged = judged.unionByName(_without_repeated_runs(sized.where("large"), run_tokens, least_pages))
    return told.unionByName(judged)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, with its length in code points."""
    return main_text(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
