"""The winnowed search against a search of every window in plain Python."""

import random
import re

from gridfall.llm.decontaminate import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(docs, items, span=10):
    out = {}
    for doc_id, text in docs:
        w, hit, ids = words(text), set(), set()
        for item_id, item in items:
            v = words(item)
            n = min(span, len(v))
            windows = {tuple(v[i : i + n]) for i in range(len(v) - n + 1)} if v else set()
            at = [i for i in range(len(w) - n + 1) if tuple(w[i : i + n]) in windows] if v else []
            hit |= {i + k for i in at for k in range(n)}
            ids |= {str(item_id)} if at and item_id is not None else set()
        out[doc_id] = (len(w), len(hit), len(ids), sorted(ids), bool(hit))
    return out


def test_matches_brute_force(rows):
    rng = random.Random(5)
    vocabulary = ["a", "b", "C", "über", "d1", "ñ", "x"]
    text = lambda n: rng.choice([" ", ", "]).join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([30, 12, 10, 9, 25, 7, 0])] + [(7, None), (8, "one two three"), (9, "One, two THREE"), (9, "one two three"), (None, "four five six")]
    docs = [(i, text(rng.randint(0, 60))) for i in range(40)]
    for i in range(40, 80):  # passages of items of many lengths within other words
        v = (items[rng.choice([0, 1, 2, 4])][1] or "").split()
        a = rng.randint(0, 12)
        docs.append((i, " ".join([text(5), *v[a : a + rng.randint(6, 20)], text(8)])))
    docs += [(90, None), (91, ""), (92, "one two three one two three " * 3000), (93, "x" * 300000 + " four five six"), (94, "...")]
    got = contamination(rows([(i, t, 1) for i, t in docs], "doc_id long, text string, key long"), rows(items, "item_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.item_ids, r.contaminated) for r in got.collect()} == brute(docs, items)


def test_empty_tables(rows):
    none = rows([], "item_id long, text string")
    assert [tuple(r) for r in contamination(rows([(1, "a b")], "doc_id long, text string"), none).collect()] == [(1, 2, 0, 0, [], False)]
    assert contamination(rows([], "doc_id long, text string"), none).count() == 0
