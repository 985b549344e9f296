"""Groups of similar texts against comparing every pair."""

import random

from gridfall.llm.components import connected_components
from gridfall.llm.ngram_join import similar_groups


def brute(docs, n, percent):
    sets = {}
    for i, t in docs:
        w = "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "").replace("\n", " ").replace("\t", " ").split(" ")
        w = [x for x in w if x]
        k = min(n, len(w))
        sets[i] = {tuple(w[j : j + k]) for j in range(len(w) - k + 1)} if w else set()
    up = {i: i for i in sets}

    def root(i):
        while up[i] != i:
            i = up[i]
        return i

    ids = sorted(sets)
    for x, i in enumerate(ids):
        for j in ids[x + 1 :]:
            a, b = sets[i], sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                i_, j_ = root(i), root(j)
                up[max(i_, j_)] = min(i_, j_)
    return {i: (len(sets[i]), root(i)) for i in ids}


def corpus(rng, families, copies):
    """Made-up texts; each family is a text and copies of it with some words changed."""
    docs, i = [], 0
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 5)))
    for _ in range(families):
        base = [word() for _ in range(rng.choice([1, 2, 4, 30, 150]))]
        for _ in range(rng.randint(1, copies)):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                text[rng.randrange(len(text))] = word()
            docs.append((i * 7 % 10007, rng.choice([" ", "\n"]).join(text).upper() if i % 5 else " ".join(text)))
            i += 1
    return docs


def test_matches_all_pairs(rows):
    docs = corpus(random.Random(9), 60, 12) + [(20001, None), (20002, ""), (20003, " \n"), (20004, "w " * 100_000)]
    frame = rows([(*d, 0) for d in docs], "doc_id long, text string, node int")
    for n, percent in ((3, 90), (5, 80)):
        got = {r.doc_id: (r.n_grams, r.component_id) for r in similar_groups(frame, n, percent).collect()}
        assert got == brute(docs, n, percent)


def test_large_families_in_blocks(rows):
    """A family of many near copies, cut into blocks of few texts, gives the same groups."""
    rng = random.Random(10)
    base = [f"w{rng.randrange(10**6)}" for _ in range(100)]
    docs = []
    for i in range(220):
        text = list(base)
        for _ in range(rng.choice([1, 2, 3, 5, 8])):
            text[rng.randrange(100)] = f"x{rng.randrange(5)}"
        docs.append((i, " ".join(text)))
    got = {r.doc_id: (r.n_grams, r.component_id) for r in similar_groups(rows(docs, "doc_id long, text string"), 3, 90, block_rows=30).collect()}
    want = brute(docs, 3, 90)
    assert len(set(want.values())) > 5
    assert got == want


def test_components_of_chains(rows):
    links = [(i, i + 1) for i in range(50)] + [(100, 200), (200, 300), (7, 7)] + [(1000, 1000 + i) for i in range(1, 40)]
    got = {r.node: r.component for r in connected_components(rows(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(51)} | {100: 100, 200: 100, 300: 100} | {i: 1000 for i in range(1000, 1040)}
    assert connected_components(rows([], "a long, b long")).count() == 0
