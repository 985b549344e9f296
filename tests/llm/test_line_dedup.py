"""Repeated passages: the text that stays, and round trips of the chunks."""

import random

from gridfall.llm.line_dedup import chunks, remove_repeated_passages


def line(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))


def test_chunks_join_to_the_text():
    rng = random.Random(1)
    for ends in ("\n", "\r\n", "\n\n"):
        text = ends.join(line(rng, rng.randint(0, 40)) for _ in range(200)).encode()
        assert b"".join(body for _, body in chunks(text, 25, 3)) == text
    assert chunks(b"", 25, 3) == []


def test_passages_stay_once(rows):
    rng = random.Random(2)
    long, short = line(rng, 60), line(rng, 8)
    many = [line(rng, 12) for _ in range(40)]
    own = {i: [line(rng, 30), line(rng, 5), line(rng, 30)] for i in range(12)}
    docs = {i: [*own[i][:2], long, short, own[i][2]] for i in range(6)}
    docs |= {i: [own[i][0], *many, own[i][1], own[i][2]] for i in range(6, 9)}
    docs[9] = docs[0]
    docs[10] = [own[10][0], own[10][0], own[10][1]]
    data = [(i, "\n".join(x), i * 0.5) for i, x in docs.items()] + [(20, None, 1.0), (21, "", None), (22, "\n\n", None)]
    got = {r.doc_id: r for r in remove_repeated_passages(rows(data, "doc_id long, text string, key double")).collect()}
    assert len(got) == len(data)
    text = {i: t for i, t, _ in data}
    assert got[0].text == text[0] and got[6].text == text[6] and got[10].text == text[10]
    for i in range(1, 6):  # the long passage goes, all else stays
        assert got[i].text == "\n".join([*own[i][:2], short, own[i][2]]) and got[i].n_chunks_removed == 1
    for i in (7, 8):  # all of the many short lines go, nothing of the document's own
        assert got[i].text.split("\n") == own[i]
    assert long not in got[9].text and own[0][0] not in got[9].text
    assert (got[20].text, got[21].text, got[22].text, got[9].key) == (None, "", "\n\n", 4.5)
    assert remove_repeated_passages(rows([], "doc_id long, text string")).count() == 0


def test_passages_of_short_lines_go_whole(rows):
    """Wherever a passage of 25 words or more stands, and whatever is before and after it."""
    rng = random.Random(5)
    data, want = [], {}
    for p in range(60):
        passage = [line(rng, rng.randint(1, 14)) for _ in range(3)]
        while sum(len(x.split()) for x in passage) < 50:
            passage.append(line(rng, rng.randint(1, 14)))
        for copy in range(3):
            before, after = ([line(rng, rng.randint(1, 14)) for _ in range(rng.randint(0, 6))] for _ in range(2))
            i = copy * 100 + p
            data.append((i, "\n".join([*before, *passage, *after])))
            want[i] = data[-1][1] if copy == 0 else "\n".join([*before, *after])
    got = {r.doc_id: r.text for r in remove_repeated_passages(rows(data, "doc_id long, text string")).collect()}
    assert got == want


def test_copies_go_with_their_short_lines(rows):
    rng = random.Random(6)
    text = "\n\n".join([line(rng, 4), line(rng, 40), line(rng, 3), line(rng, 30), line(rng, 5)])
    clashing = "doc_id long, text string, dropped_id int, n_chunks_removed string, dropped_keys string, key int, `a.b` int"
    data = [(i, t, 1, "old", "mine", 2, 3) for i, t in [(1, text), (2, text), (3, "too short"), (4, "too short")]]
    got = remove_repeated_passages(rows(data, clashing)).collect()
    assert {r.doc_id: r.text for r in got} == {1: text, 2: "", 3: "too short", 4: "too short"}
    assert {(r.dropped_id, r.dropped_keys, r.key, r["a.b"]) for r in got} == {(1, "mine", 2, 3)}
    assert {r.doc_id: r.n_chunks_removed > 0 for r in got} == {1: False, 2: True, 3: False, 4: False}
