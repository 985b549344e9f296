"""License phrases and notices, exact and with errors."""

import random
import re

from gridfall.llm.licenses import NOTICES, PHRASES, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_phrases_match_brute_force(rows):
    rng = random.Random(1)
    bits = ["MIT", "License", "license,", "apache\n", "General", "public", "the", "é", "mit license"]
    docs = [(i, " ".join(rng.choice(bits) for _ in range(rng.randint(0, 80)))) for i in range(200)] + [(900, None), (901, ""), (902, "mit license " * 50000)]
    got = {r.doc_id: r for r in scan_licenses(rows(docs, "doc_id long, text string")).collect()}
    for doc_id, text in docs:
        w = WORD.findall((text or "").lower())
        at = [(i, label) for phrase, label in PHRASES.items() for i in range(len(w)) if w[i : i + len(phrase.split())] == phrase.split()]
        r = got[doc_id]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(w), len(at), min(at)[0] if at else None, max(at)[0] if at else None)
        assert r.base_labels == sorted({x for _, x in at}) and set(r.base_labels) <= set(r.labels)


def test_notices_with_edits(rows):
    """Every notice is found with as many random edits as it allows beside its exact words, and where it stands."""
    rng, docs, labels = random.Random(2), [], {}
    for i in range(150):
        text, label, edits, exact = NOTICES[i % len(NOTICES)]
        chars, key = list(text), text.find(exact) if exact else len(text) + 1
        for at in rng.sample([x for x in range(1, len(chars) - 1) if not key - 1 <= x <= key + len(exact)], edits):
            chars[at] = rng.choice("xyz")
        docs.append((i, f"Some words first. {''.join(chars).capitalize()}!\nAnd more."))
        labels[i] = label
    for r in scan_licenses(rows(docs, "doc_id long, text string")).collect():
        assert labels[r.doc_id] in r.labels, r
        assert any(s.label == labels[r.doc_id] and s.first <= 3 < s.end for s in r.spans), r
        assert 0 < r.score <= 1
    assert scan_licenses(rows([(1, "No notice stands here, only plain words about a public garden.")], "doc_id long, text string").limit(1)).first().labels == []


def test_similar_licenses_are_told_apart(rows):
    named = {
        "licensed under CC BY-ND": ["cc-by-nd"], "Licensed undr CC BY-NC.": ["cc-by-nc"], "Released under the MPL license": [], "Released undr the MIT licence": ["mit"],
        "Released under the smit license": [], "GNU Lesser General Public License": ["gpl", "lgpl"], "gnu lesser generl public license": ["lgpl"],
    }
    found = scan_licenses(rows(list(enumerate(named)), "doc_id long, text string")).collect()
    assert {list(named)[r.doc_id]: r.labels for r in found} == named
