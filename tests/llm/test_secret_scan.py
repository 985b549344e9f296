"""The secret scan against Python's regular expressions. All secrets here are made up."""

import random
import re

from gridfall.llm.secret_scan import BASE_RULES, SERVICE_RULES, scan_secrets, trigram_query


def test_trigram_queries():
    assert trigram_query("AKIA[A-Z0-9]{12,}") == [["aki", "kia"]]
    assert trigram_query("[0-9a-f]{32,}") == []
    assert trigram_query("(ab|x)?c") == []
    assert trigram_query("api_?key") == [["api", "ike", "key", "pik"], ["_ke", "api", "i_k", "key", "pi_"]]
    assert ["ken", "oke", "tok"] in trigram_query(BASE_RULES[0].pattern)


def test_spans_match_brute_force(rows):
    rng = random.Random(4)
    # made-up words that look like secrets, whole and broken
    bits = ["password", "Token", "secret:", "api_key =", "APIKEY=", '"', "'", "=", ": ", " ", "\n", "é", "\U0001f600", "abcd1234", "short", "AKIA", "AKIAABCDEFGHIJKLMN", "0123456789abcdef" * 2, "deadbeef", "ghp_" + "a1B2" * 9, "xoxb-1234567890ab", "token=secret:abcdefgh12"]
    docs = [(i, "".join(rng.choice(bits) for _ in range(rng.randint(0, 40)))) for i in range(400)]
    docs += [(900, None), (901, ""), (902, "x" * 200_000 + " token=abcdefgh1 ")]
    rules = BASE_RULES + SERVICE_RULES
    got = {r.doc_id: [(s.start, s.kind, s.end) for s in r.spans] for r in scan_secrets(rows(docs, "doc_id long, text string")).collect()}
    for doc_id, text in docs:
        want = [(m.start(), n, m.end(), r.kind) for n, r in enumerate(rules) for m in re.finditer(r.pattern, text or "", re.ASCII) if len(m[r.group]) >= r.least]
        assert got[doc_id] == [(a, k, b) for a, _, b, k in sorted(want)], text
    assert scan_secrets(rows([], "doc_id long, text string")).count() == 0
