"""Rules against their definition, trees by held-out accuracy."""

import random

from gridfall.llm.url_filter import UrlFilter


def test_rules_and_odd_urls(rows):
    urls = [
        ("http://A.Example.NET/en/1?x=/de/", "a.example.net", "/en/1", "example.net/en/", "allow"),
        ("http://example.net/de/1", "example.net", "/de/1", "net/", "block"),
        ("http://net", "net", "", None, "allow"),
        ("http://notexample.com/de/1", "notexample.com", "/de/1", None, "allow"),
        ("https://www.example.com/de/#/", "www.example.com", "/de/", "example.com/de/", "block"),
        ("https://x.org/fr/a://b", "x.org", "/fr/a://b", "org/fr/", "allow"),
        ("no address", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    judge = UrlFilter.fit(rows([("http://a.com", 0)], "url string, unwanted int"))
    got = {r.n: (r.host, r.path, r.rule, r.verdict) for r in judge.judge(rows([(i, u[0]) for i, u in enumerate(urls)], "n int, url string")).collect()}
    assert got == {i: u[1:] for i, u in enumerate(urls)}


def test_held_out_accuracy(rows):
    """Made-up unwanted hosts have hyphens and digits; half of the URLs serve to learn."""
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    data = [(f"http://{word()}-{word()}{rng.randint(10, 99)}.info/p?a={i}&b=1", 1) if i % 3 == 0 else (f"https://www.{word()}.com/news/{i}", 0) for i in range(600)]
    judge = UrlFilter.fit(rows(data[::2], "url string, unwanted int"), rounds=4)
    clashing = "url string, unwanted int, features string, entropy string, `suffix` int, `a.b` int, rule int"
    got = judge.judge(rows([(*d, "mine", "too", 3, 4, 5) for d in data[1::2] + [(None, 0), ("", 0)]], clashing)).collect()
    assert {(r.features, r.entropy, r.suffix, r["a.b"], r.rule) for r in got} == {("mine", "too", 3, 4, None)}
    assert sum((r.verdict == "block") == bool(r.unwanted) for r in got if r.url) / 300 > 0.95
    assert len(got) == 302
