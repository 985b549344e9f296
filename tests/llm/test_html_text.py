"""Main text of made-up pages, with and without marked articles."""

import random

import numpy as np

from gridfall.llm.html_text import main_text, repeated_tokens

PAGE = """<!DOCTYPE html><html><head><title>Not this</title><script>var t="</p>";</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav><!-- <p>no</p> --><div class="ad">Buy&nbsp;now</div>
<article><h1>A &amp; B</h1><p><b>Fi</b>rst&#33;<br><p>Second  line
ends</p><div class='newsletter'>Sign <p>up</p></div><img alt="a > b"><form>Name <input></form><section id="comments"><p>Nice!</p></section><p>x &lt; y</article>
<footer>&copy; me</footer></body></html>"""


def test_marked_article(rows):
    data = [(1, "http://a.b/c", PAGE), (2, None, None), (3, "http://a.b", ""), (4, "x", "<article>" + "<p>é</p>" * 50_000), (5, "x", "<article><nav>never closed"), (1, "http://a.b/c", PAGE)]
    got = {r.page_id: r.text for r in main_text(rows([(*d, 0) for d in data], "page_id long, url string, html string, text int")).collect()}
    assert got == {1: "A & B First! Second line ends x < y", 2: "", 3: "", 4: " ".join("é" * 50_000), 5: ""}


def test_repeated_runs_match_brute_force():
    rng = random.Random(3)
    for _ in range(30):
        streams = [[rng.randrange(3) for _ in range(rng.randint(1, 40))] for _ in range(5)]
        runs = {}
        for p, s in enumerate(streams):
            for i in range(len(s) - 4):
                runs.setdefault(tuple(s[i : i + 5]), set()).add(p)
        want = [any(len(runs.get(tuple(s[a : a + 5]), ())) >= 3 for a in range(max(0, i - 4), i + 1) if a + 5 <= len(s)) for s in streams for i in range(len(s))]
        got = repeated_tokens(np.array(sum(streams, [])), np.repeat(np.arange(5), [len(s) for s in streams]), 5, 3)
        assert got.tolist() == want


def test_unmarked_pages_lose_what_repeats(rows):
    rng = random.Random(4)
    own = {i: " ".join(str(rng.random()) for _ in range(30)) for i in range(20)}
    menu, note = "Home News Sport Weather Culture Science Travel Contact", "All words on these pages are made up for a test"
    data = [(i, f"https://H.org/{i}", f"<body><div>{menu}</div><div>{own[i]}</div><p>{note}</p></body>") for i in own] + [(99, "http://other.org", f"<div>{menu}</div>")]
    for size in (200_000, 400):
        got = {r.page_id: r.text for r in main_text(rows(data, "page_id long, url string, html string"), group_tokens=size).collect()}
        assert got == own | {99: menu}


def test_pages_that_only_seem_to_mark_an_article(rows):
    """Made-up pages that name an article where no main text is."""
    heads = ["<!-- <article> -->", "<script>var a = '<main>'</script>", "<main-nav>x</main-nav>", "<aside><article>Read more</article></aside>", "<article></article>", '<p title="role=main">']
    data = [(i, f"http://h{i}.org", f"<body>{head}<p>The text of page {i}</p></body>") for i, head in enumerate(heads)]
    got = {r.page_id: r.text for r in main_text(rows(data, "page_id long, url string, html string")).collect()}
    assert got == {i: ("x " if i == 2 else "") + f"The text of page {i}" for i in range(len(heads))}


def test_runs_on_few_pages_of_a_large_host(rows):
    """What stands on three of many made-up pages goes, as on a small host; what stands on two stays."""
    rng = random.Random(7)
    own = {i: " ".join(str(rng.random()) for _ in range(20)) for i in range(200)}
    thrice, twice = "Only three pages of this Host hold these words", "Just two pages of this host hold these words"
    more = {i: thrice for i in (3, 90, 170)} | {i: twice for i in (5, 120)}
    data = [(i, f"https://h.org/{i}", f"<p>{own[i]}</p><p>{more.get(i, '')}</p>") for i in own]
    want = own | {i: f"{own[i]} {twice}" for i in (5, 120)}
    for size in (200_000, 100):
        assert {r.page_id: r.text for r in main_text(rows(data, "page_id long, url string, html string"), group_tokens=size).collect()} == want


def test_wrappers_comments_and_open_paragraphs(rows):
    """Made-up pages whose wrappers are named after a sidebar, or whose paragraphs aren't closed."""
    cases = [
        ('<div class="content with-sidebar"><article>Main text</article></div>', "Main text"),
        ('<main><div class="layout no-sidebar">Main text</div></main>', "Main text"),
        ('<div class="sidebar-right"><article>Main text</article><div class="sidebar">Side</div></div>', "Main text"),
        ('<article><p>One<div class="comments"><p>a comment</p></div><p>Two</article>', "One Two"),
        ('<article><p>One <b>b<aside><p>Side</aside><p>Two<ul><li>x<li>y</ul></article>', "One b Two x y"),
        ('<article><p>One</p></article><div class="sidebar"><article>Read more</article></div>', "One"),
    ]
    data = [(i, f"http://h{i}.org", f"<body>{html}</body>") for i, (html, _) in enumerate(cases)]
    got = {r.page_id: r.text for r in main_text(rows(data, "page_id long, url string, html string")).collect()}
    assert got == {i: text for i, (_, text) in enumerate(cases)}
