"""Language identification by held-out accuracy on made-up languages."""

import random

from gridfall.llm.language import LanguageModel, documents_with_language, identify, page_evidence

PARTS = {"en": ["th", "ing", "er", "the", "wh", "ea"], "de": ["sch", "ei", "ung", "ü", "der", "ch"], "fr": ["eau", "é", "ou", "que", "la", "oi"]}


def text(rng, language, n):
    return " ".join("".join(rng.choice(PARTS[language]) for _ in range(rng.randint(1, 3))) for _ in range(n))


def test_held_out_accuracy_and_evidence(rows):
    rng = random.Random(8)
    data = [(i, text(rng, lang, rng.randint(3, 60)), lang if i % 10 else None, f"{lang}-host") for i in range(600) for lang in [rng.choice(sorted(PARTS))]]
    truth = {i: host[:2] for i, _, _, host in data}
    model = LanguageModel.fit(rows([(i, t, lang) for i, t, lang, _ in data[:300]], "doc_id long, text string, language string"))
    assert model.languages == ["de", "en", "fr"]
    odd = [(900, None, "en", "en-host"), (901, "", None, None), (902, "123 ... 456", "de", "x"), (903, "漢字仮名交文" * 20, "en", "en-host"), (904, "er", "EN", "en-host"), (905, text(rng, "fr", 60000), "en", None), (906, "er", "de", "de-host")]
    frame = rows([(*d, 0.5) for d in data[300:] + odd], "doc_id long, text string, lang string, host string, probability double")
    got = {r.doc_id: r for r in identify(frame, model, declared="lang", hosts=["host"]).collect()}
    assert len(got) == 307
    assert all(got[i].language == truth[i] and got[i].kept for i, *_ in data[300:])
    assert [got[i].kept for i in range(900, 907)] == [False, False, False, False, True, True, True]
    assert got[904].language == "en" and got[905].language == "fr"  # a long text outweighs the declaration
    assert got[906].language == "de" and got[906].probability < 1  # a syllable of several languages doesn't


def test_without_labels(rows):
    model = LanguageModel.fit(rows([(1, "text", None)], "doc_id long, text string, language string"))
    assert [(r.language, r.kept) for r in identify(rows([(1, "text")], "doc_id long, text string"), model).collect()] == [(None, False)]


def test_rare_and_many_languages(rows):
    """Made-up languages with few rows each stay known beside a very frequent one."""
    rng = random.Random(9)
    rare = {f"x{i:02}": ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(3)) for _ in range(6)] for i in range(60)}
    word = lambda parts: "".join(rng.choice(parts) for _ in range(2))
    labelled = [(i, " ".join(word(PARTS["en"]) for _ in range(5)), "en") for i in range(30_000)]
    labelled += [(40_000 + i, " ".join(word(parts) for _ in range(30)), name) for i, (name, parts) in enumerate(x for x in rare.items() for _ in range(8))]
    model = LanguageModel.fit(rows(labelled + [(50_000, "a slip", "em")], "doc_id long, text string, language string"))
    assert model.languages == ["en", *rare]
    texts = {i: (" ".join(word(parts) for _ in range(30)), name) for i, (name, parts) in enumerate(rare.items())}
    got = identify(rows([(i, t, name) for i, (t, name) in texts.items()], "doc_id long, text string, host string"), model, hosts=["host"]).collect()
    assert {r.doc_id: (r.language, r.kept) for r in got} == {i: (name, True) for i, (_, name) in texts.items()}


def test_text_and_host_overrule_wrong_declarations(rows):
    """Made-up documents, every tenth with another language's name; the corpus's own labels teach the model."""
    rng = random.Random(10)
    truth = {i: rng.choice(sorted(PARTS)) for i in range(400)}
    wrong = {i: next(x for x in sorted(PARTS) if x != lang) if i % 10 == 0 else lang for i, lang in truth.items()}
    docs = rows([(i, text(rng, lang, 40), wrong[i], f"{lang}-source", 1) for i, lang in truth.items()], "doc_id long, text string, lang string, source string, site int")
    assert {r.doc_id: r.language for r in documents_with_language(docs).collect()} == truth
    url = "https://www.{0}.example.com/{1}/{2}?q=1"
    data = [(url.format("a", lang.upper(), i), f"<!DOCTYPE html><html class='x' lang=\"{wrong[i]}\"><p>") for i, lang in truth.items() if i % 3]
    pages = rows(data + data[:5] + [(None, None), ("no address", ""), (url.format("a", "en", "9" * 30), "<html>")], "url string, html string")
    assert {r.doc_id: r.language for r in documents_with_language(docs, pages).collect()} == truth


def test_label_of_a_text_is_not_its_own_witness(rows):
    """A text in letters of its own, named like nothing else in them, teaches nothing about itself or its copies."""
    rng = random.Random(11)
    data = [(i, text(rng, lang, 40), lang) for i in range(200) for lang in [rng.choice(sorted(PARTS))]]
    strange = "zzyx qqvk xzzy kvqq " * 30
    labelled = rows(data + [(500 + i, strange, "de") for i in range(6)], "doc_id long, text string, language string")
    got = {r.doc_id: r for r in identify(labelled, LanguageModel.fit(labelled)).collect()}
    assert not any(got[500 + i].kept for i in range(6)) and all(got[i].language == lang for i, _, lang in data)


def test_evidence_of_pages(rows):
    pages = [("http://m.news.example.org/FR/12#x", "<html lang=fr-CA>"), ("http://x.org/de/7", "<HTML data-lang='en' LANG = 'de'>"), ("http://x.org/about", "<html lang='en'>"), ("http://x.org/en/8", None), (None, "<html lang='en'>")]
    got = {r.page_of: (r.markup, r.in_address, r.site) for r in page_evidence(rows(pages, "url string, html string")).collect()}
    assert got == {12: ("fr", "fr", "example.org"), 7: ("de", "de", "x.org"), 8: (None, "en", "x.org")}
