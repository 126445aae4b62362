import random
import re
from collections import Counter

import numpy as np
import pytest

from roadpulse.llm import contamination, words
from roadpulse.llm.contamination import find_benchmark_text
from roadpulse.llm.line_quality import judge_lines, line_fault
from roadpulse.llm.page_language import identify_languages, visible_text
from roadpulse.llm.toxicity import add_severity, fit_severity, fit_thresholds
from roadpulse.llm.url_rules import judge_urls


@pytest.mark.parametrize("piece", [64, 1 << 20])
def test_word_hashes_follow_the_words(monkeypatch, piece):
    monkeypatch.setattr(words, "PIECE", piece)
    texts = ["a bb  a", "", " \t\n", "é\u00a0x a", "z" * 9000 + " a", "bb"]
    hashes, counts = words.hash_words([t.encode() for t in texts])
    split = [re.findall(r"[^\x20\x09-\x0D]+", t) for t in texts]
    assert counts.tolist() == [len(s) for s in split]
    flat = [w for s in split for w in s]
    assert [hashes.tolist().index(h) for h in hashes.tolist()] == [flat.index(w) for w in flat]


# --- benchmark text

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain_search(text, items, length):
    own = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    hit, found = set(), set()
    for name, item in items:
        phrase_words = WORD.findall((item or "").lower())
        n = min(length, len(phrase_words))
        phrases = {tuple(phrase_words[i:i + n]) for i in range(len(phrase_words) - n + 1)} if n else set()
        for i in range(len(own) - n + 1 if n else 0):
            if tuple(own[i:i + n]) in phrases:
                hit |= set(range(i, i + n))
                found.add(name)
    return len(own), hit, sorted(found - {None})


@pytest.mark.parametrize("block", [60, 10**6])
def test_benchmark_phrases_equal_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block)
    pick = random.Random(2)
    items = [(str(i), " ".join(pick.choice("abcdefg") for _ in range(pick.randrange(0, 20)))) for i in range(8)]
    items += [(None, "q r s t"), ("9", None)]
    rows = [(i, " ".join(pick.choice(["A", "b", "c,", "d", "e", "f", "g", pick.choice(items)[1] or "q-r S t"])
                         for _ in range(pick.randrange(30)))) for i in range(80)] + [(80, None), (80, None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, items string")
    got = find_benchmark_text(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    want = {doc: plain_search(text, items, 13) for doc, text in rows}
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_words, {i for s in r.spans for i in range(s.start, s.end)}, r["items"]) == want[r.doc_id]


def test_rare_words_close_together_are_a_near_match(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu"
    shuffled = " ".join(reversed(item.split()))
    docs = spark.createDataFrame([(1, shuffled), (2, item), (3, shuffled.replace(" ", " x " * 30))], "doc_id int, text string")
    found = find_benchmark_text(docs, spark.createDataFrame([("i", item)], "item_id string, text string"))
    assert {r.doc_id: (r["items"], r.near_items) for r in found.collect()} == {1: ([], ["i"]), 2: (["i"], []), 3: ([], [])}


def test_near_matches_of_every_phrase_and_of_short_items(spark):
    words_of = [f"w{i}" for i in range(24)]
    items = [("long", " ".join(words_of)), ("short", "one two three four five six seven"), ("pair", "left right")]
    texts = [" ".join(reversed(words_of[8:])), "seven six five x four three two one", "right then left", "right two w3"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = find_benchmark_text(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    assert {r.doc_id: (r["items"], r.near_items) for r in found} == {
        0: ([], ["long"]), 1: ([], ["short"]), 2: ([], ["pair"]), 3: ([], [])}


def test_without_benchmark_or_documents(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b")], "doc_id int, text string")
    assert [(r.n_words, r.spans) for r in find_benchmark_text(docs, none).collect()] == [(2, [])]
    assert find_benchmark_text(docs.limit(0), none).collect() == []


# --- web addresses

def test_url_rules_equal_a_plain_search(spark):
    rules = [("org", "/", "allow"), ("Example.org", "/a/", "block"), ("example.org", "/a/b", "allow"), ("com", "/x", "block"),
             ("com", "/x", "allow"), (None, "/", "block")]
    urls = [None, "", "no scheme", "http://example.org", "https://EXAMPLE.org/a/b?c", "x://www.example.org/a/c#/a/b",
            "http://notexample.org/a/", "http://a.com/xy", "http://com/", "http://a.com?://b.org/", "http://b.org/x/y",
            "http://" + "a." * 5000 + "org/" + "p" * 20000]
    pages = spark.createDataFrame([(i % 7, u, "old") for i, u in enumerate(urls * 3)], "page_id int, url string, host string")

    def plain(url):
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [(len(h + p), h.lower() + p, v) for h, p, v in rules if h and path.startswith(p)
                and ("." + host).endswith("." + h.lower())]
        best = max(fits, key=lambda f: (f[0], f[2] == "allow"), default=(0, None, "allow"))
        return host, path, best[1], best[2]

    got = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert Counter((r.url, r.host, r.path, r.rule, r.verdict) for r in got) == Counter((u, *plain(u)) for u in urls * 3)


def test_no_rules_allow_everything(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.b/c")], "page_id int, url string")
    assert [(r.rule, r.verdict) for r in judge_urls(pages, rules).collect()] == [(None, "allow")]


# --- line quality

def test_line_faults():
    prose = b"The road was closed for repairs, and traffic took the bridge."
    assert line_fault(prose) is None
    assert line_fault(b"Home | News | Sport | Weather | About us") == "navigation"
    assert line_fault(b"BUY!! NOW!! CHEAP!! OFFER!!") == "shouting"
    assert line_fault(b"a### b*** c$$$") == "symbols"
    assert line_fault(b"(c) 2020 All rights reserved") == "boilerplate"
    assert line_fault(b"so so so so so so so") == "stutter"


@pytest.mark.parametrize("line, fault", [
    ("Home News Sport Weather Contact", "navigation"),
    ("Home · News · Sport", "navigation"),
    ("Accueil » Région » Météo", "navigation"),
    ("https://a.example/1 https://a.example/2 www.b.example/3", "navigation"),
    ("[Roads](/roads) [Bridges](/bridges) [Tunnels](/tunnels)", "navigation"),
    ("ORDER YOUR NEW SHOES TODAY AND GET THE SECOND PAIR FREE", "shouting"),
    ("cheap shoes " * 4 + "buy red boots online best price fast delivery big sale new brand top deals", "unbroken"),
    ("The Old Bridge and the New Road", None),
    ("CHAPTER TWO", None),
    ("• two cups of flour", None),
    ("Weather News", None),
    ("News about sport and weather", None),
    ("Home About Us News Contact", "navigation"),
    ("See https://a.example/1 for the plan of the bridge.", None),
    ("Thanks", None),
    ("道路は工事のため閉鎖された。", None),
])
def test_lines_that_are_no_sentences(line, fault):
    assert line_fault(line.encode()) == fault


# Each is one sentence, repeated to a paragraph of more words than a line may have without punctuation.
PARAGRAPHS = {
    "Latin": "The old bridge was closed, so we walked.", "Cyrillic": "Старый мост закрыли, и мы пошли пешком.",
    "Greek": "Η παλιά γέφυρα έκλεισε, και πήγαμε με τα πόδια.", "Arabic": "أغلق الجسر القديم، فمشينا.",
    "Hebrew": "הגשר הישן נסגר, והלכנו ברגל.", "Devanagari": "पुराना पुल बंद था।", "Bengali": "পুরানো সেতু বন্ধ ছিল।",
    "Thai": "สะพานเก่า ปิดแล้ว เราจึงเดิน", "Khmer": "ស្ពានចាស់ ត្រូវបានបិទ។", "Burmese": "တံတားဟောင်း ပိတ်ထားသည်။",
    "Ethiopic": "አሮጌው ድልድይ ተዘግቷል።", "Han": "旧桥关闭了，我们步行。", "Hangul": "오래된 다리가 닫혀서 우리는 걸었다.",
    "Tamil": "பழைய பாலம் மூடப்பட்டது.", "Georgian": "ძველი ხიდი დაიკეტა.", "Lao": "ຂົວເກົ່າ ປິດແລ້ວ ພວກເຮົາຍ່າງ",
}


@pytest.mark.parametrize("script", PARAGRAPHS)
def test_paragraphs_of_all_scripts_stay(script):
    assert line_fault(" ".join(f"{PARAGRAPHS[script]} {i}" for i in range(12)).encode()) is None


def test_verse_and_lists_stay(spark):
    verse = "Under the bridge the water goes\nand where it ends nobody knows\nthe boats are tied the lamps are low\nand all the roads are white with snow"
    items = "\n".join(f"- {n} {what}" for n, what in enumerate(["new lamps", "bags of salt", "road signs", "long ropes", "warm coats"]))
    docs = spark.createDataFrame([(1, verse), (2, f"What the workers need\n{items}"), (2, f"What the workers need\n{items}")], "doc_id int, text string")
    got = judge_lines(docs).collect()
    assert len(got) == 3 and all(r.kept and r.clean_text == r.text for r in got)
    assert judge_lines(docs.limit(0)).collect() == []


def test_menus_over_several_lines(spark):
    prose = "The road was closed for repairs, and all the traffic took the old bridge over the river."
    menu = "Home\nNews\n\nRoad works\nAbout us\nContact"
    shopping = "Flour\nEggs\nBrown sugar\nButter"
    texts = [f"Road closed\n{menu}\n{prose}", f"Shopping list\n{shopping}\n{prose}", menu + "\nHelp\nSearch\nShop\nLogin"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: (r.kept, r.clean_text.split()) for r in judge_lines(docs).collect()}
    assert got == {0: (True, f"Road closed {prose}".split()), 1: (True, texts[1].split()), 2: (False, [])}


def test_line_measures_equal_plain_counts(spark):
    pick = random.Random(8)
    rows = [(i, "".join(pick.choice(["a", "b ", "é ", "\n", "#", " c", "a b c d e f ", "\t", "\r"])
                        for _ in range(pick.randrange(60)))) for i in range(150)] + [(150, None)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id int, text string, kept int")
    got = {r.doc_id: r for r in judge_lines(docs).collect()}
    for doc, text in rows:
        text = text or ""
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(own[i:i + 5]) for i in range(len(own) - 4)]
        repeated = {j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(i, i + 5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        r = got[doc]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(own), sum(map(len, own)), text.count("#"), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(own) < 10 or 100 * len(repeated) > 20 * len(own))
        assert not (r.base_failed and r.kept)


# --- page language

def test_evidence_beside_the_text_decides_unclear_pages(spark):
    english = "the road is closed and the traffic goes over the old bridge"
    german = "die straße ist gesperrt und der verkehr fährt über die alte brücke"
    docs = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate([(english, "en"), (german, "de")] * 20)]
                                 + [(99, None, None)], "doc_id long, text string, lang string")
    pages = [(i, f"http://{h}/p", f'<html lang="{lang}"><p>{t}</p>') for i, (h, lang, t) in enumerate(
        [("a.example", "en", english), ("b.example", "de", german)] * 10)]
    pages += [(100, "http://b.example/x", '<html lang="de"><script>the and</script>12</html>'), (101, None, None),
              (102, "http://a.example/y", f'<html lang="en">{german}'), (102, "http://a.example/y", f'<html lang="en">{german}')]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = [(r.page_id, r.lang) for r in identify_languages(frame, docs).collect()]
    assert len(got) == len(pages)
    by_page = dict(got)
    assert [by_page[i] for i in range(20)] == ["en", "de"] * 10
    assert by_page[100] == "de" and by_page[101] in ("en", "de") and by_page[102] == "de"
    assert {r.lang for r in identify_languages(frame, docs.limit(0)).collect()} == {None}
    assert identify_languages(frame.limit(0), docs).collect() == []


def test_a_page_is_no_evidence_for_itself(spark):
    """Its host's other pages decide on an unclear page, and alone on its host it leans on the suffix."""
    docs = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate([("the road is", "en"), ("die straße ist", "de")] * 20)],
                                 "doc_id long, text string, lang string")
    pages = [(i, f"http://a{i}.de/", "die straße ist") for i in range(30)] + [(50, "http://alone.de/", "the"), (51, "http://b.com/", "the road is")]
    got = {r.page_id: r for r in identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), docs).collect()}
    assert got[50].text_lang == "en" and got[50].lang == "de" and got[51].lang == "en"


def test_visible_text_drops_markup():
    page = "<head><style>p{}</style></head><p>a &amp; b<!-- c --><nav>menu</nav><br>d<script>x</script>"
    assert visible_text(page).split() == ["a", "&", "b", "d"]


# --- toxicity; the rude words are made up for the test

def test_severity_on_held_out_documents(spark):
    pick = random.Random(4)

    def text(rude):
        own = [f"w{pick.randrange(200)}" for _ in range(40)] + [pick.choice(["grobian", "grobians", "schuftig"]) for _ in range(rude)]
        pick.shuffle(own)
        return " ".join(own)

    rude = [pick.choice([0, 0, 0, 1, 3, 6]) for _ in range(600)]
    docs = spark.createDataFrame([(i, text(n)) for i, n in enumerate(rude)] + [(600, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(n > 0)) for i, n in enumerate(rude[:400])] + [(7000, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in add_severity(docs, fit_severity(docs, labels)).collect()}
    held_out = range(400, 600)
    assert np.mean([got[i].toxic == (rude[i] > 0) for i in held_out]) > 0.97
    mean = {n: np.mean([got[i].severity for i in held_out if rude[i] == n]) for n in (0, 1, 6)}
    assert mean[0] < 0.2 < mean[1] < mean[6] and not got[600].toxic
    nothing = add_severity(docs, fit_severity(docs, labels.limit(0)))
    assert {(r.severity, r.toxic) for r in nothing.collect()} == {(0.0, False)}


def test_thresholds_are_ordered_and_recover_grades():
    pick = np.random.default_rng(1)
    x = pick.integers(0, 2, (3000, 4)).astype(np.float32)
    score = x @ np.array([3.0, 1.0, -1.0, 0.0]) + pick.logistic(size=3000) * 0.5
    grade = (score[:, None] > [1.0, 3.0]).sum(axis=1)
    weights, cuts = fit_thresholds(x, grade)
    assert cuts[0] < cuts[1] and weights[0] > weights[1] > 0 > weights[2]
    possible = np.mean(((x @ np.array([3, 1, -1, 0]))[:, None] > [1, 3]).sum(axis=1) == grade)
    assert np.mean(((x @ weights)[:, None] > cuts).sum(axis=1) == grade) > possible - 0.03
