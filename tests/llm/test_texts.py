"""Operators on single texts and packing, against plain versions over made-up rows."""

from __future__ import annotations

import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from stocklens.llm.main_text import extract_main_text, main_text
from stocklens.llm.packing import best_fit, fewest, pack_documents
from stocklens.llm.quality import judge_quality
from stocklens.llm.token_counts import END, LAST, Automaton, count_tokens
from stocklens.llm.toxicity import drop_toxic, toxicity_score, train_toxicity
from stocklens.llm.url_filter import best_split, judge_addresses

SCHEMA = "doc_id long, text string, row string, `all` int, found string"
ODD = ["", None, " \n\t ", "a", "é" * 5000, "#*$ 漢字 über all ﬁ İ ς Σ. don't 12", "x " * 9000, "Á é", "<|endoftext|> </w>"]


def rows_of(texts: list) -> list[tuple]:
    rows = [(i, t, "x", i, "y") for i, t in enumerate(texts)]
    return [*rows, rows[0], rows[0], (None, "no id", None, None, None), (None, None, None, None, None)]


def some_texts(seed: int, n: int = 30) -> list:
    rng = random.Random(seed)
    words = ["".join(rng.choice("aeioubtrs'é,.1") for _ in range(rng.randint(1, 9))) for _ in range(400)]
    texts = []
    for _ in range(n):
        lines = [" ".join(rng.choices(words, k=rng.randint(1, 15))) for _ in range(rng.randint(1, 12))]
        texts.append("\n".join(lines + rng.choices(lines, k=rng.randint(0, 4))))
    return texts + ODD


@pytest.fixture(scope="module")
def vocabulary() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_quality_measures(spark):
    rows = rows_of(some_texts(1))
    got = sorted(judge_quality(spark.createDataFrame(rows, SCHEMA)).collect(), key=repr)
    assert len(got) == len(rows)
    for r in got:
        text = r.text or ""
        words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
        runs = Counter(zip(words, words[1:], words[2:], strict=False))
        again = {j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_quality_keeps_prose_and_drops_repetition_and_symbols(spark):
    rng = random.Random(2)
    prose = " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(200))
    passage = prose[:300]
    texts = [prose, prose + "\nOne line.\nOne line.", prose + passage * 2, "\n".join([prose[:900], *["Read more here now"] * 40]), prose.replace(" ", " # ")]
    got = judge_quality(spark.createDataFrame(rows_of(texts)[:5], SCHEMA)).collect()
    assert {r.doc_id: r.kept for r in got} == {0: True, 1: True, 2: False, 3: False, 4: False}


def greedy(tokens: set, word: tuple) -> int:
    n = at = 0
    while at < len(word):
        at = max(end for end in range(at + 1, len(word) + 1) if word[at:end] in tokens)
        n += 1
    return n


@pytest.mark.parametrize("seed", range(4))
def test_automaton_counts_greedy_pieces(seed):
    rng = random.Random(seed)
    letters = [97, 98, 99]
    tokens = {(c + last,) for c in letters for last in (0, LAST)}
    for _ in range(40):
        own = rng.choices(letters, k=rng.randint(2, 7))
        tokens.add((*own[:-1], own[-1] + rng.choice((0, LAST))))
    words = [bytes(rng.choices(letters, k=rng.randint(1, 30))) for _ in range(300)] + [b"a" * 2000]
    want = [greedy(tokens, (*w[:-1], w[-1] + LAST)) for w in words]
    assert Automaton(sorted(tokens)).count(words).tolist() == want


def test_token_counts_match_longest_match_on_the_vocabulary(spark, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    known = set(tokenizer.get_vocab())
    rows = rows_of(some_texts(3))
    got = count_tokens(spark.createDataFrame(rows, SCHEMA), vocabulary).collect()
    assert len(got) == len(rows)
    for r in got:
        parts = [p for w in (r.text or "").split() for p, _ in tokenizer.pre_tokenizer.pre_tokenize_str(w.lower())]
        marked = [tuple([*p[:-1], p[-1] + END]) for p in parts]
        n = 0
        for word in marked:
            at = 0
            while at < len(word):
                at = next(end for end in range(min(len(word), at + 60), at, -1) if "".join(word[at:end]) in known)
                n += 1
        assert (r.n_words, r.n_tokens) == (len((r.text or "").split()), n)


@pytest.mark.parametrize("partition", [10**6, 7])
def test_packed_sequences_hold_every_token_once(spark, vocabulary, partition):
    special = ["end <|endoftext|> here", "x<|endoftext|>.", "DON'T, it's! İ. \u0915\u093c. e\u0301. ΟΔΟΣ.", "word, word. word; (word) 12.", "long " * 30_000]
    rows = rows_of(some_texts(4, 60) + special)
    size = 64
    got = pack_documents(spark.createDataFrame(rows, SCHEMA), vocabulary, size, 1, partition).collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    want = []
    for doc_id, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want += [(doc_id, i // size, i, len(ids[i : i + size]), zlib.crc32(ids[i : i + size].tobytes())) for i in range(0, len(ids), size)]
    assert sorted(((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got), key=repr) == sorted(want, key=repr)
    filled: dict[int, int] = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= size
    # Partitions of a few pieces can't all be filled up.
    assert len(filled) <= fewest(np.array([w[3] for w in want]), size) + (1 if partition > len(want) else 5)


def test_lower_bound_on_sequences():
    rng = random.Random(6)
    for _ in range(300):
        lengths = np.array([rng.randint(1, 12) for _ in range(rng.randint(1, 7))])
        least = [len(lengths)]

        def place(i: int, room: list[int], lengths=lengths, least=least) -> None:
            if len(room) >= least[0]:
                return
            if i == len(lengths):
                least[0] = len(room)
                return
            for j, r in enumerate(room):
                if r >= lengths[i]:
                    place(i + 1, [*room[:j], r - lengths[i], *room[j + 1 :]])
            place(i + 1, [*room, 12 - lengths[i]])

        place(0, [])
        assert fewest(lengths, 12) <= least[0] <= len(best_fit(lengths, 12)[2])
    assert fewest(np.array([7, 7, 7]), 12) == 3


def test_toxic_texts_are_found_in_held_out_documents(spark, roots):
    folder = os.path.join(os.path.dirname(roots["sf0.01"]), "sf0.1")
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    model = train_toxicity(documents, labels.where("doc_id % 3 > 0"))
    judged = documents.join(labels.where("doc_id % 3 = 0"), "doc_id").select("toxic", toxicity_score(model)("text").alias("score")).collect()
    toxic, clean = ([r.score >= 0.5 for r in judged if r.toxic == side] for side in (1, 0))
    # Some texts are marked toxic without a sign of it.
    assert sum(toxic) >= 0.85 * len(toxic) > 0
    assert sum(clean) <= 0.01 * len(clean)


def test_toxicity_of_odd_rows_and_without_labels(spark):
    texts = ["You are a stupid worthless idiot, moron", "a calm text", *ODD]
    frame = spark.createDataFrame(rows_of(texts), SCHEMA)
    none = spark.createDataFrame([(None, 1), (1, None)], "doc_id long, toxic int")
    left = drop_toxic(frame, train_toxicity(frame, none))
    assert left.columns == frame.columns
    assert left.count() == len(rows_of(texts)) - 3
    assert drop_toxic(frame.limit(0), train_toxicity(frame.limit(0), none)).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>No</title><script>var t = "<p>no</p>";</script></head><body><nav><ul><li><a href=/a>No</a></ul></nav>
<div class="cookie-notice">We use cookies and you can not opt out of the use of it on this page.</div>{}
<form><p>Sign up for the news and the offers of the week in your mail.</p></form><footer>&copy; no</footer></body></html>"""
PROSE = "It was the best of the days and all of the people in the town came to see it for the first time &amp; last."


def test_main_text(spark):
    plain = f"<h1>Title</h1><div><p>{PROSE}<p>Short\n  <b>one</b>.<p>{PROSE}</div><ul><li><a href=x>More of the same</a></ul>"
    bodies = [f"<article>{plain}<div id='comments'><p>{PROSE}</p></div></article><p>{PROSE}</p>", plain, "", f"<p>{PROSE}<!-- <p>"]
    pages = [(i, PAGE.format(b), "x", "y") for i, b in enumerate(bodies)] + [(4, None, None, None), (5, "", "", ""), (6, "<p", "", ""), (7, "a < b & c", "", "")]
    got = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(spark.createDataFrame(pages, "page_id long, html string, text string, url string")).collect()}
    prose = PROSE.replace("&amp;", "&")
    text = f"Title\n{prose}\nShort one.\n{prose}"
    assert got[0] == got[1] == (text, len(text))
    assert got[2] == got[4] == got[5] == ("", 0)
    assert set(got) == set(range(8))


@pytest.mark.parametrize("name", ["site has-sidebar", "page-with-header", "post comments-open", "hentry category-social"])
@pytest.mark.parametrize("tag", ["div", "article", "main", "form"])
def test_main_text_in_elements_with_misleading_names(name, tag):
    story = f"<h1 class='entry-header'>Title</h1><p>{PROSE}</p><p>Short one.</p><p>{PROSE}</p>"
    around = f"<div class='sidebar'><p>{PROSE}</p></div>{{}}<div id='comments'>{f'<p>{PROSE}</p>' * 9}</div>"
    want = "\n".join(["Title", PROSE.replace("&amp;", "&"), "Short one.", PROSE.replace("&amp;", "&")])
    assert main_text(PAGE.format(around.format(f"<{tag} class='{name}'>{story}</{tag}>"))) == want
    assert main_text(PAGE.format(f"<div class='{name}'>{around.format(f'<{tag}>{story}</{tag}>')}</div>")) == want


def test_main_text_beside_teasers_that_are_articles():
    cards = "".join(f"<article><h2><a href=/{i}>More to read</a></h2><a href=/{i}>See all</a></article>" for i in range(5))
    story = f"<div><h1>Title</h1>{f'<p>{PROSE}</p>' * 4}</div>"
    want = "\n".join(["Title", *[PROSE.replace("&amp;", "&")] * 4])
    assert main_text(PAGE.format(story + cards)) == want
    assert main_text(PAGE.format(story + f"<article><p>{PROSE}</p></article>")) == want + "\n" + PROSE.replace("&amp;", "&")


def test_main_text_with_links_in_the_article():
    prose = PROSE.replace("&amp;", "&")
    items = "".join(f"<li><a href=/{i}>Source {i}</a></li>" for i in range(4))
    article = f"<div class=share>Share</div><h2><a href=/x>Title</a></h2><p>{PROSE}</p><p>See <a href=/y>the whole report</a>.</p><ul>{items}</ul><p>{PROSE}</p><ul>{items}</ul>"
    sources = [f"Source {i}" for i in range(4)]
    assert main_text(PAGE.format(f"<article>{article}</article>")).split("\n") == ["Title", prose, "See the whole report.", *sources, prose, *sources]


@pytest.mark.parametrize(
    "sentence",
    [
        "Утром жители города собрались на площади, чтобы увидеть открытие нового моста через реку.",
        "Rano mieszkańcy miasta zebrali się na placu, aby zobaczyć otwarcie nowego mostu nad rzeką.",
        "清晨，全城的居民都聚集在广场上，等着观看横跨大河的新桥举行通车仪式。",
    ],
)
@pytest.mark.parametrize("times", [1, 6])
def test_main_text_in_other_languages(sentence, times):
    text = " ".join([sentence] * times)
    assert main_text(PAGE.format(f"<div><h1>{sentence[:5]}</h1><p>{text}</p><p>{text}</p></div>")) == "\n".join([sentence[:5].strip(), text, text])


def test_tags_that_end_without_saying_so():
    page = f"<body><p class=ad>Buy one now<p>{PROSE}<p class=ad>Buy two<div><p>{PROSE}</div><ul><li class=share>Share<li>{PROSE}</ul><table><tr><td class=ad>Buy<td>{PROSE}</table>"
    assert main_text(page).split("\n") == [PROSE.replace("&amp;", "&")] * 4


@pytest.mark.parametrize("part", ["<a ", "<div>", "<div></p>", "<p class=ad>", "<script ", "<!", '<a x="', "<a x='\">", "<li><ul>", "</div>", "<b>x", "&amp"])
def test_long_faulty_pages_take_linear_time(part):
    started = time.process_time()
    main_text(part * (1_000_000 // len(part)))
    assert time.process_time() - started < 20


def test_address_rules_and_words(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    urls = {
        "http://a.EXAMPLE.com/en/1?x": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "https://x.net/es/1#a/b": ("x.net", "/es/1", "net/es/", "block"),
        "https://x.net?a=/es/": ("x.net", "", None, "allow"),
        "https://freecasinobonus.org/a": ("freecasinobonus.org", "/a", None, "block"),
        "https://qzk.org/freecasinobonuspokerslotsjackpotgamblinglotterypharmacypaydayloans": ("qzk.org", "/freecasinobonuspokerslotsjackpotgamblinglotterypharmacypaydayloans", None, "block"),
        "ftp://cityscience.museum/://x": ("cityscience.museum", "/://x", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://" + "n" * 500: ("n" * 500, "", None, "allow"),
    }
    pages = [(i, u, "x", "y") for i, u in enumerate(urls)]
    got = judge_addresses(spark.createDataFrame([*pages, pages[0]], "page_id long, url string, host string, rule string"), rules).collect()
    assert len(got) == len(urls) + 1
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == list(urls.values())[r.page_id]


@pytest.mark.parametrize("hosts", [1, 7, 300])
def test_frequent_blocked_words_still_count(spark, hosts):
    rng = random.Random(7)
    slug = lambda: "-".join("".join(rng.choices("hklmrtuvy", k=6)) for _ in range(3))
    pages = [(i, f"http://www.{'qz' * (i % hosts + 1)}.org/{'garden' if i % 3 else 'casino'}/{slug()}") for i in range(900)]
    got = judge_addresses(spark.createDataFrame(pages, "page_id long, url string"), {}).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == set(range(0, 900, 3))


def test_verdict_is_the_same_in_any_company(spark):
    urls = {
        "http://en.wikipedia.org/wiki/Track_gauge": "allow", "http://blog.adult-x.example.net/": "block", "http://m.ads-track.example.com/a": "block",
        "http://farm.org/free/garden": "allow", "http://x.org/" + "casino" * 15_000: "block",
    }
    longer = {f"{url}/{'some-more-words/' * 20}page.html": verdict for url, verdict in urls.items()}
    others = {f"http://www.{'track' if i % 2 else 'casino'}{i}.org/": "allow" if i % 2 else "block" for i in range(300)}
    for some in (urls, {**urls, **longer, **others}):
        pages = spark.createDataFrame(list(enumerate(some)), "page_id long, url string")
        got = {r.page_id: r.verdict for r in judge_addresses(pages, {}).collect()}
        assert got == dict(enumerate(some.values()))


def test_no_addresses(spark):
    assert judge_addresses(spark.createDataFrame([], "page_id long, url string"), {"com/": "allow"}).collect() == []


def test_splitting_names():
    scores = {(0, 3): -5.0, (3, 6): -5.0, (0, 6): -12.0}
    assert best_split("catdog", scores) == ["cat", "dog"]
    assert best_split("catdog", scores | {(0, 6): -9.0}) == ["catdog"]
    assert best_split("qqq", {}) == ["qqq"]
