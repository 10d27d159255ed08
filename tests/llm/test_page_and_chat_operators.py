"""Pages, vectors, personal data and tool calls; all names and numbers are made up for the tests."""

import json
import time

import numpy as np
import pytest

from courtside.llm.main_text import extract_main_text, main_text
from courtside.llm.neighbours import nearest_neighbours
from courtside.llm.pseudonyms import Pseudonyms, luhn_digit, with_pseudonyms
from courtside.llm.tool_calls import link_tool_calls
from courtside.llm.url_filter import judge_urls


def test_neighbours_reach_brute_force_recall(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16))
    vectors[100:400] = vectors[100]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0, None]), (5004, [1.0, 2.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest_neighbours(frame, frame.filter("vec_id % 50 = 0"), shard_rows=1000).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = {(r.query_id, r.vec_id): r.score for r in got}
    assert len(got) == 60 * 5 and {r.rank for r in got} == {1, 2, 3, 4, 5}
    hits = 0
    for query in range(0, 3000, 50):
        scores = np.round(unit @ unit[query], 12)
        scores[query] = -9
        hits += sum((query, int(v)) in found for v in np.lexsort((np.arange(3000), -scores))[:5])
    assert hits >= 0.9 * 300
    assert all(score == pytest.approx(unit[q] @ unit[v]) for (q, v), score in found.items())


@pytest.mark.parametrize(
    "text",
    [
        "write to jo.7@a.example.com, pay with 4337-1665-9846-4399",
        "call +1 (632) 555-4827 or 632-555-4827.",
        "born 1987-03-04, 25/12/2001 or 04.03.1987; number 123-45-6789",
        "DE89 3704 0044 0532 0130 00",
    ],
)
def test_pseudonyms_keep_format_and_can_be_undone(text):
    changed, count = Pseudonyms("key").replace(text)
    assert count >= 1 and changed != text
    assert [c.isdigit() for c in changed] == [c.isdigit() for c in text]
    assert Pseudonyms("key", back=True).replace(changed)[0] == text
    assert Pseudonyms("other").replace(text)[0] != changed


@pytest.mark.parametrize(
    "text, kept",
    [
        ("4111111111111111 12/27", " 12/27"),
        ("4111111111111111 123", " 123"),
        ("4111 1111 1111 1111 123", " 123"),
        ("4111-1111-1111-1111 12/27", " 12/27"),
        ("AT61 1904 3002 3457 3201 BIC", " BIC"),
        ("ES9121000418450200051332 BIC", " BIC"),
        ("+1 632 555 4827 1000 2000 30", " 2000 30"),
        ("2023-05-01T12:00", "T12:00"),
    ],
)
def test_values_are_found_before_other_text(text, kept):
    for key in map(str, range(30)):
        changed, count = Pseudonyms(key).replace(text)
        assert count == 1 and changed.endswith(kept) and changed != text
        assert Pseudonyms(key, back=True).replace(changed) == (text, 1)


@pytest.mark.parametrize(
    "start, secret, end",
    [  # credentials made up for the test
        ('token = "', "9233a8ecf7c5b09fe5949719b6b82bc439e9329b", '" the'),
        ('TOKEN = "', "9233A8ECF7C5B09FE5949719B6B82BC439E9329B", '"!!'),
        ('{"client_secret": "', "correct.horse", '"}'),
        ("api_key: ", "sk-12ab34cd56ef", "."),
        ("password=", "hunterhunter", " now"),
        ("Password: ", "hunterhunter", ""),
        ('token = "', "9233a8ec" * 100 + "f7", '" the'),
        ("password=", "hunter-" * 300 + "z", " now"),
    ],
)
def test_secrets_after_their_name_are_replaced(spark, start, secret, end):
    text = start + secret + end
    frame = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = with_pseudonyms(frame, "key", "n").first()
    assert row.n == 1 and secret not in row.text and row.text.startswith(start) and row.text.endswith(end)
    assert Pseudonyms("key", back=True).replace(row.text) == (text, 1)


def test_words_after_a_name_stay():
    for text in ("token = tokenizer", "the key: patience", "key = lambda row: row"):
        assert Pseudonyms("key").replace(text) == (text, 0)


def test_a_card_is_found_behind_another_number():
    changed, count = Pseudonyms("key").replace("12 4111111111111111")
    assert count == 1 and changed.startswith("12 ") and "4111111111111111" not in changed


def test_addresses_stay_addresses():
    changed, _ = Pseudonyms("key").replace("from 17.252.227.210.")
    assert all(0 <= int(part) < 256 for part in changed[5:-1].split("."))
    assert Pseudonyms("key", back=True).replace(changed) == ("from 17.252.227.210.", 1)


def test_numbers_that_fail_their_check_stay(spark):
    card = Pseudonyms("key").card("4337166598464399")
    assert luhn_digit(card[:-1]) == card[-1]
    rows = [(1, "4337166598464398 and version 2.0.1."), (2, None), (3, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert [(r.doc_id, r.text, r.n) for r in with_pseudonyms(frame, "key", "n").orderBy("doc_id").collect()] == [(*r, 0) for r in rows]


def test_main_text_leaves_out_what_is_no_article(spark):
    page = (
        "<title>t</title><nav>menu</nav><div class='ad'>buy</div><article><h1>Head&amp;line</h1><p>One <b>bo</b>ld\n word.<br>Two"
        "<p>Three</p><section id='comments'><p>first!</p></section></article><footer>end</footer><script>'</p>'</script>"
    )
    assert main_text(page) == "Head&line\nOne bold word. Two\nThree"
    frame = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    assert {r.page_id: r.n_chars for r in extract_main_text(frame).collect()} == {1: len(main_text(page)), 2: 0, 3: 0}


PROSE = [f"<p>{f'Paragraph {i} tells a good part of the story. ' * 7}</p>" for i in range(20)]


def told(text):
    return [i for i in range(20) if f"Paragraph {i} " in text]


def test_main_text_beside_a_teaser_article_is_found_by_its_ratios():
    links = "<div>" + "".join(f"<p><a href='/{i}'>Story {i}</a></p>" for i in range(8)) + "</div>"
    card = "<article><h3>Other news</h3><p><a href='/n'>Read on</a></p></article>"
    text = main_text(f"<body>{links}{card}<div>{''.join(PROSE)}</div></body>")
    assert told(text) == list(range(20)) and "Story" not in text and "Other news" not in text
    text = main_text(f"<body><article><div>{''.join(PROSE)}</div>{links}</article></body>")
    assert told(text) == list(range(20)) and "Story 5" not in text


@pytest.mark.parametrize(
    "start, end",
    [
        ('<div class="content with-sidebar">', "</div>"),
        ('<article class="post has-comments">', "</article>"),
        ('<main id="social-policy">', "</main>"),
        ('<div class="sidebar"><article>', "</article></div>"),
        ('<article>Other news</article><div class="notice">', "</div>"),
    ],
)
def test_a_name_never_hides_the_article(start, end):
    text = main_text(f"<body>{start}{''.join(PROSE)}<div class='box comments'>first!</div>{end}<div class='ad'>buy</div></body>")
    assert told(text) == list(range(20)) and "first!" not in text and "buy" not in text


def test_a_very_long_paragraph_leaves_the_others():
    parts = [f"<div>{part}</div>" for part in PROSE]
    parts[7] = f"<div><p>Paragraph 7 {'goes on and on ' * 7000}</p></div>"
    assert told(main_text(f"<body>{''.join(parts)}</body>")) == list(range(20))


PARAGRAPH = "<p>" + "A sentence of the article that goes on for a while. " * 6 + "</p>"


@pytest.mark.parametrize(
    "page, first, last",
    [
        (f"<article><div><h1>Headline</h1></div><div>{PARAGRAPH * 3}</div><div><p>The end.</p></div></article>", "Headline", "The end."),
        (f"<article><section><h1>Headline</h1></section><section>{PARAGRAPH * 3}</section><section><p>Brief.</p></section></article>", "Headline", "Brief."),
        (f"<article><h1>Headline</h1>{PARAGRAPH * 3}<div><ul><li>One</li><li>Two</li></ul></div></article>", "Headline", "Two"),
        (f"<div><div><h1>Headline</h1></div><div>{PARAGRAPH}</div><div>{PARAGRAPH}</div><div>Brief.</div></div>", "Headline", "Brief."),
    ],
)
def test_short_parts_of_the_article_stay(page, first, last):
    menu = "<div><a href=/>Home</a> <a href=/a>About us</a></div>"
    lines = main_text(f"<html><body>{menu}{page}{menu}</body></html>").split("\n")
    assert (lines[0], lines[-1]) == (first, last) and "Home About us" not in lines


def test_pages_of_tags_without_counterpart_take_linear_time():
    start = time.process_time()
    assert main_text("<body><p>" + "<b>x</i>" * 40_000).startswith("xxx")
    assert main_text("<body>" + '<div class="ad">' * 40_000 + "x") == "x"
    assert time.process_time() - start < 3


def test_longest_rule_decides_and_the_classifier_judges_the_rest(spark):
    urls = [f"http://{h}.example.{t}/{p}/{i}" for i in range(20) for h, t, p in (("A", "com", "de"), ("b", "com", "en"), ("c", "net", "es"), ("d", "org", "es"))]
    rows = list(enumerate([*urls, "https://www.example.com/en/1?x#y", "https://example.com", None, "no address"]))
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert len(got) == len(rows)
    assert [(got[i].host, got[i].rule, got[i].verdict) for i in (0, 1, 2)] == [
        ("a.example.com", "com/", "allow"),
        ("b.example.com", "example.com/en/", "block"),
        ("c.example.net", "net/es/", "block"),
    ]
    assert (got[3].rule, got[3].verdict) == (None, "block")
    assert (got[80].rule, got[80].path) == ("www.example.com/en/", "/en/1")
    assert [(got[i].host, got[i].path, got[i].rule) for i in (81, 82, 83)] == [("example.com", "", None), ("", "", None), ("", "", None)]


def test_labelled_addresses_teach_the_classifier(spark):
    # Addresses made up for the test; allowed ones are twenty times as frequent.
    address = lambda kind, i: f"http://site{i}.example.org/{kind}/{i}"
    labelled = [(address("news", i), "allow") for i in range(400)] + [(address("casino", i), "block") for i in range(20)] + [(None, "block"), ("x", None)]
    urls = [address("news", 1000 + i) for i in range(50)] + [address("casino", 1000 + i) for i in range(50)] + [f"http://a.org/news/{'long' * 25_000}"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in judge_urls(pages, labelled=spark.createDataFrame(labelled, "url string, verdict string")).collect()}
    assert [got[i] for i in range(100)] == ["allow"] * 50 + ["block"] * 50 and len(got) == 101


def test_levels_of_long_chains_equal_a_plain_walk(spark):
    # Calls made up for the test: a chain of 200, calls that need several others, a ring, and calls that wait for either.
    uses = {f"c{i}": [f"c{i - 1}"] if i else [] for i in range(200)}
    uses |= {"m1": ["c150", "c20"], "m2": ["m1", "c199", "c0"], "t1": ["m2"], "t2": ["t1"], "m3": ["t2", "m1"]}
    uses |= {"r0": ["r2"], "r1": ["r0"], "r2": ["r1"], "w": ["r1"], "v": ["w", "c3"], "u": ["unknown"], "s": ["u"]}
    level = {}
    while True:
        ready = {i: max((level[n] + 1 for n in own), default=0) for i, own in uses.items() if i not in level and all(n in level for n in own)}
        if not ready:
            break
        level |= ready
    kind = "conv_id long, turn long, text string, tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"
    calls = [(i, "find", json.dumps({"q": " ".join(f"${{{n}}}" for n in own)})) for i, own in uses.items()]
    rows = link_tool_calls(spark.createDataFrame([(1, 0, None, calls, None)], kind), {}).collect()
    assert {r.call_id: r.level for r in rows} == {i: level.get(i) for i in uses} and level["m3"] == 203


def test_tool_calls_follow_what_they_need(spark):
    schemas = {"find": {"properties": {"q": {"type": "string"}, "n": {"type": "integer"}}, "required": ["q"]}}
    call = lambda i, **arguments: (i, "find", json.dumps(arguments))
    rows = [
        (1, 0, None, [call("b", q="x", n="${a}"), call("a", q="y")], None),
        (1, 1, '{"z": 1, "a": [true]}', None, "a"),
        (1, 2, "plain", None, "b"),
        (1, 3, None, [call("c", n="many"), call("d", q="${e}"), ("f", "find", "{broken"), ("g", "other", None)], None),
        (1, 4, "lost", None, "h"),
        (2, 0, None, None, None),
    ]
    kind = "conv_id long, turn long, text string, tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"
    got = {r.call_id: r for r in link_tool_calls(spark.createDataFrame(rows, kind), schemas).collect()}
    assert {i: (r.status, r.level) for i, r in got.items()} == {
        "a": ("linked", 0), "b": ("linked", 1), "c": ("unanswered", 0), "d": ("blocked", None), "f": ("unanswered", 0), "g": ("unanswered", 0), "h": ("orphan", None),
    }
    assert got["a"].record == '{"arguments":{"q":"y"},"id":"a","name":"find","result":{"a":[true],"z":1}}'
    assert (got["a"].errors, got["b"].errors) == ([], [])
    assert got["c"].errors == ["q is missing", "n is no integer"]
    assert (got["f"].errors, got["g"].errors) == (["arguments are no JSON"], ["arguments are no JSON"])


def test_every_call_of_a_repeated_identifier_is_kept(spark):
    # Chat turns made up for the test.
    call = lambda i, q: (i, "find", json.dumps({"q": q}))
    rows = [
        (1, 0, None, [call("call_0", "first")], None),
        (1, 1, "one", None, "call_0"),
        (1, 2, None, [call("call_0", "never answered")], None),
        (1, 4, None, [call("call_0", "third ${call_0}"), call("call_0", "fourth"), call("x", "${call_0}")], None),
        (1, 5, "three", None, "call_0"),
        (1, 6, "four", None, "call_0"),
        (1, 7, "five", None, "call_0"),
        (1, 8, None, [call(None, "no identifier")], None),
        (None, 0, None, [call("a", "no conversation")], None),
        (None, 1, "lost", None, "a"),
        (2, None, None, [call("a", "no turn")], None),
        (2, None, "answer", None, "a"),
    ]
    kind = "conv_id long, turn long, text string, tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"
    schemas = {"find": {"properties": {"q": {"type": "string"}}}}
    records = [(r, json.loads(r.record)) for r in link_tool_calls(spark.createDataFrame(rows, kind), schemas).collect()]
    got = {((record["arguments"] or {}).get("q"), record["result"], r.status, r.level) for r, record in records}
    assert len(records) == 10 and got == {
        ("first", "one", "linked", 0),
        ("never answered", None, "unanswered", 0),
        ("third ${call_0}", "three", "linked", 1),
        ("fourth", "four", "linked", 0),
        ("${call_0}", None, "unanswered", 2),
        (None, "five", "repeated", None),
        ("no identifier", None, "unidentified", None),
        ("no conversation", None, "unidentified", None),
        (None, "lost", "unidentified", None),
        ("no turn", "answer", "linked", 0),
    }
