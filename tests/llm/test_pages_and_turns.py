import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from cumulus.llm import chat_format, html_text, url_filter

MENU = '<nav class="x"><ul><li><a href="/a">Home</a></li><li><a href="/b">News &amp; more</a></li></ul></nav>'
ARTICLE = """<!DOCTYPE html><html><head><title>T &lt; U</title><style>p{margin:0}</style>
<script>var t="</p><article>";</script></head><body class="has-sidebar">%s<!-- <p>no</p> --><div class="ad">Buy</div>
<header><p>Site name</p></header><article><header><h1>A  title</h1></header><p><b>First&nbsp;part<br>of it &copy; &#8364;5
<p>a < b</p><div><div>In<i>ner</i></div> rest</div><form><input value="1>2">Sign up</form><table><tr><td>1</td><td>2</td></tr></table>
<section id="comments"><article class="comment">Nice!</article></section><aside>See also</aside><p>End</p></article>
<footer>&copy; all</footer></body></html>""" % MENU


def test_article_text_without_furniture():
    (text, _), = html_text.main_texts([ARTICLE])
    assert text == "A title\nFirst part of it © €5\na < b\nInner\nrest\n1 2\nEnd"


@pytest.mark.parametrize("page, text", [
    ('<article><ul><li class="share">x<li>two</ul><p>rest</p></article>', "two\nrest"),
    ('<article><ul><li class="share">x<ul><li>y</li></ul>z</li><li>two</li></ul>rest</article>', "two\nrest"),
    ('<article><ul><li>one<li class="share">x</ul><p>rest</article>', "one\nrest"),
    ('<article><table><tr><td>1<tr class="ad"><td>y<tr><td>2</table>rest</article>', "1\n2\nrest"),
    ('<article><dl><dt class="promo">x<dd>one</dl>rest</article>', "one\nrest"),
    ('<article class="post comments-open"><p>all</p><article class="comment-body">no</article></article>', "all"),
    ('<article>text</article><article class="comment">no</article>', "text"),
    ('<article><p title="5" tall">one</p><a href=x>two</a></article>', "one\ntwo"),
    ("<article>kept <b", "kept"),
])
def test_elements_that_are_never_closed_keep_what_follows(page, text):
    assert html_text.main_texts([page])[0][0] == text


@pytest.mark.parametrize("piece", ["<a ", "<!", "<a '", "<script ", '<a "x>', "<p", "<li class=ad>", "</ul>"])
def test_very_long_broken_pages_take_little_time(piece):
    start = time.process_time()
    html_text.page_blocks(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 5


def test_unmarked_pages_lose_what_their_host_repeats():
    rng = random.Random(2)
    fresh = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    banner = "We have moved to a new address please update your bookmarks today"
    own = [[fresh(20), fresh(3)] for _ in range(6)]
    pages = [f"<body><div>{banner}</div><p>{a}</p><p>{b}</p><div>{banner} soon</div></body>" for a, b in own]
    found = html_text.main_texts([*pages, None, "", "plain &amp; short", pages[0]])
    assert [t for t, _ in found] == ["\n".join(o) for o in own] + ["", "", "plain & short", "\n".join(own[0])]
    assert html_text.main_texts([pages[0], pages[0]])[0][0].startswith(banner)


def test_copied_articles_are_no_boilerplate(spark):
    rng = random.Random(3)
    fresh = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    story, banner = fresh(30), fresh(8)
    pages = [f"<body><p>{story}</p><p>{banner}</p><p>{fresh(9)}</p></body>" for _ in range(3)]
    pages.append(f"<article><p>{fresh(4)}</p><p>{story}</p></article><p>{banner}</p>")
    rows = [(i, f"http://{host}.org/", p) for host in "ab" for i, p in enumerate(pages[:4 if host == "a" else 3])]
    want = html_text.main_texts(pages) + html_text.main_texts(pages[:3])
    assert [story in text for text, _ in want] == [True] * 4 + [False] * 3
    assert not any(banner in text for text, _ in want)
    found = html_text.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string").repartition(5))
    assert sorted((r.url, r.page_id, r.text, r.repeated_words) for r in found.collect()) == [
        (url, i, *w) for (i, url, _), w in zip(rows, want)]


def test_repeats_equal_a_plain_search():
    rng = random.Random(4)
    pages = [[rng.choice("abc") for _ in range(rng.randrange(0, 40))] for _ in range(12)]
    pages.append(pages[3])
    for depth in (1, 2, 3, 5, 6):
        got = html_text.repeated_words(pages, depth)
        for i, words in enumerate(pages):
            others = {tuple(p[k:k + depth]) for p in pages if p != words for k in range(len(p) - depth + 1)}
            want = np.zeros(len(words), dtype=bool)
            for k in range(len(words) - depth + 1):
                if tuple(words[k:k + depth]) in others:
                    want[k:k + depth] = True
            assert (got[i] == want).all()


def test_pages_keep_their_rows(spark):
    rows = [(i, f"http://H{i % 2}.org/{i}" if i % 5 else None, ARTICLE if i % 3 else None, "old") for i in range(40)]
    pages = spark.createDataFrame([*rows, rows[1]], "page_id int, url string, html string, text string")
    out = html_text.extract_main_text(pages)
    assert out.columns == ["page_id", "url", "text", "repeated_words"]
    assert sorted((r.page_id, r.text[:7]) for r in out.collect()) == sorted(
        (i, "A title" if html else "") for i, _, html, _ in [*rows, rows[1]])
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


def test_large_hosts_are_compared_whole(spark):
    rng = random.Random(5)
    fresh = lambda n: " ".join(f"w{rng.randrange(10**8)}" for _ in range(n))
    pages = [f"<body><p>{fresh(9)}</p><p>{fresh(4)}</p></body>" for _ in range(1500)]
    for _ in range(60):  # passages on two pages each
        notice = fresh(8)
        pages += [f"<body><p>{fresh(12)}</p><div>{notice}</div></body>" for _ in range(2)]
    pages += [pages[-1]] * 700 + [f"<article>{fresh(5)}</article><p>{notice} {fresh(3)}</p>", None, ""]
    rows = [(i, "http://h.org/x", p) for i, p in enumerate(pages)]
    found = html_text.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string").repartition(6))
    want = html_text.main_texts(pages)
    assert sum(n for _, n in want) == 8 * (120 + 700 + 1)
    assert {r.page_id: (r.text, r.repeated_words) for r in found.collect()} == dict(enumerate(want))


def test_copies_of_a_page_stay_in_several_tasks(spark):
    page = f"<body><p>{'some words of a page ' * 20}</p></body>"
    pages = spark.range(0, 4000, 1, 8).select("id", F.lit("http://h.org/x").alias("url"), F.lit(page).alias("html"))
    tasks = html_text.extract_main_text(pages).groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in tasks) == 4000 and max(r["count"] for r in tasks) < 2000


def test_longest_rule_decides(spark):
    rng = random.Random(6)
    hosts = ["Example.com", "www.example.com", "a.www.example.com", "notexample.com", "x.net", "net", "b.org", "com", ""]
    urls = [f"http{rng.choice(['', 's'])}://{rng.choice(hosts)}{rng.choice(['', '/', '/en/', '/en', '/es/1', '/fr/x'])}"
            f"{rng.choice(['', '?u=://z.net/es/', '#top'])}" for _ in range(400)] + [None, "", "no scheme", "://"]
    pages = spark.createDataFrame([(u, "mine") for u in urls], "url string, rule string")
    for r in url_filter.judge_urls(pages).collect():
        rest = (r.url or "").partition("://")[2]
        host = rest.replace("?", "/").replace("#", "/").split("/")[0].lower()
        path = rest[len(host):].split("?")[0].split("#")[0]
        fits = [x for x in url_filter.RULES if ("." + host).endswith("." + x.host) and path.startswith(x.path)]
        best = max(fits, key=lambda x: len(x.key), default=None)
        assert (r.host, r.path) == (host, path)
        assert (r.rule, r.verdict) == ((best.key, best.verdict) if best else (None, "allow"))
    assert url_filter.judge_urls(pages.limit(0)).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages, rules=[]).collect()} == {"allow"}


def test_cascade_is_exact_on_its_universe():
    listed, others = {f"k{i}" for i in range(500)}, {f"o{i}" for i in range(20_000)}
    first = url_filter.Bloom(listed, 0.05, 0)
    passed = {k for k in others if k in first}
    cascade = url_filter.Cascade(first, listed, passed)
    assert passed and len(cascade.levels) > 2
    assert all(k in cascade for k in listed) and not any(k in cascade for k in others)


# Made-up turns that hold the template's own marks and escapes.
TURNS = [("user", r"\### Assistant: </turn> ok"), ("assistant", ""), ("assistant", "x\\"), ("a: b", "\n###"), ("assistant", "</turn>\n")]


def test_marked_turns_are_read_back():
    formatted, rewrites, places = chat_format.locate_turns(chat_format.marked_turns, TURNS)
    assert chat_format.read_turns(formatted) == TURNS and not rewrites
    assert [chat_format.unescape(formatted[a:b]) for _, _, a, b in places] == [t for _, t in TURNS]
    assert "".join(formatted[a:b] for a, b, _, _ in places) == formatted


def test_rewriting_template_is_found():
    def hides_earlier(turns):
        return "".join(f"[{r}]{t if k == len(turns) - 1 else '...'}" for k, (r, t) in enumerate(turns))

    formatted, rewrites, places = chat_format.locate_turns(hides_earlier, [("u", "one"), ("a", "two")])
    assert rewrites and len(places) == 1 and formatted == "[u]...[a]two"


def test_conversations_with_nulls_and_repeated_turns(spark):
    rows = [(1, 1, "assistant", "b", 0), (1, 0, "user", "a", 0), (1, 1, "assistant", "b", 0), (1, None, None, None, 0),
            (None, 0, "user", "z", 0)]
    frame = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, formatted int")
    out = {r.conv_id: r for r in chat_format.format_conversations(frame).collect()}
    assert chat_format.read_turns(out[1].formatted) == [("", ""), ("user", "a"), ("assistant", "b"), ("assistant", "b")]
    assert len(out) == 2 and out[None].turns[0].role == "user"
    assert chat_format.format_conversations(frame.limit(0)).count() == 0
    digest = {r.conv_id: r for r in chat_format.conversation_digests(chat_format.format_conversations(frame)).collect()}
    assert digest[1].n_turns == 4 and digest[1].loss_chars == 2


@pytest.mark.parametrize("text", ["", "plain", "\\", "a\\<#:\\\\", "### x: y</turn>\n"])
def test_escape_is_reversible(text):
    assert chat_format.unescape(chat_format.escape(text)) == text
