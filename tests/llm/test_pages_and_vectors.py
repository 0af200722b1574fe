"""Web pages, archives and vectors against round trips and brute force, on small rows made up here."""

import base64
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelrev.llm import html_text, storage, vector_search, web_archive

PAGES = "page_id long, url string, html string"


def test_archives_give_back_every_page(spark):
    html = ["\r\n\r\nWARC/1.0\r\nx", "WARC/1.0\r\n", "a\r\n\r\nWARC/1.0\r\n\r\n\r\nWARC/1.0\r\n", "\r\n\r\n", "", "é\x00\r\n", None,
            "\r\n\r\nWARC/1.0", "b" * 100_000]
    urls = ["http://b.com/", "http://a.com/x", "http://www.a.com/y?q", None, "junk\r\nx", "http://[bad"]
    pages = [(i, random.Random(i).choice(urls), h) for i, h in enumerate(html * 3)]
    out = web_archive.archived(spark.createDataFrame(pages, PAGES).repartition(3)).collect()
    payloads = {i: (h or "").encode() for i, _, h in pages}
    last = {p: i for i, p in payloads.items()}
    assert sorted(r.page_id for r in out) == sorted(payloads)
    for r in out:
        payload = payloads[r.page_id]
        assert (r.payload_bytes, r.payload_digest) == (
            len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        kept = last[payload]
        assert (r.record_type, r.refers_to) == (("response", None) if kept == r.page_id else ("revisit", kept))
    order = [(r.url_key, r.captured, r.page_id) for r in sorted(out, key=lambda r: (r.range, r.place))]
    assert order == sorted(order)
    assert web_archive.archived(spark.createDataFrame([], PAGES)).count() == 0


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(1)
    for count in range(9):
        runs = [sorted((rng.choice("abc"), "t", rng.randint(0, 9)) for _ in range(rng.randint(0, 6))) for _ in range(count)]
        assert list(web_archive.merge_runs(runs)) == sorted(c for run in runs for c in run)


def page(body, lead=""):
    return (f"<html><head><title>t</title><script>var a='<p>no</p>'</script></head><body>{lead}<nav>menu</nav>"
            f"<div class='post-7 text'><h1>Head &amp; line</h1>{body}</div><div class='comments'>said</div>"
            "<aside>more</aside><footer>foot</footer></body></html>")


def test_main_text_leaves_the_rest_of_the_page_out(spark):
    long = "<p>Some <b>bold</b>ly   written\n words<br>of text.</p><form>mail<input></form><div class='ad-box'>buy</div>" * 3
    pages = [(i, "http://h.org/x", page(long)) for i in range(5)]
    # Too little of an article to be found by itself; the host's other pages tell where it is.
    pages.append((5, "http://h.org/y", page("<p>Short.</p>", "<div class='intro'>Welcome to this site.</div>")))
    pages += [(6, None, None), (7, "x", ""), (8, "x", "only text"), (9, "http://h.org/z", "<div>" * 2000 + "deep")]
    out = {r.page_id: r.main_text for r in html_text.main_text(spark.createDataFrame(pages, PAGES)).collect()}
    words = "Head & line " + " ".join(["Some boldly written words of text."] * 3)
    assert [out[i] for i in range(5)] == [words] * 5
    assert out[5] == "Head & line Short."
    assert [out[i] for i in (6, 7, 8, 9)] == ["", "", "only text", "deep"]
    assert html_text.main_text(spark.createDataFrame([], PAGES)).count() == 0


STORY = "<h1>Storm</h1><p>The storm came at night and took the roof of the old mill.</p>"
TOLD = "Storm The storm came at night and took the roof of the old mill."


@pytest.mark.parametrize("body, text", [
    (f'<div class="content has-sidebar">{STORY}</div>', TOLD), (f'<div class="page no-sidebar">{STORY}</div>', TOLD),
    (f'<div class="post comments-open">{STORY}</div>', TOLD), (f'<article>{STORY}<div class="search-history">It was old.</div></article>', f"{TOLD} It was old."),
    (f'<div class="widget">{STORY}</div><p>More news follows.</p>', f"{TOLD} More news follows."),
    (f'<ul class="menu"><li>Home<li>Sport</ul>{STORY}', TOLD), (f'<p class="cookie-notice">We use cookies.{STORY}', TOLD),
    (f'<article>{STORY}<ol class="comments"><li>{"I saw it too. " * 20}</ol></article>', TOLD),
    (f'<ul><li class="ad">Buy now<li>One<li>Two</ul>{STORY}', f"One Two {TOLD}"), (f'<hr class="ad"><div id="site-footer">Imprint</div>{STORY}', TOLD),
])
def test_names_mark_what_is_not_the_article(body, text):
    assert html_text.read_page(f"<html><body>{body}</body></html>").text() == text


def test_main_text_keeps_what_stands_beside_the_article(spark):
    lead, story = "A lead paragraph that sums up what happened today.", "The story goes on for a while. " * 12
    usual = f"<body><nav>menu</nav><article><h1>Head</h1><p>{story}</p></article></body>"
    bodies = [usual] * 4 + [
        f"<body><article><h1>Head</h1><p>{story[:120]}</p></article><div><p>{story}</p></div></body>",
        f"<body><p>{lead}</p><article><h1>Head</h1><p>{story}</p></article></body>",
        f"<body><p>{lead}</p><div><h1>Head</h1><p>{story}</p></div></body>"]
    rows = [(i, "http://h.org/x", html) for i, html in enumerate(bodies)]
    out = {r.page_id: r.main_text for r in html_text.main_text(spark.createDataFrame(rows, PAGES)).collect()}
    story, start = story.strip(), story[:120].strip()
    assert [out[i] for i in range(7)] == [f"Head {story}"] * 4 + [f"Head {start} {story}"] + [f"{lead} Head {story}"] * 2


def neighbours(spark, rows, **options):
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    return vector_search.nearest_neighbours(frame, F.col("vec_id") % 10 == 0, **options).collect()


def test_neighbours_have_high_recall_and_exact_scores(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 24)) * 3
    data = (centres[rng.integers(0, 20, 3000)] + rng.normal(size=(3000, 24))).astype(np.float32)
    data[:1000] = data[0]  # a third of all rows is one vector
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    wide, hits, total = data.astype(float), 0, 0
    by_query = {}
    for r in neighbours(spark, rows, rows_per_block=400):
        by_query.setdefault(r.query_id, []).append(r)
    assert sorted(by_query) == list(range(0, 3000, 10))
    for query, found in by_query.items():
        found.sort(key=lambda r: r.rank)
        distance = np.sqrt(((wide - wide[query]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(3000), distance)) if i != query][:10]
        assert [r.rank for r in found] == list(range(1, 11))
        assert all(r.score == distance[r.vec_id] for r in found)
        if query < 1000:
            assert [r.vec_id for r in found] == best
        hits += len({r.vec_id for r in found} & set(best))
        total += 10
    assert hits / total >= 0.9


def test_unusable_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, None), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]),
            (7, []), (8, [1.0]), (10, [1.0, 1.0]), (1, [2.0, 0.0])]
    out = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in neighbours(spark, rows))
    assert out == [(0, 1, 1, 1.0), (0, 2, 10, 1.0), (10, 1, 0, 1.0), (10, 2, 1, 2 ** 0.5)]
    assert neighbours(spark, rows[2:3]) == []


def test_short_runs_are_sampled_evenly(spark):
    # 4,000 runs of 50 captures each, of which every 200th capture bounds the ranges.
    runs = spark.range(4000).select(F.col("id").alias("run"), F.sequence(F.lit(0), F.lit(49)).alias("captures"))
    places = [r.c for r in web_archive.spaced_captures(runs, 200).collect()]
    assert 800 < len(places) < 1200
    assert 22 < sum(places) / len(places) < 27


def test_huge_tables_are_sampled():
    assert storage.draws_to_pick(20_000, 10_000) == storage.DRAWS
    assert storage.draws_to_pick(20_000, 10 ** 12) / storage.DRAWS * 10 ** 12 == pytest.approx(20_000)
