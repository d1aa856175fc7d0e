"""Operators with fitted models, on small made-up inputs and held-out rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import html_text, nearest, toxicity, url_filter
from tarmac.llm.queries import URL_RULES, held_out

# A made-up page: roles are stated by elements or by class names.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body>
<header class="site-header"><h1>Site name</h1></header>
<div id="cookie-notice"><p>We use cookies to make this site work, please accept them.</p></div>
<div class="menu"><ul><li><a href=a>Home</a><li><a href=b>News</a></ul></div>
<article><h2>A headline</h2><p>First <b>para</b>graph &amp; some text,
that goes on.<div class="ad">Buy this thing now, it is great, really.</div><p>Short.</p>
<script>if (a < b) { "</p>" }</script><p>More&nbsp;words &lt;here&gt;.</article>
<section class="comments"><p>Nice post, thanks a lot for it.</p></section>
<form><label>Name</label><input></form><footer>&copy; 2020</footer></body></html>"""


def test_page_text_leaves_boilerplate_out(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<nav>Home</nav>"),
                                   (5, "<article><p>Cut off <b>in the mid")], "page_id long, html string")
    texts = {r["page_id"]: r["text"] for r in html_text.extract_text(pages).collect()}
    assert texts == {1: "A headline First paragraph & some text, that goes on. Short. More words <here>.",
                     2: "", 3: "", 4: "", 5: "Cut off in the mid"}


def test_names_of_the_layout_do_not_hide_the_text(spark):
    # Made-up pages: a layout class around all, around an article and within one.
    text = "<p>The first paragraph, which says a lot.</p><p>The second one, which says more.</p>"
    side = '<div class="sidebar"><a href=a>Home</a></div>'
    pages = spark.createDataFrame(
        [(1, f'<div class="site has-sidebar"><article>{text}</article>{side}</div>'),
         (2, f'<div class="site has-sidebar"><div>{text}</div>{side}</div>'),
         (3, f'<article><div class="entry share-enabled">{text}</div></article>{side}'),
         (4, f'<article>{text}</article><div class="comments">{"<p>A reader has this to say.</p>" * 9}</div>')],
        "page_id long, html string")
    texts = {r["page_id"]: r["text"] for r in html_text.extract_text(pages).collect()}
    kept = "The first paragraph, which says a lot. The second one, which says more."
    assert texts == dict.fromkeys(range(1, 5), kept)


def test_minimum_cut_is_the_cheapest_labelling():
    random = np.random.default_rng(2)
    for _ in range(60):
        size = 7
        costs = random.normal(size=size).tolist()
        edges = [(i, i + 1, float(random.random())) for i in range(size - 1)] + [(0, 4, 0.7), (2, 6, 0.3)]

        def price(kept):
            return (sum(c if not k else 0 for c, k in zip(costs, kept) if c > 0)
                    + sum(-c if k else 0 for c, k in zip(costs, kept) if c < 0)
                    + sum(p for a, b, p in edges if kept[a] != kept[b]))

        best = min(price([bool(m >> i & 1) for i in range(size)]) for m in range(1 << size))
        assert price(html_text.minimum_cut(costs, edges)) == pytest.approx(best)


def test_longest_url_rule_decides(spark):
    urls = {"http://a.example.net/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
            "https://A.B.net/x?q=/en/": ("a.b.net", "/x", "net/", "block"),
            "http://example.com/de/#a": ("example.com", "/de/", "example.com/de/", "block"),
            "http://x.org/fr/": ("x.org", "/fr/", "org/fr/", "allow"),
            "http://notexample.com/de/": ("notexample.com", "/de/", None, None),
            "http://x.net": ("x.net", "", None, None), "x.net/en/": ("", "", None, None)}
    rows = [(i, u, "z") for i, u in enumerate([*urls, None])]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    found = url_filter.judge_urls(pages, URL_RULES).collect()
    assert len(found) == len(rows)
    for row in found:
        host, path, rule, verdict = urls.get(rows[row["page_id"]][1], ("", "", None, None))
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == verdict if verdict else row["verdict"] in ("allow", "block")


def test_url_trees_learn_lexical_patterns(spark):
    # Made-up URLs: blocked ones have long digit-filled paths.
    rows = [(f"http://site{i % 50}.test/" + (f"{i * 7919}/{i}9988?a={i}&b=1" if i % 3 == 0 else "about/us"),
             int(i % 3 == 0)) for i in range(1500)]
    labelled = spark.createDataFrame(rows, "url string, blocked int")
    train = F.crc32("url") % 4 != 0
    model = url_filter.fit_url_model(labelled.filter(train), trees=5)
    judged = model.judge(url_filter.url_parts(labelled.filter(~train)))
    right = judged.select(F.avg((F.col("judged") == F.col("blocked")).cast("double"))).first()[0]
    assert right > 0.95


def test_urls_without_a_rule_follow_the_pattern_of_the_rules(spark):
    # Made-up URLs: blocked ones are long, and most of the long ones have no rule.
    long = "/".join(["offer", "9" * 40])
    rows = ([f"http://bad.test/{long}{i}" for i in range(100)] + [f"http://good.test/a{i}" for i in range(100)]
            + [f"http://other.test/{long}{i}" for i in range(300)])
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    rules = [url_filter.UrlRule("block", "bad.test", "/"), url_filter.UrlRule("allow", "good.test", "/")]
    found = url_filter.judge_urls(pages, rules).filter("rule IS NULL").groupBy("verdict").count().collect()
    assert [tuple(x) for x in found] == [("block", 300)]


def test_long_folders_are_told_apart(spark):
    # Made-up URLs that differ only at the end of a long folder.
    rows = [(f"http://site.test/{'f' * 80}{'ab'[i % 2]}/{i // 2 % 10}", i % 2) for i in range(400)]
    labelled = spark.createDataFrame(rows, "url string, blocked int")
    model = url_filter.fit_url_model(labelled, trees=2)
    assert model.judge(url_filter.url_parts(labelled)).filter("judged != blocked").isEmpty()


def test_toxicity_on_held_out_documents(spark, sf001):
    random = np.random.default_rng(4)
    plain, insults = [f"wo{i}rd" for i in range(300)], ["nastyword", "vileword"]  # made up
    rows = []
    for i in range(1200):
        words = random.choice(plain, random.integers(1, 60)).tolist()
        if i % 5 == 0:
            words.insert(int(random.integers(len(words))), insults[i % 2])
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.drop("text").filter(~held_out()))
    scored = docs.filter(held_out()).withColumn("score", toxicity.toxicity_score(docs, model))
    wrong = scored.filter((F.col("score") >= toxicity.THRESHOLD) != (F.col("toxic") == 1)).count()
    assert wrong <= 0.02 * scored.count()
    assert 0 <= model.score(None) < toxicity.THRESHOLD


def test_toxicity_without_labels_rejects_nothing(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    assert toxicity.without_toxic(docs, labels).count() == 2


def test_hilbert_neighbours_are_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = nearest.hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("spread", [0.15, 5.0])
def test_nearest_neighbours_recall(spark, monkeypatch, spread):
    monkeypatch.setattr(nearest, "RANGE_ROWS", 200)
    random = np.random.default_rng(6)
    vectors = random.normal(size=(40, 16))[random.integers(0, 40, 3000)] + spread * random.normal(size=(3000, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(3000, None), (3020, [0.0] * 16), (3040, [float("nan")] * 16), (3060, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(table, table.filter("vec_id % 20 = 0"), 10).collect()
    scores = vectors[::20] @ vectors.T
    scores[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
    true = np.argsort(-scores, axis=1)[:, :10]
    assert len(found) == 1500 and {r["rank"] for r in found} == set(range(1, 11))
    assert all(abs(r["score"] - scores[r["query_id"] // 20, r["vec_id"]]) < 1e-9 for r in found)
    hits = sum(r["vec_id"] in true[r["query_id"] // 20] for r in found)
    assert hits >= 0.9 * 1500


def test_all_candidates_if_there_are_few(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (5, [1.0, 0.0]), (3, [1.0, 0.0])],
                                  "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(table, table.filter("vec_id = 0")).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in found] == [(1, 3, 1.0), (2, 5, 1.0)]
    assert nearest.nearest_neighbours(table.filter("vec_id < 0"), table).isEmpty()
