"""Jobs on pages and vectors against plain versions, on small made-up rows."""

from __future__ import annotations

import itertools
import random

import numpy as np

from eventide.llm import components, embedding_dedup, html_extraction, topk_search, url_filters

RULES = [("org", "/", "allow"), ("site.org", "/es/", "block"), ("site.org", "/en/1", "block"), ("com", "/de/", "block"), ("com", "/de/", "allow")]
URLS = [
    None, "", "no scheme/here", "http://", "HTTP://A.Site.ORG/en/12?x=/es/#y", "http://site.org", "https://site.org/es/a", "x://notsite.org/es/", "http://b.com/de/1",
    "http://com/de/", "http://a.b#://c.org/", "a://b.site.org/en/1", "a://b.site.org/en/1", "http://site.org?/es/",
]


def plain_verdict(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = rest[: min((rest + c).index(c) for c in "/?#")]
        path = rest[len(host) :]
        path, host = path[: min((path + c).index(c) for c in "?#")], host.lower()
    fits = [(len(h + p), v == "block", h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_urls_are_judged_by_the_longest_rule(spark):
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(URLS)], "page_id long, url string").selectExpr("*", "1 as best", "2 as rule")
    judged = url_filters.judge_urls(pages, url_filters.rule_table(spark, RULES))
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()} == {i: plain_verdict(u) for i, u in enumerate(URLS)}
    none = url_filters.judge_urls(pages, url_filters.rule_table(spark, RULES).limit(0)).collect()
    assert {(r.rule, r.verdict) for r in none} == {(None, "allow")} and len(none) == len(URLS)
    assert url_filters.judge_urls(pages.limit(0), url_filters.rule_table(spark)).count() == 0


def test_rules_that_share_a_hash_prefix_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(url_filters, "PREFIX_DIGITS", 0)  # every rule shares it
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(URLS)], "page_id long, url string")
    twice = url_filters.rule_table(spark, [*RULES, *RULES])
    judged = url_filters.judge_urls(pages, twice).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged} == {i: plain_verdict(u) for i, u in enumerate(URLS)}


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><h1>My Site</h1><a href=x>Home</a></header>
<div class="cookie-notice"><p>We use cookies on this site to do many things. Please accept them all.</p></div>
<div id=content><h2>Big &amp; new</h2><p>Some long text of the article with
 many words, and more words, that go on and on.</p><p>Ok.</p><script>var a = "</p>";</script>
<div class="ad-slot">Buy our great product now, it is the very best product ever.</div><p>Another long paragraph &lt;here&gt;
with&nbsp;words and a <a href=y>link</a> in it.</p></div>
<aside class=sidebar><p>Related stories that are long and have many words in them, really many words.</p></aside>
<section id="comments"><article class=comment><p>I think this is a great article and I want to say many words.</p></article></section>
<footer>&copy; 2020</footer></body>"""


def test_main_text_leaves_boilerplate_out():
    assert html_extraction.main_text(PAGE).split("\n") == [
        "Big & new",
        "Some long text of the article with many words, and more words, that go on and on.",
        "Ok.",
        "Another long paragraph <here> with words and a link in it.",
    ]


def test_linked_headlines_references_and_telling_names():
    text = "The boats came home late in the evening, and the harbour was quiet again."
    assert html_extraction.main_text(f"<article><h1><a href=x>Boats come home</a></h1><p>{text}</p></article>") == f"Boats come home\n{text}"
    sources = "<ul><li><a href=a>Harbour log of the year</a></li><li><a href=b>Weather report</a></li></ul>"
    assert html_extraction.main_text(f"<article><p>{text}</p>{sources}</article>") == f"{text}\nHarbour log of the year\nWeather report"
    for name in ("post comment-count-3", "social-article", "entry comments-open", "article share"):
        assert html_extraction.main_text(f'<div class="{name}"><p>{text}</p></div>') == text
    for name in ("comments-area", "main-menu", "article-sidebar", "comment-content", "post-ad"):
        assert html_extraction.main_text(f'<div class="{name}"><p>Log in here</p></div><article><p>{text}</p></article>') == text


def test_articles_inside_named_wrappers_and_forms_are_kept():
    text = "The boats left the harbour early and came home late in the evening."
    article = f"<article><header class='entry-header'><h1>Boats</h1></header><p>{text}</p><p>{text}</p></article>"
    for before, after in [
        ("<div class='layout has-sidebar'>", "</div>"), ("<div class='layout sidebar-right'>", "</div>"), ("<div id=ad-layout>", "</div>"),
        ("<form id=aspnetForm>", "</form>"), ("<div><form>", "</form></div>"),
    ]:
        assert html_extraction.main_text(f"<body>{before}{article}{after}</body>") == f"Boats\n{text}\n{text}"
        named = article.replace("article", "div").replace("<div>", "<div id=content>", 1)
        if "ad-" not in before:
            assert html_extraction.main_text(f"<body>{before}{named}{after}</body>") == f"Boats\n{text}\n{text}"
    assert html_extraction.main_text(f"<body><form id=aspnetForm><div><p>{text}</p></div></form></body>") == text
    assert html_extraction.main_text(f"<div class=comments>{article}</div><aside>{article}</aside>") == ""
    long = " ".join([text] * 4)
    assert html_extraction.main_text(f"<article><p>{text}</p><div class=share>{long}</div><p>{text}</p></article>") == f"{text}\n{long}\n{text}"


def test_self_closed_and_unclosed_elements_hide_no_text():
    text = "The boats left the harbour early and came home late in the evening."
    for tag in ("svg", "object", "select", "noscript", "template", "iframe"):
        closed = f"<{tag} class=x><{tag}>not shown</{tag}>not shown</{tag}>"
        for icon in (f'<{tag} class="icon"/>', f"<{tag}>", closed):
            assert html_extraction.main_text(f"<body>{icon}<article><p>{text}</p>{closed}<p>{text}</p></article>") == f"{text}\n{text}"
    for tag in ("script", "style", "textarea"):
        assert html_extraction.main_text(f"<article><p>{text}</p><{tag}><p>{text}</p></article>") == text


def test_minimum_cut_matches_all_labellings():
    rng = random.Random(8)
    for _ in range(200):
        size = rng.randint(1, 8)
        prices = [rng.randint(-9, 9) for _ in range(size)]
        edges = [(i, j, rng.randint(0, 6)) for i in range(size) for j in range(i) if rng.random() < 0.5]

        def cost(side, prices=prices, edges=edges):
            labels = sum(abs(p) for p, s in zip(prices, side, strict=True) if (p > 0) != s and p)
            return labels + sum(c for i, j, c in edges if side[i] != side[j])

        least = min(map(cost, itertools.product([False, True], repeat=size)))
        assert cost(html_extraction.source_side(prices, edges)) == least


def test_extraction_takes_odd_pages(spark):
    long = "<article>" + "<p>some words here</p>" * 20_000 + "</article>"
    rows = [(1, "u", None), (2, None, ""), (None, "u", "<p>a<b"), (4, "u", long), (4, "u", long), (5, "u", "&lt;" + "<a '" * 5000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = html_extraction.extract_text(pages).collect()
    assert len(got) == len(rows) and [r.n_chars for r in got if r.page_id == 4] == [20_000 * 16 - 1] * 2
    assert all(r.text == "" for r in got if r.page_id in (1, 2))
    assert html_extraction.extract_text(pages.limit(0)).count() == 0


def test_components_reach_the_smallest_node(spark):
    rng = random.Random(6)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(rng.randint(300, 400), rng.randint(300, 400)) for _ in range(70)] + [(5, 5)]
    label = {n: n for pair in links if pair[0] != pair[1] for n in pair}
    for _ in label:
        for a, b in links:
            if a != b:
                label[a] = label[b] = min(label[a], label[b])
    got = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len(label) and {r.node: r.component for r in got} == label


def odd_vectors(spark, rows):
    extra = [(9001, None), (9002, []), (9003, [0.0] * 8), (9004, [float("nan")] + [1.0] * 7), (9005, [None] + [1.0] * 7), (None, rows[0][1]), (9006, [1.0, 2.0])]
    return spark.createDataFrame(rows + extra, "vec_id long, embedding array<float>").selectExpr("*", "1 as n_links", "2 as score"), extra


def test_similar_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(30, 8))
    points = np.repeat(centers, 12, axis=0) * rng.uniform(0.5, 2, (360, 1)) + rng.normal(size=(360, 8)) * 0.12
    points[5] = points[3]
    vectors, extra = odd_vectors(spark, [(i, [float(x) for x in np.float32(p)]) for i, p in enumerate(points)])
    got = {r.vec_id: r for r in embedding_dedup.similar_vectors(vectors).collect() if r.vec_id is not None}
    unit = np.float32(points).astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    found = np.array([got[i].n_links for i in range(len(points))])
    assert (found <= links).all() and found.sum() >= 0.95 * links.sum()
    assert all(got[i].component_id <= i and got[i].kept == (got[i].component_id == i) for i in range(len(points)))
    assert all(got[i].n_links == 0 and got[i].kept for i, _ in extra if i)
    assert embedding_dedup.similar_vectors(vectors.limit(0)).count() == 0


def test_top_products_match_all_products(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "CELL_ROWS", 64)  # several cells, some of them cut
    rng = np.random.default_rng(5)
    points = np.concatenate([rng.normal(size=(250, 8)) * 0.2, np.round(rng.normal(size=(150, 8))) * 0.1 + 3])
    vectors, _ = odd_vectors(spark, [(i, [float(x) for x in np.float32(p)]) for i, p in enumerate(points)])
    whole = np.floor(np.float32(points).astype(float) * 64)
    whole = np.concatenate([whole, np.zeros((3, 8))])
    ids = [*range(400), 9002, 9003, 9006]  # empty, zero and short vectors count as filled up with zeros
    whole[-1, :2] = [64, 128]
    scores = whole @ whole.T
    expected = set()
    for k in range(0, 400, 20):
        order = sorted((-scores[k, j], ids[j]) for j in range(len(ids)) if j != k)[:20]
        expected |= {(k, n + 1, i, int(-s)) for n, (s, i) in enumerate(order)}
    got = topk_search.top_products(vectors, vectors.where("vec_id % 20 = 0 and vec_id < 9000")).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert topk_search.top_products(vectors.limit(0), vectors.limit(0)).count() == 0
    assert topk_search.top_products(vectors.limit(3), vectors.where("vec_id = 20")).count() == 3


def test_queries_close_together_are_solved_in_parts(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "CELL_ROWS", 64)
    solve = topk_search.best_of_group

    def bounded(queries, data, width, top):
        assert queries.num_rows <= 128 and (data.num_rows or not queries.num_rows)
        return solve(queries, data, width, top)

    monkeypatch.setattr(topk_search, "best_of_group", bounded)
    rng = np.random.default_rng(7)
    points = np.concatenate([np.full((300, 4), 2.0) + rng.integers(0, 2, (300, 4)) / 64, rng.integers(-64, 64, (100, 4)) / 64])
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    scores = (points * 64) @ (points * 64).T
    expected = set()
    for k in range(400):
        order = sorted((-scores[k, j], j) for j in range(400) if j != k)[:5]
        expected |= {(k, n + 1, j, int(-score)) for n, (score, j) in enumerate(order)}
    got = topk_search.top_products(vectors, vectors, top=5).collect()
    assert {tuple(row) for row in got} == expected and len(got) == len(expected)
