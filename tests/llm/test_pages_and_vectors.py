"""Operators on web pages and vectors: small invented rows against brute force."""

import random

import numpy as np
from pyspark.sql import functions as F

from starwright.llm import exact_search, html_text, posting_lists, urls

PAGES = "page_id long, url string, html string, text string, host string"
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}


def pages(spark, rows):
    return spark.createDataFrame([(i, u, h, "x", "y") for i, (u, h) in enumerate(rows)], PAGES)


def test_longest_rule_wins_and_odd_urls_have_no_host(spark):
    rows = [("http://WWW.Example.com/en/1?q", "com"), ("http://m.example.com/en/1#x", "example.com/en/"),
            ("https://example.com", None), ("ftp://shop.example.com/fr", "com/"), (None, None), ("no url", None),
            ("http://badexample.net/es/", "net/es/"), ("http://x.org/a://b/c", None)]
    found = urls.judge_urls(pages(spark, [(u, None) for u, _ in rows]), RULES).orderBy("page_id").collect()
    assert [r.rule for r in found] == ["www.example.com/en/", *(rule for _, rule in rows[1:])]
    assert [(r.host, r.path) for r in found] == [
        ("www.example.com", "/en/1"), ("m.example.com", "/en/1"), ("example.com", ""), ("shop.example.com", "/fr"),
        ("", ""), ("", ""), ("badexample.net", "/es/"), ("x.org", "/a://b/c")]
    assert [r.verdict for r in found] == ["allow", "block", "allow", "allow", "allow", "allow", "block", "allow"]
    assert urls.judge_urls(pages(spark, []), RULES).count() == 0


def test_trust_follows_links_and_distrust_runs_against_them(spark):
    link = lambda *hosts: "".join(f'<a class="x" href="https://{h}/p">t</a>' for h in hosts)
    found = {r.host: r for r in urls.judge_urls(pages(spark, [
        ("http://good.com/", link("neutral.org")), ("http://neutral.org/", None),
        ("http://farm.org/", link("BAD.net", "bad.net")), ("http://bad.net/es/", link("bad.net"))]),
        RULES, threshold=0.3).collect()}
    assert found["neutral.org"].trust > 0.5 and found["neutral.org"].distrust == 0
    assert found["farm.org"].distrust > 0.5 and found["farm.org"].verdict == "block"
    assert found["neutral.org"].verdict == "allow"


def test_template_lines_go_and_article_lines_stay(spark):
    frame = "<p>Site name</p><div>{}</div><p>All rights</p>"
    article = ("<head><title>T</title></head><nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>One<br>two "
               "<b>th</b>ree<aside>ad</aside><div class='comments'>Nice!</div></article><footer>f</footer>")
    rows = [("http://a.org/1", frame.format("first")), ("http://a.org/2", frame.format("second")),
            ("http://b.org/x", article), ("http://b.org/y", article), ("http://c.org/", frame.format("alone")),
            (None, "<p>no url"), ("http://a.org/3", None), ("http://a.org/4", ""),
            ("http://d.org/", "<script>var t='</p>'</script>ok <!-- no --> &eacute;<style>x</style>")]
    found = html_text.main_text(pages(spark, rows)).orderBy("page_id").collect()
    assert [r.text for r in found] == ["first", "second", "A & B One two three", "A & B One two three",
                                       "Site name alone All rights", "no url", "", "", "ok é"]
    assert all(r.n_chars == len(r.text) for r in found)
    assert html_text.main_text(pages(spark, [])).count() == 0


def test_copies_and_editions_of_a_page_keep_their_text(spark, monkeypatch):
    monkeypatch.setattr(html_text, "_STRETCH", 2)
    page = lambda *lines: "".join(f"<p>{t}</p>" for t in ("Our site", *lines, "All rights reserved"))
    story = [f"Sentence {i} of a story that is told at some length." for i in range(6)]  # invented
    other = "Quite another page, about the weather of the coming week and the one after it."
    rows = [("http://a.b/x?s=1", page(*story)), ("http://a.b/x?s=2", page(*story)),
            ("http://a.b/x/new", page(*story[:5], "A changed end.")), ("http://a.b/y", page(other)),
            ("http://c.d/1", page(*story)), ("http://c.d/2", page(*story))]
    table = pages(spark, rows)
    repeated = spark.createDataFrame([(3, "http://a.b/z", page("Same id, other text, long enough to stand alone."),
                                       "x", "y")] * 2, PAGES)
    found = html_text.main_text(table.union(repeated)).collect()
    texts = {}
    for r in found:
        texts.setdefault(r.page_id, []).append(r.text)
    whole = " ".join(story)
    assert texts[0] == texts[1] == [whole] and texts[2] == [" ".join(story[:5]) + " A changed end."]
    assert sorted(texts[3]) == [other] + ["Same id, other text, long enough to stand alone."] * 2
    assert texts[4] == texts[5] == [f"Our site {whole} All rights reserved"]  # nothing else to compare with


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(5)
    for _ in range(300):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(12))] for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        for bits in (1 << 31, 4):
            shared = html_text.shared_lines(a, b, bits)
            rest = iter(b)
            assert len(shared) == table[-1, -1] and all(a[i] in rest for i in shared)


def vectors(spark, seed=6):
    """Random directions and lengths, tight clusters, many copies of one vector, and odd rows."""
    rng = np.random.default_rng(seed)
    x = np.vstack([rng.normal(size=(300, 8)) * rng.uniform(0.1, 3, (300, 1)),
                   rng.normal(size=(3, 8)).repeat(60, 0) + rng.normal(size=(180, 8)) * 0.02,
                   np.tile(rng.normal(size=8), (150, 1))]).astype(np.float32)
    rows = [(int(i), v.tolist(), 1.0) for i, v in zip(rng.permutation(len(x)), x)]
    odd = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] * 8]
    rows += [(len(x) + i, v, 1.0) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score double")
    return df, {i: np.array(v, float) for i, v, _ in rows[:len(x)]}


def best(own, every, k):
    ids = np.array(sorted(own))
    m = np.stack([own[i] for i in ids])
    for q in ids[ids % every == 0]:
        scores = m @ own[q]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        yield from ((int(q), n + 1, int(ids[i]), scores[i]) for n, i in enumerate(order))


def test_exact_search_matches_brute_force(spark):
    df, own = vectors(spark)
    want = list(best({i: np.floor(v * 1024) for i, v in own.items()}, 10, 10))
    got = exact_search.exact_top_k(df, 10, rows_per_bucket=64, rows_per_query_block=16)
    assert sorted(map(tuple, got.collect())) == want
    assert exact_search.exact_top_k(df.where("vec_id < 4"), 2).count() == 6
    assert exact_search.exact_top_k(df.limit(0), 10).count() == 0


def test_nearest_vectors_are_nearly_all_found(spark):
    df, own = vectors(spark)
    df = df.union(spark.createDataFrame([(9000, [0.0] * 8, 1.0)], df.schema))
    got = {(r.query_id, r.vec_id): r.score for r in posting_lists.nearest_vectors(df, 5, list_rows=64).collect()}
    want = {(q, v): s for q, _, v, s in best(own, 5, 20)}
    floor = {q: min(s for (p, _), s in want.items() if p == q) for q, _ in want}
    assert len(got) == len(want)
    assert all(abs(s - own[q] @ own[v]) < 1e-9 for (q, v), s in got.items())
    assert np.mean([s >= floor[q] - 1e-9 for (q, _), s in got.items()]) >= 0.9
    assert posting_lists.nearest_vectors(df.limit(0), 5).count() == 0
    assert posting_lists.nearest_vectors(df.where(F.col("vec_id").isin(0, 5)), 5).count() == 2


def test_more_lists_are_read_where_neighbours_are_spread_over_many(spark):
    x = np.random.default_rng(8).normal(size=(8000, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {(r.query_id, r.vec_id) for r in posting_lists.nearest_vectors(df, 40, list_rows=16).collect()}
    want = {(q, v) for q, _, v, _ in best(dict(enumerate(x)), 40, 20)}
    assert len(got & want) >= 0.95 * len(want)


def test_repeated_rows_take_no_place_among_the_neighbours(spark):
    df, own = vectors(spark)
    many = df.withColumn("again", F.explode(F.sequence(F.lit(1), F.lit(12)))).drop("again")
    want = list(best({i: np.floor(v * 1024) for i, v in own.items()}, 10, 10))
    assert sorted(map(tuple, exact_search.exact_top_k(many, 10).collect())) == want
    found = posting_lists.nearest_vectors(many, 10).groupBy("query_id").count().collect()
    assert {r["count"] for r in found} == {20}
