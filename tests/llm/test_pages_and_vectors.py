"""Archives, page texts and vector searches against plain versions."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np

from tripscope.llm import main_text, neighbours, topk, vectors, warc


def test_archives_round_trip(spark, out_dir):
    long, other = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 9, "x" * 100
    rows = [(5, "http://a.example/x?y#z", long), (2, "http://b.example", long), (9, None, long), (1, "u v", "short"), (3, "u", "short"),
            (4, "u", None), (None, "u", other), (7, "u", other), (7, "u", other), (8, "u", "")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{out_dir}/w")
    captures = warc.assemble_captures(warc.read_records(spark, f"{out_dir}/w"))
    first = {long: 2, other: 7}
    want = Counter()
    for page_id, _, page in rows:
        data = (page or "").encode()
        to = first.get(page)
        revisit = to is not None and page_id != to
        want[page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", to if revisit else None] += 1
    got = warc.capture_digests(captures).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert Counter(map(tuple, got.collect())) == want
    assert captures.where("request IS NULL OR metadata IS NULL").count() == 0
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{out_dir}/none")
    assert warc.read_records(spark, f"{out_dir}/none").count() == 0


def test_main_text_leaves_out_what_surrounds_it(spark):
    page = ("<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><ul><li>Menu</ul></nav>"
            "<article><h1>Title &amp; more</h1><p><b>Bo</b>ld,<br>then  text<script>var t='</p>'</script><!-- <p>no --><p>5 < 6"
            "<aside>Aside</aside><div class='ad box'>Buy<div>now</div></div><form><input>Send</form><p>End.</p>"
            "<section id=comments><p>First!</section></article><footer>Foot</footer></body></html>")
    rows = [(1, "http://h.example/1", page), (2, "http://h.example/2", page.replace("End", "Fin")), (3, None, None), (4, "x", ""),
            (5, "http://i.example/", "<body><nav>Menu</nav><p>No article</p></body>"), (None, "http://h.example/3", "plain"), (1, "http://h.example/1", page)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    text = "Title & more Bold, then text 5 < 6 End."
    assert Counter((r.page_id, r.text) for r in got) == Counter(
        [(1, text), (1, text), (2, text.replace("End", "Fin")), (3, ""), (4, ""), (5, "No article"), (None, "plain")])
    assert main_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def _texts(spark, pages):
    rows = [(n, f"http://h.example/{n}", page) for n, page in enumerate(pages)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in got.orderBy("page_id").collect()]


def test_main_text_leaves_out_what_the_pages_of_a_host_repeat(spark):
    own = [f"Story {n} tells of place {n} and of nothing else." for n in range(5)]
    page = "<body><article><div class=x1>Read us daily</div><p>{}</p><p>{}</p></article></body>"
    assert _texts(spark, [page.format(text, "Once" if n else "Twice") for n, text in enumerate(own)]) == [
        f"{own[0]} Twice", *own[1:]]
    assert _texts(spark, [page.format(own[0], "Once")] * 4) == [f"Read us daily {own[0]} Once"] * 4  # copies of an article


def test_main_text_goes_on_after_a_nested_article(spark):
    page = "<article>One<article>Two</article>Three<article class='comment'>No</article><p>Four</article><p>Outside"
    assert _texts(spark, [page]) == ["One Two Three Four"]


def test_main_text_keeps_articles_in_parts_with_telling_names(spark):
    assert _texts(spark, [
        "<body class='right-sidebar'><div class='has-sidebar sidebar'><article>One</article></div>",
        "<article><h2 id='related-work'>Two</h2><section id='search-methods'>Three</section></article>",
        "<article><p class='notice'>No<p>Four<ul><li class='ad'>No<li>Five</ul></article>",
        "<article>Six</article><section class='comments'><article>No</article></section>",
    ]) == ["One", "Two Three", "Four Five", "Six"]
    page = "<article><p>The story of place {0} is told here.</p><div class='related-posts'>Also {0}</div></article>"
    assert _texts(spark, [page.format(n) for n in range(4)]) == [f"The story of place {n} is told here." for n in range(4)]


def _table(spark, values):
    rows = [(n, v) for n, v in enumerate(values.tolist())]
    odd = [(None, rows[0][1]), (9001, None), (9002, [None] * 8), (9003, [float("nan")] * 8), (9004, [float("inf")] * 8), rows[3]]
    return vectors.usable_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))


def _best(values, query, k):
    scores = values @ values[query]
    return [(int(n), float(scores[n])) for n in np.lexsort((np.arange(len(values)), -scores)) if n != query][:k]


def test_exact_search_equals_all_products(spark):
    values = np.random.default_rng(1).integers(-9, 9, (3000, 8)).astype("f8")
    values[100:900] = values[100]  # a very common vector
    table = _table(spark, values)
    got = {}
    for r in topk.largest_products(table, table.where("id % 100 = 0"), 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == {n: _best(values, n, 5) for n in range(0, 3000, 100)}
    few = table.where("id < 3")
    assert topk.largest_products(few, few, 5).count() == 6 and topk.largest_products(few.where("false"), few, 5).count() == 0


def test_approximate_search_finds_nine_in_ten(spark):
    values = np.random.default_rng(2).standard_normal((6000, 8))
    values /= np.linalg.norm(values, axis=1, keepdims=True)
    table = _table(spark, values)
    got = neighbours.nearest_neighbours(table, table.where("id % 50 = 0"), 20).collect()
    found = {(r.query_id, r.vec_id) for r in got}
    want = {(n, v) for n in range(0, 6000, 50) for v, _ in _best(values, n, 20)}
    assert len(found & want) >= 0.9 * len(want) and len(got) == len(found)
    assert all(abs(r.score - values[r.query_id] @ values[r.vec_id]) < 1e-12 for r in got)
    few = table.where("id < 3")
    assert neighbours.nearest_neighbours(few, few, 20).count() == 6


def test_queries_that_meet_too_few_vectors_are_compared_with_all(spark):
    values = np.random.default_rng(3).standard_normal((700, 8))
    table = _table(spark, values)
    got = neighbours.nearest_neighbours(table, table.where("id < 3"), 690).collect()
    ranked = {n: [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == n] for n in range(3)}
    assert ranked == {n: [v for v, _ in _best(values, n, 690)] for n in range(3)}


def test_a_larger_table_is_seen_in_smaller_part():
    shares = []
    for rows in (2000, 50000):
        values = np.random.default_rng(4).standard_normal((rows, 16))
        tables = neighbours.Tables(values[:4096], 20, rows)
        row, bucket = tables.probes(values[:100])
        sizes = np.bincount(tables.buckets(values).ravel(), minlength=neighbours.TABLES * len(tables.slots))
        shares.append(np.bincount(row, sizes[bucket]).mean() / rows)
    assert shares[1] < 0.8 * shares[0]


def test_neither_vectors_nor_queries_are_sent_whole_to_all_executors(spark):
    rows = spark.range(40).selectExpr("id % 2 AS key", "0D AS place", "id", "array(1D * id, 2D) AS vector")
    blocks = vectors.in_blocks(rows, 8)
    best = vectors.best_in_blocks(blocks, blocks, 3)
    assert "Broadcast" not in best._jdf.queryExecution().executedPlan().toString()
    assert [r.vec_id for r in best.where("query_id = 2").orderBy("rank").collect()] == [38, 36, 34]


def test_a_query_enters_a_region_once_for_all_its_buckets():
    bucket = np.array([0, 31, 32, 5, 70, 64])
    row, region, bits = neighbours._in_regions(np.array([0, 0, 0, 1, 1, 1]), bucket)
    assert list(zip(row, region, bits)) == [(0, 0, 2.0 ** 31 + 1), (0, 1, 1.0), (1, 0, 32.0), (1, 2, 65.0)]
    assert [list(neighbours._visited(bits, low, low)) for low in (0.0, 31.0)] == [[True, True, False, True], [True, False, False, False]]
