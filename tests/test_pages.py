import pyarrow as pa
from pyspark.sql import functions as F

from quarry.functions.html import parse_catalog_page
from quarry.operators import pages as pg

HOST = "https://shop.example/"

INDEX = """<html><body><div class="side_categories"><ul class="nav"><li>
<a href="catalogue/all/index.html">All</a>
<ul>
 <li><a href="catalogue/a/page-1.html">
     Alpha &amp; Co </a></li>
 <li><a href="catalogue/b/page-1.html">Beta</a></li>
 <li><a href="catalogue/c/page-1.html">Gamma</a></li>
</ul></li></ul></div></body></html>"""


def card(title, price="£1.00", rating="Three", avail="In stock"):
    parts = ['<article class="product_pod">']
    if rating is not None:
        parts.append(f'<p class="star-rating {rating}"><i></i></p>')
    parts.append(f'<h3><a href="x.html" title="{title}">short</a></h3>')
    if price is not None:
        parts.append(f'<p class="price_color">{price}</p>')
    if avail is not None:
        parts.append(f'<p class="instock availability"><i></i>\n   {avail}\n</p>')
    parts.append("</article>")
    return "\n".join(parts)


def listing(cards, next_href=None):
    pager = f'<ul class="pager"><li class="next"><a href="{next_href}">next</a></li></ul>' if next_href else ""
    return "<html><body><ol>" + "".join(cards) + "</ol>" + pager + "</body></html>"


def test_parser_reads_links_in_sidebar_order_without_the_outer_link():
    out = parse_catalog_page(HOST + "index.html", INDEX)
    assert [(l["pos"], l["name"], l["href"]) for l in out["links"]] == [
        (1, "Alpha & Co", "catalogue/a/page-1.html"), (2, "Beta", "catalogue/b/page-1.html"),
        (3, "Gamma", "catalogue/c/page-1.html")]


def test_parser_cards_fields_and_incomplete_cards():
    html = listing([card("T &quot;1&quot;"), card("No price", price=None), card("No rating", rating=None),
                    card("Café", price="Â£2.50")], "page-2.html")
    out = parse_catalog_page(HOST + "catalogue/a/page-1.html", html)
    cards = out["cards"]
    assert [c["title"] for c in cards] == ['T "1"', "No price", "No rating", "Café"]
    assert cards[0]["price"] == "£1.00" and cards[0]["availability"] == "In stock" and cards[0]["complete"]
    assert cards[1]["price"] is None and not cards[1]["complete"]
    assert cards[2]["star_rating"] is None and cards[2]["complete"]
    assert cards[3]["price"] == "Â£2.50"
    assert out["next_url"] == HOST + "catalogue/a/page-2.html"


def test_parser_keeps_a_card_cut_short():
    html = listing([card("Whole"), card("Cut")])[:-120]
    out = parse_catalog_page(HOST + "p.html", html)
    assert [c["title"] for c in out["cards"]] == ["Whole", "Cut"]
    assert not out["cards"][1]["complete"]


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, fetched_at timestamp, http_status int, "
                                       "content_type string, body binary")


def test_fetch_status_and_decoding(spark):
    import datetime as dt
    t = dt.datetime(2026, 1, 1)
    latin = "<p>caf\xe9</p>".encode("latin-1")
    rows = [(1, HOST + "a", t, 503, None, b""), (2, HOST + "a", t + dt.timedelta(hours=1), 200, None, b"ok"),
            (3, HOST + "b", t, 200, "text/html; charset=utf-8", latin),
            (4, HOST + "c", t, 200, None, b"x"), (5, HOST + "c", t + dt.timedelta(days=1), 404, None, b"")]
    pages = _pages(spark, rows)
    status = {r.url: (r.page_id, r.fetches, r.usable) for r in pg.fetch_status(pages).collect()}
    assert status == {HOST + "a": (2, 2, True), HOST + "b": (3, 1, True), HOST + "c": (5, 2, False)}
    dec = {r.url: (r.charset, r.html) for r in pg.usable_pages(pages).collect()}
    assert dec[HOST + "b"] == ("iso-8859-1", "<p>café</p>") and dec[HOST + "a"] == ("utf-8", "ok")


def test_walk_stops_at_cycles_and_unusable_pages(spark):
    import datetime as dt
    t = dt.datetime(2026, 1, 1)
    a1, a2, a3 = (HOST + f"catalogue/a/page-{i}.html" for i in (1, 2, 3))
    b1, b2 = HOST + "catalogue/b/page-1.html", HOST + "catalogue/b/page-2.html"
    rows = [
        (1, HOST + "index.html", t, 200, None, INDEX.encode()),
        (2, a1, t, 200, None, listing([card("a1")], "page-2.html").encode()),
        (3, a2, t, 200, None, listing([card("a2")], "page-3.html").encode()),
        (4, a3, t, 200, None, listing([card("a3")], "page-1.html").encode()),   # links back to the start
        (5, b1, t, 200, None, listing([card("b1")], "page-2.html").encode()),
        (6, b2, t, 404, None, b""),
    ]
    pages = _pages(spark, rows)
    status = pg.fetch_status(pages)
    parsed = pg.parse_pages(pg.usable_pages(pages, status))
    starts = pg.category_links(parsed).select("index_url", F.col("pos").alias("category_pos"), "category_name",
                                              F.col("category_url").alias("url"))
    visited, stops = pg.pagination_walk(starts, pg.next_links(parsed), status)
    got = sorted((r.category_pos, r.page_no, r.url) for r in visited.collect())
    assert got == [(1, 1, a1), (1, 2, a2), (1, 3, a3), (2, 1, b1)]
    st = sorted((r.category_pos, r.page_no, r.reason) for r in stops.collect())
    assert st == [(2, 2, "unusable"), (3, 1, "missing")]


def test_parsed_pages_leave_in_small_parts():
    """However many pages arrive at once."""
    page = "<article class='product_pod'><h3><a title='A'>A</a></h3></article>"
    n = 1000
    batch = pa.record_batch({"url": [f"http://a/{i}.html" for i in range(n)], "html": [page] * n, "is_index": [False] * n})
    parts = list(pg._parse_batches(iter([batch])))
    assert sum(map(len, parts)) == n and max(map(len, parts)) <= pg.PAGES_AT_ONCE
    assert parts[-1].to_pylist()[-1]["cards"][0]["title"] == "A"
