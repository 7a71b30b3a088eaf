"""Field extraction from stored pages.  Every page here is made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from pressoir.functions import html as H
from pressoir.operators.pages import flat_map_pages, strings
from pressoir.plans import adverts, scrapers

ADVERT = """<html><head><script>var t="</p><div class=\\"bold italic mB10\\">x</div>";</script></head>
<body><div class="mB10 italic bold">
  Garage  Lenoir </div><div class="versionTxt txt">  zola r130 elite
 edition une  ELITES</div>
<ul><li>Year <span class="clearPhone lH35"> 2019 </span><li>Km <span class="lH40 clearPhone">12 345 km</span></ul>
<strong class="sizeD">9 990,50 &euro;</strong><div class="phoneNumber1"> 06 11 22 33 44 07 00 11 22 33 </div>
<!-- <strong class="sizeD">1</strong> --></body></html>"""

LISTING = """<html><script>var s="<span class='numAnn'>99</span>";</script><body>
<div><span class="numAnn"> 33 </span></div>
<a class="ann linkAd" href="/annonce-1.html">1</a><a class="linkAd" href="/x.html">no</a>
<a class="linkAd ann" href="/annonce-2.html?a=1&amp;b=2">2</a><a class="linkAd ann">no href</a>
<a class="linkAd ann" href="/annonce-1.html">again</a></body></html>"""


def test_tree_handles_unclosed_tags_scripts_and_comments():
    doc = H.parse("<p>a<p>b<ul><li>x<li>y</ul><table><tr><td>1<td>2<tr><td>3</table><!-- <a href=z> -->")
    assert [n.text() for n in H.find_all(doc, H.Match("li"))] == ["x", "y"]
    assert [n.text() for n in H.find_all(doc, H.Match("td"))] == ["1", "2", "3"]
    assert H.find_all(doc, H.Match("a")) == []
    assert H.parse(None).children == []


def test_odd_markup_loses_no_links():
    doc = H.parse("<a href=/1>a</a><![foo bar><a href=/2 href=/3>b</a><![CDATA[x]]><a href=/4>c</a><!broken")
    assert [a.attrs["href"] for a in H.find_all(doc, H.Match("a"))] == ["/1", "/2", "/4"]


def test_a_page_that_cannot_be_read_is_named(spark):
    def fail(page):
        raise RuntimeError("made up for the test")
    pages = spark.createDataFrame([(7, "<p>")], "page_id long, html string")
    with pytest.raises(Exception, match="cannot read the page with {'page_id': 7}"):
        flat_map_pages(pages, fail, strings("x"), ["page_id"]).collect()


def _pages(spark, tables_dir, name, html, **extra):
    row = {"page_id": 1, "url": "https://autos.example.test/annonce-9.html", "region": "R1",
           "fetched_at": dt.datetime(2024, 1, 1), "html": html, "page_no": 1}
    row.update(extra)
    df = spark.createDataFrame([row])
    return tables_dir(df, name)


def test_advert_record_fields(spark, tables_dir):
    base = _pages(spark, tables_dir, "advert_pages", ADVERT)
    r = adverts.advert_records(spark, base).first()
    assert (r["seller"], r["year"], r["km"], r["price"], r["phone"]) == (
        "Garage", 2019, 12345, 999050, "0611223344/0700112233")
    trims = sorted(x["trim"] for x in adverts.advert_trim_levels(spark, base).collect())
    assert trims == ["EDITION UNE", "ELITE"]


def test_missing_fields_give_null(spark, tables_dir):
    base = _pages(spark, tables_dir, "advert_pages", "<html><body><div class='phoneNumber1'>n/a</div>")
    r = adverts.advert_records(spark, base).first()
    assert (r["seller"], r["year"], r["km"], r["price"], r["phone"]) == (None, None, None, None, None)


def test_listing_links_and_pagination(spark, tables_dir):
    url = "https://autos.example.test/listing?model=Z&page=1&region=R1"
    base = _pages(spark, tables_dir, "listing_pages", LISTING, url=url)
    links = [(r["pos"], r["href"]) for r in adverts.listing_links(spark, base).orderBy("pos").collect()]
    assert links == [(1, "/annonce-1.html"), (2, "/annonce-2.html?a=1&b=2"), (3, "/annonce-1.html")]
    pages = sorted((r["page_no"], r["url"]) for r in adverts.pagination_urls(spark, base).collect())
    assert [p for p, _ in pages] == [1, 2, 3]
    assert pages[2][1] == "https://autos.example.test/listing?model=Z&page=3&region=R1"


def test_zero_and_exact_multiple_counts(spark, tables_dir):
    html = "<span class='numAnn'>{}</span>"
    rows = [{"page_id": i, "url": f"https://autos.example.test/listing?page=1&region=R{i}", "region": f"R{i}",
             "page_no": 1, "fetched_at": dt.datetime(2024, 1, 1), "html": html.format(c)}
            for i, c in enumerate([0, 32, "n/a"])]
    base = tables_dir(spark.createDataFrame(rows), "listing_pages")
    got = sorted((r["region"], r["page_no"]) for r in adverts.pagination_urls(spark, base).collect())
    assert got == [("R1", 1), ("R1", 2)]


def test_latest_fetch_wins_whatever_the_row_order(spark, tables_dir):
    rows = [{"page_id": pid, "url": "https://autos.example.test/annonce-1.html", "region": reg,
             "fetched_at": dt.datetime(2024, 1, day), "html": f"<strong class='sizeD'>{price} €</strong>"}
            for pid, reg, day, price in [(3, "A", 5, 100), (1, "B", 9, 200), (2, "C", 9, 300), (4, "D", 1, 400)]]
    base = tables_dir(spark.createDataFrame(rows), "advert_pages")
    r = adverts.latest_advert_per_url(spark, base).first()
    assert (r["page_id"], r["region"], r["price"]) == (2, "C", 300)


def test_offers_repositories_and_quotes(spark, tables_dir):
    offers = ("<div class='rouge'><span class='striped_price'>\n- 25%\n</span></div>"
              "<div class='rouge'><span class='striped_price'>-25%</span></div>"
              "<div class='rouge'>banner</div><div class='x rouge'><span class='striped_price'> - 7 % </span></div>")
    base = tables_dir(spark.createDataFrame([(1, "https://shop.example.test/l?c=1700104&p=1", offers)],
                                            "page_id long, url string, html string"), "offer_pages")
    got = [(r["pos"], r["brand"], r["pct"]) for r in scrapers.discount_offers(spark, base).orderBy("pos").collect()]
    assert got == [(1, "dunmar", 25), (2, "dunmar", None), (3, "dunmar", 7)]
    best = scrapers.best_discount_per_brand(spark, base).collect()
    assert [(r["brand"], r["best_pct"], r["offers"]) for r in best] == [("dunmar", 25, 2)]

    repos = ("<div class='repo-list'><ul><li><h3><a href='/o/a'> alpha </a></h3>"
             "<span itemprop='programmingLanguage'> Go </span><a href='/o/a/stargazers'> 1,234 </a></li>"
             "<li><h3><a href='/o/b'>beta</a></h3></li></ul></div>")
    base = tables_dir(spark.createDataFrame([(1, "u", repos)], "page_id long, url string, html string"),
                      "repo_pages")
    got = [tuple(r) for r in scrapers.repository_records(spark, base).orderBy("pos").collect()]
    assert got == [(1, 1, "alpha", "Go", 1234), (1, 2, "beta", "unknown", 0)]

    quote = ("<span style='font-size: 23px;'>\n 12.5 \n</span><span class='valueContentPercent'>(-1.25%)</span>"
             "<table class='dataTable'><tr class='stripe'><td>S</td><td class='data'>1</td>"
             "<td class='data'>63,533.90</td></tr></table><div><strong>% Shares Owned:</strong><span>45.87%</span></div>"
             "<table><tr><td>Dividend Yield</td><td>6.27</td><td>2.02</td></tr></table>")
    base = tables_dir(spark.createDataFrame([(1, "https://q.example.test/m/ABC.PX", dt.datetime(2024, 1, 1), quote),
                                             (2, "https://q.example.test/m/XYZ", dt.datetime(2024, 1, 2), "<p>")],
                                            "page_id long, url string, fetched_at timestamp, html string"),
                      "quote_pages")
    rep = {r["page_id"]: tuple(r)[1:] for r in scrapers.quote_report(spark, base).collect()}
    assert rep[1][0] == "ABC.PX" and rep[1][2:] == (12.5, -1.25, 63533.9, 45.87, 6.27)
    assert rep[2][2:] == (None, None, None, None, None)
    labelled = sorted((r["label"], r["pos"], r["value"]) for r in scrapers.quote_labelled_values(spark, base).collect())
    assert labelled == [("dividend_yield", 1, "6.27"), ("dividend_yield", 2, "2.02"), ("shares_owned", 1, "45.87%")]


def test_whole_crawl(spark, tmp_path):
    root = "https://autos.example.test"
    listing = "https://autos.example.test/listing?model=Z&page={}&region=R1"
    t = dt.datetime(2024, 1, 1)
    page = "<span class='numAnn'>3</span>{}"
    link = "<a class='linkAd ann' href='/annonce-{}.html'>x</a>"
    # Page size 2: three adverts need two result pages; page 2 is stored twice, the older
    # fetch linking an advert that the newer one no longer lists.
    listings = [(1, listing.format(1), "R1", 1, t, page.format(link.format(1) + link.format(2))),
                (2, listing.format(2), "R1", 2, t, page.format(link.format(9))),
                (3, listing.format(2), "R1", 2, t + dt.timedelta(days=1), page.format(link.format(3))),
                (4, listing.format(3), "R1", 3, t, page.format(link.format(8)))]   # beyond the count
    spark.createDataFrame(listings, "page_id long, url string, region string, page_no int, "
                                    "fetched_at timestamp, html string").write.parquet(str(tmp_path / "listing_pages.parquet"))
    price = "<strong class='sizeD'>{}</strong>"
    ads = [(10, f"{root}/annonce-1.html", "R1", t, price.format("500 €")),
           (11, f"{root}/annonce-1.html", "R2", t + dt.timedelta(hours=1), price.format("450 €")),
           (12, f"{root}/annonce-2.html", "R1", t, "<p>no price</p>"),
           (13, f"{root}/annonce-3.html", "R1", t, price.format("100 €")),
           (14, f"{root}/annonce-8.html", "R1", t, price.format("1 €")),
           (15, f"{root}/annonce-9.html", "R1", t, price.format("2 €"))]
    spark.createDataFrame(ads, "page_id long, url string, region string, fetched_at timestamp, html string") \
        .write.parquet(str(tmp_path / "advert_pages.parquet"))
    out = adverts.crawl_adverts_to_table(spark, str(tmp_path), output=str(tmp_path / "out"), page_size=2)
    got = [(r["price_rank"], r["url"][len(root):], r["region"], r["price"]) for r in out.orderBy("price_rank").collect()]
    assert got == [(1, "/annonce-3.html", "R1", 100), (2, "/annonce-1.html", "R2", 450),
                   (3, "/annonce-2.html", "R1", None)]


def test_price_changes(spark, tables_dir):
    t = dt.datetime(2024, 1, 1)
    rows = [{"page_id": pid, "url": f"https://autos.example.test/annonce-{u}.html", "region": "R",
             "fetched_at": t + dt.timedelta(days=day), "html": f"<strong class='sizeD'>{price}</strong>"}
            for pid, u, day, price in [(1, 1, 3, "900 €"), (2, 1, 1, "1 000 €"), (3, 1, 2, "n/a"),
                                       (4, 2, 1, "500 €"), (5, 2, 2, "500 €"), (6, 3, 1, "70 €")]]
    base = tables_dir(spark.createDataFrame(rows), "advert_pages")
    got = [tuple(r) for r in adverts.advert_price_changes(spark, base).collect()]
    assert got == [("https://autos.example.test/annonce-1.html", 2, 2, t + dt.timedelta(days=1), 1000,
                    t + dt.timedelta(days=3), 900, -100)]


def test_offer_depth_bands(spark, tables_dir):
    html = "".join(f"<div class='rouge'><span class='striped_price'>- {p}%</span></div>" for p in (5, 9, 10, 25))
    base = tables_dir(spark.createDataFrame([(1, "https://shop.example.test/l?c=1700101", html)],
                                            "page_id long, url string, html string"), "offer_pages")
    got = sorted(tuple(r) for r in scrapers.offer_depth_by_brand(spark, base).collect())
    assert got == [("aurix", 0, 9, 2), ("aurix", 10, 19, 1), ("aurix", 20, 29, 1)]


def _site(spark, tmp_path):
    """Two crawls of a made-up site: the first search states 20 results, so two pages."""
    url, t = "https://autos.example.test/list?page={}&r={}", dt.datetime(2024, 1, 1)
    link = "<a class='linkAd ann' href='/{}'>x</a>"
    schema = "page_id long, url string, region string, page_no int, fetched_at timestamp, html string"
    first = [(1, url.format(1, "A"), "A", 1, t, "<span class=numAnn>20</span>" + link.format("a") + link.format("b")),
             (2, url.format(9, "B"), "B", 9, t, link.format("a"))]
    second = [(3, url.format(1, "A"), "A", 1, t + dt.timedelta(days=9), "<span class=numAnn>33</span>" + link.format("b") + link.format("c"))]
    page = "<span class='clearPhone lH35'>{}</span><strong class=sizeD>{}</strong><div class=versionTxt>{}</div>"
    ads = [(n, f"https://autos.example.test/{u}", "A", t, page.format(year, price, version)) for n, u, year, price, version in [
        (1, "a", 2019, 100, "elite"), (2, "b", 2019, 300, "ELITE sport line"), (3, "d", 2019, 900, "elite"),
        (4, "e", 2020, 0, "elite"), (5, "f", 2019, "", "elite"), (6, "g", 2019, 5, "none known")]]
    spark.createDataFrame(first, schema).write.parquet(str(tmp_path / "listing_pages.parquet"))
    spark.createDataFrame(second, schema).write.parquet(str(tmp_path / "recrawl_pages.parquet"))
    spark.createDataFrame(ads, "page_id long, url string, region string, fetched_at timestamp, html string").write.parquet(
        str(tmp_path / "advert_pages.parquet"))
    return str(tmp_path)


def test_coverage_and_changes_between_crawls(spark, tmp_path):
    base = _site(spark, tmp_path)
    assert sorted(map(tuple, adverts.listing_coverage(spark, base).collect())) == [("A", 3, 1, 2, 3, 1), ("B", 0, 1, 0, 1, 0)]
    changes = {r["url"][-1]: (r["change"], r["price"]) for r in adverts.listing_changes(spark, base).collect()}
    assert changes == {"a": ("missing", 100), "b": ("kept", 300), "c": ("new", None)}


def test_adverts_against_their_market(spark, tmp_path):
    got = {(r["url"][-1], r["trim"]): (r["market_adverts"], r["market_price"], r["price_ratio"])
           for r in adverts.adverts_against_market(spark, _site(spark, tmp_path)).collect()}
    assert got == {("a", "ELITE"): (3, 300.0, 100 / 300), ("b", "ELITE"): (3, 300.0, 1.0), ("d", "ELITE"): (3, 300.0, 3.0),
                   ("b", "SPORT LINE"): (1, 300.0, 1.0), ("e", "ELITE"): (1, 0.0, None)}
