"""Record extraction from stored retailer, repository-listing, quote and generic web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pressoir.functions import html as H
from pressoir.functions import text as tx
from pressoir.operators.pages import flat_map_pages, strings
from pressoir.sources import tables

# ---------------------------------------------------------------------------------------------
# Links of any stored page

ANCHOR = H.Match("a", has_attr=("href",))


def anchor_links_of(pages: DataFrame) -> DataFrame:
    def links(page):
        for i, a in enumerate(H.find_all(H.parse(page), ANCHOR), start=1):
            yield (i, a.attrs["href"])
    schema = T.StructType([T.StructField("pos", T.IntegerType()), T.StructField("href", T.StringType())])
    return flat_map_pages(pages, links, schema, ["page_id"])


def page_anchor_links(spark: SparkSession, base: str) -> DataFrame:
    """Every ``href`` of every ``a`` element of every stored page, in document order."""
    return anchor_links_of(tables.read_spread(spark, base, "pages", ["page_id", "html"]))


# ---------------------------------------------------------------------------------------------
# Retailer offers

# Retailer brand codes as they appear in product-list URLs.
BRAND_CODES = {
    "aurix": "1700101",
    "belvo": "1700102",
    "cendra": "1700103",
    "dunmar": "1700104",
    "evalon": "1700105",
    "fyrn": "1700199",
}
OFFER = H.Match("div", classes=("rouge",))
STRIKED = H.Match("span", classes=("striped_price",))


def _offers(page):
    pos = 0
    for div in H.find_all(H.parse(page), OFFER):
        span = H.find(div, STRIKED)
        if span is not None:
            pos += 1
            yield (pos, span.text())


def brand_of(url):
    brand = F.lit(None).cast("string")
    for name, code in reversed(list(BRAND_CODES.items())):
        brand = F.when(url.contains(code), F.lit(name)).otherwise(brand)
    return brand


def discount_offers_of(pages: DataFrame) -> DataFrame:
    schema = T.StructType([T.StructField("pos", T.IntegerType()), T.StructField("pct_t", T.StringType())])
    raw = flat_map_pages(pages, _offers, schema, ["page_id", "url"])
    head = F.substring_index(tx.strip(F.col("pct_t")), "%", 1)
    pct = F.get(F.split(head, " "), 1).try_cast("int")
    return raw.select("page_id", "pos", brand_of(F.col("url")).alias("brand"), pct.alias("pct"))


def discount_offers(spark: SparkSession, base: str) -> DataFrame:
    """Integer discount of every offer, with the brand taken from the code in the URL."""
    return discount_offers_of(tables.read_spread(spark, base, "offer_pages", ["page_id", "url", "html"]))


def best_discount_per_brand(spark: SparkSession, base: str) -> DataFrame:
    """Largest readable discount per brand, and how many readable offers it has."""
    offers = discount_offers(spark, base).where(F.col("brand").isNotNull() & F.col("pct").isNotNull())
    return offers.groupBy("brand").agg(F.max("pct").alias("best_pct"),
                                       F.count(F.lit(1)).alias("offers"))


# ---------------------------------------------------------------------------------------------
# Repository listings

REPO_LIST = H.Match(classes=("repo-list",))
LANGUAGE = H.Match(attrs=(("itemprop", "programmingLanguage"),))
STARS = H.Match("a", attr_contains=(("href", "/stargazers"),))


def _repos(page):
    listing = H.find(H.parse(page), REPO_LIST)
    if listing is None:
        return
    for i, li in enumerate(H.find_all(listing, H.Match("li")), start=1):
        h3 = H.find(li, H.Match("h3"))
        yield (i, H.first_text(h3, H.Match("a")), H.first_text(li, LANGUAGE), H.first_text(li, STARS))


def repository_records(spark: SparkSession, base: str) -> DataFrame:
    """One row per listed repository: name, language (default 'unknown'), stars (default 0)."""
    schema = T.StructType([T.StructField("pos", T.IntegerType())] + strings("name_t", "lang_t", "stars_t").fields)
    raw = flat_map_pages(tables.read_spread(spark, base, "repo_pages", ["page_id", "html"]), _repos, schema,
                         ["page_id"])
    stars = F.replace(tx.strip(F.col("stars_t")), F.lit(","), F.lit("")).try_cast("bigint")
    return raw.select("page_id", "pos", tx.strip(F.col("name_t")).alias("name"),
                      F.coalesce(tx.strip(F.col("lang_t")), F.lit("unknown")).alias("language"),
                      F.coalesce(stars, F.lit(0).cast("bigint")).alias("stars"))


# ---------------------------------------------------------------------------------------------
# Financial-highlight pages

PRICE = H.Match("span", attrs=(("style", "font-size: 23px;"),))
CHANGE = H.Match("span", classes=("valueContentPercent",))
DATA_TABLE = H.Match("table", classes=("dataTable",))
STRIPE = H.Match("tr", classes=("stripe",))
DATA_CELL = H.Match("td", classes=("data",))
SHARES_LABEL = "% Shares Owned:"
DIVIDEND_LABEL = "Dividend Yield"

QUOTE_RAW = T.StructType(
    strings("price_t", "change_t", "estimate_t", "shares_t").fields
    + [T.StructField("dividend_t", T.ArrayType(T.StringType()))])


def _quote(page):
    doc = H.parse(page)
    estimate = None
    table = H.find(doc, DATA_TABLE)
    row = H.find(table, STRIPE)
    if row is not None:
        cells = H.find_all(row, DATA_CELL)
        if len(cells) >= 2:
            estimate = cells[1].text()
    shares = None
    label = next((n for n in doc.elements() if n.tag == "strong" and n.text() == SHARES_LABEL), None)
    if label is not None:
        nxt = label.next_element()
        shares = None if nxt is None else nxt.text()
    dividend = None
    cell = next((n for n in doc.elements() if n.tag == "td" and n.text() == DIVIDEND_LABEL), None)
    if cell is not None:
        dividend = [c.text() for c in cell.following_elements()]
    yield (H.first_text(doc, PRICE), H.first_text(doc, CHANGE), estimate, shares, dividend)


def quote_raw(spark: SparkSession, base: str) -> DataFrame:
    """One row per quote page with the raw texts of every field (parsed once)."""
    pages = tables.read_spread(spark, base, "quote_pages", ["page_id", "url", "fetched_at", "html"])
    return flat_map_pages(pages, _quote, QUOTE_RAW, ["page_id", "url", "fetched_at"])


def _change():
    return F.translate(tx.strip(F.col("change_t")), "()", "")


def _number(c, remove: str):
    return F.replace(c, F.lit(remove), F.lit("")).try_cast("double")


def quote_fields(spark: SparkSession, base: str) -> DataFrame:
    """Ticker, share price and percentage change of each quote page."""
    raw = quote_raw(spark, base)
    return raw.select("page_id", F.substring_index("url", "/", -1).alias("ticker"),
                      tx.strip(F.col("price_t")).try_cast("double").alias("price"),
                      _change().alias("change"), _number(_change(), "%").alias("change_pct"))


def quote_sales_estimate(spark: SparkSession, base: str) -> DataFrame:
    """The sales-estimate cell of each quote page, as text and as a number."""
    raw = quote_raw(spark, base)
    t = tx.strip(F.col("estimate_t"))
    return raw.select("page_id", t.alias("estimate_text"), _number(t, ",").alias("estimate"))


def quote_labelled_values(spark: SparkSession, base: str) -> DataFrame:
    """Values found by their text labels: shares owned and the dividend-yield row."""
    raw = quote_raw(spark, base)
    shares = raw.where(F.col("shares_t").isNotNull()).select(
        "page_id", F.lit("shares_owned").alias("label"), F.lit(1).alias("pos"),
        tx.strip(F.col("shares_t")).alias("value"))
    dividend = raw.select("page_id", F.lit("dividend_yield").alias("label"),
                          F.posexplode("dividend_t").alias("p", "v")).select(
        "page_id", "label", (F.col("p") + 1).cast("int").alias("pos"), tx.strip(F.col("v")).alias("value"))
    return shares.unionByName(dividend)


def quote_report(spark: SparkSession, base: str) -> DataFrame:
    """One typed row per quote page; anything missing is NULL and no page is dropped."""
    raw = quote_raw(spark, base)
    return raw.select(
        "page_id", F.substring_index("url", "/", -1).alias("ticker"), "fetched_at",
        tx.strip(F.col("price_t")).try_cast("double").alias("price"),
        _number(_change(), "%").alias("change_pct"),
        _number(tx.strip(F.col("estimate_t")), ",").alias("estimate"),
        _number(tx.strip(F.col("shares_t")), "%").alias("shares_owned_pct"),
        tx.strip(F.get(F.col("dividend_t"), 0)).try_cast("double").alias("dividend_yield"))


def offer_depth_by_brand(spark: SparkSession, base: str, band: int = 10) -> DataFrame:
    """Readable discounts per brand counted in bands of ``band`` points (0-9, 10-19, ...)."""
    offers = discount_offers(spark, base).where(F.col("brand").isNotNull() & F.col("pct").isNotNull())
    low = (F.floor(F.col("pct") / band) * band).cast("int")
    return offers.groupBy("brand", low.alias("band_from")).agg(F.count(F.lit(1)).alias("offers")) \
        .withColumn("band_to", (F.col("band_from") + band - 1).cast("int")) \
        .select("brand", "band_from", "band_to", "offers")
