"""Used-car advert crawl: stored result pages and advert pages to a table of adverts.

Result pages state each search's total count; from it come the URLs of all result pages, the
advert links on the stored ones, and the stored advert pages those links lead to.  Each advert
page becomes a typed record, and one record per URL is kept: the latest fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pressoir.functions import html as H
from pressoir.functions import text as tx
from pressoir.operators.ordering import global_position
from pressoir.operators.pages import flat_map_pages, strings
from pressoir.session import run_dir
from pressoir.sources import tables

SITE_ROOT = "https://autos.example.test"
# Known trim levels of the advertised model, matched as whole terms in the version text.
TRIM_LEVELS = ["BASE", "CONFORT", "ELITE", "EDITION UNE", "SPORT LINE", "TYPE 3"]

AD_LINK = H.Match("a", classes=("linkAd", "ann"), has_attr=("href",))
RESULT_COUNT = H.Match("span", classes=("numAnn",))
SELLER = H.Match("div", classes=("bold", "italic", "mB10"))
VERSION = H.Match("div", classes=("versionTxt",))
YEAR = H.Match("span", classes=("clearPhone", "lH35"))
KM = H.Match("span", classes=("clearPhone", "lH40"))
PRICE = H.Match("strong", classes=("sizeD",))
PHONE = H.Match("div", classes=("phoneNumber1",))


def _links(page):
    doc = H.parse(page)
    for i, a in enumerate(H.find_all(doc, AD_LINK), start=1):
        yield (i, a.attrs["href"])


def _count(page):
    yield (H.first_text(H.parse(page), RESULT_COUNT),)


def _advert_fields(page):
    doc = H.parse(page)
    yield tuple(H.first_text(doc, m) for m in (SELLER, YEAR, KM, PRICE, PHONE, VERSION))


def listing_pages(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_spread(spark, base, "listing_pages",
                              ["page_id", "url", "region", "page_no", "fetched_at", "html"])


def recrawl_pages(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_spread(spark, base, "recrawl_pages",
                              ["page_id", "url", "region", "page_no", "fetched_at", "html"])


def advert_pages(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_spread(spark, base, "advert_pages",
                              ["page_id", "url", "region", "fetched_at", "html"])


def stored_result_pages(spark: SparkSession, base: str) -> DataFrame:
    """The result pages of both crawls."""
    return listing_pages(spark, base).unionByName(recrawl_pages(spark, base))


def links_of(pages: DataFrame, keep: str = "page_id") -> DataFrame:
    """``(page_id, pos, href)`` of every advert link, in page order."""
    schema = T.StructType([T.StructField("pos", T.IntegerType()),
                           T.StructField("href", T.StringType())])
    return flat_map_pages(pages, _links, schema, [keep])


def linked_urls(pages: DataFrame, keep: str, site_root: str = SITE_ROOT) -> DataFrame:
    """Distinct absolute advert URLs per value of the page column ``keep``."""
    return links_of(pages, keep).select(keep, F.concat(F.lit(site_root), "href").alias("url")).distinct()


def listing_links(spark: SparkSession, base: str) -> DataFrame:
    """Every advert link on every stored result page, duplicates kept."""
    return links_of(listing_pages(spark, base))


def latest_fetch(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """One row per ``key``: the greatest ``fetched_at``, ties by greatest ``page_id``.

    ``max_by`` combines partially on each task, so a URL fetched very often costs no more than
    any other.
    """
    rec = F.struct(*[F.col(c) for c in cols])
    return (df.groupBy(key).agg(F.max_by(rec, F.struct("fetched_at", "page_id")).alias("_r"))
            .select(key, *[F.col(f"_r.{c}").alias(c) for c in cols]))


def pagination_of(listing: DataFrame, page_size: int = 16) -> DataFrame:
    # Read the count first, so that no page text is shuffled to find the latest fetch.
    counts = flat_map_pages(listing.where(F.col("page_no") == 1), _count, strings("count_text"),
                            ["page_id", "url", "region", "fetched_at"])
    counted = latest_fetch(counts, "url", ["region", "count_text"])
    n = tx.strip(F.col("count_text")).try_cast("int")
    pages = F.when(n > 0, F.ceil(n / F.lit(page_size)).cast("int"))
    exploded = counted.select("url", "region", pages.alias("pages")).where(F.col("pages") >= 1) \
        .select("url", "region", F.explode(F.sequence(F.lit(1), F.col("pages"))).alias("page_no"))
    url = F.regexp_replace(F.col("url"), "([?&])page=1(?=&|$)",
                           F.concat(F.lit("$1page="), F.col("page_no").cast("string")))
    return exploded.select(url.alias("url"), "region", F.col("page_no").cast("int"))


def pagination_urls(spark: SparkSession, base: str, page_size: int = 16) -> DataFrame:
    """URLs of all result pages of each search, from the count on its first page."""
    return pagination_of(listing_pages(spark, base), page_size)


def records_of(pages: DataFrame, *raw_fields: str) -> DataFrame:
    """Typed advert records: seller, year, km, price and phone, and ``raw_fields`` as on the page."""
    raw = flat_map_pages(pages, _advert_fields,
                         strings("seller_t", "year_t", "km_t", "price_t", "phone_t", "version_t"),
                         ["page_id", "url", "region", "fetched_at"])
    seller = F.get(F.split(tx.strip(F.col("seller_t")), tx.WHITESPACE_RUN), 0)
    phone = tx.digits_only(F.col("phone_t"))
    phone = F.when(F.length(phone) > 10,
                   F.concat(F.substring(phone, 1, 10), F.lit("/"), F.substring(phone, 11, 1 << 30))
                   ).otherwise(phone)
    return raw.select(
        "page_id", "url", "region", "fetched_at",
        F.when(seller != "", seller).alias("seller"),
        tx.strip(F.col("year_t")).try_cast("int").alias("year"),
        tx.digits_only(F.col("km_t")).try_cast("bigint").alias("km"),
        tx.digits_only(F.col("price_t")).try_cast("bigint").alias("price"),
        phone.alias("phone"), *raw_fields)


def advert_records(spark: SparkSession, base: str) -> DataFrame:
    """One typed record per stored advert page."""
    return records_of(advert_pages(spark, base))


RECORD_COLUMNS = ["page_id", "region", "fetched_at", "seller", "year", "km", "price", "phone"]


def latest_records(records: DataFrame) -> DataFrame:
    return latest_fetch(records, "url", RECORD_COLUMNS)


def latest_advert_per_url(spark: SparkSession, base: str) -> DataFrame:
    """The most recently fetched record of each advert URL."""
    return latest_records(advert_records(spark, base))


def ranked_by_price(latest: DataFrame) -> DataFrame:
    ranked = global_position(latest, [F.col("price").asc_nulls_last(), F.col("url").asc()],
                             name="price_rank")
    return ranked.select("price_rank", "url", "region", "seller", "year", "km", "price", "phone")


def adverts_by_price(spark: SparkSession, base: str) -> DataFrame:
    """Current adverts sorted by ascending price (NULL prices last), ranked from 1."""
    return ranked_by_price(latest_advert_per_url(spark, base))


def crawled_adverts(spark: SparkSession, base: str, page_size: int = 16,
                    site_root: str = SITE_ROOT) -> DataFrame:
    """Result-page URLs, their advert links, the linked advert pages, one latest record per
    URL, ranked by price (lazy).  Pages are read where they lie; only ids, links and records
    are shuffled."""
    listing = listing_pages(spark, base)
    wanted = pagination_of(listing, page_size).select("url")
    fetches = listing.select("page_id", "url", "fetched_at").join(wanted, "url", "left_semi")
    latest = latest_fetch(fetches, "url", ["page_id"])
    links = linked_urls(listing, "page_id", site_root).join(latest, "page_id", "left_semi")
    records = advert_records(spark, base).join(links, "url", "left_semi")
    return ranked_by_price(latest_records(records))


def crawl_adverts_to_table(spark: SparkSession, base: str, output: str | None = None,
                           page_size: int = 16, site_root: str = SITE_ROOT) -> DataFrame:
    """The whole crawl, written as a table sorted by price rank to ``output`` (a new folder;
    a new folder under the shared folder by default) and read back."""
    path = output or f"{run_dir(spark, 'advert-table')}/adverts"
    crawled_adverts(spark, base, page_size, site_root).orderBy("price_rank") \
        .write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def version_texts(pages: DataFrame) -> DataFrame:
    def version(page):
        yield (H.first_text(H.parse(page), VERSION),)
    return flat_map_pages(pages, version, strings("version_t"), ["page_id"])


def tag_with_vocabulary(df: DataFrame, col: str, terms: list[str], out: str = "trim") -> DataFrame:
    """One row per (row, term) for the ``terms`` that ``col`` mentions as whole words."""
    padded = F.concat(F.lit(" "), F.regexp_replace(F.upper(F.col(col)), tx.WHITESPACE_RUN, " "),
                      F.lit(" "))
    found = F.filter(F.array(*[F.lit(t) for t in terms]),
                     lambda t: padded.contains(F.concat(F.lit(" "), t, F.lit(" "))))
    return df.select("*", F.explode(found).alias(out)).drop(col)


def advert_trim_levels(spark: SparkSession, base: str) -> DataFrame:
    """Known trim levels mentioned in each advert's version text."""
    return tag_with_vocabulary(version_texts(advert_pages(spark, base)), "version_t", TRIM_LEVELS)


def approx_price_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate price quartiles per region over current adverts (rank error ~1/accuracy)."""
    latest = latest_advert_per_url(spark, base).where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return latest.groupBy("region").agg(q.alias("q")).select(
        "region", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(["q25", "q50", "q75"])])


def price_by_region_year(spark: SparkSession, base: str) -> DataFrame:
    """Current adverts and mean asking price per region and model year."""
    return latest_advert_per_url(spark, base).groupBy("region", "year").agg(
        F.count(F.lit(1)).alias("adverts"), F.count("price").alias("priced"),
        F.avg("price").alias("avg_price"))


def adverts_against_market(spark: SparkSession, base: str) -> DataFrame:
    """Each current advert's price against the median of its trim level and model year.

    An advert that mentions two trim levels stands in two markets.  A market's median needs
    only the number of adverts at each price, which tasks count before the shuffle.
    """
    latest = latest_fetch(records_of(advert_pages(spark, base), "version_t"), "url",
                          ["year", "price", "version_t"])
    known = latest.where(F.col("price").isNotNull() & F.col("year").isNotNull())
    adverts = tag_with_vocabulary(known, "version_t", TRIM_LEVELS)
    markets = adverts.groupBy("trim", "year").agg(
        F.count(F.lit(1)).alias("market_adverts"), F.median("price").alias("market_price"))
    return adverts.join(markets, ["trim", "year"]).select(
        "url", "trim", "year", "price", "market_adverts", "market_price",
        F.try_divide("price", "market_price").alias("price_ratio"))


def listing_coverage(spark: SparkSession, base: str, page_size: int = 16) -> DataFrame:
    """Per region, how completely the site was crawled: result pages expected from the stated
    counts, stored and missing, and adverts linked but never fetched."""
    pages = stored_result_pages(spark, base)
    stored = pages.select("region", "url").distinct()
    expected = pagination_of(pages, page_size).select("region", "url").distinct()
    linked = linked_urls(pages, "region")
    fetched = tables.read_table(spark, base, "advert_pages").select("url")
    parts = {"pages_expected": expected, "pages_stored": stored,
             "pages_missing": expected.join(stored, "url", "left_anti"),
             "adverts_linked": linked, "adverts_unfetched": linked.join(fetched, "url", "left_anti")}
    counted = None
    for name, part in parts.items():
        rows = part.groupBy("region").agg(F.count(F.lit(1)).alias("n")).withColumn("part", F.lit(name))
        counted = rows if counted is None else counted.unionByName(rows)
    return counted.groupBy("region").agg(*[
        F.sum(F.when(F.col("part") == name, F.col("n")).otherwise(0)).alias(name) for name in parts])


def listing_changes(spark: SparkSession, base: str) -> DataFrame:
    """Adverts that a second crawl found new, kept or missing, with their last known price."""
    first = linked_urls(listing_pages(spark, base).withColumn("crawl", F.lit(1)), "crawl")
    second = linked_urls(recrawl_pages(spark, base).withColumn("crawl", F.lit(2)), "crawl")
    change = (F.when(F.min("crawl") == 2, "new").when(F.max("crawl") == 1, "missing").otherwise("kept"))
    listed = first.unionByName(second).groupBy("url").agg(change.alias("change"))
    latest = latest_advert_per_url(spark, base).select("url", "price", "fetched_at")
    return listed.join(latest, "url", "left").select("url", "change", "price", "fetched_at")


def price_changes_of(records: DataFrame) -> DataFrame:
    """Per URL with at least two different prices over its fetches: fetch count, distinct
    prices, first and last fetch (ties by page id) with their prices, and the change."""
    priced = records.where(F.col("price").isNotNull())
    order = F.struct("fetched_at", "page_id")
    per_url = priced.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.countDistinct("price").alias("n_prices"),
        F.min_by(F.struct("fetched_at", "price"), order).alias("first"),
        F.max_by(F.struct("fetched_at", "price"), order).alias("last"))
    return per_url.where(F.col("n_prices") > 1).select(
        "url", "n_fetches", "n_prices",
        F.col("first.fetched_at").alias("first_fetched_at"), F.col("first.price").alias("first_price"),
        F.col("last.fetched_at").alias("last_fetched_at"), F.col("last.price").alias("last_price"),
        (F.col("last.price") - F.col("first.price")).alias("change"))


def advert_price_changes(spark: SparkSession, base: str) -> DataFrame:
    """Adverts whose asking price changed between fetches of the same URL."""
    return price_changes_of(records_of(advert_pages(spark, base)))
