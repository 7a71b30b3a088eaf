"""City gazetteer lookups and route distances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pressoir.functions.geo import EARTH_RADIUS_KM, haversine_km
from pressoir.sources import tables

GAZETTEER_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("gps_lat", T.DoubleType()),
    T.StructField("gps_lng", T.DoubleType()),
])


def read_gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    """Read JSON files that each hold one array of city objects, with the declared types.

    Files are read in parallel; each array element becomes a row.
    """
    rows = spark.read.schema(GAZETTEER_SCHEMA).option("multiLine", True).json(folder)
    return rows.select(*GAZETTEER_SCHEMA.fieldNames())


def lookup_first_match(places: DataFrame, name: str = "name", order: str = "city_id") -> DataFrame:
    """One entry per lower-cased name (no trimming): the one with the smallest ``order``.

    ``min_by`` combines partially per task, so a very common name costs no more than others.
    """
    rec = F.struct(order, name, "gps_lat", "gps_lng")
    return (places.groupBy(F.lower(F.col(name)).alias("name_key"))
            .agg(F.min_by(rec, F.col(order)).alias("_r"))
            .select("name_key", f"_r.{order}", f"_r.{name}", "_r.gps_lat", "_r.gps_lng"))


def city_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Case-insensitive city lookup table in which the first gazetteer entry wins."""
    return lookup_first_match(tables.read_table(spark, base, "cities"))


def route_distances_of(routes: DataFrame, lookup: DataFrame,
                       radius: float = EARTH_RADIUS_KM) -> DataFrame:
    o = lookup.select(F.col("name_key").alias("o_key"), F.col("gps_lat").alias("o_lat"),
                      F.col("gps_lng").alias("o_lng"), F.lit(True).alias("o_found"))
    d = lookup.select(F.col("name_key").alias("d_key"), F.col("gps_lat").alias("d_lat"),
                      F.col("gps_lng").alias("d_lng"), F.lit(True).alias("d_found"))
    r = (routes.withColumn("o_key", F.lower("origin")).withColumn("d_key", F.lower("destination"))
         .join(o, "o_key", "left").join(d, "d_key", "left"))
    of, df_ = F.col("o_found").isNotNull(), F.col("d_found").isNotNull()
    status = (F.when(of & df_, "ok").when(~of & ~df_, "both_not_found")
              .when(~of, "origin_not_found").otherwise("destination_not_found"))
    dist = F.when(of & df_, haversine_km(F.col("o_lat"), F.col("o_lng"), F.col("d_lat"),
                                          F.col("d_lng"), radius))
    return r.select(*routes.columns, status.alias("status"), dist.alias("distance_km"))


def route_distances(spark: SparkSession, base: str) -> DataFrame:
    """Great-circle kilometres of every requested route, or why it cannot be given."""
    routes = tables.read_table(spark, base, "routes").select("route_id", "origin", "destination")
    return route_distances_of(routes, city_lookup(spark, base))


def utc_month(ts, spark: SparkSession):
    """First day of the UTC month of an instant, whatever the session time zone."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    return F.trunc(F.to_date(F.to_utc_timestamp(ts, tz)), "month")


def route_status_summary(spark: SparkSession, base: str) -> DataFrame:
    """Route requests per UTC month and status, with how many have a distance and its mean."""
    routes = tables.read_table(spark, base, "routes").select("route_id", "origin", "destination",
                                                             "requested_at")
    dist = route_distances_of(routes, city_lookup(spark, base))
    return dist.groupBy(utc_month(F.col("requested_at"), spark).alias("month"), "status").agg(
        F.count(F.lit(1)).alias("requests"), F.count("distance_km").alias("with_distance"),
        F.avg("distance_km").alias("mean_km"))


CITY_LOOKUP_SQL = """
SELECT name_key, city_id, name, gps_lat, gps_lng FROM (
  SELECT lower(name) AS name_key, *, row_number() OVER (PARTITION BY lower(name) ORDER BY city_id) AS k
  FROM cities)
WHERE k = 1
"""
_LOOKUP = f"({CITY_LOOKUP_SQL})"
ROUTE_DISTANCES_SQL = f"""
SELECT r.route_id, r.origin, r.destination,
       CASE WHEN o.name_key IS NOT NULL AND d.name_key IS NOT NULL THEN 'ok'
            WHEN o.name_key IS NULL AND d.name_key IS NULL THEN 'both_not_found'
            WHEN o.name_key IS NULL THEN 'origin_not_found' ELSE 'destination_not_found' END AS status,
       CASE WHEN o.name_key IS NOT NULL AND d.name_key IS NOT NULL THEN
         2 * 6371.009 * asin(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END)) END AS distance_km
FROM routes r
LEFT JOIN {_LOOKUP} o ON o.name_key = lower(r.origin)
LEFT JOIN {_LOOKUP} d ON d.name_key = lower(r.destination),
LATERAL (SELECT pow(sin(radians(d.gps_lat - o.gps_lat) / 2), 2)
           + cos(radians(o.gps_lat)) * cos(radians(d.gps_lat))
           * pow(sin(radians(d.gps_lng - o.gps_lng) / 2), 2) AS a) h
"""
ROUTE_STATUS_SUMMARY_SQL = f"""
SELECT CAST(date_trunc('month', r.requested_at AT TIME ZONE 'UTC') AS DATE) AS month, x.status,
       count(*) AS requests, count(x.distance_km) AS with_distance, avg(x.distance_km) AS mean_km
FROM ({ROUTE_DISTANCES_SQL}) x JOIN routes r ON r.route_id = x.route_id
GROUP BY 1, 2
"""
