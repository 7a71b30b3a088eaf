"""Places named in texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressoir.operators.vocabulary import find_terms
from pressoir.plans import geo
from pressoir.sources import tables


def cities_in_campaigns(spark: SparkSession, base: str) -> DataFrame:
    """Every city of the gazetteer that a campaign's text names as a whole word or words, in any case,
    with its coordinates.  Ordinary words that are spelt like a city count too."""
    texts = tables.read_spread(spark, base, "campaigns", ["project_id", "text"]).dropDuplicates(["project_id"])
    cities = geo.city_lookup(spark, base).where(F.col("name_key").rlike(r"[\p{L}\p{Nd}]"))
    named = find_terms(texts.select("project_id", F.lower("text").alias("text")), "text", cities.select("name_key"), "name_key")
    return named.join(cities, "name_key").select("project_id", "name_key", "city_id", "gps_lat", "gps_lng")


CITIES_IN_CAMPAIGNS_SQL = r"""
WITH c AS (SELECT lower(name) AS name_key, min_by(struct_pack(city_id, gps_lat, gps_lng), city_id) AS r FROM cities
           WHERE regexp_matches(name, '[\p{L}\p{Nd}]') GROUP BY 1),
     t AS (SELECT DISTINCT project_id, lower(text) AS text FROM campaigns)
SELECT project_id, name_key, r.city_id, r.gps_lat, r.gps_lng
FROM t JOIN c ON contains(text, name_key)
WHERE regexp_matches(text, '(^|[^\p{L}\p{M}\p{N}])' || regexp_escape(name_key) || '($|[^\p{L}\p{M}\p{N}])')
"""
