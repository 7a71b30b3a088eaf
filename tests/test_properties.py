"""Laws between jobs, empty inputs, and independence from partitioning."""

from __future__ import annotations

import pytest

from pressoir.plans import sequences, wine_lab

from .sqlcheck import rows
from .wine_rows import EVENTS_SCHEMA, PRODUCTION_SCHEMA, PURCHASES_SCHEMA, write_wine_tables


@pytest.fixture(scope="module")
def wine_dir(spark, tmp_path_factory):
    return write_wine_tables(spark, str(tmp_path_factory.mktemp("wine_props")))


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in [("wine_production", PRODUCTION_SCHEMA), ("wine_purchases", PURCHASES_SCHEMA),
                         ("events", EVENTS_SCHEMA)]:
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _buyers(df):
    return {tuple(r) for r in df.collect()}


def test_vintage_buyers_partition_all_buyers(spark, wine_dir):
    every = _buyers(wine_lab.build_buyers(spark, wine_dir).select("nb", "nom", "prenom").distinct())
    for v in (1976, 1980, 1981, 1900):
        some = _buyers(wine_lab.buyers_of_vintage(spark, wine_dir, v=v))
        none = _buyers(wine_lab.non_buyers_of_vintage(spark, wine_dir, v=v))
        assert some | none == every and not some & none


def test_division_and_only_are_subsets(spark, wine_dir):
    for v in (1976, 1980):
        some = _buyers(wine_lab.buyers_of_vintage(spark, wine_dir, v=v))
        assert _buyers(wine_lab.buyers_of_whole_vintage(spark, wine_dir, v=v)) <= some
    whole = _buyers(wine_lab.buyers_of_whole_vintage(spark, wine_dir, v=1976))
    assert {b[0] for b in whole} == {2}
    only = _buyers(wine_lab.buyers_only_of_vintage(spark, wine_dir, v=1980))
    assert {b[0] for b in only} == {4, 5}
    assert _buyers(wine_lab.buyers_of_whole_vintage(spark, wine_dir, v=2999)) == set()


def test_results_do_not_depend_on_shuffle_partitions(spark, wine_dir):
    jobs = [wine_lab.bottles_by_cru_vintage, wine_lab.buyers_only_of_vintage,
            sequences.collapse_repeat_purchases, sequences.buyers_by_last_purchase,
            wine_lab.crus_with_prefix_first]
    before = [rows(j(spark, wine_dir).collect()) for j in jobs]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        after = [rows(j(spark, wine_dir).collect()) for j in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after
