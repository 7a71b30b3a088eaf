"""Relational questions over entity and link tables, as DataFrame compositions.

Existence questions use semi and anti joins (``IN`` / ``NOT IN`` / ``EXCEPT`` without the
null-aware broadcast plan that ``NOT IN`` forces), "only" and "all" questions use partial
aggregations per entity, so every step can shuffle and none holds a whole group in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_project(df: DataFrame, cond: Column, cols: Sequence[str]) -> DataFrame:
    """Rows passing ``cond``, projected on ``cols`` (duplicates kept)."""
    return df.where(cond).select(*cols)


def distinct_values(df: DataFrame, cols: Sequence[str], drop_null: bool = False) -> DataFrame:
    """The domain of ``cols``; a NULL combination is one row unless ``drop_null``."""
    out = df.select(*cols)
    if drop_null:
        out = out.dropna(how="any", subset=list(cols))
    return out.distinct()


def join_through_link(left: DataFrame, link: DataFrame, right: DataFrame,
                      left_key: str, right_key: str) -> DataFrame:
    """``left ⋈ link ⋈ right`` where ``link`` carries both keys (duplicates kept)."""
    return left.join(link, left_key).join(right, right_key)


def entities_without_links(entity: DataFrame, link: DataFrame, key: str,
                           cols: Sequence[str]) -> DataFrame:
    """Distinct ``cols`` of entities whose ``key`` occurs in no link row."""
    return entity.join(link.select(key), key, "left_anti").select(*cols).distinct()


def keys_linked_to(link: DataFrame, items: DataFrame, entity_key: str, item_key: str) -> DataFrame:
    """Distinct entity keys having at least one link to an item of ``items``."""
    return link.join(items.select(item_key), item_key, "left_semi").select(entity_key).distinct()


def linked_to_any(entity: DataFrame, link: DataFrame, items: DataFrame, entity_key: str,
                  item_key: str, cols: Sequence[str]) -> DataFrame:
    """Entities linked to at least one item of ``items``."""
    keys = keys_linked_to(link, items, entity_key, item_key)
    return entity.join(keys, entity_key, "left_semi").select(*cols).distinct()


def linked_to_none(entity: DataFrame, link: DataFrame, items: DataFrame, entity_key: str,
                   item_key: str, cols: Sequence[str]) -> DataFrame:
    """Entities linked to no item of ``items``, entities without any link included."""
    keys = keys_linked_to(link, items, entity_key, item_key)
    return entity.join(keys, entity_key, "left_anti").select(*cols).distinct()


def linked_only_to(entity: DataFrame, link: DataFrame, items: DataFrame, entity_key: str,
                   item_key: str, excluded: Column, cols: Sequence[str]) -> DataFrame:
    """Entities with at least one linked item and no linked item satisfying ``excluded``.

    This is ``linked EXCEPT linked-to-excluded``, computed as one flag per item, then one per
    entity (both partial aggregations), instead of two joins and a set difference.
    """
    per_item = items.groupBy(item_key).agg(
        F.max(F.coalesce(excluded, F.lit(False)).cast("int")).alias("_item_excluded"))
    linked = link.select(entity_key, item_key).join(per_item, item_key)
    flags = linked.groupBy(entity_key).agg(F.max("_item_excluded").alias("_excluded"))
    keep = flags.where(F.col("_excluded") == 0).select(entity_key)
    return entity.join(keep, entity_key, "left_semi").select(*cols).distinct()


def linked_to_all(entity: DataFrame, link: DataFrame, items: DataFrame, entity_key: str,
                  item_key: str, cols: Sequence[str]) -> DataFrame:
    """Relational division: entities linked to every distinct item key of ``items``.

    An empty ``items`` gives no entity.  The divisor size is a one-row aggregate, broadcast
    to compare with each entity's count of distinct linked items.
    """
    divisor = items.select(item_key).distinct()
    size = divisor.agg(F.count(F.lit(1)).alias("_size"))
    per_entity = (
        link.select(entity_key, item_key).join(divisor, item_key, "left_semi")
        .select(entity_key, item_key).distinct()
        .groupBy(entity_key).agg(F.count(F.lit(1)).alias("_n"))
    )
    full = per_entity.join(F.broadcast(size), F.col("_n") == F.col("_size"))
    keys = full.where(F.col("_size") > 0).select(entity_key)
    return entity.join(keys, entity_key, "left_semi").select(*cols).distinct()


def groups_with_count_over(df: DataFrame, key: str, counted: str, n: int,
                           name: str = "n") -> DataFrame:
    """Groups of ``key`` whose number of distinct non-NULL ``counted`` values exceeds ``n``."""
    return (df.select(key, counted).where(F.col(counted).isNotNull()).distinct()
            .groupBy(key).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > n))


def capped_counts(df: DataFrame, by: Sequence[str], cap: int = 9,
                  count_name: str = "n", label_name: str = "label") -> DataFrame:
    """Row counts per group, with a label that reads ``many`` above ``cap``."""
    return (df.groupBy(*by).agg(F.count(F.lit(1)).alias(count_name))
            .withColumn(label_name, F.when(F.col(count_name) > cap, F.lit("many"))
                        .otherwise(F.col(count_name).cast("string"))))
