"""Splitting a wide table into entity and link tables.

``extract_entity`` keeps the distinct rows of an entity with a known key; ``extract_link`` the
distinct rows of a relationship whose keys are all known.  Distinctness treats NULLs as equal
and copies values as stored, so conflicting variants of one key stay visible (use
``dropDuplicates([key])`` only when one variant may be chosen arbitrarily, which hides
conflicts).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def extract_entity(df: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """Distinct ``(key, *attrs)`` rows with a non-NULL key."""
    return df.where(F.col(key).isNotNull()).select(key, *attrs).distinct()


def extract_link(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Distinct ``(*keys, *measures)`` rows whose keys are all non-NULL."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).select(*keys, *measures).distinct()
