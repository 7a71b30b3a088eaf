"""Keeping a table's own columns apart from those an operator works with."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame


def set_aside(df: DataFrame, names: Iterable[str]) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``df`` with columns called like one of ``names`` renamed for now, and what names them back."""
    taken = {n.lower() for n in names}
    moved = {c: f"_aside_{i}" for i, c in enumerate(df.columns) if c.lower() in taken}
    return df.withColumnsRenamed(moved), lambda out: out.withColumnsRenamed({v: k for k, v in moved.items()})
