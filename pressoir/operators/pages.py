"""Running a per-page field extractor over a table of stored pages.

``flat_map_pages`` is the only place page text is handled in Python: one ``mapInPandas``
stage parses each page once and emits raw strings (0..n rows per page).  Trimming, number
parsing, ranking and aggregation happen afterwards in Spark expressions.  Only the columns the
caller passes through travel with the HTML, so the scan reads nothing else.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pressoir.session import ship_package


def flat_map_pages(df: DataFrame, fn: Callable[[str | None], Iterable[tuple]],
                   out_schema: T.StructType, keep: Sequence[str], html_col: str = "html") -> DataFrame:
    """Apply ``fn(html) -> rows`` to every page; each output row is ``keep`` columns + ``fn`` row.

    A page that ``fn`` fails on ends the job with an error that names the page.
    """
    ship_package(df.sparkSession)
    keep = list(keep)
    names = keep + [f.name for f in out_schema.fields]
    schema = T.StructType([df.schema[c] for c in keep] + list(out_schema.fields))

    def run(batches):
        for pdf in batches:
            kept = [pdf[c].tolist() for c in keep]
            rows = []
            for i, page in enumerate(pdf[html_col].tolist()):
                prefix = tuple(col[i] for col in kept)
                try:
                    rows += [prefix + tuple(r) for r in fn(page)]
                except Exception as e:
                    raise ValueError(f"cannot read the page with {dict(zip(keep, prefix))}") from e
            out = pd.DataFrame.from_records(rows, columns=names)
            if rows:
                yield out
            else:
                yield pd.DataFrame({n: pd.Series([], dtype=object) for n in names})

    return df.select(*keep, html_col).mapInPandas(run, schema)


def strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])
