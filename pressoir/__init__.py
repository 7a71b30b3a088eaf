"""pressoir: table, text, page and model jobs written as Spark DataFrame functions.

The package is organised by what a module provides:

* ``sources``   -- reading the stored inputs with declared schemas, and writing tables.
* ``functions`` -- reusable column expressions and the small per-document helpers
                   (HTML field extraction) that run inside Spark tasks.
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks (normalisation, relational
                   questions, sequences, profiling, corpus statistics, page records,
                   JSON records, geography, features and models).
* ``plans``     -- the named jobs: each takes ``(spark, base)`` where ``base`` is a folder of
                   parquet tables, and returns a DataFrame.
* ``streaming`` -- incremental ingestion jobs built on Structured Streaming.
"""

__version__ = "0.1.0"
