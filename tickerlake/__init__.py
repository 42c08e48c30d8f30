"""tickerlake: forum and market analytics as Spark DataFrame jobs.

The package loads forum submissions and comments idempotently, keeps daily
activity views, audits an archive for missing days, threads and comments,
finds stock-symbol mentions in text and analyses price series.  Every job is a
``DataFrame -> DataFrame`` function; the ``plans`` modules wire them to tables
read from a folder of Parquet files.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
