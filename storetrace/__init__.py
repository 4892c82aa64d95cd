"""storetrace: resolve app bundle IDs to their stores and developer websites on Spark.

The library works on DataFrames end to end:

* ``sources``   -- table readers, catalog stacking and the Parquet/CSV sinks.
* ``functions`` -- Column expressions (ID cleaning, URL parts, HTML meta/anchor
  extraction, name normalisation) plus the two string-similarity Pandas UDFs.
* ``operators`` -- routing, request resolution, store enrichment, catalog
  lookups, registry merges, sitemap/listing/tile parsing and name matching.
* ``plans``     -- whole jobs composed from the operators, each taking
  ``(spark, tables_dir)``.
* ``streaming`` -- the incremental registry job on Structured Streaming.

Fetching from the web is outside the library: it consumes tables of captured
responses and search hits and produces tables of requests to issue.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
