"""reelrank: movie-recommendation analytics on Spark DataFrames.

Modules:

* ``sources``   - table schemas, raw text-file parsing, table storage and stream sources.
* ``functions`` - column expressions (trimming, number validation, months, factor vectors).
* ``operators`` - DataFrame -> DataFrame building blocks (statistics, catalog, data quality,
  factor models, blocked similarity and top-k, real-time scoring).
* ``plans``     - runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.
* ``streaming`` - Structured Streaming jobs (log forwarding, streaming recommender).
"""

__version__ = "0.1.0"
