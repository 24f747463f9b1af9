"""larder: recipe catalogue and review analytics on Spark.

The package is a set of DataFrame-in, DataFrame-out operators:

* ``larder.sources``   - typed readers for the recipe tables, CSV/Parquet by
  suffix, quoted CSV export and a write-once/read-back materialiser.
* ``larder.functions`` - native column expressions (ingredient text cleaning,
  head words, list-literal parsing, lenient date parsing, quantiles).
* ``larder.operators`` - the analysis operators: joins, outlier filters,
  per-recipe aggregates, segments, categories, distributions, trajectories,
  ingredient vocabulary, co-occurrence, clustering, profiling, uploads.
* ``larder.plans``     - whole jobs over a folder of tables, one per report.
* ``larder.streaming`` - Structured Streaming versions of the review counters.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "session"]
