"""Whole jobs over a folder of recipe tables.

Each public function takes ``(spark, folder)``, where ``folder`` holds one
Parquet file per table (``recipes.parquet``, ``interactions.parquet``, ...),
and returns the job's result as a DataFrame. Jobs that write tables put them
under the session's shared checkpoint folder and return what they read back.
"""
