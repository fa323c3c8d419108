"""End-to-end jobs and reports.

Functions named after a job take explicit DataFrames and output locations.
Functions taking ``(spark, tables_dir)`` run a job or report over a folder of
Parquet tables (``<tables_dir>/<table>.parquet``) and return its result; jobs
that write tables do so in a fresh folder under the checkpoint root and
return what they wrote, read back.
"""
