"""fxlake: exchange-rate ingestion, warehousing and analytics on Apache Spark.

The package turns raw exchange-rate payloads (daily rate envelopes, history
payloads, currency-detail documents and captured HTTP responses) into a typed
rate fact table and a currency dimension, keeps those tables up to date by
append, replacement, merge or streaming loads, archives raw payloads, and
answers reports and time-series analytics over the rate table.

Layout:

* ``functions``  – column expressions (rounding, HTTP dates, scrubbing, JSON checks)
* ``sources``    – readers for landed tables and raw payload files
* ``operators``  – DataFrame -> DataFrame transformations, no actions
* ``sinks``      – table writers (append / atomic replace) and the raw archive
* ``plans``      – end-to-end jobs and reports over a folder of tables
* ``streaming``  – Structured Streaming loads and monitors
"""

__all__ = ["session"]
