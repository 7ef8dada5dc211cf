"""Social-network analytics on Spark: profiles, a directed friendship list and a page-access log.

Modules:

* ``linkstats.sources`` -- typed tables from DataFrames, Parquet, catalog tables or
  headerless comma-separated files; positional line scans and line validation.
* ``linkstats.functions`` -- column expressions (integer checks, idle days, rounding).
* ``linkstats.operators`` -- the analyses as DataFrame-to-DataFrame functions.
* ``linkstats.plans`` -- end-to-end jobs: text reports, the all-tasks job, feed
  ingest, and every analysis over a folder of Parquet tables.
* ``linkstats.streaming`` -- Structured Streaming tables and the in-degree upsert.

Where it is installed, ``linkstats.llm`` prepares text corpora for language models.
"""

__version__ = "0.1.0"
