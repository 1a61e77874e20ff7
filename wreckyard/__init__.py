"""Combat-record analytics on Spark.

Loads landed kill feeds and detail documents into a Parquet snowflake warehouse,
repairs gaps with set-based backfills, and computes loss leaderboards and monthly
activity reports with DataFrame and Spark SQL built-ins.

Subpackages:
    functions  column expressions (labels, parsers, formats)
    sources    typed readers of landed and stored tables
    operators  DataFrame-to-DataFrame transforms
    plans      jobs over a folder of tables: ingest, backfills, reports
    streaming  continuous ingest with Structured Streaming
"""

__version__ = "0.1.0"
