"""Jobs over folders of tables.

Read-only jobs are ``job(spark, path)``: ``path`` is a folder holding
``<table>.parquet`` for every table the job reads, and the job returns a lazy
DataFrame. Jobs that load or repair the warehouse are
``job(spark, landing, warehouse)``: they read landed inputs from ``landing`` and
write the warehouse at ``warehouse`` in place. Report publishers write under the
session's shared checkpoint folder. Every writing job returns what it wrote,
read back.
"""
