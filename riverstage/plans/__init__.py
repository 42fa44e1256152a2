"""Predefined queries: every report, model and job as a function of ``(spark, data_dir)``.

``data_dir`` is a data directory as described in ``riverstage.sources.tables``. It is never written
to. Jobs and streams run end to end, but write to a sandbox warehouse or a new scratch directory.

Where a query can be expressed in SQL, the ``NAME_SQL`` constant below the function is its reference
implementation, written as simply as possible in DuckDB's dialect. The tests check each query's
result against it.
"""
