"""Registered jobs.  Each job is a function ``(spark, data_dir) -> DataFrame``.

``data_dir`` is the folder holding the job's Parquet tables
(``sale_feed.parquet``, ``sale_ledger.parquet``, ...).  Jobs that must persist
results write them below the session's shared folder (see
:mod:`salescope.session`) and return the written table.
"""
