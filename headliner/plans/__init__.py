"""End-to-end jobs. Each public job takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder of Parquet tables named ``<table>.parquet``. Where a job
has a reference statement in SQL, it sits beside the job as a module constant
whose name ends in ``_SQL``; it runs on any engine that registers the same
tables as views.
"""
