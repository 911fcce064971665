"""Path-level jobs: read landed tables from a folder, run a plan, publish its output.

Every job takes ``(spark, data_dir)`` and returns a DataFrame.  Jobs that write keep
their tables in the warehouse folder of :func:`selftrace.session.warehouse_dir`.
"""
