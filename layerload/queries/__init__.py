"""Prebuilt jobs and reports over a folder of Parquet tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. The input folder is never modified. Jobs that write data use
a scratch warehouse on shared storage, whose stage tables are initialized from the folder's ``stage_*`` tables.
"""
