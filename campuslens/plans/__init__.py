"""End-to-end jobs: the student reports, the feed reports, quality checks and the daily refresh.

Each job has a DataFrame-in, DataFrame-out form and a ``*_job(spark, data_dir)`` form that
reads the tables from a data folder holding one ``<table>.parquet`` per table.
"""
