"""End-to-end jobs over a folder holding one ``<table>.parquet`` per rental table.

Each job takes ``(spark, folder)`` and returns a DataFrame, reading only the tables
it needs; jobs that store tables or stream keep their files in a workspace under the
session's shared checkpoint folder, separate for every input folder.
"""
