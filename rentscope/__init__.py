"""Spark-native analytics for short-term rental data.

The library turns a scraped listing snapshot and a rental warehouse (neighbourhoods,
hosts, listings, daily calendars and guest reviews) into per-neighbourhood summaries
for dashboards, removes or pseudonymizes personal data on the way, checks results
against data-quality rules before publishing them, and keeps selected summaries
current from streams.

Layout:

- ``rentscope.schemas``    declared column types of every table
- ``rentscope.sources``    parquet tables, CSV files, JDBC copies, stored tables
- ``rentscope.functions``  column expressions: rounding, pseudonyms, medians, flags
- ``rentscope.operators``  DataFrame -> DataFrame building blocks
- ``rentscope.plans``      end-to-end jobs over a folder of tables
- ``rentscope.streaming``  Structured Streaming versions of the incremental measures
"""

__all__ = ["schemas", "session"]
