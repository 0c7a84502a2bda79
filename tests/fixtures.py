"""Small tables built in the tests, including odd rows (NULLs, ties, duplicates)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from rentscope import schemas

# The sample published with the original pipeline, with its expected summary; the host
# names are replaced.
LISTINGS_GOLDEN = [
    (1, "Centrum-West", 180.0, 2, 120, 31, 901, "h1"),
    (2, "Centrum-West", 210.0, 3, 80, 12, 902, "h2"),
    (3, "De Pijp", 135.0, 2, 210, 44, 903, "h3"),
    (4, "Oud-Noord", 95.0, 1, 300, 9, 904, "h4"),
    (5, "Oud-Noord", 105.0, 2, 260, 18, 905, "h5"),
    (6, "De Baarsjes", 125.0, 3, 170, 27, 906, "h6"),
    (7, "De Baarsjes", 145.0, 4, 90, 21, 907, "h7"),
    (8, "Westerpark", 155.0, 2, 140, 36, 908, "h8"),
]
SEGMENTS_GOLDEN = [
    ("Centrum-West", "tourist-heavy", "high"),
    ("De Baarsjes", "local-heavy", "low"),
    ("De Pijp", "mixed", "medium"),
    ("Oud-Noord", "emerging", "medium"),
    ("Westerpark", "mixed", "medium"),
]
SUMMARY_GOLDEN = [
    ("Centrum-West", 2, 195.0, 195.0, 2.5, 100.0, 43, 21.5, "tourist-heavy", "high"),
    ("De Baarsjes", 2, 135.0, 135.0, 3.5, 130.0, 48, 24.0, "local-heavy", "low"),
    ("De Pijp", 1, 135.0, 135.0, 2.0, 210.0, 44, 44.0, "mixed", "medium"),
    ("Oud-Noord", 2, 100.0, 100.0, 1.5, 280.0, 27, 13.5, "emerging", "medium"),
    ("Westerpark", 1, 155.0, 155.0, 2.0, 140.0, 36, 36.0, "mixed", "medium"),
]

# Ties, all-NULL measures, a NULL id, a NULL group key and duplicated segment keys.
LISTINGS_EDGE = [
    (1, "Tie", 10.0, 1, 0, 1, 1, "h1"),
    (2, "Tie", 20.0, 1, 0, 0, 1, "h1"),
    (3, "Tie", 30.0, 1, 0, 0, 2, "h2"),
    (4, "Tie", 41.0, 2, 1, 0, 2, "h2"),
    (5, "Blank", None, 2, 10, None, 3, "h3"),
    (6, None, 99.0, 1, 5, 7, 4, "h4"),
    (None, "Part", 50.0, 1, 20, 4, 5, "h5"),
    (8, "Part", 70.0, 3, 40, 2, 5, "h5"),
    (9, "Nan", float("nan"), 1, 5, 1, 6, "h6"),
]
SEGMENTS_EDGE = [
    ("Tie", "mixed", None),
    ("Part", "emerging", "low"),
    ("Part", "mixed", "high"),
    ("Unused", "mixed", "low"),
]
SUMMARY_EDGE = [
    ("Blank", 1, None, None, 2.0, 10.0, 0, 0.0, "unknown", "unknown"),
    ("Nan", 1, None, None, 1.0, 5.0, 1, 1.0, "unknown", "unknown"),
    ("Part", 1, 60.0, 60.0, 2.0, 30.0, 6, 6.0, "emerging", "low"),
    ("Part", 1, 60.0, 60.0, 2.0, 30.0, 6, 6.0, "mixed", "high"),
    ("Tie", 4, 25.2, 25.0, 1.2, 0.2, 1, 0.2, "mixed", "unknown"),
]

D = dt.date
NEIGHBOURHOOD_EDGE = [(1, "North"), (2, "South"), (3, "North"), (4, "Empty")]
LISTING_EDGE = [
    (1, 1, 10, Decimal("100.00"), 1, "Entire home/apt", "t"),
    (2, 1, 10, Decimal("100.01"), 2, "Private room", "t"),
    (3, 3, 11, None, 2, "Private room", None),
    (4, 2, 12, Decimal("80.00"), 3, "Shared room", "t"),
    (5, 9, 13, Decimal("500.00"), 1, "Hotel room", "t"),
]
CALENDAR_EDGE = [
    (1, D(2022, 1, 1), True, Decimal("10.00")),
    (1, D(2024, 2, 29), True, Decimal("10.00")),
    (1, D(2024, 3, 1), True, Decimal("90.00")),
    (1, D(2024, 3, 30), False, Decimal("110.00")),
    (2, D(2024, 3, 15), None, None),
    (4, D(2024, 1, 1), True, Decimal("70.00")),
    (4, D(2024, 1, 2), None, Decimal("70.00")),
    (5, D(2024, 3, 31), True, Decimal("500.00")),
]
REVIEW_EDGE = [
    (1, 1, D(2024, 1, 5), 1, "r", "fine"),
    (2, 1, D(2024, 2, 5), 2, "r", "fine"),
    (3, 1, D(2024, 3, 5), 3, "r", "ok"),
    (4, 2, D(2024, 3, 6), None, None, None),
    (5, 5, D(2024, 3, 7), 4, "r", ""),
]
OPS_EDGE = [
    ("North", 3, 100.01, 100.005, 1.67, 4, 1.33, 0.1667, 0.25, 33.33),
    ("South", 1, 80.0, 80.0, 3.0, 0, 0.0, 0.0, 0.5, 0.0),
]


def frame(spark, rows, name):
    return spark.createDataFrame(rows, schemas.TABLES[name])
