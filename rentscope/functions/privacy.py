"""Personal-data rules: which columns are personal, and the salted pseudonym key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Column names that hold direct personal data; matched ignoring case.
PII_COLUMNS = ("host_name", "host_id", "reviewer_name", "reviewer_id", "listing_url", "host_url")


def pii_columns(df: DataFrame, names: tuple[str, ...] = PII_COLUMNS) -> list[str]:
    """Columns of ``df`` whose name, ignoring case, is one of ``names``, as stored."""
    wanted = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() in wanted]


def pseudonym(col: Column, salt: str, length: int = 12) -> Column:
    """First ``length`` hex digits of SHA-256 over ``<salt>_<value>``; NULL stays NULL.

    Integers are hashed as their plain decimal text. Equal values always get equal keys,
    whatever the row order or partitioning. A 12-digit key has 48 bits, so collisions
    become likely from about 20 million distinct values; raise ``length`` for larger
    populations.
    """
    text = F.concat(F.lit(f"{salt}_"), col.cast("string"))
    return F.substring(F.sha2(text, 256), 1, length)
