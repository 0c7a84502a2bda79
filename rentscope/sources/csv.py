"""Headered CSV files as the scraper exports them.

Reading binds columns by header name, never by position: every column is read as
text, the missing-value tokens are turned into NULL, and each column is then cast to
its declared type. Writing quotes with doubled quotes and keeps leading and trailing
blanks, so text survives a round trip exactly.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Texts that mean "no value" in an exported CSV field (besides an empty field).
MISSING_TOKENS = ("NA", "NaN", "null")

# Stand-in the reader gives an unquoted empty field, so that it can be told apart from
# a quoted empty text; it becomes NULL when columns are cast.
_EMPTY_FIELD = "\u0000"

_CSV_OPTIONS = {"quote": '"', "escape": '"', "encoding": "UTF-8"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headered CSV folder at ``path``, replacing earlier output.

    Parent folders are created. NULL is written as an empty field and the empty
    string as ``""``, so the two stay distinct.
    """
    (
        df.write.mode("overwrite")
        .options(**_CSV_OPTIONS)
        .option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def read_csv_checked(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    multi_line: bool = False,
    missing_tokens: tuple[str, ...] = MISSING_TOKENS,
) -> DataFrame:
    """Read a headered CSV file or folder and cast its columns by name to ``schema``.

    An unquoted empty field is NULL and a quoted empty field (``""``) the empty text.
    Raises ``FileNotFoundError`` when ``path`` does not exist. Columns in the file but
    not in ``schema`` are kept as text after the declared ones; declared columns that
    the file lacks are left out, so a column check downstream can name them all.
    ``multi_line`` is needed when quoted fields hold line breaks; it reads each file
    whole, so keep data in many files when it is on.
    """
    reader = (
        spark.read.options(**_CSV_OPTIONS)
        .option("header", "true")
        .option("inferSchema", "false")
        .option("multiLine", "true" if multi_line else "false")
        .option("mode", "FAILFAST")
        .option("nullValue", _EMPTY_FIELD)
    )
    try:
        raw = reader.csv(path)
        header = raw.columns
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            raise FileNotFoundError(f"input not found: {path}") from err
        raise
    declared = {f.name: f.dataType for f in schema.fields}

    def value(name: str, dtype: T.DataType | None):
        col = F.col(f"`{name}`")
        cleaned = F.when(col.isin(*missing_tokens), F.lit(None).cast("string")).otherwise(col)
        return (cleaned.cast(dtype) if dtype is not None else cleaned).alias(name)

    ordered = [f.name for f in schema.fields if f.name in header]
    extra = [c for c in header if c not in declared]
    return raw.select(*[value(c, declared[c]) for c in ordered], *[value(c, None) for c in extra])
