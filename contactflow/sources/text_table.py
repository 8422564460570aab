"""Text tables: a header row naming the columns, then one record per row.

The format is RFC 4180 CSV in UTF-8: values holding a comma, a quote or a
line break are quoted, quotes are doubled, and leading and trailing spaces
and tabs are written and read exactly. Every cell is a string and an empty
cell is the empty string, never NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def as_strings(df: DataFrame) -> DataFrame:
    """Every column cast to string, NULL becoming ''."""
    return df.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in df.columns])


def write_text_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a frame as a text table in the given folder, one file per partition.

    Columns are written in frame order with no index column. By default the
    folder must not exist yet.
    """
    as_strings(df).write.mode(mode).options(**_COMMON, emptyValue='""', nullValue="", quoteAll="false").csv(path)


def read_text_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a text table: columns named and ordered by the header, all strings.

    No type is inferred ('007' stays '007') and empty cells read as ''.
    Records may span lines inside quotes, so each file is parsed whole; the
    writer produces one file per partition, so reading stays parallel.
    """
    df = (spark.read
          .options(**_COMMON, multiLine="true", inferSchema="false", mode="FAILFAST")
          .csv(path))
    return df.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns])
