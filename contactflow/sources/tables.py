"""Reading the eight input tables with their declared schemas."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactflow.schemas import INPUT_TABLES


class MissingInputError(RuntimeError):
    """An input table, or a declared column of it, does not exist."""


def apply_schema(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Select the declared columns, in declared order, cast to declared types.

    A missing column fails; extra stored columns are pruned, so the scan
    reads only what is declared. Casting a column to its own type is free.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in stored]
    if missing:
        raise MissingInputError(f"table {table!r} lacks declared column(s): {', '.join(missing)}")
    if [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in schema.fields]:
        return df
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        cols.append(c if stored[f.name] == f.dataType else c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               name: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Read one stored table and apply its declared schema."""
    name = name or path
    try:
        df = spark.read.format(fmt).load(path)
    except AnalysisException as exc:
        raise MissingInputError(f"input table {name!r} not found at {path}") from exc
    return apply_schema(df, schema, name)


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


class Tables:
    """The input tables of the contact-list jobs, by name.

    A job may load only the tables it needs; asking for one that was not
    loaded is an error naming it, never a silently empty frame.
    """

    def __init__(self, **frames: DataFrame | None) -> None:
        unknown = set(frames) - set(INPUT_TABLES)
        if unknown:
            raise ValueError(f"unknown input table(s): {', '.join(sorted(unknown))}")
        self._frames = {name: df for name, df in frames.items() if df is not None}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        frames = self.__dict__.get("_frames", {})
        if name in frames:
            return frames[name]
        if name in INPUT_TABLES:
            raise MissingInputError(f"input table {name!r} was not loaded for this job")
        raise AttributeError(name)

    def items(self):
        """(name, DataFrame) pairs of the loaded tables, in the declared order."""
        return [(name, self._frames[name]) for name in INPUT_TABLES if name in self._frames]

    def register_views(self) -> None:
        """Register every loaded table as a temporary view under its own name."""
        for name, df in self.items():
            df.createOrReplaceTempView(name)


def load_tables(spark: SparkSession, tables_dir: str, names=None) -> Tables:
    """Read the input tables stored as '<name>.parquet' in one folder.

    Only the tables named are read (all eight by default), so a job pays
    only for the inputs it uses. Each read checks the stored schema against
    the declared one, which costs a small footer-reading job per table; those
    jobs are submitted from parallel threads, so their latencies overlap.
    """
    wanted = [n for n in INPUT_TABLES if names is None or n in set(names)]

    def read(name: str) -> DataFrame:
        return read_table(spark, table_path(tables_dir, name), INPUT_TABLES[name], name)

    with ThreadPoolExecutor(max_workers=max(1, len(wanted))) as pool:
        loaded = dict(zip(wanted, pool.map(read, wanted)))
    return Tables(**loaded)


def load_catalog_tables(spark: SparkSession, database: str | None = None) -> Tables:
    """The eight input tables from the session catalog (metastore tables or views).

    Catalog tables carry their schema, so no file footer is read; the
    declared schema is still applied and checked.
    """
    def read(name: str) -> DataFrame:
        full = f"{database}.{name}" if database else name
        try:
            df = spark.table(full)
        except AnalysisException as exc:
            raise MissingInputError(f"input table {full!r} not found in the catalog") from exc
        return apply_schema(df, INPUT_TABLES[name], full)

    return Tables(**{name: read(name) for name in INPUT_TABLES})


def table_row_counts(tables: Tables) -> DataFrame:
    """One row per input table: table_name and row_count of stored rows.

    Nothing is filtered or deduplicated; Parquet answers the counts from its
    footers, so no column data is read.
    """
    parts = [
        df.groupBy().agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
