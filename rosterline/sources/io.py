"""Reading source tables from Parquet extracts or a JDBC database.

Tables are always read with their declared schema (``rosterline.schemas``).
A Parquet extract is a folder holding ``<table>.parquet`` (a file or a folder of
part files); a JDBC source is addressed by a ``jdbc:`` URL.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rosterline.schemas import SCHEMAS, SOURCE_TABLES


class SchemaMismatch(ValueError):
    """The stored columns of a table differ from its declared schema."""


def table_path(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{table}.parquet"


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    # Timestamps with or without a zone are both load times.
    ts = (T.TimestampType, T.TimestampNTZType)
    if isinstance(stored, ts) and isinstance(declared, ts):
        return True
    return stored == declared


def check_schema(table: str, stored: T.StructType, declared: T.StructType | None = None) -> None:
    """Raise ``SchemaMismatch`` unless ``stored`` has exactly the declared columns and types."""
    declared = declared or SCHEMAS[table]
    got = [(f.name.lower(), f.dataType) for f in stored.fields]
    want = [(f.name.lower(), f.dataType) for f in declared.fields]
    if [n for n, _ in got] != [n for n, _ in want]:
        raise SchemaMismatch(f"{table}: columns {[n for n, _ in got]} != declared {[n for n, _ in want]}")
    bad = [(n, g, w) for (n, g), (_, w) in zip(got, want) if not _same_type(g, w)]
    if bad:
        raise SchemaMismatch(f"{table}: column types differ from declared: {bad}")


def read_parquet_table(spark: SparkSession, location: str, table: str, verify: bool = False) -> DataFrame:
    """Read one extract table with its declared schema.

    With ``verify`` the file schema is compared with the declared one first (a
    footer read, no data scan) and a mismatch raises ``SchemaMismatch``.
    """
    path = table_path(location, table)
    if verify:
        check_schema(table, spark.read.parquet(path).schema)
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def _holds(stored: T.DataType, declared: T.DataType) -> bool:
    """Whether a database's column type is its way to store the declared one without loss."""
    if isinstance(declared, T.IntegralType):
        return isinstance(stored, T.IntegralType) or isinstance(stored, T.DecimalType) and stored.scale == 0
    if isinstance(declared, T.DecimalType):
        return isinstance(stored, T.DecimalType) and stored.scale <= declared.scale
    if isinstance(declared, T.StringType):
        return isinstance(stored, T.StringType | T.CharType | T.VarcharType)
    return _same_type(stored, declared)


def as_declared(df: DataFrame, table: str) -> DataFrame:
    """A table as a database returns it, in its declared columns and types.

    Names may differ in case and columns in order, and whole numbers may come as
    decimals. Any other type, a missing or an extra column raises ``SchemaMismatch``.
    """
    declared = SCHEMAS[table.lower()]
    stored = {f.name.lower(): f for f in df.schema.fields}
    if sorted(stored) != sorted(declared.names) or len(stored) != len(df.columns):
        raise SchemaMismatch(f"{table}: columns {df.columns} != declared {declared.names}")
    bad = [(f.name, stored[f.name].dataType, f.dataType) for f in declared if not _holds(stored[f.name].dataType, f.dataType)]
    if bad:
        raise SchemaMismatch(f"{table}: column types differ from declared: {bad}")
    return df.select([df[stored[f.name].name].cast(f.dataType).alias(f.name) for f in declared])


def jdbc_bounds(spark: SparkSession, url: str, table: str, column: str,
                properties: Mapping[str, str] | None = None) -> tuple[int, int]:
    """Min and max of a numeric column, computed by the database (one row back)."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b"
    row = spark.read.jdbc(url, q, properties=dict(properties or {})).first()
    lo, hi = row["lo"], row["hi"]
    return (int(lo) if lo is not None else 0, int(hi) if hi is not None else 0)


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                    num_partitions: int = 16, properties: Mapping[str, str] | None = None,
                    fetch_size: int = 10000) -> DataFrame:
    """Parallel JDBC read of one table, checked against its declared schema and cast to it.

    The read is split into ``num_partitions`` ranges of ``partition_column``.
    Spark's range split sends NULLs of that column to the first range and leaves
    the outer ranges open, so every row is read exactly once whatever the bounds.
    """
    props = {"fetchsize": str(fetch_size), **dict(properties or {})}
    if partition_column is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        lo, hi = jdbc_bounds(spark, url, table, partition_column, props)
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lo,
                             upperBound=max(hi, lo + 1), numPartitions=num_partitions,
                             properties=props)
    return as_declared(df, table) if table.lower() in SCHEMAS else df


def split_column(table: str) -> str | None:
    """The numeric key a JDBC read of ``table`` is split on: the person id, else the table's first column."""
    fields = SCHEMAS[table].fields if table in SCHEMAS else []
    if any(f.name == "ofndr_num" for f in fields):
        return "ofndr_num"
    if fields and isinstance(fields[0].dataType, T.LongType):
        return fields[0].name
    return None


def read_source(spark: SparkSession, location: str, table: str, verify: bool = False,
                **jdbc_options) -> DataFrame:
    """Read a source table from a Parquet extract folder or a ``jdbc:`` URL.

    A JDBC read is split into ranges of the table's key unless
    ``partition_column`` is given.
    """
    if location.startswith("jdbc:"):
        jdbc_options.setdefault("partition_column", split_column(table))
        return read_jdbc_table(spark, location, table, **jdbc_options)
    return read_parquet_table(spark, location, table, verify=verify)


def load_tables(spark: SparkSession, location: str, names: Iterable[str] | None = None,
                verify: bool = False) -> dict[str, DataFrame]:
    """Lazy DataFrames for the named source tables (all of them by default)."""
    return {n: read_source(spark, location, n, verify=verify) for n in (names or SOURCE_TABLES)}


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each table as a temporary view under its own name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def adhoc_query(spark: SparkSession, tables: Mapping[str, DataFrame], sql: str, **params) -> DataFrame:
    """Run user SQL over the tables registered by name, with bound named parameters.

    Parameters are bound by Spark (``:name`` markers), never pasted into the text.
    """
    register_views(tables)
    return spark.sql(sql, args=params or None)
