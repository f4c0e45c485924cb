"""Read input tables and enforce their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridlift.parallel import run_concurrently
from gridlift.sources.schemas import schema_of


class SchemaError(ValueError):
    """Raised when a table is missing a required column."""


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def require_columns(
    df: DataFrame, columns: Iterable[str], table: str = "the table"
) -> None:
    """Raise ``SchemaError`` if ``df`` is missing any of the given columns."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(f"{table} lacks the columns {', '.join(missing)}")


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast ``df`` to the declared schema of ``table``, dropping any extra columns."""
    expected_dtypes = [
        (field.name, field.dataType.simpleString()) for field in schema_of(table)
    ]
    require_columns(df, dict(expected_dtypes), table)
    if df.dtypes == expected_dtypes:
        return df
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in expected_dtypes)
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table and validate its stored schema. An explicit read schema would fill missing columns with nulls."""
    return conform_to_schema(spark.read.parquet(table_path(data_dir, table)), table)


def read_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> dict[str, DataFrame]:
    """Read and validate several tables concurrently, before any processing starts."""
    return dict(
        zip(
            tables,
            run_concurrently(
                spark, *(partial(read_table, spark, data_dir, name) for name in tables)
            ),
        )
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows (offsets, weights, scores), with size statistics for the planner."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
