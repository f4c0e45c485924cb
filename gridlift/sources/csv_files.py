"""CSV I/O: a lossless format for exchanging tables and a permissive reader for external files."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridlift.functions.days import parse_date
from gridlift.functions.text import quoted
from gridlift.sources.csv_lines import parse_number_sql, clean_field_sql, infer_types

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV is not splittable (one task reads each file), so cap the rows per file.
ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a directory of CSV files, encoding nulls as empty fields and empty strings as a pair of quotes."""
    df.write.options(**_DIALECT, lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE).mode(
        mode
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_csv``, failing on a header mismatch or a malformed row."""
    # Use a unique null sentinel so that only unquoted empty fields are read as null.
    strict_options = {
        "nullValue": uuid.uuid4().hex,
        "mode": "FAILFAST",
        "enforceSchema": False,
    }
    return (
        spark.read.schema(schema)
        .options(**_DIALECT, **strict_options, lineSep="\n", multiLine=True)
        .csv(path)
    )


def scan_csv(
    spark: SparkSession, path: str, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read external CSV files with a header row. Null tokens and unparseable values become null.

    Types not given in ``types`` are inferred with a full scan; entries for missing columns are
    ignored. ``date`` columns are parsed day first.
    """
    raw_df = spark.read.options(**_DIALECT, multiLine=True).csv(path)
    dtypes = dict(types or {})
    untyped_cols = [name for name in raw_df.columns if name not in dtypes]
    if untyped_cols:
        fields_df = raw_df.select(F.array(*map(quoted, untyped_cols)).alias("fields"))
        dtypes.update(
            infer_types(fields_df, untyped_cols)
            .select("column_name", "inferred_type")
            .collect()
        )

    def parse_column(name: str) -> Column:
        value = clean_field_sql(quoted(name))
        if dtypes[name] == "string":
            return F.expr(f"if({value} IS NULL, NULL, {quoted(name)})")
        return (
            parse_date(F.expr(value))
            if dtypes[name] == "date"
            else F.expr(parse_number_sql(value, dtypes[name]))
        )

    return raw_df.select(*(parse_column(name).alias(name) for name in raw_df.columns))
