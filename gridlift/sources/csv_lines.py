"""Split, cast and validate CSV lines with column expressions, so malformed lines never fail a job.

Spark's CSV reader can capture corrupt records, but supports only one null token and gives no failure reason.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridlift.functions.days import parse_date
from gridlift.functions.text import quoted, sql_text, text_array

# Tokens that represent a missing value in source files.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "NaN")

_DIGITS = sql_text(r"^[+-]?[0-9]+\z")
_INTEGER = sql_text(r"^[+-]?[0-9]+(\.0)?\z")
_DECIMAL = sql_text(r"^[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z")
_FIELD = sql_text(r'((?:[^,"]++|"[^"]*+")*+),')
_QUOTED_FIELD = sql_text(r'(?s)^"(.*)"\z')


def clean_field_sql(field: str, null_tokens: Sequence[str] = NULL_TOKENS) -> str:
    """Return SQL that trims a field and converts null tokens to null."""
    return f"if(trim({field}) IN ({', '.join(map(sql_text, null_tokens))}), NULL, trim({field}))"


def parse_number_sql(value: str, dtype: str) -> str:
    """Return SQL that casts a string to a numeric type. Malformed, non-finite and out-of-range values become null."""
    if dtype in ("double", "float"):
        cast_sql = f"try_cast({value} AS {dtype})"
        return f"if({value} RLIKE {_DECIMAL} AND abs({cast_sql}) < double('inf'), {cast_sql}, NULL)"
    return f"if({value} RLIKE {_INTEGER}, try_cast(substring_index({value}, '.', 1) AS {dtype}), NULL)"


def split_lines(df: DataFrame, text_col: str, columns: Sequence[str]) -> DataFrame:
    """Drop empty lines and headers and add ``fields``, which is null for unbalanced quotes or a wrong field count."""
    quoted_fields_sql = f"""transform(regexp_extract_all(concat({text_col}, ','), {_FIELD}, 1),
        field -> replace(regexp_replace(trim(field), {_QUOTED_FIELD}, '$1'), '""', '"'))"""
    fields_sql = f"""CASE WHEN NOT contains({text_col}, '"') THEN split({text_col}, ',')
        WHEN (length({text_col}) - length(replace({text_col}, '"', ''))) % 2 = 0 THEN {quoted_fields_sql} END"""
    split_df = df.filter(
        (F.col(text_col) != "") & ~F.col(text_col).startswith(columns[0])
    ).withColumn("fields", F.expr(fields_sql))
    return split_df.withColumn(
        "fields", F.expr(f"if(size(fields) = {len(columns)}, fields, NULL)")
    )


def parse_lines(df: DataFrame, text_col: str, schema: StructType) -> DataFrame:
    """Parse lines into the schema's columns and add ``status``. Parsed columns are null unless the status is ``ok``.

    Statuses are checked in order: ``bad_shape``, ``bad_number``, ``bad_date``, then ``ok``.
    """
    dtypes = {field.name: field.dataType.simpleString() for field in schema}
    raw_cols = {name: f"_raw{i}" for i, name in enumerate(dtypes)}

    def parse_column(name: str) -> Column:
        if dtypes[name] == "date":
            return parse_date(raw_cols[name])
        return F.expr(
            raw_cols[name]
            if dtypes[name] == "string"
            else parse_number_sql(raw_cols[name], dtypes[name])
        )

    def build_error_sql(for_dates: bool) -> str:
        columns = [
            name for name, dtype in dtypes.items() if (dtype == "date") == for_dates
        ]
        return " OR ".join(
            [
                "false",
                *(
                    f"({raw_cols[name]} IS NOT NULL AND {quoted(name)} IS NULL)"
                    for name in columns
                ),
            ]
        )

    status_sql = f"""CASE WHEN fields IS NULL THEN 'bad_shape' WHEN {build_error_sql(False)} THEN 'bad_number'
        WHEN {build_error_sql(True)} THEN 'bad_date' ELSE 'ok' END"""
    return (
        split_lines(df, text_col, list(dtypes))
        .selectExpr(
            "*",
            *(
                f"{clean_field_sql(f'fields[{i}]')} AS {name}"
                for i, name in enumerate(raw_cols.values())
            ),
        )
        .withColumns({name: parse_column(name) for name in dtypes})
        .withColumn("status", F.expr(status_sql))
        .selectExpr(
            *df.columns,
            "status",
            *(f"if(status = 'ok', {c}, NULL) AS {c}" for c in map(quoted, dtypes)),
        )
    )


def infer_types(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str] = (),
    overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Infer ``bigint``, ``double`` or ``string`` per column and group from all values in the ``fields`` array.

    All-null columns default to ``double``. Overrides for missing columns are ignored.
    """
    exploded_df = df.select(
        *group_cols, F.posexplode_outer("fields").alias("place", "field")
    ).filter("place IS NOT NULL")
    type_rank_sql = f"""CASE WHEN value IS NULL THEN NULL
        WHEN value RLIKE {_DIGITS} AND try_cast(value AS bigint) IS NOT NULL THEN 0
        WHEN {parse_number_sql("value", "double")} IS NOT NULL THEN 1 ELSE 2 END"""
    inferred_type = F.expr("array('bigint', 'double', 'string')[coalesce(width, 1)]")
    for name, dtype in (overrides or {}).items():
        inferred_type = F.when(F.col("column_name") == name, dtype).otherwise(
            inferred_type
        )
    return (
        exploded_df.withColumn("value", F.expr(clean_field_sql("field")))
        .groupBy(*group_cols, "place")
        .agg(
            F.expr(f"max({type_rank_sql}) AS width"),
            F.count("value").alias("value_count"),
            F.count("*").alias("rows"),
        )
        .withColumn("column_name", text_array(columns)[F.col("place")])
        .withColumns(
            {"inferred_type": inferred_type, "null_count": F.expr("rows - value_count")}
        )
        .select(
            *group_cols, "column_name", "inferred_type", "value_count", "null_count"
        )
    )
