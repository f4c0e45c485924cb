"""Deduplicating, recoding, counting and reshaping.

Per-key values are aggregated first and then joined back, because a window partitioned by the key would send
every row of a hot key to a single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from gridlift.functions.text import quoted, sql_text
from gridlift.operators.joins import lookup_join
from gridlift.sources.tables import require_columns


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def labelled_union(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames, prepending a column that identifies each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def drop_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Drop columns and, unlike ``DataFrame.drop``, raise if any is missing."""
    require_columns(df, columns)
    return df.drop(*columns)


def prefix_conflicting_columns(
    df: DataFrame, other: DataFrame, key: str, prefix: str
) -> DataFrame:
    """Prefix the columns ``df`` shares with ``other``, except the join key, to avoid ambiguous names in a join."""
    other_columns = {name.lower() for name in other.columns if name != key}
    return df.withColumnsRenamed(
        {name: prefix + name for name in df.columns if name.lower() in other_columns}
    )


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns; dates, booleans and strings are not numeric."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of a column."""
    return df.select(column).dropna().distinct()


def keep_first(
    df: DataFrame, keys: Sequence[str], order: str, *totals: Column
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest ``order`` and adding the per-key aggregates ``totals``.

    ``order`` must be non-null and unique within each key. Rows are partially aggregated before the shuffle.
    """
    value_fields = [field for field in df.schema if field.name not in keys]
    names = [quoted(field.name) for field in value_fields]
    # Separate numeric columns allow a hash aggregate. Other types force a sort, where one struct is much cheaper.
    if all(isinstance(field.dataType, NumericType) for field in value_fields):
        first_row_expr = f"struct({', '.join(f'min_by({name}, {quoted(order)}) AS {name}' for name in names)})"
    else:
        first_row_expr = f"min_by(struct({', '.join(names)}), {quoted(order)})"
    deduplicated = df.groupBy(*keys).agg(
        F.expr(first_row_expr).alias("_first"), *totals
    )
    columns = (
        quoted(name) if name in keys else f"_first.{quoted(name)}"
        for name in df.columns
    )
    return deduplicated.selectExpr(*columns, *deduplicated.columns[len(keys) + 1 :])


def with_group_min(
    df: DataFrame, keys: Sequence[str], order: str, output_column: str
) -> DataFrame:
    """Add the minimum ``order`` of each key group to its rows; null keys are treated as equal."""
    keyed = df.withColumn("_keys", F.struct(*keys))
    group_mins = keyed.groupBy("_keys").agg(F.min(order).alias(output_column))
    return lookup_join(keyed, group_mins, "_keys", "inner", spread_by=order).drop(
        "_keys"
    )


def find_duplicate_rows(
    df: DataFrame, key: str, value_column: str, order: str
) -> DataFrame:
    """Return all but the first row per key, with ``first_<order>`` and a flag for repeated key-value pairs."""
    keyed = df.withColumn("_pair", F.struct(key, value_column))
    pairs = (
        keyed.groupBy("_pair")
        .agg(F.min(order).alias("_first_of_pair"))
        .withColumn(key, F.col("_pair")[key])
    )
    first_occurrences = with_group_min(
        pairs, [key], "_first_of_pair", f"first_{order}"
    ).drop(key)
    return (
        lookup_join(keyed, first_occurrences, "_pair", "inner", spread_by=order)
        .filter(F.col(order) > F.col(f"first_{order}"))
        .select(
            *df.columns,
            f"first_{order}",
            (F.col(order) > F.col("_first_of_pair")).alias("true_repeat"),
        )
    )


def group_concat(
    df: DataFrame, key: str, column: str, order: str, output_column: str, sep: str = ","
) -> DataFrame:
    """Concatenate each key's non-null values in the given order, keeping duplicates. Null keys are dropped."""
    sorted_values = F.sort_array(F.collect_list(F.struct(order, column)))[column]
    return (
        df.dropna(subset=[key, column])
        .groupBy(key)
        .agg(F.array_join(sorted_values, sep).alias(output_column))
    )


def replace_values(
    df: DataFrame, column: str, replacements: DataFrame, spread_by: str
) -> DataFrame:
    """Recode a column using a two-column mapping of old to new values; unmapped values are unchanged."""
    mapping = replacements.toDF(column, "_replacement").dropna()
    joined = lookup_join(df, mapping, column, spread_by=spread_by)
    return joined.withColumn(column, F.coalesce("_replacement", column)).select(
        *df.columns
    )


def count_values(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Count the rows for each non-null value of a column."""
    return (
        df.dropna(subset=[column])
        .groupBy(column)
        .agg(F.count("*").alias(output_column))
    )


def melt(
    df: DataFrame, columns: Sequence[str], data_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``column_name`` and ``value`` (cast to ``data_type``), retaining ``keep`` and dropping null values."""
    stack_args = ", ".join(
        f"{sql_text(name)}, CAST({quoted(name)} AS {data_type})" for name in columns
    )
    stacked = df.selectExpr(
        *map(quoted, keep),
        f"stack({len(columns)}, {stack_args}) AS (column_name, value)",
    )
    return stacked.filter("value IS NOT NULL")


def with_facets(df: DataFrame, facets: Sequence[str]) -> DataFrame:
    """Emit each row once for ``all`` and once per non-null facet, labelled with ``facet`` and ``facet_value``."""
    stack_args = "".join(
        f", {sql_text(name)}, CAST({quoted(name)} AS string)" for name in facets
    )
    stacked = df.selectExpr(
        "*",
        f"stack({len(facets) + 1}, 'all', 'all'{stack_args}) AS (facet, facet_value)",
    )
    return stacked.filter("facet_value IS NOT NULL")


def summarise_columns(
    df: DataFrame, columns: Sequence[str], **aggregates: str
) -> DataFrame:
    """Compute one row of statistics per column in a single pass. Each aggregate is SQL with ``{0}`` for the column."""

    def build_summary_expr(name: str) -> str:
        fields = ", ".join(
            f"{template.format(quoted(name))} AS {alias}"
            for alias, template in aggregates.items()
        )
        return f"struct({sql_text(name)} AS column_name, {fields})"

    return df.selectExpr(
        f"array({', '.join(map(build_summary_expr, columns))}) AS summary"
    ).select(F.inline_outer("summary"))
