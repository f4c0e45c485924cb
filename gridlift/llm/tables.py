"""Read corpus tables and join narrow results back to the documents, shuffling text only when necessary."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlift.operators.sizing import estimate_input_bytes
from gridlift.sources.storage import materialise
from gridlift.sources.tables import table_path

# Broadcast threshold for the materialised size of per-document results: at most two million keys.
BROADCAST_BYTES = 16 << 20


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, table))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a public vocabulary file. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def row_key() -> Column:
    """Return a 64-bit hash of the document's id and text, for use as a key when ids may be null or duplicated."""
    return F.xxhash64("doc_id", F.isnull("text"), "text")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_col = unique_column_name(df, "record")
    with_struct = df.withColumn(temp_col, struct_col)
    return with_struct.withColumns(
        {
            field: with_struct[temp_col][field]
            for field in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def join_documents(
    docs: DataFrame, key: Column, results: DataFrame, how: str
) -> DataFrame:
    """Join documents to narrow ``results``, whose first column is matched against ``key`` and then dropped.

    The results are materialised to estimate their size. Small results are broadcast to avoid shuffling the text;
    larger ones use a shuffle join.
    """
    key_col = unique_column_name(docs, "result_key")
    materialised = materialise(results.toDF(key_col, *results.columns[1:]), "results")
    right = (
        F.broadcast(materialised)
        if estimate_input_bytes(materialised) <= BROADCAST_BYTES
        else materialised
    )
    return docs.join(right, key == right[key_col], how).drop(key_col)


def with_running_total(
    rows: DataFrame, group: str, block: str, order: Sequence[str], weight: str
) -> DataFrame:
    """Add ``before``, the exclusive running total of ``weight`` per group, ordered by ``block`` and then ``order``.

    Rows are summed within each block and only block totals enter the per-group window, so groups can be any size.
    """

    def sum_preceding(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(weight).over(window) - F.col(weight)

    block_totals = rows.groupBy(group, block).agg(F.sum(weight).alias(weight))
    block_offsets = block_totals.select(
        group, block, sum_preceding([group], [block]).alias("before")
    )
    return rows.join(block_offsets, [group, block]).withColumn(
        "before", F.col("before") + sum_preceding([group, block], order)
    )
