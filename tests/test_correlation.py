"""Tests for correlations computed by merging moments across batches and tasks."""

from itertools import combinations

import pytest

from gridlift.operators.correlation import correlations
from tests.support import get_physical_plan


@pytest.fixture
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_pairwise_correlations_match_pandas_without_exploding_rows(
    spark, small_batches, capsys
):
    df = spark.range(500, numPartitions=4).selectExpr(
        "1e9D + id % 97 AS far",
        "if(id % 3 = 0, NULL, sqrt(id)) AS gappy",
        "if(id < 300, NULL, id * id) AS late",
        "if(id < 300, id, 0.1D) AS settled",
        "double(NULL) AS empty",
    )
    result_df = correlations(df, list(combinations(df.columns, 2)))
    assert "Generate" not in get_physical_plan(result_df, capsys)
    pdf = df.toPandas()
    for col_a, col_b, count, coefficient in result_df.collect():
        non_null_pdf = pdf[[col_a, col_b]].dropna()
        expected = (
            pytest.approx(non_null_pdf[col_a].corr(non_null_pdf[col_b]), abs=1e-9)
            if non_null_pdf.nunique().min() > 1
            else None
        )
        assert (count, coefficient) == (len(non_null_pdf), expected)
    assert correlations(df.where("far < 0"), [("far", "late")]).collect() == [
        ("far", "late", 0, None)
    ]
