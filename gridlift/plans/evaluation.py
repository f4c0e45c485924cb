"""Score historical data with the stored, externally trained model and analyse its errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlift.models.design import Scorer
from gridlift.models.store import read_raw_model
from gridlift.operators import evaluate
from gridlift.operators.distributions import normal_fit
from gridlift.operators.relational import numeric_columns, with_facets
from gridlift.sources.stages import Workspace
from gridlift.sources.tables import read_table

# Upper bounds of the actual turnover bands used for error reporting.
TURNOVER_BANDS = (5000, 10_000, 15_000, 25_000, 35_000)
ERROR_EXPRESSIONS = {
    "percent": "try_divide(100 * abs(turnover - prediction), turnover)",
    "under": "turnover - prediction",
    "over": "prediction - turnover",
}
ERROR_FACETS = ("brand", "page_type")
TOP_ERROR_COUNT = 10
RESIDUAL_REACH, RESIDUAL_BIN_WIDTH = 20_000, 1000

_SCORED_COLUMNS = ("row_id", "play_date", "game", "turnover", "prediction")


def load_stored_model(
    spark: SparkSession, data_dir: str, rows: DataFrame, always: Sequence[str] = ()
) -> Scorer:
    """Load the model from ``model_leaves``, using the raw numeric columns of ``rows`` as features."""
    return read_raw_model(
        read_table(spark, data_dir, "model_leaves"), numeric_columns(rows), always
    )


def _predict_history(spark: SparkSession, data_dir: str) -> DataFrame:
    history = read_table(spark, data_dir, "position_history")
    return history.withColumn(
        "prediction", load_stored_model(spark, data_dir, history).prediction()
    )


def score_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score every historical row with the stored model and write the ``scored`` stage."""
    return Workspace(spark, out_dir).write(
        "scored", _predict_history(spark, data_dir).select(*_SCORED_COLUMNS)
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's error metrics overall, per brand and per page type, with a global mean baseline."""
    scored = _predict_history(spark, data_dir)
    (mean,) = scored.agg(F.avg("turnover")).first()
    baseline = F.avg(F.abs(F.col("turnover") - F.lit(mean))).alias("baseline_mae")
    groups = with_facets(scored, ERROR_FACETS).groupBy("facet", "facet_value")
    return groups.agg(*evaluate.error_metrics("turnover", "prediction"), baseline)


def binned_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's mean absolute error in six bands of actual turnover."""
    return evaluate.compute_mae_by_band(
        _predict_history(spark, data_dir), "turnover", "prediction", TURNOVER_BANDS
    )


def residual_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's signed, absolute and percentage error for each row."""
    scored = _predict_history(spark, data_dir).select(
        "row_id", "turnover", "prediction"
    )
    return evaluate.with_residuals(scored, "turnover", "prediction")


def worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with the stored model's largest percentage errors, underestimates and overestimates."""
    top_errors = evaluate.get_top_errors(
        _predict_history(spark, data_dir), ERROR_EXPRESSIONS, "row_id", TOP_ERROR_COUNT
    )
    return top_errors.select("list_name", "ranking", *_SCORED_COLUMNS, "error_size")


def residual_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the bias, skewness and kurtosis of the stored model's residuals overall, per brand and per page type."""
    residuals = evaluate.with_residuals(
        _predict_history(spark, data_dir), "turnover", "prediction"
    )
    return normal_fit(
        with_facets(residuals, ERROR_FACETS), ["facet", "facet_value"], "residual"
    )


def residual_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distribution of the stored model's residuals with a fitted normal curve."""
    return evaluate.residual_histogram(
        residual_table(spark, data_dir), "residual", RESIDUAL_REACH, RESIDUAL_BIN_WIDTH
    )
