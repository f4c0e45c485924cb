"""Train turnover models on the archived game-day records and score every record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridlift.functions.stats import inverse_log_target
from gridlift.models import suite
from gridlift.models.descent import fit_network
from gridlift.models.design import Model, Scorer
from gridlift.models.kernel import fit_kernel
from gridlift.models.linear import fit_huber, fit_linear, compute_moments
from gridlift.models.networks import FeedForward
from gridlift.models.shards import Target
from gridlift.models.squared import fit_squared_trees
from gridlift.models.store import load_model, save_model
from gridlift.operators.evaluate import compute_mae_by_band, compute_model_metrics
from gridlift.parallel import run_concurrently
from gridlift.plans.evaluation import TURNOVER_BANDS
from gridlift.plans.splitting import STACKING_FOLDS, THREE_WAY_SEED
from gridlift.plans.training_set import (
    THREE_WAY,
    TRAIN,
    VALID,
    TrainingSet,
    build_archive_features,
    get_fold_ids,
    make_holdout_split,
)
from gridlift.sources.stages import Workspace

TURNOVER_TARGET = Target("turnover", (TRAIN,))
STACKING_TARGET = Target("turnover", get_fold_ids(STACKING_FOLDS))

# Hidden layer sizes and training hyperparameters for the feed-forward network.
HIDDEN_UNITS = (128, 64, 32, 32)
NETWORK_TRAINING_PARAMS = {
    "max_passes": 500,
    "patience": 10,
    "rate": 0.005,
    "seed": THREE_WAY_SEED,
}

_BASE_COLUMNS = ("row_id", "split", "turnover")


def report_errors(
    workspace: Workspace, scored_df: DataFrame, model_names: Sequence[str]
) -> None:
    """Write each model's mean absolute error per split to the ``mae`` report."""
    mae_by_model: dict[str, dict] = {name: {} for name in model_names}
    for row in compute_model_metrics(scored_df, "turnover", model_names).collect():
        mae_by_model[row.model][row.split] = row.mae
    workspace.report("mae", mae_by_model)


def report_mae_by_band(
    workspace: Workspace,
    name: str,
    scored_df: DataFrame,
    prediction: str = "prediction",
) -> None:
    """Report the mean absolute error per turnover band."""
    bands_df = compute_mae_by_band(scored_df, "turnover", prediction, TURNOVER_BANDS)
    workspace.report(name, [band.asDict() for band in sorted(bands_df.collect())])


def _report_test_mae_by_band(workspace: Workspace, scored_df: DataFrame) -> None:
    report_mae_by_band(
        workspace, "test_mae_by_band", scored_df.filter("split = 'test'")
    )


def _predictions(dataset: TrainingSet, model: Model) -> DataFrame:
    return dataset.scored(prediction=model).select(*_BASE_COLUMNS, "prediction")


def fit_main_model(
    dataset: TrainingSet, label: str = "turnover", where: str = "true"
) -> Scorer:
    """Fit the boosted trees saved for explanations and recommendations, using training rows that match ``where``."""
    train_df = dataset.rows.filter("split = 'train'").filter(where)
    return Scorer(
        dataset.design,
        fit_squared_trees(train_df, dataset.design, label, suite.DEFAULT_TREES),
    )


def linear_regression(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit least squares on raw and log turnover, and score every game day on the original scale."""
    dataset = TrainingSet.of(build_archive_features(spark, data_dir))
    workspace = Workspace(spark, out_dir)
    with dataset.shards("turnover", "log10_turnover") as shards:
        moments, log_moments = compute_moments(
            shards, [TURNOVER_TARGET, Target("log10_turnover", (TRAIN,))]
        )
    models = {"prediction": moments.solve(), "log_prediction": log_moments.solve()}
    back_prediction = inverse_log_target("log_prediction").alias("back_prediction")
    stage_df = workspace.write(
        "predictions",
        dataset.scored(**models).select(*_BASE_COLUMNS, *models, back_prediction),
    )
    report_errors(workspace, stage_df, ["prediction", "back_prediction"])
    workspace.report(
        "log_fit", {"train_r2": log_moments.r_squared(models["log_prediction"])}
    )
    return stage_df


def ridge_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an L2-regularised linear model, which handles collinear indicator features."""
    dataset = TrainingSet.of(build_archive_features(spark, data_dir))
    with dataset.shards("turnover") as shards:
        (model,) = fit_linear(shards, [TURNOVER_TARGET], suite.RIDGE_PENALTY)
    return _predictions(dataset, model)


def huber_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model with Huber loss, which is robust to outliers caused by high-stakes players."""
    dataset = TrainingSet.of(build_archive_features(spark, data_dir))
    with dataset.shards("turnover") as shards:
        (model,) = fit_huber(
            shards, [TURNOVER_TARGET], **suite.HUBER, max_passes=suite.HUBER_PASSES
        )
    return _predictions(dataset, model)


def kernel_regression(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a support vector regressor with an RBF kernel and report whether it converged."""
    dataset = TrainingSet.of(build_archive_features(spark, data_dir))
    with dataset.shards("turnover") as shards:
        (model,) = fit_kernel(shards, [TURNOVER_TARGET], **suite.KERNEL)
    Workspace(spark, out_dir).report("kernel_fit", {"converged": model.converged})
    return _predictions(dataset, model)


def boosted_trees(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the main turnover model, then reload it to generate predictions."""
    dataset = TrainingSet.of(build_archive_features(spark, data_dir))
    workspace = Workspace(spark, out_dir)
    save_model(workspace, "model", fit_main_model(dataset))
    prediction = load_model(workspace, "model").prediction().alias("prediction")
    stage_df = workspace.write(
        "predictions", dataset.spread().rows.select(*_BASE_COLUMNS, prediction)
    )
    report_errors(workspace, stage_df, ["prediction"])
    return stage_df


def stochastic_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit shallow boosted trees with row and feature subsampling, minimising absolute error."""
    dataset = TrainingSet.of(build_archive_features(spark, data_dir))
    with dataset.shards("turnover") as shards:
        (model,) = suite.fit_trees(shards, [TURNOVER_TARGET], suite.STOCHASTIC_TREES)
    return _predictions(dataset.spread(), model)


def neural_net_regression(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a small feed-forward network on all training rows, with early stopping on validation error."""
    dataset = TrainingSet.of(build_archive_features(spark, data_dir), THREE_WAY)
    workspace = Workspace(spark, out_dir)
    network = FeedForward(len(dataset.design.names), HIDDEN_UNITS)
    with dataset.shards("turnover") as shards:
        model = fit_network(
            shards,
            Target("turnover", (TRAIN,), (VALID,)),
            network,
            **NETWORK_TRAINING_PARAMS,
        )
    stage_df = workspace.write("predictions", _predictions(dataset, model))
    _report_test_mae_by_band(workspace, stage_df)
    return stage_df


def stacked_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees on the out-of-fold predictions of four base models."""
    dataset = TrainingSet.of(
        build_archive_features(spark, data_dir),
        make_holdout_split(folds=STACKING_FOLDS),
    )
    with dataset.shards("turnover") as shards:
        base_models = suite.fit_bases(shards, STACKING_TARGET)
        out_of_fold_df, meta_model = suite.fit_stack(
            dataset.spread().rows, shards, STACKING_TARGET, base_models
        )
    output_df = out_of_fold_df.selectExpr(
        "row_id", "split", "nullifzero(part) AS fold", "turnover", *suite.STACK_BASES
    )
    return output_df.withColumn("prediction", meta_model.prediction())


def write_suite(workspace: Workspace, features: DataFrame) -> DataFrame:
    """Fit the full model suite on a feature table, write the ``suite`` stage and report error metrics."""
    dataset = TrainingSet.of(features, make_holdout_split(folds=STACKING_FOLDS))
    with dataset.shards("turnover") as shards:
        scored_df, main_scorer = run_concurrently(
            workspace.spark,
            lambda: suite.fit_suite(dataset.spread().rows, shards, STACKING_TARGET),
            lambda: fit_main_model(dataset),
        )
    stage_df = workspace.write("suite", scored_df.select(*_BASE_COLUMNS, *suite.SUITE))
    report_errors(workspace, stage_df, suite.SUITE)
    _report_test_mae_by_band(workspace, _predictions(dataset, main_scorer.model))
    return stage_df


def train_model_suite(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the mean baseline, six turnover models and two ensembles on one split, and score every game day with each."""
    return write_suite(
        Workspace(spark, out_dir), build_archive_features(spark, data_dir)
    )
