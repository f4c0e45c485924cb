"""Batch scoring of newly tracked tiles and error analysis for a newly fitted turnover model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlift.models.design import Scorer
from gridlift.models.store import load_model, save_model
from gridlift.operators import evaluate, explain
from gridlift.operators.encode import FeatureEncoder, game_days
from gridlift.operators.feeds import DAY_GAME_KEY
from gridlift.operators.relational import keep_first, labelled_union
from gridlift.operators.splits import draw_sample
from gridlift.parallel import run_concurrently
from gridlift.plans.evaluation import (
    ERROR_EXPRESSIONS,
    RESIDUAL_BIN_WIDTH,
    RESIDUAL_REACH,
    TURNOVER_BANDS,
    TOP_ERROR_COUNT,
)
from gridlift.plans.explanation import WATERFALL_STEPS
from gridlift.plans.features import FEATURE_COLUMNS, build_new_tiles
from gridlift.plans.inspection import LOW_TURNOVER
from gridlift.plans.splitting import BACKGROUND_ROWS, BACKGROUND_SEED
from gridlift.plans.training import fit_main_model, report_mae_by_band, report_errors
from gridlift.plans.training_set import TrainingSet, build_archive_features
from gridlift.plans.wrangling import link_feeds
from gridlift.sources.schemas import CELL_COLUMNS, TRACKER_FEEDS
from gridlift.sources.stages import Workspace
from gridlift.sources.storage import materialise
from gridlift.sources.tables import read_table, read_tables

_PREDICTION_COLUMNS = ("prediction", "refit_prediction")


def store_scoring_state(workspace: Workspace, history: DataFrame) -> None:
    """Fit the encoder and the main model on linked rows, save both and write the ``mae`` report."""
    days_df = materialise(game_days(history), "game-days")
    FeatureEncoder.fit(days_df).save(workspace)
    features = (
        FeatureEncoder.load(workspace)
        .transform(days_df, "row_id")
        .select(*FEATURE_COLUMNS)
    )
    training = TrainingSet.of(materialise(features, "features"))
    scorer = fit_main_model(training)
    save_model(workspace, "model", scorer)
    report_errors(
        workspace,
        training.rows.withColumn("prediction", scorer.prediction()),
        ["prediction"],
    )


def _predict_tiles(workspace: Workspace, data_dir: str) -> DataFrame:
    tiles = build_new_tiles(
        read_tables(workspace.spark, data_dir, *TRACKER_FEEDS, "partner_brands")
    )
    encoded = FeatureEncoder.load(workspace).transform(tiles, "line_no")
    prediction = load_model(workspace, "model").prediction().alias("prediction")
    return encoded.select("line_no", *DAY_GAME_KEY, "brand", *CELL_COLUMNS, prediction)


def _write_scored(
    workspace: Workspace, predictions: DataFrame, linked_rows: DataFrame
) -> DataFrame:
    matches = linked_rows.select("line_no", "performance_line_no", "turnover")
    actuals = keep_first(matches, ["line_no"], "performance_line_no").drop(
        "performance_line_no"
    )
    scored = predictions.join(actuals, "line_no", "left")
    scored_tiles = workspace.write(
        "scored_tiles", scored.withColumn("residual", F.expr("turnover - prediction"))
    )
    (linked_mae,) = scored_tiles.agg(F.avg(F.abs("residual"))).first()
    archive_mae = workspace.read_report("mae")["prediction"].get("test")
    workspace.report(
        "new_tiles_mae", {"linked_tiles": linked_mae, "archive_test": archive_mae}
    )
    report_mae_by_band(
        workspace, "linked_mae_by_band", scored_tiles.dropna(subset=["turnover"])
    )
    return scored_tiles


def score_from_stored(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Score tracked partner tiles with the model artifacts in ``out_dir`` and write the ``scored_tiles`` stage."""
    workspace = Workspace(spark, out_dir)
    return _write_scored(
        workspace,
        _predict_tiles(workspace, data_dir),
        link_feeds(spark, data_dir, out_dir),
    )


def score_new_tracking(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, refit: bool = True
) -> DataFrame:
    """Score newly tracked partner tiles with a model trained on the archive, joining actual turnover where available.

    The model, encoder and imputation values are saved and reloaded. If ``refit`` is false, a previous run's are used.
    """
    workspace = Workspace(spark, out_dir)
    if not refit:
        return score_from_stored(spark, data_dir, workspace.folder)
    _, linked = run_concurrently(
        spark,
        lambda: store_scoring_state(
            workspace, read_table(spark, data_dir, "position_history")
        ),
        lambda: link_feeds(spark, data_dir, workspace.folder),
    )
    return _write_scored(workspace, _predict_tiles(workspace, data_dir), linked)


def _report_fitted_errors(workspace: Workspace, scored: DataFrame) -> None:
    subsets = labelled_union(
        {"all": scored, "without_suspects": scored.filter("NOT is_suspect")}, "rows"
    )
    metrics = evaluate.compute_model_metrics(
        subsets, "turnover", _PREDICTION_COLUMNS, ["split", "rows"]
    ).drop("mse", "r2")
    workspace.report("errors", [row.asDict() for row in sorted(metrics.collect())])
    for column in _PREDICTION_COLUMNS:
        report_mae_by_band(
            workspace,
            f"{column}_test_mae_by_band",
            scored.filter("split = 'test'"),
            column,
        )
    train_df = scored.filter("split = 'train'")
    histogram = evaluate.residual_histogram(
        train_df, "residual", RESIDUAL_REACH, RESIDUAL_BIN_WIDTH
    )
    workspace.write("train_residuals", histogram)


def _explain_extremes(workspace: Workspace, scored: DataFrame, scorer: Scorer) -> None:
    explainer = explain.Explainer.against(
        scorer, draw_sample(scored, "row_id", BACKGROUND_ROWS, BACKGROUND_SEED)
    )
    top_errors = evaluate.get_top_errors(
        scored,
        {name: ERROR_EXPRESSIONS[name] for name in ("under", "over")},
        "row_id",
        1,
    )
    # Sort only keys and errors, then join the features back for the two top-ranked rows.
    extremes = scored.join(
        F.broadcast(top_errors.select("list_name", "row_id")), "row_id"
    )
    waterfall = explain.build_waterfall(
        explainer.exact(extremes), explainer.features, WATERFALL_STEPS
    )
    output_columns = (
        "list_name",
        "row_id",
        "step_no",
        "split",
        "turnover",
        "prediction",
        "base_value",
        "feature",
        "phi",
    )
    workspace.write("extreme_waterfalls", waterfall.select(*output_columns))


def analyse_fitted_errors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the main model's errors per game day, with predictions from a refit excluding suspiciously low turnover.

    Reports error metrics for both models. For the main model, also writes ``train_residuals`` and, for its largest
    underprediction and overprediction, ``extreme_waterfalls``.
    """
    training = TrainingSet.of(build_archive_features(spark, data_dir))
    workspace = Workspace(spark, out_dir)
    suspect_condition = f"turnover < {LOW_TURNOVER}"
    main_scorer, refit_scorer = run_concurrently(
        spark,
        lambda: fit_main_model(training),
        lambda: fit_main_model(training, where=f"NOT {suspect_condition}"),
    )
    predictions = training.spread().scored(
        prediction=main_scorer.model, refit_prediction=refit_scorer.model
    )
    segments = {
        "band_no": evaluate.assign_band("turnover", TURNOVER_BANDS),
        "is_suspect": F.expr(suspect_condition),
    }
    scored = workspace.write(
        "scored",
        evaluate.with_residuals(predictions, "turnover", "prediction").withColumns(
            segments
        ),
    )
    run_concurrently(
        spark,
        lambda: _report_fitted_errors(workspace, scored),
        lambda: _explain_extremes(workspace, scored, main_scorer),
    )

    error_exprs = {
        split: f"if(split = '{split}', percent_error, NULL)"
        for split in ("train", "test")
    }
    top_errors = evaluate.get_top_errors(
        scored, error_exprs, "row_id", TOP_ERROR_COUNT
    ).selectExpr("row_id", "ranking AS worst_rank")
    return scored.join(F.broadcast(top_errors), "row_id", "left").select(
        *(
            "row_id",
            *DAY_GAME_KEY,
            "split",
            "turnover",
            "prediction",
            "residual",
            "abs_error",
            "percent_error",
        ),
        *("band_no", "worst_rank", "is_suspect", "refit_prediction"),
    )
