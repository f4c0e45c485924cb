"""Deterministic train/test splits of the game days, consistent across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlift.operators.encode import game_days
from gridlift.operators.splits import (
    deal,
    draw_sample,
    fold_sizes,
    holdout_sizes,
    three_way_sizes,
)
from gridlift.sources.schemas import PLACEMENT_COLUMNS
from gridlift.sources.storage import materialise
from gridlift.sources.tables import read_table

# Random seeds and split fractions used in the study.
HOLDOUT_SEED = 1994
TEST_SHARE = 0.1
LARGE_TEST_SHARE = 0.15
VALIDATION_SHARE = 0.15
THREE_WAY_SEED = 12
THREE_WAY_TRAIN_SHARE = 0.8
TUNING_FOLDS = 2
STACKING_FOLDS = 5
BACKGROUND_SEED = 0
BACKGROUND_ROWS = 100


def _load_day_keys(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    days_df = game_days(read_table(spark, data_dir, "position_history"), [])
    materialised = materialise(days_df, "game-days")
    return materialised, materialised.count()


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign two random holdout splits, with test sets of exactly 10% and 15% of the game days, rounded up."""
    days_df, row_count = _load_day_keys(spark, data_dir)
    split_sizes = (
        holdout_sizes(row_count, fraction)
        for fraction in (TEST_SHARE, LARGE_TEST_SHARE)
    )
    split_10, split_15 = deal(days_df, "row_id", HOLDOUT_SEED, *split_sizes)
    return days_df.withColumns({"split_10": split_10, "split_15": split_15})


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the game days into 80% training, 10% validation and 10% test rows."""
    days_df, row_count = _load_day_keys(spark, data_dir)
    (split,) = deal(
        days_df,
        "row_id",
        THREE_WAY_SEED,
        three_way_sizes(row_count, THREE_WAY_TRAIN_SHARE),
    )
    return days_df.withColumn("split", split)


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training rows to cross-validation folds: two for tuning and five for stacking."""
    days_df, row_count = _load_day_keys(spark, data_dir)
    sizes = holdout_sizes(row_count, TEST_SHARE)
    kfold_sizes = [
        {0: sizes["test"], **fold_sizes(sizes["train"], n_folds)}
        for n_folds in (TUNING_FOLDS, STACKING_FOLDS)
    ]
    split, tuning_fold, stacking_fold = deal(
        days_df, "row_id", HOLDOUT_SEED, sizes, *kfold_sizes
    )
    return days_df.withColumns(
        {
            "split": split,
            "fold_of_2": F.nullifzero(tuning_fold),
            "fold_of_5": F.nullifzero(stacking_fold),
        }
    )


def background_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 100 game days as the background dataset for explaining a newly fitted model."""
    days_df = game_days(
        read_table(spark, data_dir, "position_history"),
        ["brand", *PLACEMENT_COLUMNS, "turnover"],
    )
    return draw_sample(days_df, "row_id", BACKGROUND_ROWS, BACKGROUND_SEED)
