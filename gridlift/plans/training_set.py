"""Prepare game-day records for training: encode features, assign splits and fit the feature spec."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlift.functions.stats import log_target
from gridlift.models.design import FeatureSpec, Model, fit_feature_spec
from gridlift.models.shards import Shards
from gridlift.models.suite import with_predictions
from gridlift.operators.encode import NUMERIC_FEATURES, game_days
from gridlift.operators.sizing import spread
from gridlift.operators.splits import (
    deal,
    fold_sizes,
    holdout_sizes,
    fraction_to_row_count,
    three_way_sizes,
)
from gridlift.parallel import run_concurrently
from gridlift.plans import splitting
from gridlift.plans.features import encode_days
from gridlift.sources.storage import materialise
from gridlift.sources.tables import read_table

# Values of the ``part`` column. With cross-validation, folds are numbered from 1.
VALID, TEST, TRAIN = -1, 0, 1


@dataclass(frozen=True)
class Split:
    """Split configuration: a seed and a function that maps the total row count to the size of each part."""

    seed: int
    sizes: Callable[[int], Mapping[int, int]]


def make_holdout_split(
    test_share: float = splitting.TEST_SHARE, folds: int = 1, valid_share: float = 0
) -> Split:
    """Hold out a test set, reserve ``valid_share`` of the rest for validation and split the remainder into equal folds.

    The test set does not depend on ``folds`` or ``valid_share``.
    """

    def get_part_sizes(rows: int) -> dict[int, int]:
        test_size, remaining = holdout_sizes(rows, test_share).values()
        valid_size = fraction_to_row_count(remaining, valid_share)
        return {
            TEST: test_size,
            VALID: valid_size,
            **fold_sizes(remaining - valid_size, folds),
        }

    return Split(splitting.HOLDOUT_SEED, get_part_sizes)


def _three_way_part_sizes(rows: int) -> dict[int, int]:
    return dict(
        zip(
            (TEST, VALID, TRAIN),
            three_way_sizes(rows, splitting.THREE_WAY_TRAIN_SHARE).values(),
        )
    )


HOLDOUT = make_holdout_split()
THREE_WAY = Split(splitting.THREE_WAY_SEED, _three_way_part_sizes)
NO_HOLDOUT = make_holdout_split(test_share=0)


def get_fold_ids(num_folds: int) -> tuple[int, ...]:
    """Return the fold IDs from 1 to ``num_folds``."""
    return tuple(range(1, num_folds + 1))


@dataclass(frozen=True)
class TrainingSet:
    """Encoded game-day records with ``log10_turnover``, a ``part`` ID and a ``split`` name."""

    rows: DataFrame
    count: int
    design: FeatureSpec

    @classmethod
    def of(
        cls,
        features_df: DataFrame,
        split: Split = HOLDOUT,
        where: str = "true",
        extra_numeric_cols: Sequence[str] = (),
    ) -> TrainingSet:
        """Filter a feature table by ``where`` and assign splits. The feature spec is fitted on the unfiltered table."""
        filtered_df = features_df.filter(where).withColumn(
            "log10_turnover", log_target("turnover")
        )

        def assign_parts() -> tuple[int, Column]:
            row_count = filtered_df.count()
            return (
                row_count,
                deal(filtered_df, "row_id", split.seed, split.sizes(row_count))[0],
            )

        (row_count, part_id), feature_spec = run_concurrently(
            features_df.sparkSession,
            assign_parts,
            lambda: fit_feature_spec(
                features_df, (*NUMERIC_FEATURES, *extra_numeric_cols)
            ),
        )
        split_name = F.expr(
            f"CASE part WHEN {TEST} THEN 'test' WHEN {VALID} THEN 'valid' ELSE 'train' END"
        )
        return cls(
            filtered_df.withColumn("part", part_id).withColumn("split", split_name),
            row_count,
            feature_spec,
        )

    def shards(self, *labels: str) -> Shards:
        """Shard the rows with the given label columns. Use the result as a context manager."""
        return Shards.deal(self.rows, self.design, labels, self.count)

    def spread(self) -> TrainingSet:
        """Return a copy repartitioned across all cores, for expensive per-row work."""
        return replace(self, rows=spread(self.rows, "row_id"))

    def scored(self, **models: Model) -> DataFrame:
        """Return the rows with a prediction column added for each model."""
        return with_predictions(self.rows, self.design, models)


def build_archive_features(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the game-day feature table from ``position_history``, passing through the columns in ``keep``."""
    game_days_df = materialise(
        game_days(read_table(spark, data_dir, "position_history")), "game-days"
    )
    return materialise(encode_days(game_days_df, keep), "features")
