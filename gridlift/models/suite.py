"""The study's models and hyperparameters, a stacked ensemble of four base models, and two blends."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlift.models.boosting import boost
from gridlift.models.design import FeatureSpec, Model, Scorer
from gridlift.models.kernel import fit_kernel
from gridlift.models.leaves import LeafModel
from gridlift.models.linear import fit_huber, fit_linear
from gridlift.models.shards import Shards, Target
from gridlift.models.trees import Fit, TreeSettings
from gridlift.parallel import run_concurrently
from gridlift.sources.storage import materialise

# Hyperparameters of the study's models.
RIDGE_PENALTY = 26.0
HUBER = {"penalty": 30.0, "threshold": 3.0}
HUBER_PASSES, STACKED_HUBER_PASSES = 2000, 10_000
KERNEL = {"gamma": 0.0008, "cost": 8.0, "margin": 0.00005}
DEFAULT_TREES = TreeSettings(max_trees=100, max_depth=6, learning_rate=0.3)
SLOW_TREES = TreeSettings(max_trees=1000, max_depth=6, learning_rate=0.02)
STOCHASTIC_TREES = TreeSettings(
    max_trees=15_000,
    max_depth=2,
    learning_rate=0.005,
    loss="absolute",
    l2_penalty=20.0,
    row_share=0.3,
    feature_share=0.3,
)

STACK_BASES = ("ridge", "kernel", "huber", "stochastic")
MODELS = ("ridge", "huber", "kernel", "boosted", "stochastic", "stacked")
BLENDS = {
    "mean_blend": dict.fromkeys(MODELS, 1),
    "weighted_blend": {"boosted": 3, "stacked": 5, "stochastic": 3},
}
SUITE = ("baseline", *MODELS, *BLENDS)


def blend(weights: Mapping[str, float]) -> Column:
    """Return the weighted mean of the prediction columns."""
    return sum(weight * F.col(name) for name, weight in weights.items()) / sum(
        weights.values()
    )


def fit_trees(
    shards: Shards, targets: Sequence[Target], settings: TreeSettings
) -> list[LeafModel]:
    """Fit boosted trees with the same settings for each target and return models ready for scoring."""
    return [
        run.model().merged()
        for run in boost(shards, [Fit(target, settings) for target in targets])
    ]


def with_predictions(
    df: DataFrame, spec: FeatureSpec, models: Mapping[str, Model]
) -> DataFrame:
    """Add a prediction column per model, using a single UDF so rows are serialised to Python only once."""
    model_list = list(models.values())
    predictions = spec.apply(
        lambda x: np.column_stack([model.predict(x) for model in model_list]),
        "array<double>",
    )
    select_exprs = (f"_predictions[{i}] AS {name}" for i, name in enumerate(models))
    return df.withColumn("_predictions", predictions).selectExpr(
        *df.columns, *select_exprs
    )


def fit_bases(shards: Shards, target: Target) -> dict[str, dict[int | None, Model]]:
    """Fit each base model once per held-out fold in ``target.train``, and once on all folds (keyed by ``None``)."""
    holdout_folds = [None, *target.train]
    targets = [
        Target(target.label, tuple(part for part in target.train if part != fold))
        for fold in holdout_folds
    ]
    fitted_models = run_concurrently(
        shards.table.sparkSession,
        lambda: fit_linear(shards, targets, RIDGE_PENALTY),
        lambda: fit_kernel(shards, targets, **KERNEL),
        lambda: fit_huber(shards, targets, **HUBER, max_passes=STACKED_HUBER_PASSES),
        lambda: fit_trees(shards, targets, STOCHASTIC_TREES),
    )
    return {
        name: dict(zip(holdout_folds, models))
        for name, models in zip(STACK_BASES, fitted_models)
    }


def out_of_fold_prediction(
    spec: FeatureSpec, models: Mapping[int | None, Model]
) -> Column:
    """Score each row with the model that held out its fold. Rows outside the folds use the model fitted on all."""

    def predict(x: np.ndarray, folds: np.ndarray) -> np.ndarray:
        predictions = np.empty(len(x))
        for fold in np.unique(folds):
            predictions[folds == fold] = models.get(fold, models[None]).predict(
                x[folds == fold]
            )
        return predictions

    return spec.apply(predict, "double", "part")


def fit_stack(
    df: DataFrame,
    shards: Shards,
    target: Target,
    base_models: Mapping[str, Mapping[int | None, Model]],
) -> tuple[DataFrame, Scorer]:
    """Fit boosted trees on the base models' out-of-fold predictions. Return those predictions and the meta-model."""
    oof_columns = (
        out_of_fold_prediction(shards.design, models).alias(name)
        for name, models in base_models.items()
    )
    oof_df = materialise(
        df.select("row_id", "part", "split", target.label, *oof_columns), "out-of-fold"
    )
    spec = FeatureSpec(tuple(base_models), (0.0,) * len(base_models))
    with Shards.deal(oof_df, spec, [target.label], shards.rows) as meta_shards:
        (meta_model,) = fit_trees(meta_shards, [target], SLOW_TREES)
    return oof_df, Scorer(spec, meta_model)


def fit_suite(df: DataFrame, shards: Shards, target: Target) -> DataFrame:
    """Fit the baseline, the six models and the two blends, and add a prediction column for each to ``df``."""

    def fit_ensemble() -> tuple[dict[str, Model], Scorer]:
        bases = fit_bases(shards, target)
        return {name: models[None] for name, models in bases.items()}, fit_stack(
            df, shards, target, bases
        )[1]

    (bases, stacked), (boosted,), (baseline,) = run_concurrently(
        df.sparkSession,
        fit_ensemble,
        lambda: fit_trees(shards, [target], SLOW_TREES),
        lambda: fit_linear(shards, [Target(target.label, target.train, features=())]),
    )
    scored_df = with_predictions(
        df, shards.design, {"baseline": baseline, "boosted": boosted, **bases}
    )
    return scored_df.withColumn("stacked", stacked.prediction()).withColumns(
        {n: blend(w) for n, w in BLENDS.items()}
    )
