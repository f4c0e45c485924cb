"""Explain predictions with Shapley values, waterfalls and partial dependence curves.

The model and background data are small, validated and shipped to the executors. Attributions are computed within
each partition as one array per row, which avoids shuffling and duplicating rows per background row or feature.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlift.functions.text import text_array
from gridlift.models.design import Model, Scorer, collect_matrix
from gridlift.models.shapley import exact_shapley, sampled_shapley
from gridlift.operators.relational import summarise_columns
from gridlift.sources.tables import create_small_df

MAX_BACKGROUND_ROWS = 10_000
# Prevents division by zero when all of a row's attributions are 0.
SHARE_EPSILON = 1e-8

_SUM_LAMBDA_SQL = "(total, value) -> total + value"
_CURVE_SUMS_SCHEMA = (
    "feature string, unchanged double, rows bigint, point_no int, forced double"
)


def predict_variants(
    model: Model, x: np.ndarray, feature_indices: Sequence[int], overrides: np.ndarray
) -> np.ndarray:
    """Predict each row of ``x`` with the features set to each row of ``overrides``. Tree models use a fast path."""
    if hasattr(model, "predict_variants"):
        return model.predict_variants(x, feature_indices, overrides)
    x_modified = x.copy(order="F")
    predictions = np.empty((len(x), len(overrides)))
    for i, values in enumerate(overrides):
        x_modified[:, feature_indices] = values
        predictions[:, i] = model.predict(x_modified)
    return predictions


@dataclass(frozen=True)
class Explainer:
    """Explains a model's predictions relative to a background dataset."""

    scorer: Scorer
    background: np.ndarray

    @classmethod
    def against(cls, scorer: Scorer, background: DataFrame) -> Explainer:
        """Create an explainer by collecting ``background``, which must have 1 to ``MAX_BACKGROUND_ROWS`` rows."""
        rows = collect_matrix(background, scorer.design, MAX_BACKGROUND_ROWS)
        if not len(rows):
            raise ValueError("the background has no rows")
        return cls(scorer, rows)

    @property
    def features(self) -> tuple[str, ...]:
        """The feature names, in the same order as ``phi``."""
        return self.scorer.design.names

    @property
    def base_value(self) -> float:
        """The mean prediction over the background dataset."""
        return float(self.scorer.model.predict(self.background).mean())

    def exact(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, ``base_value`` and the array ``phi`` of exact Shapley values (tree or linear models)."""
        return self._attribute(
            df, partial(exact_shapley, self.scorer.model, self.background, known={})
        )

    def sampled(self, df: DataFrame, walks: int = 100, seed: int = 0) -> DataFrame:
        """Add the same columns as ``exact`` for any model, estimating Shapley values from predictions by sampling."""
        estimate = partial(
            sampled_shapley,
            self.scorer.model.predict,
            self.background,
            walks=walks,
            seed=seed,
        )
        return self._attribute(df, estimate)

    def _attribute(
        self, df: DataFrame, attribution_fn: Callable[[np.ndarray], np.ndarray]
    ) -> DataFrame:
        prediction = self.scorer.prediction()
        phi = self.scorer.design.apply(attribution_fn, "array<double>")
        return df.withColumns(
            {"prediction": prediction, "base_value": F.lit(self.base_value), "phi": phi}
        )

    def curve_value(self, feature: str) -> Column:
        """Return the partial dependence: the mean background prediction with ``feature`` set to each row's value."""
        model = self.scorer.model
        background = self.background
        feature_index = self.features.index(feature)

        def evaluate_curve(x: np.ndarray) -> np.ndarray:
            values, inverse = np.unique(x[:, feature_index], return_inverse=True)
            return predict_variants(
                model, background, [feature_index], values[:, None]
            ).mean(axis=0)[inverse]

        return self.scorer.design.apply(evaluate_curve, "double")


def explode_by_feature(
    df: DataFrame, features: Sequence[str], array_col: str = "phi"
) -> DataFrame:
    """Explode ``array_col`` under the same name, adding each element's ``feature`` and its index ``place``."""
    other_columns = [name for name in df.columns if name != array_col]
    exploded = df.select(
        *other_columns, F.posexplode_outer(array_col).alias("place", array_col)
    )
    return exploded.withColumn("feature", text_array(features)[F.col("place")])


def with_attribution_shares(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Explode to one row per feature and add ``phi_share``, its fraction of the row's total absolute attribution."""
    total = F.expr(" + ".join(f"abs(phi[{i}])" for i in range(len(features))))
    exploded = explode_by_feature(df.withColumn("_total", total), features)
    return exploded.withColumn(
        "phi_share", F.abs("phi") / (F.col("_total") + SHARE_EPSILON)
    ).drop("_total")


def get_top_features(
    df: DataFrame, features: Sequence[str], k: int, array_col: str = "phi"
) -> list[tuple]:
    """Return the top ``k`` features by mean absolute value, as ``(name, rank, mean, share of total)`` tuples."""
    exploded = df.select(F.posexplode_outer(array_col).alias("place", "value"))
    means = dict(exploded.groupBy("place").agg(F.avg(F.abs("value"))).collect())
    importance = {name: means.get(i, 0.0) for i, name in enumerate(features)}
    ranked = sorted(importance, key=lambda name: (-round(importance[name], 6), name))
    total = sum(importance.values())
    return [
        (name, rank, importance[name], importance[name] / (total or 1))
        for rank, name in enumerate(ranked[:k], start=1)
    ]


def build_waterfall(
    df: DataFrame, features: Sequence[str], max_steps: int, decimals: int | None = None
) -> DataFrame:
    """Build the steps from ``base_value`` to the prediction: ``step_no``, ``feature``, ``phi`` and ``running_total``.

    Features are ordered by descending absolute attribution, rounded to ``decimals`` if given, then by name. The last
    step, ``other``, sums the remaining features.
    """
    top_n = min(max_steps - 1, len(features))
    name_ranks = ", ".join(str(sorted(features).index(name)) for name in features)
    magnitude_sql = (
        "abs(value)" if decimals is None else f"rint(1e{decimals}D * abs(value))"
    )
    ranked_sql = f"""sort_array(transform(phi, (value, place) ->
        struct(-{magnitude_sql} AS size, array({name_ranks})[place] AS name_no, value)))"""
    remainder_sql = f"aggregate(slice(_ranked.value, {top_n + 1}, {len(features)}), 0D, {_SUM_LAMBDA_SQL})"
    other_columns = [name for name in df.columns if name != "phi"]
    return (
        df.selectExpr(*other_columns, f"{ranked_sql} AS _ranked")
        .selectExpr(
            *other_columns,
            f"array_append(slice(_ranked.name_no, 1, {top_n}), {len(features)}) AS _names",
            f"array_append(slice(_ranked.value, 1, {top_n}), {remainder_sql}) AS _steps",
        )
        .select("*", F.posexplode_outer("_steps").alias("_place", "phi"))
        .select(
            *other_columns,
            F.expr("_place + 1 AS step_no"),
            text_array([*sorted(features), "other"])[F.expr("_names[_place]")].alias(
                "feature"
            ),
            "phi",
            F.expr(
                f"aggregate(slice(_steps, 1, _place + 1), base_value, {_SUM_LAMBDA_SQL}) AS running_total"
            ),
        )
    )


def sum_attributions_by_cluster(
    df: DataFrame, features: Sequence[str], clusters: Sequence[Sequence[str]]
) -> DataFrame:
    """Explode to one row per cluster: ``cluster_name`` (its first feature), ``feature_count`` and summed ``phi``."""
    sums = [
        " + ".join(f"phi[{features.index(name)}]" for name in cluster)
        for cluster in clusters
    ]
    exploded = explode_by_feature(
        df.withColumn("phi", F.expr(f"array({', '.join(sums)})")),
        [cluster[0] for cluster in clusters],
    )
    cluster_size = F.expr(
        f"array({', '.join(str(len(cluster)) for cluster in clusters)})[place]"
    )
    return exploded.withColumnRenamed("feature", "cluster_name").withColumn(
        "feature_count", cluster_size
    )


def _compute_curve_sums(
    scorer: Scorer, grids: Mapping[str, np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = scorer.design.matrix(batch.column(0))
        baseline_sum = scorer.model.predict(x).sum()
        for feature, grid in grids.items():
            sums = predict_variants(
                scorer.model, x, [scorer.design.names.index(feature)], grid[:, None]
            ).sum(axis=0)
            constants = {"feature": feature, "unchanged": baseline_sum, "rows": len(x)}
            point_columns = {
                "point_no": np.arange(len(grid), dtype=np.int32),
                "forced": sums,
            }
            yield pa.record_batch(
                {
                    **{name: [value] * len(grid) for name, value in constants.items()},
                    **point_columns,
                }
            )


def compute_partial_dependence(
    df: DataFrame, scorer: Scorer, features: Sequence[str], num_points: int
) -> DataFrame:
    """Compute the mean prediction over all rows with each feature set to evenly spaced values across its range.

    Each batch is reduced to one sum per grid point, so this scales to any input size.
    """
    ranges = summarise_columns(
        df, features, low="double(min({0}))", high="double(max({0}))", mean="avg({0})"
    )
    ranges = [row for row in ranges.collect() if row.low is not None]
    grids = {
        name: np.round(low + np.arange(num_points) * (high - low) / (num_points - 1), 9)
        for name, low, high, _ in ranges
    }
    grid_rows = [
        (name, i, value, mean)
        for name, _, _, mean in ranges
        for i, value in enumerate(grids[name].tolist())
    ]
    means = (
        df.select(scorer.design.inputs())
        .mapInArrow(partial(_compute_curve_sums, scorer, grids), _CURVE_SUMS_SCHEMA)
        .groupBy("feature", "point_no")
        .agg(
            F.expr("sum(forced) / sum(rows) AS mean_prediction"),
            F.expr("sum(unchanged) / sum(rows) AS base_value"),
        )
    )
    grid = create_small_df(
        df.sparkSession,
        grid_rows,
        "feature string, point_no int, grid_value double, feature_mean double",
    )
    return grid.join(means, ["feature", "point_no"]).select(
        "feature",
        "point_no",
        "grid_value",
        "mean_prediction",
        "feature_mean",
        "base_value",
    )
