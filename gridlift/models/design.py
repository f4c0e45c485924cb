"""Convert DataFrame columns to a model's feature matrix, and model output back to a column."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlift.functions.text import quoted
from gridlift.operators.encode import fit_vocabulary
from gridlift.operators.sizing import TooLargeError, collect_small
from gridlift.parallel import run_concurrently

# Indicators are stored sparsely, but their names are part of the model, which every task holds in memory.
MAX_FEATURES = 2_000_000
# Number of feature matrix cells that a task processes per batch.
_CELLS_PER_BATCH = 1 << 22


class Model(Protocol):
    """Interface for models that predict one value per row of a feature matrix."""

    def predict(self, x: np.ndarray) -> np.ndarray: ...


def round_predictions(predictions: np.ndarray) -> np.ndarray:
    """Round to float32 precision, since the last digits of a matrix product depend on a row's position in the batch."""
    return predictions.astype(np.float32).astype(float)


@dataclass(frozen=True)
class FeatureSpec:
    """A model's features: numeric columns, each with a fill value for nulls, followed by indicators.

    An indicator is 1 when the array column ``flags`` contains its name. Unknown flags are ignored.
    """

    numbers: tuple[str, ...]
    fills: tuple[float, ...]
    indicators: tuple[str, ...] = ()

    @property
    def names(self) -> tuple[str, ...]:
        """Feature names in matrix column order."""
        return self.numbers + self.indicators

    @property
    def step(self) -> int:
        """Number of matrix rows that a task processes per batch."""
        return max(1, _CELLS_PER_BATCH // max(1, len(self.names)))

    def without(self, groups: Iterable[str]) -> tuple[int, ...]:
        """Return the indices of features outside the given groups; ``zone`` covers every ``zone=...`` indicator."""
        excluded = set(groups)
        return tuple(
            index
            for index, name in enumerate(self.names)
            if name.split("=")[0] not in excluded
        )

    def only(self, indices: Sequence[int]) -> FeatureSpec:
        """Return a spec with only the features at the given indices."""
        names = {self.names[index] for index in indices}
        fills = {
            name: fill for name, fill in zip(self.numbers, self.fills) if name in names
        }
        return FeatureSpec(
            tuple(fills),
            tuple(fills.values()),
            tuple(name for name in self.indicators if name in names),
        )

    def inputs(self) -> Column:
        """Build the input struct for ``matrix``. It always has at least one field, to preserve the row count."""
        fields = [f"double({quoted(name)})" for name in self.numbers] + [
            "flags" if self.indicators else "true"
        ]
        return F.expr(f"struct({', '.join(fields)})")

    def entries(self, rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse form: numeric values (features by rows) and the (row, column) of each active indicator."""
        *numeric_cols, flags = rows.flatten()
        filled = [
            values.fill_null(fill).to_numpy()
            for values, fill in zip(numeric_cols, self.fills, strict=True)
        ]
        indicator_coords = np.zeros((2, 0), np.int32)
        if self.indicators and len(rows):
            flag_indices = (
                pc.index_in(flags.flatten(), pa.array(self.indicators))
                .fill_null(-1)
                .to_numpy()
            )
            row_indices = np.repeat(
                np.arange(len(rows)), flags.value_lengths().fill_null(0).to_numpy()
            )
            indicator_coords = np.array(
                [row_indices, len(self.numbers) + flag_indices], np.int32
            )[:, flag_indices >= 0]
        return (
            np.array(filled, float).reshape(len(numeric_cols), len(rows)),
            indicator_coords,
        )

    def matrix(self, rows: pa.StructArray) -> np.ndarray:
        """Build the dense, column-major feature matrix of shape ``(n_rows, n_features)``."""
        numeric_values, indicator_coords = self.entries(rows)
        x = np.zeros((len(rows), len(self.names)), order="F")
        x[:, : len(numeric_values)] = numeric_values.T
        x[*indicator_coords] = 1
        return x

    def apply(
        self,
        compute: Callable[..., np.ndarray | pa.Array],
        return_type: str,
        *extra_cols: str,
    ) -> Column:
        """Build a ``return_type`` column by calling ``compute`` with the feature matrix and ``extra_cols`` as arrays.

        A two-dimensional result becomes one array per row.
        """
        step = self.step

        def apply_chunk(rows: pa.StructArray, *extras: pa.Array) -> pa.Array:
            result = compute(
                self.matrix(rows),
                *(extra.to_numpy(zero_copy_only=False) for extra in extras),
            )
            if isinstance(result, np.ndarray) and result.ndim == 2:
                offsets = np.arange(len(result) + 1, dtype=np.int32) * result.shape[1]
                return pa.ListArray.from_arrays(offsets, result.ravel())
            return pa.array(result)

        def apply_in_chunks(*columns: pa.Array) -> pa.Array:
            starts = range(0, max(1, len(columns[0])), step)
            return pa.concat_arrays(
                [
                    apply_chunk(*(col.slice(start, step) for col in columns))
                    for start in starts
                ]
            )

        return F.arrow_udf(apply_in_chunks, return_type)(self.inputs(), *extra_cols)


@dataclass(frozen=True)
class Scorer:
    """A model paired with the feature spec that defines its inputs."""

    design: FeatureSpec
    model: Model

    def prediction(self) -> Column:
        """Return the prediction column. Only the model's input columns are sent from the JVM to Python."""
        return self.design.apply(self.model.predict, "double")


def raw_feature_spec(numeric_cols: Sequence[str]) -> FeatureSpec:
    """Build a spec that passes columns through without imputation; nulls become NaN."""
    return FeatureSpec(tuple(numeric_cols), (math.nan,) * len(numeric_cols))


def fit_feature_spec(df: DataFrame, numeric_cols: Sequence[str]) -> FeatureSpec:
    """Fit a spec with an indicator per value in ``flags``. Nulls are imputed with the column mean, or 0 if all null."""
    means, vocabulary = run_concurrently(
        df.sparkSession,
        df.selectExpr(
            *(f"coalesce(avg({quoted(name)}), 0D)" for name in numeric_cols)
        ).first,
        lambda: collect_small(
            fit_vocabulary(df, "flags"),
            MAX_FEATURES - len(numeric_cols),
            "indicators for one model",
        ),
    )
    return FeatureSpec(
        tuple(numeric_cols),
        tuple(means),
        tuple(sorted(entry.token for entry in vocabulary)),
    )


def collect_matrix(df: DataFrame, spec: FeatureSpec, max_rows: int) -> np.ndarray:
    """Collect the feature matrix, sorted so row order is independent of storage. Raise if it exceeds ``max_rows``."""
    rows = (
        df.limit(max_rows + 1)
        .select(spec.inputs())
        .toArrow()
        .column(0)
        .combine_chunks()
    )
    if len(rows) > max_rows:
        raise TooLargeError(f"more than {max_rows} rows to compare with")
    x = spec.matrix(rows)
    return x[np.lexsort(x.T)] if x.size else x
