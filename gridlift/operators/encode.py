"""Encode joined rows as model features. Encoder state is fitted once and can be saved."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlift.functions.days import calendar_features
from gridlift.functions.grid import grid_zone
from gridlift.functions.text import sql_text
from gridlift.operators.distributions import BLOCK_COLUMNS
from gridlift.operators.feeds import DAY_GAME_KEY
from gridlift.operators.joins import lookup_join, materialise_lookup
from gridlift.operators.ordering import number_rows
from gridlift.operators.relational import count_values, keep_first, summarise_columns
from gridlift.operators.sizing import collect_if_small, iter_distinct_batches
from gridlift.sources.stages import Workspace
from gridlift.sources.tables import create_small_df

CATEGORICAL_FEATURES = (
    "brand",
    "game_type",
    "page_name",
    "page_type",
    "provider_party",
)
SCALED_FEATURES = ("rtp", "pay_lines", "reels")
UNSCALED_FEATURES = (
    "grid_col",
    "grid_row",
    "active",
    "weighting_tile",
    "location_weighting",
    "weighted_days",
    "branded_game",
    "free_game",
    "achievements",
    "min_bet",
    "max_bet",
    "volatility",
)
NUMERIC_FEATURES = (
    *UNSCALED_FEATURES,
    *(f"{name}_z" for name in SCALED_FEATURES),
    "occurrences",
)
# All features that describe a tile's position. A name without a value refers to all of its indicators.
POSITION_FEATURES = (
    "grid_row",
    "grid_col",
    "zone",
    "weighting_tile",
    "location_weighting",
    "weighted_days",
)


def game_days(history: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate to the first tile per date and game, keeping ``row_id``, the key and ``columns`` (all by default).

    Performance is reported per date and game, so additional tiles would only duplicate the label.
    """
    selected = (
        history
        if columns is None
        else history.select("row_id", *DAY_GAME_KEY, *columns)
    )
    return keep_first(selected, DAY_GAME_KEY, "row_id")


def with_rtp(df: DataFrame) -> DataFrame:
    """Add ``rtp``, the midpoint of the return-to-player range, or its upper bound if the lower bound is null."""
    return df.withColumn("rtp", F.expr("(rtp_high + coalesce(rtp_low, rtp_high)) / 2"))


def collapse_rare(
    df: DataFrame, column: str, min_count: int, output_col: str, spread_by: str
) -> DataFrame:
    """Add each value's ``occurrences``, and ``output_col`` with values rarer than ``min_count`` set to ``Other``."""
    counted = lookup_join(
        df, count_values(df, column, "occurrences"), column, spread_by=spread_by
    )
    return counted.withColumn(
        output_col,
        F.when(F.col("occurrences") >= min_count, F.col(column)).otherwise("Other"),
    )


def indicator_flags(legacy_weekday: bool = False) -> Column:
    """Return a row's active category, calendar, zone and theme indicators as sorted ``name=value`` strings."""
    categories = {name: F.col(name) for name in CATEGORICAL_FEATURES}
    categories |= calendar_features("play_date", legacy_weekday) | {
        "zone": grid_zone().cast("string")
    }
    # Null categories and empty themes both map to this sentinel and are removed together. This avoids higher-order
    # functions, which would exclude the expression from codegen.
    sentinel = F.lit("theme=")
    flags = F.array(
        *(
            F.coalesce(F.concat(F.lit(f"{name}="), value), sentinel)
            for name, value in categories.items()
        )
    )
    themes = F.expr(
        "split(concat('theme=', replace(coalesce(themes, ''), ',', ',theme=')), ',')"
    )
    return F.sort_array(
        F.array_remove(F.concat(flags, F.array_distinct(themes)), sentinel)
    )


@dataclass(frozen=True)
class FeatureEncoder:
    """Fitted encoder: the mean and population standard deviation per scaled feature, and game-day counts per game."""

    scales: Sequence[tuple[str, float | None, float | None]]
    occurrences: DataFrame

    @classmethod
    def fit(cls, df: DataFrame) -> FeatureEncoder:
        """Fit scaling statistics and counts on game days. Constant or empty columns get a null standard deviation."""
        stddev_sql = "if(min({0}) < max({0}), stddev_pop({0}), NULL)"
        scales = summarise_columns(
            with_rtp(df), SCALED_FEATURES, mean="avg({0})", deviation=stddev_sql
        ).collect()
        return cls(
            [tuple(scale) for scale in scales], count_values(df, "game", "occurrences")
        )

    @classmethod
    def load(cls, workspace: Workspace) -> FeatureEncoder:
        """Load an encoder written by ``save``."""
        return cls(
            [tuple(scale) for scale in workspace.read("scales").collect()],
            workspace.read("occurrences"),
        )

    def save(self, workspace: Workspace) -> None:
        """Write the fitted state to the ``scales`` and ``occurrences`` stages."""
        workspace.write(
            "scales",
            create_small_df(
                workspace.spark, self.scales, "name string, mean double, std double"
            ),
        )
        workspace.write("occurrences", self.occurrences)

    def transform(
        self, df: DataFrame, spread_by: str, legacy_weekday: bool = False
    ) -> DataFrame:
        """Add the z-scores, ``occurrences`` (0 for an unknown game) and ``flags``. Nulls are preserved."""
        z_scores = {
            f"{name}_z": (
                (F.col(name) - mean) / stddev
                if stddev
                else F.when(F.col(name).isNotNull(), 0.0)
            )
            for name, mean, stddev in self.scales
        }
        occurrences = materialise_lookup(df, self.occurrences)
        counted = lookup_join(df, occurrences, "game", spread_by=spread_by).fillna(
            {"occurrences": 0}
        )
        return (
            with_rtp(counted)
            .withColumns({**z_scores, "flags": indicator_flags(legacy_weekday)})
            .drop("rtp")
        )


def fit_vocabulary(df: DataFrame, tokens: Column | str) -> DataFrame:
    """Return the distinct non-null tokens of an array column, as the column ``token``."""
    return df.select(F.explode_outer(tokens).alias("token")).distinct().dropna()


def index_vocabulary(vocabulary: DataFrame) -> DataFrame:
    """Add ``token_no``, a zero-based index in code point order."""
    return number_rows(vocabulary, ["token"], "token_no").selectExpr(
        "int(token_no) AS token_no", "token"
    )


def token_indices(
    df: DataFrame, key: str, tokens: Column, token_index: DataFrame, output_col: str
) -> DataFrame:
    """Return the sorted vocabulary indices of each key's tokens. Keys with no known tokens are dropped."""
    matched = lookup_join(
        df.select(key, F.explode(tokens).alias("token")),
        token_index,
        "token",
        "inner",
        spread_by=key,
    )
    return matched.groupBy(key).agg(
        F.sort_array(F.collect_list("token_no")).alias(output_col)
    )


def split_by_vocabulary(
    df: DataFrame, key: str, tokens: str, vocabulary: DataFrame
) -> DataFrame:
    """Move out-of-vocabulary tokens from the sorted array ``tokens`` to ``unseen_<tokens>``.

    A small vocabulary is inlined as literals; a large one is anti-joined to the exploded tokens.
    """
    unseen_col = f"unseen_{tokens}"
    vocabulary_rows = collect_if_small(vocabulary, BLOCK_COLUMNS)
    if vocabulary_rows:
        literals = ", ".join(sql_text(row.token) for row in vocabulary_rows)
        with_unseen = df.withColumn(
            unseen_col, F.expr(f"filter({tokens}, token -> token NOT IN ({literals}))")
        )
    else:
        exploded = df.select(key, F.explode(tokens).alias("token"))
        unmatched = lookup_join(
            exploded, vocabulary, "token", "left_anti", spread_by=key
        )
        unseen_by_key = unmatched.groupBy(key).agg(
            F.sort_array(F.collect_list("token")).alias(unseen_col)
        )
        with_unseen = df.join(unseen_by_key, key, "left").withColumn(
            unseen_col, F.coalesce(unseen_col, F.array())
        )
    return with_unseen.withColumn(tokens, F.array_except(tokens, unseen_col))


def indicator_name(prefix: str, number: int, token: str) -> str:
    """Build a token's column name. ``number`` disambiguates tokens that differ only in case, spaces or punctuation."""
    return f"{prefix}_{number}_{re.sub(r'[^0-9A-Za-z]+', '_', token)}"


def multi_hot_encode(
    df: DataFrame, key: str, tokens: str, vocabulary: DataFrame, prefix: str
) -> Iterator[DataFrame]:
    """Replace an array of tokens with one 0/1 column per vocabulary token, in code point order.

    Yields blocks of ``BLOCK_COLUMNS`` indicators. The first block includes all other columns, the rest only ``key``.
    """
    other_columns = [name for name in df.columns if name != tokens]
    for block_no, token_batch in enumerate(
        iter_distinct_batches(vocabulary, "token", BLOCK_COLUMNS)
    ):
        indicators = (
            f"int(array_contains({tokens}, {sql_text(token)})) AS {indicator_name(prefix, number, token)}"
            for number, token in enumerate(token_batch, start=block_no * BLOCK_COLUMNS)
        )
        yield df.selectExpr(*([key] if block_no else other_columns), *indicators)
