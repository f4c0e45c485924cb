"""Skew-aware equi-joins and join key auditing."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlift.operators.sizing import (
    estimate_input_bytes,
    get_shuffle_partitions,
    will_be_broadcast,
)
from gridlift.sources.storage import materialise
from gridlift.sources.tables import create_small_df

# Inputs up to this stored size fit in a single task, so they need no skew handling.
SMALL_INPUT_BYTES = 16 << 20
# Sampling fraction for hot key detection, and the sampled row count a key must exceed to qualify.
HOT_KEY_PROBE = 0.01
HOT_KEY_MIN_SAMPLES = 100
# Target number of rows per side in each tile of a skewed signature.
TILE_ROWS = 2048
# Expected number of sampled rows per full tile when signature counts are estimated.
_SAMPLES_PER_TILE = 32
# Size, in 64-bit words, of the hash bitmap used when there are too many join keys to broadcast.
SIEVE_WORDS = 1 << 18


def sample_for_skew(facts: DataFrame) -> DataFrame:
    """Sample rows for hot key detection. Call this before any joins, or those joins run in full twice."""
    return facts.sample(HOT_KEY_PROBE, seed=0)


def hot_keys(probe: DataFrame, on: Sequence[str]) -> list[tuple[int, int]]:
    """Return (key hash, salt count) for keys that would fill over a quarter of an average partition.

    This bounds the result to four keys per shuffle partition, regardless of table size.
    """
    buckets = 4 * get_shuffle_partitions(probe.sparkSession)
    hashes = probe.select(F.xxhash64(*on).alias("key_hash"))
    counts = dict(
        hashes.rollup("key_hash")
        .count()
        .orderBy(F.desc("count"))
        .limit(buckets + 1)
        .collect()
    )
    total = counts.pop(None, 0)
    threshold = max(HOT_KEY_MIN_SAMPLES, total / buckets)
    return [
        (key, math.ceil(buckets * count / total))
        for key, count in counts.items()
        if count > threshold
    ]


def _needs_no_care(facts: DataFrame, lookup: DataFrame) -> bool:
    return estimate_input_bytes(facts) <= SMALL_INPUT_BYTES or will_be_broadcast(lookup)


def materialise_lookup(facts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Materialise a lookup derived from a join or aggregation before joining it to a large table.

    Spark then plans with its actual size instead of an overestimate, and may avoid shuffling the large table.
    """
    return lookup if _needs_no_care(facts, lookup) else materialise(lookup, "lookup")


def _filter_by_key_bitmap(facts: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Filter rows with a hash bitmap of the keys. All matches are kept, plus false positives from hash collisions."""
    key_hash = F.xxhash64(key)
    word = F.pmod(F.shiftright(key_hash, 6), SIEVE_WORDS)
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = materialise(
        keys.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits")), "sieve"
    )
    return facts.join(
        F.broadcast(bitmap),
        (word == F.col("_word")) & (bit.bitwiseAND(F.col("_bits")) != 0),
        "left_semi",
    )


def prefilter_for_join(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Drop unmatched rows before an inner join to avoid shuffling them.

    If the lookup's keys can be broadcast, a semi join drops them all. Otherwise a fixed-size bitmap drops most.
    """
    keys = lookup.select(key)
    if _needs_no_care(facts, lookup):
        return facts
    if will_be_broadcast(keys):
        # Spark estimates a column as a fraction of the table's stored size, which is far too low for incompressible keys.
        keys = materialise(keys, "keys")
    if will_be_broadcast(keys):
        return facts.join(keys, key, "left_semi")
    return (
        _filter_by_key_bitmap(facts, keys, key)
        if keys.schema[key].dataType == facts.schema[key].dataType
        else facts
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: str,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table to a lookup with few rows per key (``inner``, ``left``, ``left_semi`` or ``left_anti``).

    Spark broadcasts a lookup that is within its broadcast threshold. Otherwise hot keys are salted with a hash
    of ``spread_by``, and only their lookup rows are replicated. Hot key detection affects only load balancing,
    never the result. ``probe`` is an optional, cheaper sample of the same join keys.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if _needs_no_care(facts, lookup):
        return facts.join(lookup, keys, how)
    salt_counts = hot_keys(sample_for_skew(facts) if probe is None else probe, keys)
    if not salt_counts:
        return facts.join(lookup, keys, how)

    def with_salt_counts(df: DataFrame) -> DataFrame:
        salts = F.broadcast(
            create_small_df(
                facts.sparkSession, salt_counts, "_key_hash bigint, _salts int"
            )
        )
        key_hash = F.xxhash64(
            *(F.col(key).try_cast(facts.schema[key].dataType) for key in keys)
        )
        return (
            df.withColumn("_key_hash", key_hash)
            .join(salts, "_key_hash", "left")
            .fillna({"_salts": 1})
        )

    salted = with_salt_counts(facts).withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), "_salts").cast("int")
    )
    replicated = with_salt_counts(lookup).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    temp_columns = ("_key_hash", "_salts")
    return (
        salted.drop(*temp_columns)
        .join(replicated.drop(*temp_columns), [*keys, "_salt"], how)
        .drop("_salt")
    )


def with_signature_counts(
    left: DataFrame, right: DataFrame, estimate: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Add each side's row count per ``signature`` as ``lefts`` and ``rights``, where either exceeds ``TILE_ROWS``.

    ``estimate`` counts a sample to avoid shuffling all signatures. The counts affect only load balancing, not results.
    """
    combined = left.selectExpr("signature", "true AS is_left").union(
        right.selectExpr("signature", "false")
    )
    weight = math.ceil(TILE_ROWS / _SAMPLES_PER_TILE) if estimate else 1
    count_exprs = F.expr(f"{weight} * count_if(is_left) lefts"), F.expr(
        f"{weight} * count_if(NOT is_left) rights"
    )
    counts = (
        (combined.sample(1 / weight, seed=0) if weight > 1 else combined)
        .groupBy("signature")
        .agg(*count_exprs)
    )
    hot_signatures = materialise(
        counts.filter(F.greatest("lefts", "rights") > TILE_ROWS), "crowds"
    )
    is_balanced = hot_signatures.isEmpty()

    def with_counts(df: DataFrame) -> DataFrame:
        if is_balanced:
            return df.withColumns({"lefts": F.lit(1), "rights": F.lit(1)})
        hashed = df.withColumn("_row", F.xxhash64(*df.columns))
        return lookup_join(hashed, hot_signatures, "signature", spread_by="_row").drop(
            "_row"
        )

    return with_counts(left), with_counts(right)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    ids: tuple[str, str],
    condition: Column,
    how: str = "inner",
    hash_keys: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Join on the ``signature`` column, with ``condition`` as an additional join predicate.

    Both sides must carry their row counts per signature in ``lefts`` and ``rights``. A skewed signature is split
    into tiles of about ``TILE_ROWS`` rows per side by hashing each side's id column, which spreads it across tasks
    without losing pairs. With ``how="left_semi"``, a left row appears once per tile in which it has a match. If
    false positives are acceptable, ``hash_keys`` hashes signature and tile into one join key, which sorts faster.
    ``tasks`` sets the number of partitions and defaults to the session's shuffle partitions.
    """
    tile_columns = ["signature", "lefts_tile", "rights_tile"]
    keys = ["tile_hash"] if hash_keys else tile_columns

    def assign_tiles(
        df: DataFrame, side: str, other_side: str, id_column: str
    ) -> DataFrame:
        num_tiles, num_other_tiles = (
            f"greatest(1, ceil({column} / {TILE_ROWS}))"
            for column in (side, other_side)
        )
        tiled = df.selectExpr(
            "* EXCEPT (lefts, rights)",
            f"pmod(xxhash64({id_column}), {num_tiles}) AS {side}_tile",
            f"explode(sequence(0, {num_other_tiles} - 1)) AS {other_side}_tile",
        )
        keyed = (
            tiled.withColumn("tile_hash", F.xxhash64(*tile_columns)).drop(*tile_columns)
            if hash_keys
            else tiled
        )
        return keyed.repartition(tasks, *keys) if tasks else keyed

    aliases = {name: f"_{name}" for name in keys}
    tiled_right = (
        assign_tiles(right, "rights", "lefts", ids[1])
        .withColumnsRenamed(aliases)
        .hint("merge")
    )
    on = [*(F.col(name) == F.col(alias) for name, alias in aliases.items()), condition]
    return (
        assign_tiles(left, "lefts", "rights", ids[0])
        .join(tiled_right, on, how)
        .drop(*keys[1:], *aliases.values())
    )


def audit_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return a one-row summary of a left join's unmatched rows and fan-out, using only row counts per key."""
    combined = left.select(key, F.lit(True).alias("is_left")).unionByName(
        right.select(key, F.lit(False).alias("is_left")).dropna(subset=[key])
    )
    counts = combined.groupBy(key).agg(
        F.count_if("is_left").alias("lefts"), F.expr("count_if(NOT is_left) AS rights")
    )
    return counts.selectExpr(
        "coalesce(sum(lefts), 0) AS left_rows",
        "coalesce(sum(lefts) FILTER (WHERE rights = 0), 0) AS unmatched_rows",
        "coalesce(sum(lefts * greatest(rights, 1)), 0) AS joined_rows",
        "count_if(rights > 0) AS right_keys",
        "count_if(rights > 1) AS repeated_right_keys",
    ).withColumn("keeps_rows", F.expr("joined_rows = left_rows"))
