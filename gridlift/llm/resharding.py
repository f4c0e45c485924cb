"""Change the number or sizes of a corpus's shards while moving as few bytes as possible.

A shard is a list of Parquet files. A minimum-cost flow determines how many bytes move from each old shard to each new
one, and every transfer is a contiguous row range. Only files that lose rows are rewritten, by the tasks that read
them, so no text is shuffled. The old files are never modified, so the old layout stays readable.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridlift.llm.flow import Arc, min_cost_flow
from gridlift.llm.tables import unique_column_name, with_running_total
from gridlift.operators.sizing import collect_small
from gridlift.sources.storage import materialise, read_json, write_json
from gridlift.sources.tables import create_small_df

# Bytes per document in addition to its text.
RECORD_OVERHEAD = 16
# The plan has one or two rows per file and is broadcast. At 128 MB each, this many files hold 128 TB.
MAX_FILES = 1_000_000


class Transfer(NamedTuple):
    """A transfer of ``size`` bytes from old shard ``source`` to new shard ``target``; a no-op if the two are equal."""

    source: int
    target: int
    size: int


class ShardFile(NamedTuple):
    """A file in a shard, with its URI, row count and total ``document_size``."""

    shard: int
    file: str
    rows: int
    size: int


def document_size(text: Column | str = "text") -> Column:
    """Return the text's size in UTF-8 bytes (0 for null) plus the record overhead."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_OVERHEAD).cast("long")


def _with_row_metadata(scan_df: DataFrame) -> DataFrame:
    """Project a Parquet scan to ``file``, ``row``, ``size`` and a ``document`` struct of all its columns."""
    metadata = scan_df.metadataColumn("_metadata")
    return scan_df.select(
        metadata["file_path"].alias("file"),
        metadata["row_index"].alias("row"),
        document_size().alias("size"),
        F.struct("*").alias("document"),
    )


def _collect_file_stats(scan_df: DataFrame) -> list[tuple[str, int, int]]:
    return sorted(
        collect_small(
            _with_row_metadata(scan_df)
            .groupBy("file")
            .agg(F.count("*"), F.sum("size")),
            MAX_FILES,
            "files",
        )
    )


def _is_plain_scan(docs: DataFrame) -> bool:
    """Check whether ``docs`` is a Parquet scan with no transformations or partition columns."""
    plan = docs._jdf.queryExecution().analyzed()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return False
    return plan.relation().partitionSchema().isEmpty()


class ShardLayout(NamedTuple):
    """The manifest of a sharded corpus. Each shard consists of the rows of its files, in ``files`` order."""

    schema: StructType
    files: list[ShardFile]

    @classmethod
    def of_table(cls, docs: DataFrame) -> ShardLayout:
        """Build a layout with one shard per file, largest first. Materialise ``docs`` unless it is a plain scan."""
        scan_df = docs if _is_plain_scan(docs) else materialise(docs, "unsharded")
        by_size = sorted(_collect_file_stats(scan_df), key=lambda stats: -stats[2])
        return cls(
            scan_df.schema,
            [ShardFile(shard, *stats) for shard, stats in enumerate(by_size)],
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ShardLayout:
        """Load the layout that ``reshard`` saved in ``folder``."""
        manifest = read_json(spark, f"{folder}/_layout.json")
        if manifest is None:
            raise FileNotFoundError(f"{folder} holds no finished layout")
        return cls(
            StructType.fromJson(manifest["schema"]),
            [ShardFile(*entry) for entry in manifest["files"]],
        )

    def sizes(self) -> dict[int, int]:
        """Return the size in bytes of each non-empty shard."""
        sizes: Counter[int] = Counter()
        for entry in self.files:
            sizes[entry.shard] += entry.size
        return dict(sizes)

    def scan(self, spark: SparkSession) -> DataFrame:
        """Scan all rows as ``file``, ``row``, ``size``, ``document``, ``shard`` and ``slot`` (index in the shard)."""
        row_counts: Counter[int] = Counter()
        file_offsets = []
        for entry in self.files:
            file_offsets.append((entry.file, entry.shard, row_counts[entry.shard]))
            row_counts[entry.shard] += entry.rows
        rows = _with_row_metadata(
            spark.read.schema(self.schema).parquet(
                *(unquote(entry.file) for entry in self.files)
            )
        )
        with_offsets = rows.join(
            F.broadcast(
                create_small_df(
                    spark, file_offsets, "file string, shard int, slot bigint"
                )
            ),
            "file",
        )
        return with_offsets.withColumn("slot", F.col("slot") + F.col("row"))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the documents, adding or replacing the ``shard`` and ``slot`` (zero-based, contiguous) columns."""
        document = (
            F.col("document")
            .withField("shard", F.col("shard"))
            .withField("slot", F.col("slot"))
        )
        return self.scan(spark).select(document.alias("document")).select("document.*")


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    sites: Mapping[int, Hashable] = {},
    remote_cost: int = 4,
) -> list[Transfer]:
    """Plan minimum-cost transfers from old shards of the given ``sizes`` to new shards of the given ``capacities``.

    The cost per byte is 0 if it keeps its shard number, 1 if it moves within a site and ``remote_cost`` otherwise.
    Transfers are routed through per-site hubs and a global hub, so the network has only a few arcs per shard.
    """
    total = sum(sizes.values())
    if total > sum(capacities):
        raise ValueError(f"the new shards can hold {sum(capacities)} of {total} bytes")
    arcs = []
    for shard, size in sorted(sizes.items()):
        arcs.append(Arc("source", ("old", shard), size, 0))
        hub_costs = {
            ("same", shard): 0,
            ("site", sites.get(shard)): 1,
            ("anywhere", None): remote_cost,
        }
        arcs += [
            Arc(("old", shard), hub, size, cost) for hub, cost in hub_costs.items()
        ]
    for shard, capacity in enumerate(capacities):
        hubs = [("same", shard), ("site", sites.get(shard)), ("anywhere", None)]
        arcs += [Arc(hub, ("new", shard), capacity, 0) for hub in hubs]
        arcs.append(Arc(("new", shard), "sink", capacity, 0))

    hub_inflows, transfers = defaultdict(deque), []
    for arc, size in zip(arcs, min_cost_flow(arcs, "source", "sink")):
        if size and arc.tail[0] == "old":
            hub_inflows[arc.head].append((arc.tail[1], size))
        while size and arc.head[0] == "new":
            source, available = hub_inflows[arc.tail].popleft()
            transfers.append(Transfer(source, arc.head[1], min(size, available)))
            if available > size:
                hub_inflows[arc.tail].appendleft((source, available - size))
            size -= transfers[-1].size
    return sorted(
        transfers,
        key=lambda transfer: (transfer.source, transfer.target != transfer.source),
    )


def _transfer_row_ranges(
    spark: SparkSession, layout: ShardLayout, transfers: Sequence[Transfer]
) -> list[tuple[str, int, int, int]]:
    """Convert transfers to (file, target, first row, last row), assigning each document by its byte midpoint."""
    byte_offsets: Counter[int] = Counter()
    byte_ranges = []
    for source, target, size in transfers:
        byte_ranges.append(
            (source, target, byte_offsets[source], byte_offsets[source] + size)
        )
        byte_offsets[source] += size
    # Bin the range join by byte offset to avoid comparing each row with every transfer of a large shard.
    bin_size = max(1, sum(byte_offsets.values()) // max(1, len(transfers)))
    binned_ranges = create_small_df(
        spark, byte_ranges, "shard int, target int, low bigint, high bigint"
    ).withColumn(
        "cell", F.expr(f"explode(sequence(low div {bin_size}, high div {bin_size}))")
    )
    block_rows = 1 + math.isqrt(sum(entry.rows for entry in layout.files))
    row_sizes = layout.scan(spark).selectExpr(
        "* EXCEPT (document)", f"slot div {block_rows} AS block"
    )
    with_offsets = with_running_total(
        materialise(row_sizes, "sizes"), "shard", "block", ["slot"], "size"
    )
    midpoints = with_offsets.selectExpr(
        "*", "before + size div 2 AS middle"
    ).selectExpr("*", f"middle div {bin_size} AS cell")
    routed = midpoints.join(F.broadcast(binned_ranges), ["shard", "cell"]).filter(
        "low <= middle AND middle < high"
    )
    row_ranges = routed.groupBy("file", "target").agg(F.min("row"), F.max("row"))
    return collect_small(row_ranges, len(layout.files) + len(transfers), "blocks")


def reshard(
    spark: SparkSession,
    layout: ShardLayout,
    weights: Sequence[float],
    folder: str,
    headroom: float = 0.0,
    sites: Mapping[int, Hashable] = {},
) -> ShardLayout:
    """Reshard a corpus with a ``text`` column into one shard per weight, and save the layout in a new ``folder``.

    A shard's capacity is its weighted share of the bytes times ``1 + headroom``; headroom reduces data movement.
    Documents are never split, so each transfer boundary may be off by half a document, and a very long document
    may leave a shard empty. Files that keep all their rows stay in place and are referenced by the new layout.

    Null and empty texts count only the record overhead. Rows are identified by file and row index, so null ids and
    duplicate rows or texts need no special handling. All columns are preserved. An empty table produces no files.
    """
    sizes = layout.sizes()
    bytes_per_weight = (
        sum(sizes.values()) * (1 + Fraction(headroom)) / sum(map(Fraction, weights))
    )
    boundaries = [
        round(bytes_per_weight * cum_weight)
        for cum_weight in accumulate(map(Fraction, weights), initial=0)
    ]
    row_ranges = _transfer_row_ranges(
        spark,
        layout,
        plan_transfers(
            sizes, [high - low for low, high in pairwise(boundaries)], sites
        ),
    )

    shard_by_file = {entry.file: entry.shard for entry in layout.files}
    affected_files = {
        file for file, target, *_ in row_ranges if target != shard_by_file[file]
    }
    files = [entry for entry in layout.files if entry.file not in affected_files]
    rewrite_layout = layout._replace(
        files=[entry for entry in layout.files if entry.file in affected_files]
    )
    plan = create_small_df(
        spark, row_ranges, "file string, target int, first bigint, last bigint"
    )
    routed = (
        rewrite_layout.scan(spark)
        .join(F.broadcast(plan), "file")
        .filter("row BETWEEN first AND last")
    )
    partition_col = unique_column_name(routed.select("document.*"), "shard")
    ordered = routed.sortWithinPartitions("target", "shard", "slot").select(
        "document.*", F.col("target").alias(partition_col)
    )
    ordered.write.partitionBy(partition_col).parquet(folder)

    written = (
        spark.read.schema(layout.schema)
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )
    for file, *totals in _collect_file_stats(written):
        files.append(
            ShardFile(
                int(file.split("/")[-2].removeprefix(f"{partition_col}=")),
                file,
                *totals,
            )
        )
    new_layout = ShardLayout(
        layout.schema, sorted(files, key=lambda entry: entry.shard)
    )
    write_json(
        spark,
        f"{folder}/_layout.json",
        {"schema": new_layout.schema.jsonValue(), "files": new_layout.files},
    )
    return new_layout
