"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random

import duckdb
from pyspark.sql import functions as F

from gridlift.llm.jobs import reference_sql
from gridlift.sources.tables import create_small_df
from tests.support import assert_same_rows

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """record document result_key row_key key size shard slot file row line lines gone more wanted shingles
    set_id path tokens score spans host wrapper node count _metadata""".split()


def words(count, seed, vocabulary=100_000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def generate_text(num_words, seed):
    return " ".join(words(num_words, seed))


LONG_TEXT = generate_text(60_000, "long")
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r "),
    (9004, LONG_TEXT),
    (9005, "Ünïcode 😀 é text with odd\x0bspaces\x00and controls"),
    (9006, "a row that is there twice over"),
    (9006, "a row that is there twice over"),
    (9007, "one id with a first text"),
    (9007, "and the same id with quite another"),
    (None, "a row that has no id at all"),
    (None, None),
]


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def documents(spark, rows):
    """Create a multi-partition DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)
    )


def assert_passed_through(result_df, replaced=()):
    passthrough_columns = [name for name in CONFLICTING_COLUMNS if name not in replaced]
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert {tuple(row) for row in result_df.select(*passthrough_columns).collect()} == {
        tuple(f"own {name}" for name in passthrough_columns)
    }


def find_component_ids(ids, edges):
    """Return the minimum non-null ID in each row's connected component. Edges are pairs of row indices."""
    parents = list(range(len(ids)))

    def find_root(node):
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for src, dst in edges:
        parents[find_root(src)] = find_root(dst)
    min_id_by_root = {}
    for node in sorted(
        (node for node, row_id in enumerate(ids) if row_id is not None),
        key=ids.__getitem__,
    ):
        min_id_by_root.setdefault(find_root(node), ids[node])
    return [min_id_by_root.get(find_root(node)) for node in range(len(ids))]


def assert_matches_reference_sql(job, spark, data_dir):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    actual = job(spark, data_dir)
    expected = connection.sql(reference_sql(job.__name__))
    assert actual.columns == expected.columns
    assert_same_rows(actual.collect(), expected.fetchall())
