"""Test every job on tables where all columns except the ID are null."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridlift.llm import jobs
from gridlift.parallel import run_concurrently

EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
# Expected output of each job for the single input row with ID 7, excluding the ID column.
EXPECTED = {
    jobs.document_languages: [(False, "und", 0.0)],
    jobs.embedding_duplicates: [(0, 7, True, 1.0)],
    jobs.personal_data_report: [(0, 0, 0, 0, EMPTY_SHA256, "")],
    jobs.token_id_files: [(0, 1, 0x8B4D1797)],
    jobs.source_mixture: [],
    jobs.document_shards: [(16, 0, "bytes", 21, 0, None)],
    jobs.page_texts: [(None, "", 0)],
    jobs.shingle_classes: [(0, 7)],
    jobs.deduplicated_lines: [(None, 0, [], 0)],
    jobs.contamination_report: [(0, 0, 0, EMPTY_SHA256, False)],
}


@pytest.fixture(scope="module")
def results(spark, small_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("nulls")
    for table in ("documents", "embeddings", "pages", "benchmark"):
        schema = pq.read_schema(f"{small_dir}/{table}.parquet")
        pq.write_table(
            pa.Table.from_pylist([{schema.names[0]: 7}], schema),
            data_dir / f"{table}.parquet",
        )
    return dict(
        zip(
            EXPECTED,
            run_concurrently(
                spark,
                *(lambda job=job: job(spark, data_dir).collect() for job in EXPECTED),
            ),
        )
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_job_handles_null_columns(results, job):
    assert results[job] == [(7, *row) for row in EXPECTED[job]]
