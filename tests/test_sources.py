"""Test schemas, stages, shared storage, CSV I/O and the CLI. All CSV content is synthetic."""

import datetime
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pyarrow.parquet as pq
import pytest

from gridlift.catalogue import discover_jobs
from gridlift.cli import main
from gridlift.plans.charts import grid_heatmap
from gridlift.plans.features import build_feature_table
from gridlift.plans.ingestion import ingest_tracking_csv
from gridlift.sources.csv_files import read_csv, scan_csv, write_csv
from gridlift.sources.stages import StageError, Workspace
from gridlift.sources.storage import materialise, get_shared_dir
from gridlift.sources.tables import read_table, create_small_df
from tests.awkward import EDGE_CASE_NAMES
from tests.support import collect_sorted_rows, to_pandas


def test_materialise_writes_to_configured_checkpoint_dir(spark):
    files = materialise(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_dir_requires_checkpoint_dir_on_cluster(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(fake_spark)


def test_stage_is_overwritten_and_failed_write_leaves_it_unfinished(spark, tmp_path):
    workspace = Workspace(spark, tmp_path)
    workspace.write("numbers", spark.range(5))
    workspace.write("numbers", spark.range(0))
    assert workspace.rows("numbers") == workspace.read("numbers").count() == 0
    with pytest.raises(Exception, match="broken off"):
        workspace.write(
            "numbers",
            spark.range(5).selectExpr(
                "if(id = 4, raise_error('broken off'), id) AS id"
            ),
        )
    assert not workspace.finished("numbers")
    with pytest.raises(StageError):
        workspace.read("numbers")


def test_non_stage_directory_is_not_overwritten(spark, tmp_path):
    (tmp_path / "clean").mkdir()
    (tmp_path / "clean" / "notes.txt").write_text("mine")
    with pytest.raises(StageError, match="isn't a stage"):
        Workspace(spark, tmp_path).write("clean", spark.range(1))
    assert (tmp_path / "clean" / "notes.txt").read_text() == "mine"


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        *EDGE_CASE_NAMES,
        None,
        '"',
        '""',
        ",",
        "\n",
        "\r",
        "\0",
        "\t",
        "\ufeffmark",
        '\\"',
        "end\r",
        "x" * 100_000,
    ]
    numbers = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, None]
    rows = [
        (text, None if n % 3 else 2**63 - n - 1, numbers[n % 4], text)
        for n, text in enumerate(texts)
    ]
    df = create_small_df(
        spark,
        [*rows, (None,) * 4],
        "first string, whole bigint, fraction double, last string",
    )
    write_csv(df, str(tmp_path / "csv"))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "csv"), df.schema)
    ) == collect_sorted_rows(df)


def test_scan_csv_resolves_types_and_nulls_in_external_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'visit,day,size,note,count\n1.0,2/1/22,1.5," a,b",3\nNA,junk,2,NULL,\n'
    )
    df = scan_csv(
        spark, str(tmp_path), {"visit": "bigint", "day": "date", "absent": "int"}
    )
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "date",
        "double",
        "string",
        "bigint",
    ]
    assert collect_sorted_rows(df) == [
        (1, datetime.date(2022, 1, 2), 1.5, " a,b", 3),
        (None, None, 2.0, None, None),
    ]


def test_ingestion_quarantines_bad_lines_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    ingest_tracking_csv(spark, awkward_dir, tmp_path)
    result = to_pandas(ingest_tracking_csv(spark, awkward_dir, tmp_path))
    workspace = Workspace(spark, tmp_path)
    quarantine = to_pandas(workspace.read("quarantine"))
    assert (
        result.line_no.is_unique
        and workspace.rows("loaded") == (result.status == "ok").sum()
    )
    assert set(quarantine.reason) == {"bad_shape", "bad_number", "bad_date"}
    assert len(
        quarantine.merge(pd.read_parquet(f"{awkward_dir}/tracking_csv_lines.parquet"))
    ) == len(quarantine)


def test_model_table_has_one_column_per_indicator_and_no_target_leakage(
    spark, awkward_dir, tmp_path
):
    features = to_pandas(build_feature_table(spark, awkward_dir, tmp_path), "row_id")
    model_table = to_pandas(Workspace(spark, tmp_path).read("model_table"), "row_id")
    vocabulary = sorted(set(features["flags"].explode()))
    assert model_table.filter(regex="^is_").to_numpy().tolist() == [
        [int(flag in list(row_flags)) for flag in vocabulary]
        for row_flags in features["flags"]
    ]
    assert not {"num_bets", "ggr", "distinct_accounts"} & set(model_table)


def test_grid_heatmap_writes_pivoted_matrices(spark, awkward_dir, tmp_path):
    cells = to_pandas(grid_heatmap(spark, awkward_dir, tmp_path))
    for metric in ("mean_turnover", "mean_bets"):
        expected = cells.pivot(
            index="grid_row", columns="grid_col", values=metric
        ).rename(columns=str)
        matrix = pd.read_parquet(tmp_path / f"{metric}_matrix").set_index("grid_row")
        pd.testing.assert_frame_equal(matrix, expected, check_names=False)


def test_cli_imports_csv_in_file_order_and_runs_job(spark, tmp_path, capsys):
    csv_dir, data_dir, out_dir = (tmp_path / name for name in ("files", "data", "out"))
    csv_dir.mkdir()
    (csv_dir / "1.csv").write_text("Game,theme\n7,Gold\n")
    (csv_dir / "2.csv").write_text("Game,theme\n8,Ice\n7,Fire\n7,Gold\n")
    main(
        [
            "import",
            "game_themes",
            str(csv_dir),
            "--data",
            str(data_dir),
            "--rename",
            "Game=game_id",
        ]
    )
    main(
        [
            "run",
            "repeated_theme_rows",
            "--data",
            str(data_dir),
            "--out",
            str(out_dir),
            "--csv",
        ]
    )
    assert collect_sorted_rows(Workspace(spark, out_dir).read("result")) == [
        (2, 7, "Fire", 0, False),
        (3, 7, "Gold", 0, True),
    ]
    assert "Fire" in capsys.readouterr().out and list(
        Path(out_dir, "result_csv").glob("*.csv")
    )


def test_every_job_is_listed_in_cli_and_readme(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_jobs()
    )
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []
