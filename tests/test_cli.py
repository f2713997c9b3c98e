"""Tests for the CLI and the storage of intermediate results."""

from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from docketry.cli import build_parser, run
from docketry.jobs import JOBS, STREAMS
from docketry.sources.landing import Landing
from docketry.workspace import materialize, scratch_space, get_shared_folder
from tests.support.compare import assert_same_rows
from tests.support.tables import write_table

ROWS = [
    (
        "tjsp",
        "1",
        date(2025, 1, 2),
        n,
        f"claim {n}",
        None,
        None,
        None,
        None,
        Decimal(60),
    )
    for n in (1, 2, 3)
]


def command(spark, *args):
    run(spark, build_parser().parse_args([str(arg) for arg in args]))


def test_passes_options_to_job_and_prints_rows_only_with_show(
    spark, landed, tmp_path, capsys
):
    data_dir = landed(saved_rows=ROWS)
    command(
        spark,
        "audit_sample",
        data_dir,
        "--interval",
        "100",
        "--output",
        tmp_path / "sample",
    )
    assert capsys.readouterr().out == "audit_sample: 1 rows\n"
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "sample")).select("claim_no"), [("claim 2",)]
    )
    command(spark, "current_queue", data_dir, "--show", 5)
    assert "claim 3" in capsys.readouterr().out


def test_watch_reads_from_custom_input_directory(spark, landed, tmp_path):
    data_dir = landed()
    input_dir = tmp_path / "arrivals"
    output_dir = tmp_path / "stream"
    write_table(input_dir / "today/rows.parquet", "saved_rows", ROWS)
    command(
        spark,
        "watch",
        "stream_current_snapshots",
        data_dir,
        "--save-folder",
        output_dir,
        "--inbox",
        input_dir,
    )
    result_df = STREAMS["stream_current_snapshots"](
        Landing(spark, data_dir), str(output_dir)
    ).result()
    assert_same_rows(result_df.select("row_count", "front_claim_no"), [(3, "claim 1")])


def test_help_lists_every_job():
    usage = build_parser().format_help()
    assert STREAMS.keys() <= JOBS.keys() and all(name in usage for name in JOBS)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_space_cleans_up_only_its_own_tables(spark):
    existing_df = materialize(spark.range(3), "numbers")
    paths_before = set(Path(get_shared_folder(spark)).iterdir())
    with scratch_space(spark):
        assert materialize(existing_df, "numbers").count() == 3
    assert (
        set(Path(get_shared_folder(spark)).iterdir()) == paths_before
        and existing_df.count() == 3
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
