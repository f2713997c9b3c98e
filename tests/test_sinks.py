"""Tests for file sinks, CSV round trips, and the append, upsert and replace-by-key tables."""

import csv
import io
import random

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from docketry.functions import csv_text
from docketry.sinks.files import write_csv_files, write_files
from docketry.sinks.tables import AppendTable, ReplaceByKeyTable, UpsertTable
from docketry.sources.save_folder import list_files, read_records
from tests.support.compare import assert_same_rows
from tests.support.files import read_output_files


def write_rows(spark, folder, rows, names=("a", "empty")):
    records_df = spark.createDataFrame(
        rows, "name STRING, n INT, text STRING"
    ).repartition(3)
    records_df = records_df.selectExpr(
        "name",
        "n",
        "n DIV 10 AS block",
        f"{csv_text.format_record(['n', 'text'])} AS record",
    )
    files_df = spark.createDataFrame(
        [(name, f"São Paulo/{name}.csv") for name in names], "name STRING, path STRING"
    )
    return write_csv_files(
        records_df, files_df, ["name"], ["n"], ["Nº", "TEXT"], str(folder)
    )


def make_edge_case_rows():
    rng = random.Random(1)
    return [
        ("a", n, "".join(rng.choices('é ,"\n\r\\x', k=rng.choice([0, 3, 8, 90]))))
        for n in range(120)
    ]


def test_multi_block_file_matches_stdlib_csv_writer(spark, tmp_path):
    rows = make_edge_case_rows()
    expected = io.StringIO()
    csv.writer(expected, lineterminator="\n").writerows(
        [("Nº", "TEXT"), *(row[1:] for row in rows)]
    )
    folder = tmp_path / "Área de trabalho 100%"
    write_rows(spark, folder, [*rows, ("no file", 1, "x")])
    assert read_output_files(folder) == {
        "São Paulo/a.csv": expected.getvalue().encode("latin-1"),
        "São Paulo/empty.csv": b"N\xba,TEXT\n",
    }
    assert [path.name for path in folder.iterdir()] == ["São Paulo"]


@pytest.mark.parametrize("range_bytes", [7, 256, 2**20])
def test_records_round_trip_for_any_split_size(spark, tmp_path, range_bytes):
    rows = make_edge_case_rows()
    write_rows(spark, tmp_path, rows)
    records_df = read_records(
        list_files(spark, str(tmp_path)), str(tmp_path), range_bytes=range_bytes
    )
    parsed_df = records_df.selectExpr(
        "record_no", f"get({csv_text.fields('record')}, 1)"
    )
    assert_same_rows(parsed_df, [(n + 1, text or None) for _, n, text in rows])


@pytest.mark.parametrize("range_bytes", [1, 4, 2**20])
def test_empty_lines_are_skipped_for_any_split_size(spark, tmp_path, range_bytes):
    (tmp_path / "gaps.csv").write_bytes(
        b'\r\n\nheader\n\na\r\n\r\n\r\n"b\n\n"\n\n\nc\n\n'
    )
    records_df = read_records(
        list_files(spark, str(tmp_path)), str(tmp_path), range_bytes=range_bytes
    )
    assert_same_rows(
        records_df.select("record_no", "record"), [(1, "a"), (2, '"b\n\n"'), (3, "c")]
    )


def test_retried_tasks_leave_no_partial_output(spark, tmp_path):
    def fail_first_attempt(chunks):
        yield from chunks
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    blocks_df = spark.range(6).selectExpr(
        "id % 2 AS k", "id AS block", "CAST(string(id) AS BINARY) AS content"
    )
    write_files(
        blocks_df,
        spark.range(2).selectExpr("id AS k", "string(id) AS path"),
        ["k"],
        str(tmp_path),
        fail_first_attempt,
    )
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == {
        "0": b"024",
        "1": b"135",
    }


def test_failed_write_preserves_existing_file(spark, tmp_path):
    write_rows(spark, tmp_path, [("a", 1, "first")])
    files_before = read_output_files(tmp_path)
    with pytest.raises(Exception, match="MALFORMED_CHARACTER_CODING"):
        write_rows(spark, tmp_path, [("a", 1, "second"), ("a", 99, "\N{EN DASH}")])
    assert read_output_files(tmp_path) == files_before


@pytest.mark.parametrize("max_loads", [1, 99])
def test_tables_return_latest_rows_with_and_without_compaction(
    spark, tmp_path, max_loads
):
    def make_df(*rows):
        return spark.createDataFrame(list(rows), "k INT, v INT")

    append_table = AppendTable(spark, str(tmp_path / "appended"))
    upsert_table = UpsertTable(spark, str(tmp_path / "upserted"), ["k"])
    versioned_table = UpsertTable(
        spark, str(tmp_path / "versioned"), ["k"], version=["v"]
    )
    for table in (append_table, upsert_table, versioned_table):
        for batch_df in (make_df((1, 5), (2, 5)), make_df((1, 4), (3, None))):
            table.write(batch_df)
            table.compact(max_loads)
    assert append_table.read().count() == 4
    assert_same_rows(upsert_table.read(), [(1, 4), (2, 5), (3, None)])
    assert_same_rows(versioned_table.read(), [(1, 5), (2, 5), (3, None)])

    replace_table = ReplaceByKeyTable(spark, str(tmp_path / "groups"), ["k"])
    replace_table.write(make_df((1, 1), (1, 2), (2, 1), (3, 1), (3, 1)))
    replace_table.write(make_df((1, 9)), keys=make_df((2, 0)))
    replace_table.compact(max_loads)
    assert_same_rows(
        ReplaceByKeyTable(spark, str(tmp_path / "groups"), ["k"]).read(),
        [(1, 9), (3, 1), (3, 1)],
    )


def test_failed_load_is_not_visible_to_readers(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    with pytest.raises(PySparkException):
        table.write(
            spark.range(4).selectExpr("if(id = 3, raise_error('stop'), id) AS id")
        )
    assert not table.exists()
    table.write(spark.range(2))
    assert_same_rows(table.read(), [(0,), (1,)])
