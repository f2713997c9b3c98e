"""Publishing many snapshots writes few files, while each snapshot can still be replaced and read independently."""

from datetime import date
from decimal import Decimal

from docketry.plans.snapshots import published
from docketry.sources.landing import Landing
from docketry.streaming.daily_snapshots import DailySnapshots
from tests.support.by_hand import MORNING, NOON, tjmg_page
from tests.support.compare import assert_same_rows
from tests.support.streams import deliver_and_process

SCHEMA = "court STRING, entity_code STRING, snapshot_date DATE, line_no BIGINT, claim_no STRING"
MARCH, JUNE, JULY, AUGUST = (date(2024, month, 1) for month in (3, 6, 7, 8))
ENTITY_CODES = [str(number) for number in range(1, 141)]
ENTITIES = [("tjmg", code, "E") for code in ENTITY_CODES]
RUNS = [(int(code), "tjmg", code, MORNING) for code in ENTITY_CODES]
PAGES = [tjmg_page(int(code), 1, "e") for code in ENTITY_CODES]


def read_data_files(folder):
    return {path: path.read_bytes() for path in folder.rglob("*.parquet")}


def make_snapshot_rows(codes, days, claim_prefix="a", court="tjsp"):
    return [
        (court, code, day, line_no, f"{claim_prefix}{line_no}")
        for code in codes
        for day in days
        for line_no in (1, 2)
    ]


def test_publishing_many_runs_writes_few_files_and_skips_unchanged_runs(
    spark, landed, tmp_path
):
    def publish(runs, pages):
        data_dir = landed(entities=ENTITIES, listing_runs=runs, payloads=pages)
        report = published.daily_snapshot_publish(spark, data_dir, str(tmp_path))
        return {run.doc_id: (run.outcome, run.rows_written) for run in report.collect()}

    assert publish(RUNS, PAGES) == dict.fromkeys(range(1, 141), ("PUBLISHED", 1))
    files_before = read_data_files(tmp_path / "_tables/snapshots")
    assert len(files_before) <= 8
    rerun_outcomes = publish(
        [*RUNS, (200, "tjmg", "1", NOON)],
        [*PAGES, tjmg_page(200, 1, "e"), tjmg_page(200, 2, "e")],
    )
    assert rerun_outcomes == dict.fromkeys(range(2, 141), ("UNCHANGED", 0)) | {
        200: ("PUBLISHED", 2)
    }
    assert files_before.items() <= read_data_files(tmp_path).items()


def test_period_changes_over_many_snapshots_uses_few_files(spark, landed, tmp_path):
    rows = (
        make_snapshot_rows(ENTITY_CODES, [MARCH])
        + make_snapshot_rows(ENTITY_CODES, [JULY], "fleeting")
        + make_snapshot_rows(ENTITY_CODES[1:], [AUGUST])
    )
    data_dir = landed(
        saved_rows=[
            (*row, *[None] * 4, Decimal(1))
            for row in rows + make_snapshot_rows(["1"], [AUGUST], "b")
        ]
    )
    changes_df = published.period_changes(spark, data_dir, str(tmp_path)).select(
        "entity_code", "claim_no", "change_type"
    )
    assert len(read_data_files(tmp_path)) <= 8
    assert_same_rows(
        changes_df,
        [
            row
            for n in "12"
            for row in (("1", f"a{n}", "REMOVED"), ("1", f"b{n}", "ADDED"))
        ],
    )


def test_single_entity_query_scans_one_file_with_filter_pushdown(
    spark, landed, tmp_path
):
    code = "São d'Oeste"
    saved_rows = [
        (*row, *[None] * 5)
        for row in make_snapshot_rows(
            [*ENTITY_CODES, code, "007", ""], [MARCH, JUNE, AUGUST]
        )
    ]
    all_entities_df = published.snapshot_as_of(
        spark, landed(saved_rows=saved_rows), str(tmp_path), str(JULY)
    )
    assert len(read_data_files(tmp_path)) <= 8
    assert_same_rows(all_entities_df, [row for row in saved_rows if row[2] == JUNE])
    entity_df = published.snapshot_as_of(
        spark, "nowhere", str(tmp_path), str(JULY), "tjsp", code, read_only=True
    )
    assert_same_rows(entity_df, [row for row in saved_rows if row[1:3] == (code, JUNE)])
    pushed_filters = (
        entity_df._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
        .head()
        .metadata()
        .apply("PushedFilters")
    )
    assert len(entity_df.inputFiles()) == 1
    assert (
        f"EqualTo(entity_code,{code})" in pushed_filters
        and f"EqualTo(snapshot_date,{JUNE})" in pushed_filters
    )


def test_streaming_many_runs_writes_few_files(spark, landed, tmp_path):
    job = DailySnapshots(Landing(spark, landed(entities=ENTITIES)), str(tmp_path))
    deliver_and_process(job, listing_runs=RUNS, payloads=PAGES)
    files_before = read_data_files(tmp_path / "table")
    deliver_and_process(
        job, listing_runs=[(200, "tjmg", "1", NOON)], payloads=[tjmg_page(2, 2, "e")]
    )
    assert (
        len(files_before) <= 8
        and files_before.items() <= read_data_files(tmp_path / "table").items()
    )
    assert_same_rows(
        job.result().select("doc_id", "line_no"),
        [(2, 2), *((doc_id, 1) for doc_id in range(2, 141))],
    )


def test_period_changes_always_uses_claim_no_as_leading_sort_key(
    spark, settings, landed
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = (
        make_snapshot_rows(ENTITY_CODES, [MARCH])
        + make_snapshot_rows(ENTITY_CODES, [AUGUST])[1:]
    )
    changes_df = published.period_changes(
        spark, landed(saved_rows=[(*row, *[None] * 5) for row in rows])
    )
    plan = changes_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == plan.count("Sort [claim_no")
    assert_same_rows(changes_df, [("tjsp", "1", "a1", "REMOVED", *[None] * 4)])
