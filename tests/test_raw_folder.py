"""Ingesting a folder of raw files produces the same tables and rows as landing the data as Parquet."""

import hashlib
import os
from collections import Counter
from dataclasses import replace
from urllib.parse import quote

from docketry.courts import LAYOUTS
from docketry.plans.extraction.raw_folder import (
    load_raw_files,
    read_loaded_files,
    raw_folder_ingest,
    read_rejected_files,
)
from docketry.sources.landing import Landing
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.files import read_output_files
from tests.support.tables import read_landed_rows

REFERENCE_PARSERS = {
    "tjmg": plain.tjmg_rows,
    "tjms": plain.tjms_rows,
    "tjap": plain.tjap_rows,
}


def make_raw_files(data_dir):
    """Return the kind, keys and content of each non-empty landed payload, keyed by raw file path."""
    files = {}
    for row in read_landed_rows(data_dir, "payloads"):
        keys = row.doc_id, row.seq, row.start_row
        files["responses/{}/{}_{}.xml".format(*keys)] = (
            "RESPONSE",
            *keys,
            (row.body or "").encode(),
        )
    for row in read_landed_rows(data_dir, "index_pages"):
        files[f"index/{row.doc_id}.html"] = (
            "INDEX",
            row.doc_id,
            0,
            0,
            (row.html or "").encode(),
        )
    for row in read_landed_rows(data_dir, "csv_exports"):
        path = f"csv/encoding={row.file_encoding}/sep={quote(row.sep)}/{row.doc_id}.csv"
        files[path] = "CSV", row.doc_id, 0, 0, row.file_bytes
    return {path: file for path, file in files.items() if file[-1]}


def expected_load_report(data_dir):
    """Return the report rows expected from ingesting every file from `make_raw_files`."""
    counts = Counter(
        ("CSV", row[0], 0) for row in plain.clean(plain.tjap_rows(data_dir))
    )
    counts.update(
        ("RESPONSE", *row[:2])
        for row in plain.clean(plain.tjmg_rows(data_dir) + plain.tjms_rows(data_dir))
    )
    for page in read_landed_rows(data_dir, "index_pages"):
        links = (
            link
            for tr in plain.parse_html(page.html).select("tr")
            for link in tr.select("a")
        )
        counts["INDEX", page.doc_id, 0] = sum(
            bool(link.attributes.get("href")) for link in links
        )
    return [
        (
            *keys,
            len(content),
            hashlib.sha256(content).hexdigest(),
            counts[tuple(keys[:3])],
        )
        for *keys, content in make_raw_files(data_dir).values()
    ]


def save(folder, files, modified_at=2_000_000_000):
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
        os.utime(folder / path, (modified_at, modified_at))
    return str(folder)


def test_raw_file_ingest_matches_landed_tables(spark, data_dir, tmp_path):
    raw_dir = save(
        tmp_path / "raw files",
        {path: file[-1] for path, file in make_raw_files(data_dir).items()},
    )
    tables_dir = str(tmp_path / "tables")
    assert_same_rows(
        raw_folder_ingest(spark, data_dir, raw_dir, tables_dir),
        expected_load_report(data_dir),
    )
    landing = replace(Landing(spark, tables_dir), elsewhere={"listing_runs": data_dir})
    for court, reference_parser in REFERENCE_PARSERS.items():
        assert_same_rows(
            LAYOUTS[court].listing(landing), plain.clean(reference_parser(data_dir))
        )


def test_incremental_load_ingests_only_new_files_and_reports_rejects(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    tables_dir = str(tmp_path / "tables")
    # The contents are synthetic, and the response bytes are deliberately malformed.
    initial_files = {
        "responses/-1/2_50.xml": b"\xff<r>\r\n",
        "csv/encoding=UTF-8/sep=%3B/3.csv": b"\xef\xbb\xbfa;b\r\n",
    }
    invalid_paths = [
        "notes.txt",
        "old/index/4.html",
        "index/x.html",
        f"index/{2**63}.html",
        "csv/encoding=%/sep=,/5.csv",
    ]
    expected_rejects = [(path, "PATH_MISFIT") for path in invalid_paths] + [
        ("index/6.html", "FILE_TOO_LARGE")
    ]
    save(
        raw_dir,
        initial_files
        | dict.fromkeys([*invalid_paths, "index/_7.html"], b"x")
        | {"index/6.html": b"x" * 99},
        1_000_000_000,
    )
    load_raw_files(spark, str(raw_dir), tables_dir, max_file_bytes=50)
    files_before = read_output_files(tmp_path / "tables")
    load_raw_files(spark, str(raw_dir), tables_dir, max_file_bytes=50)
    assert read_output_files(tmp_path / "tables") == files_before

    # Add a mismatched checksum file so that any attempt to re-read the already loaded response fails.
    save(raw_dir, {"responses/-1/.2_50.xml.crc": b"crc\0\0\0\2\0bad!"})
    duplicate_key_files = {
        "responses/-1/2_0.xml": b"x",
        "index/8.html": b"same",
        "csv/encoding=UTF-8/sep=%3B/3.csv": b"changed",
    }
    load_raw_files(
        spark,
        save(
            raw_dir,
            {"index/08.html": b"same", "index/9.html": b"same"} | duplicate_key_files,
        ),
        tables_dir,
        50,
    )
    assert_same_rows(
        read_loaded_files(spark, tables_dir).select("doc_id"), [(-1,), (3,), (8,), (9,)]
    )
    assert_same_rows(
        read_rejected_files(spark, tables_dir).drop("byte_count"),
        expected_rejects + [(path, "KEY_TAKEN") for path in duplicate_key_files],
    )
    landing = Landing(spark, tables_dir)
    (body,) = landing.table("payloads").selectExpr("CAST(body AS BINARY)").first()
    assert [body, landing.table("csv_exports").first().file_bytes] == list(
        initial_files.values()
    )
