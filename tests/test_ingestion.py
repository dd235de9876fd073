"""Test raw file ingestion against a character-by-character reference CSV parser."""

import math
import re
from itertools import groupby

import pandas as pd
import pytest

from haulcast.errors import InputError
from haulcast.plans.ingestion import check_file_headers, ingest_load_files
from haulcast.sources.schemas import LOAD_COLUMNS
from tests import brute_force, made_up
from tests.support import as_if_huge, assert_same_rows, latest_release_dir

COLUMN_NAMES = list(LOAD_COLUMNS)


def split_record(line):
    """Split a CSV line into fields, or return None if its quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (character == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += character
            state = "quoted" if state in ("quoted", "closed") else "plain"
    return None if state == "quoted" else fields


def parse_field(column, field):
    if column == "load_date":
        return brute_force.real_day(field)
    if LOAD_COLUMNS[column] == "string":
        return field or None
    return (
        float(field)
        if re.fullmatch("[ 0-9.eE+-]+", field) and math.isfinite(float(field))
        else None
    )


@pytest.fixture(scope="module")
def files(rough_tables):
    """Return the name, header, header fields and non-empty data lines of each file."""
    parsed_files = []
    for name, (first_line, *lines) in groupby(
        rough_tables["load_file_lines"], lambda line: line["file_name"]
    ):
        header = first_line["line_text"]
        parsed_files.append(
            (
                name,
                header,
                (header and split_record(header)) or [],
                [x for x in lines if x["line_text"]],
            )
        )
    return parsed_files


def test_headers_are_checked_by_exact_name(spark, rough_dir, files):
    expected_rows = []
    for name, _, fields, lines in files:
        missing = [x for x in COLUMN_NAMES if x not in fields]
        extra = [x for x in fields if x not in COLUMN_NAMES]
        expected_rows.append(
            (
                name,
                ",".join(missing),
                len(extra),
                fields == COLUMN_NAMES,
                not missing,
                len(lines),
            )
        )
    actual_df = check_file_headers(spark, rough_dir)
    assert_same_rows(actual_df, pd.DataFrame(expected_rows, columns=actual_df.columns))


def test_ingestion_parses_or_quarantines_every_line_and_is_idempotent(
    spark, rough_dir, files, tmp_path
):
    expected_rows, expected_quarantine = [], []
    for name, header, columns, lines in files:
        for line in lines:
            fields, status = split_record(line["line_text"]), "ok"
            if not set(COLUMN_NAMES) <= set(columns):
                status = "bad_header"
            elif (
                fields is None
                or len(fields) != len(columns)
                or line["line_text"] == header
            ):
                status = "malformed"
            values = [
                parse_field(x, fields[columns.index(x)]) if status == "ok" else None
                for x in COLUMN_NAMES
            ]
            expected_rows.append((line["row_no"], name, status, *values))
            expected_quarantine += (
                []
                if status == "ok"
                else [(line["row_no"], name, status, line["line_text"])]
            )

    first_run_df = ingest_load_files(spark, rough_dir, output_dir=str(tmp_path))
    quarantine_df = spark.read.parquet(
        str(latest_release_dir(tmp_path / "quarantine") / "part.parquet")
    )
    assert (
        sorted(quarantine_df.drop("_version", "line_hash").collect())
        == expected_quarantine
    )
    with as_if_huge(spark):
        rerun_df = ingest_load_files(spark, rough_dir, output_dir=str(tmp_path))
    for actual_df in (first_run_df, rerun_df):
        assert_same_rows(
            actual_df, pd.DataFrame(expected_rows, columns=actual_df.columns)
        )


@pytest.fixture
def drop_file(tmp_path):
    def write_csv(name, columns, *load_ids):
        loads = (
            [made_up.load(load_id=load_id)[column] for column in columns]
            for load_id in load_ids
        )
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(
            "\r\n".join(map(made_up.csv_line, [columns, *loads]))
        )

    return write_csv


@pytest.fixture
def ingest(spark, tmp_path):
    def ingest_directory(directory):
        dir_options = {
            "csv_dir": str(tmp_path / directory),
            "output_dir": str(tmp_path / "out"),
        }
        stored_rows = ingest_load_files(spark, "", **dir_options).collect()
        assert {(row.status, row.distance, row.posted_rate) for row in stored_rows} == {
            ("ok", 400, 900)
        }
        return sorted(
            (row.file_name.split(f"{tmp_path}/")[1], row.row_no, row.load_id)
            for row in stored_rows
        )

    return ingest_directory


def test_new_files_are_ingested_incrementally(drop_file, ingest):
    initial_rows = [("drop/m.csv", 2, "DR-1"), ("drop/m.csv", 3, "DR-2")]
    drop_file("drop/m.csv", COLUMN_NAMES, "DR-1", "DR-2")
    assert ingest("drop") == initial_rows
    drop_file("drop/a.csv", COLUMN_NAMES[::-1], "DR-3")
    assert ingest("drop") == [("drop/a.csv", 2, "DR-3"), *initial_rows]


def test_reused_file_name_does_not_drop_lines(drop_file, ingest):
    drop_file("d1/loads.csv", COLUMN_NAMES, "DR-1", "DR-2")
    drop_file("d2/loads.csv", COLUMN_NAMES, "DR-3", "DR-4", "DR-5")
    assert len(ingest("d1")) == 2 and len(ingest("d2")) == 5
    drop_file("d1/loads.csv", COLUMN_NAMES, "DR-1", "DR-6")
    assert sorted(load_id for *_, load_id in ingest("d1")) == [
        f"DR-{number}" for number in range(1, 7)
    ]


def test_files_in_subdirectories_use_their_own_headers(drop_file, ingest):
    layouts = {
        "all/day=1/loads.csv": COLUMN_NAMES,
        "all/day=2/loads.csv": COLUMN_NAMES[::-1],
        "all/late/more/loads.csv": COLUMN_NAMES,
    }
    for name, columns in layouts.items():
        drop_file(name, columns, name)
    assert ingest("all") == ingest("all/late") == [(name, 2, name) for name in layouts]


def test_missing_directory_error_includes_path(spark, tmp_path):
    with pytest.raises(InputError, match="not found: .*nowhere"):
        ingest_load_files(spark, "", csv_dir=str(tmp_path / "nowhere"))
