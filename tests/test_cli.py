"""Tests for the CLI, including validation of individual submission files."""

import os
import subprocess
import sys

import pandas as pd
import pytest

from haulcast.cli import build_parser, main
from haulcast.jobs import all_jobs
from tests import made_up
from tests.support import latest_release_dir, read_csv

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_a_command_for_every_job():
    help_text = build_parser().format_help()
    assert all(name.replace("_", "-") in help_text for name in all_jobs())


def test_flags_override_individual_settings(sample_dir, tmp_path):
    main(
        [
            "temporal-split",
            "--data-dir",
            sample_dir,
            "--output-dir",
            str(tmp_path),
            "--holdout-start",
            "2025-03-03",
        ]
    )
    assert (
        read_csv(latest_release_dir(tmp_path) / "splits.csv")
        .set_index("split_name")
        .first_date["holdout"]
        == "2025-03-03"
    )


# The invalid files below are synthetic test data.
@pytest.mark.parametrize(
    ("content", "reason"),
    [
        ("load_id,predicted_rate\nTE-2, 2.5e3 \nTE-1,+.5\n", None),
        (
            "load_id,predicted_rate\nTE-1,1\nTE-1,0\n",
            "duplicate_ids=1, missing_ids=1, non_positive_rates=1",
        ),
        (
            "load_id,predicted_rate\nTE-1 ,1\nTE-2,NaN\n",
            "missing_ids=1, extra_ids=1, invalid_rates=1",
        ),
        (
            "predicted_rate,load_id\n1,TE-1\n1,TE-2\n",
            "header must be exactly load_id,predicted_rate",
        ),
        ("LOAD_ID,predicted_rate\nTE-1,1\nTE-2,1\n", "header must be exactly"),
        ("load_id,predicted_rate\nTE-1,1,250\nTE-2,1\n", "cannot read"),
        ("load_id,predicted_rate\n", "it has no rows"),
        ("", "header must be exactly"),
        (None, "not found"),
    ],
)
def test_rate_file_is_accepted_or_rejected_with_reason(
    tmp_path, capsys, content, reason
):
    loads = made_up.with_row_numbers(
        made_up.load(load_id=load_id) for load_id in ("TE-1", "TE-2")
    )
    if content is not None:
        (tmp_path / "rates.csv").write_text(content)
    data_dir = made_up.write_tables(tmp_path, loads_to_score=loads)
    assert main(
        ["check-rate-file", str(tmp_path / "rates.csv"), "--data-dir", data_dir]
    ) == (1 if reason else 0)
    stderr = capsys.readouterr().err
    assert reason is None or (reason in stderr and "rates.csv" in stderr)
