"""Tests for publishing validated price files and promoting a challenger model."""

import json
from datetime import date

import pandas as pd
import pytest
from haulcast.plans.delivery import deliver_checked_prices
from haulcast.plans.ingestion import ingest_load_files
from haulcast.plans.promotion import promote_challenger_model
from tests import brute_force
from tests.brute_force import Ridge, compute_error_metrics
from tests.made_up import DECEMBER_DATES, load, with_row_numbers, write_tables
from tests.support import assert_same_rows, run_reference_sql, read_csv

EDGE_CASE_STRINGS = (
    " padded ",
    'say "hi", twice',
    "",
    '"',
    "back\\slash\\",
    "#hash",
    "Café \U0001f69a",
    "load_id",
)


def make_scenario_requests(*overrides):
    shipment = {
        "pickup": "Hubton",
        "delivery": None,
        "distance": 300,
        "equipment": "Reefer",
        "weight": 9000,
    }
    scenarios = (
        shipment | override | {"scenario_id": scenario_id}
        for scenario_id, override in enumerate(overrides)
    )
    rows = (
        scenario | {"load_date": day}
        for scenario in scenarios
        for day in DECEMBER_DATES
    )
    return with_row_numbers(rows)


def test_challenger_is_evaluated_on_records_from_all_sources(
    spark, rough_dir, rough_tables
):
    test_start = date(2025, 11, 15)
    merged_rows = run_reference_sql("merge_feed_into_history", rough_dir).to_pylist()
    ingested_rows = sorted(
        ingest_load_files(spark, rough_dir).where("load_id IS NOT NULL").collect()
    )
    file_rows = (
        row.asDict() | {"load_date": str(row.load_date), "outcome": "inserted"}
        for row in ingested_rows
    )
    loads_pdf = brute_force.filter_valid_loads(
        list({row["load_id"]: row for row in [*file_rows, *merged_rows]}.values())
    )
    test_pdf = loads_pdf[
        (loads_pdf.load_date >= test_start) & (loads_pdf.outcome == "inserted")
    ]
    history_pdf = brute_force.filter_valid_loads(rough_tables["load_history"])
    challenger_train_pdf = loads_pdf[loads_pdf.load_date < test_start]
    metric_rows = [
        (
            name,
            len(train_pdf),
            *compute_error_metrics(
                Ridge(train_pdf).price(test_pdf), "rows", "mae", "rmse", "r2"
            ),
        )
        for name, train_pdf in (
            ("current", history_pdf),
            ("challenger", challenger_train_pdf),
        )
    ]
    actual = promote_challenger_model(spark, rough_dir, test_start=test_start)
    expected = pd.DataFrame(metric_rows, columns=actual.columns[:-1])
    assert len(test_pdf) > 5 and set(loads_pdf.load_id) - {
        row["load_id"] for row in merged_rows
    }
    assert_same_rows(
        actual, expected.assign(in_force=expected.mae == expected.mae.min()), 1e-7
    )
