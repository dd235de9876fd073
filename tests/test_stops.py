"""Test when jobs must fail with a descriptive error and when they must tolerate sparse or empty input."""

import pytest

from haulcast.errors import DataQualityError, InputError
from haulcast.jobs import all_jobs
from haulcast.sources.releases import latest_release
from tests.made_up import load, with_row_numbers, write_tables

JOBS = all_jobs()


@pytest.mark.parametrize(
    "job",
    [
        "compare_models",
        "run_model_experiments",
        "tune_ridge_alpha",
    ],
)
def test_strict_mode_fails_with_violation_count_per_rule(spark, tmp_path, job):
    loads = with_row_numbers(
        [load(), load(load_date="TBD", distance=0.0), load(distance=None)]
    )
    data_dir = write_tables(tmp_path, load_history=loads, loads_to_score=loads)
    with pytest.raises(
        DataQualityError, match="bad_date=1, bad_distance=2, bad_rate=0"
    ):
        JOBS[job](spark, data_dir, output_dir=str(tmp_path / "out"), strict=True)
    assert latest_release(spark, str(tmp_path / "out")) is None


@pytest.mark.parametrize("job", ["lane_rate_calendar"])
def test_scoring_fails_without_saved_model(spark, rough_dir, tmp_path, job):
    with pytest.raises(InputError, match="no saved model"):
        JOBS[job](spark, rough_dir, model_dir=str(tmp_path))


@pytest.mark.parametrize("job", ["prediction_intervals", "retrain_and_rescore"])
def test_scoring_jobs_fail_on_prediction_overflow(spark, rough_tables, tmp_path, job):
    loads = with_row_numbers(load(quote_signal=signal) for signal in (1e12, -1e12))
    with pytest.raises(DataQualityError, match="1 prices are not finite"):
        JOBS[job](
            spark, write_tables(tmp_path, **rough_tables | {"loads_to_score": loads})
        )
