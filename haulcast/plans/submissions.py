"""Validate the format of submitted rate files. Prediction accuracy is not evaluated."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from haulcast.errors import DataQualityError, InputError
from haulcast.functions.expressions import alias_exprs
from haulcast.functions.months import SCENARIO_MONTH, Month
from haulcast.functions.values import decimal_number, is_close, real_day
from haulcast.operators.joins import Lookup
from haulcast.sources.releases import DraftRelease, publishing
from haulcast.sources.schemas import PRICE_FILE_COLUMNS, SCENARIO_FILE_COLUMNS
from haulcast.sources.tables import read_exact_csv, read_table, read_tables

RATE_CHECKS = (
    "null_ids",
    "duplicate_ids",
    "missing_ids",
    "extra_ids",
    "invalid_rates",
    "non_positive_rates",
)
SCENARIO_CHECKS = (
    "invalid_dates",
    "duplicate_dates",
    "missing_days",
    "invalid_numbers",
    "non_positive_rates",
    "changed_rows",
)

_SHIPMENT_STRING_COLUMNS = ("pickup", "delivery", "equipment")
_SHIPMENT_NUMERIC_COLUMNS = ("distance", "weight")


def check_submitted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each submission has exactly the expected loads, with no duplicates and positive rates."""
    submitted_df, loads_df = read_tables(
        spark, data_dir, ("submitted_rates", "loads_to_score")
    ).values()
    return validate_rates(submitted_df, expected_ids(loads_df))


def check_rate_file(spark: SparkSession, data_dir: str, csv_path: str) -> DataFrame:
    """Validate a rate CSV file against ``loads_to_score``; raise ``DataQualityError`` if it fails."""
    submitted_df = _read_submission(spark, csv_path, PRICE_FILE_COLUMNS).withColumn(
        "submitter", lit(csv_path)
    )
    findings_df = validate_rates(
        submitted_df, expected_ids(read_table(spark, data_dir, "loads_to_score"))
    )
    _raise_if_invalid(csv_path, findings_df.first(), RATE_CHECKS)
    return findings_df


def check_submitted_scenarios(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    month: Month = SCENARIO_MONTH,
) -> DataFrame:
    """Validate that each submitted scenario has one row per day, unchanged shipment attributes and positive rates."""
    submitted_df, requests_df = read_tables(
        spark, data_dir, ("submitted_scenarios", "scenario_inputs")
    ).values()
    with publishing(spark, output_dir) as release:
        return _check_scenarios(release, submitted_df, requests_df, month)


def check_scenario_file(
    spark: SparkSession,
    data_dir: str,
    csv_path: str,
    *,
    output_dir: str | None = None,
    scenario_id: int | None = None,
    month: Month = SCENARIO_MONTH,
) -> DataFrame:
    """Validate a scenario CSV file and write its daily rates; raise ``DataQualityError`` if it fails.

    The file has the seven request columns. With a leading ``scenario_id`` column, as written by ``score_scenarios``,
    it may cover several requests, all of which must pass. Otherwise the ``scenario_id`` argument identifies the
    request, and may be omitted if there is only one.
    """
    raw_df = _read_submission(
        spark, csv_path, SCENARIO_FILE_COLUMNS, optional_first="scenario_id"
    )
    requests_df = read_table(spark, data_dir, "scenario_inputs")
    if "scenario_id" not in raw_df.columns:
        raw_df = raw_df.withColumn(
            "scenario_id",
            lit(
                _get_single_scenario_id(requests_df)
                if scenario_id is None
                else scenario_id
            ),
        )
    submitted_df = raw_df.withColumn(
        "scenario_id", col("scenario_id").try_cast("bigint")
    )
    matched_requests_df = Lookup.of(submitted_df.select("scenario_id").distinct()).join(
        requests_df, ["scenario_id"], "semi"
    )
    with publishing(spark, output_dir) as release:
        findings_df = _check_scenarios(
            release, submitted_df, matched_requests_df, month
        )
        _raise_if_invalid(
            csv_path,
            findings_df.orderBy("passed", "scenario_id").first(),
            SCENARIO_CHECKS,
        )
    return findings_df


def _get_single_scenario_id(requests_df: DataFrame) -> int:
    min_id, max_id = requests_df.agg(F.min("scenario_id"), F.max("scenario_id")).first()
    if min_id is None or min_id != max_id:
        raise InputError(
            "scenario_inputs does not hold exactly one request; give the file's scenario_id"
        )
    return min_id


def _read_submission(
    spark: SparkSession,
    csv_path: str,
    columns: Iterable[str],
    optional_first: str | None = None,
) -> DataFrame:
    df = read_exact_csv(spark, csv_path)
    if df.columns not in ([*columns], [optional_first, *columns]):
        raise DataQualityError(
            f"{csv_path} is refused: its header must be exactly {','.join(columns)}"
        )
    if df.isEmpty():
        raise DataQualityError(f"{csv_path} is refused: it has no rows")
    return df


def _raise_if_invalid(csv_path: str, finding: Row, checks: tuple[str, ...]) -> None:
    if not finding.passed:
        metrics = (
            item
            for item in finding.asDict().items()
            if item[0] not in ("submitter", "passed")
        )
        reasons = (
            f"{name}={value}" for name, value in metrics if value or name not in checks
        )
        raise DataQualityError(f"{csv_path} is refused: {', '.join(reasons)}")


def expected_ids(loads_df: DataFrame) -> Lookup:
    """Return a lookup of the distinct, non-null load IDs that a rate file must contain."""
    return Lookup.of(
        loads_df.selectExpr("load_id", "true AS expected").dropna().distinct()
    )


def validate_rates(submitted_df: DataFrame, expected: Lookup) -> DataFrame:
    """Validate raw string rates, returning ``RATE_CHECKS`` violation counts and a ``passed`` flag per submitter."""
    expected_rows = f"{expected.table.count()}L"
    per_id_df = (
        submitted_df.selectExpr(
            "submitter", "load_id", f"{decimal_number('predicted_rate')} AS rate"
        )
        .groupBy("submitter", "load_id")
        .agg(
            *alias_exprs(
                copies="count(*)",
                invalid="count(*) - count(rate)",
                non_positive="count_if(rate <= 0)",
            )
        )
    )
    count_exprs = alias_exprs(
        row_count="sum(copies)",
        expected_rows=expected_rows,
        null_ids="sum(if(load_id IS NULL, copies, 0))",
        duplicate_ids="sum(if(load_id IS NULL, 0, copies - 1))",
        missing_ids=f"{expected_rows} - count(expected)",
        extra_ids="count(load_id) - count(expected)",
        invalid_rates="sum(invalid)",
        non_positive_rates="sum(non_positive)",
    )
    passed_expr = (
        f"row_count = expected_rows AND {' + '.join(RATE_CHECKS)} = 0 AS passed"
    )
    return (
        expected.join(per_id_df, ["load_id"])
        .groupBy("submitter")
        .agg(*count_exprs)
        .selectExpr("*", passed_expr)
    )


def _check_scenarios(
    release: DraftRelease, submitted_df: DataFrame, requests_df: DataFrame, month: Month
) -> DataFrame:
    """Write the validation findings and the daily rates of the valid scenarios; return the findings."""
    findings_df = release.write_table(
        "findings", scenario_findings(submitted_df, requests_df, month)
    )
    valid_ids = Lookup.of(findings_df.filter("passed").select("scenario_id"))
    valid_df = valid_ids.join(
        _cast_scenario_columns(submitted_df), ["scenario_id"], "semi"
    )
    daily_rates_df = valid_df.select(
        "scenario_id", "load_date", "predicted_rate"
    ).orderBy("scenario_id", "load_date")
    release.write_csv("daily_rates", daily_rates_df)
    return findings_df


def _cast_scenario_columns(submitted_df: DataFrame) -> DataFrame:
    numeric_exprs = (
        f"{decimal_number(name)} AS {name}"
        for name in (*_SHIPMENT_NUMERIC_COLUMNS, "predicted_rate")
    )
    return submitted_df.selectExpr(
        "scenario_id",
        *_SHIPMENT_STRING_COLUMNS,
        *numeric_exprs,
        f"{real_day('load_date')} AS load_date",
    )


def scenario_findings(
    submitted_df: DataFrame, requests_df: DataFrame, month: Month
) -> DataFrame:
    """Return ``SCENARIO_CHECKS`` violation counts and a ``passed`` flag per requested or submitted scenario.

    Submitted values are expected as raw strings.
    """
    first_row_expr = f"min(struct(row_no, {', '.join((*_SHIPMENT_STRING_COLUMNS, *_SHIPMENT_NUMERIC_COLUMNS))}))"
    request_lookup = Lookup.of(
        requests_df.groupBy("scenario_id").agg(*alias_exprs(request=first_row_expr))
    )
    mismatch_exprs = [
        f"NOT {name} <=> request.{name}" for name in _SHIPMENT_STRING_COLUMNS
    ]
    mismatch_exprs += [
        f"NOT {is_close(name, f'request.{name}')}" for name in _SHIPMENT_NUMERIC_COLUMNS
    ]
    count_exprs = alias_exprs(
        row_count="count(*)",
        invalid_dates="count(*) - count(load_date)",
        duplicate_dates="count(load_date) - count(DISTINCT load_date)",
        missing_days=month.missing_days("load_date"),
        invalid_numbers="count(*) - count(distance, weight, predicted_rate)",
        non_positive_rates="count_if(predicted_rate <= 0)",
        changed_rows=f"count_if(request IS NOT NULL AND ({' OR '.join(mismatch_exprs)}))",
    )
    missing_submission_defaults = dict.fromkeys(("row_count", *SCENARIO_CHECKS), 0) | {
        "missing_days": month.length
    }
    return (
        request_lookup.join(_cast_scenario_columns(submitted_df), ["scenario_id"])
        .groupBy("scenario_id")
        .agg(*count_exprs)
        .join(
            request_lookup.table.selectExpr("scenario_id", "true AS requested"),
            "scenario_id",
            "full",
        )
        .fillna(missing_submission_defaults | {"requested": False})
        .selectExpr(
            "scenario_id",
            "requested",
            "row_count",
            *SCENARIO_CHECKS,
            f"requested AND row_count = {month.length} AND {' + '.join(SCENARIO_CHECKS)} = 0 AS passed",
        )
    )
