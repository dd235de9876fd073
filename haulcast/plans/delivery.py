"""Price export jobs. A batch is accepted only if its serialized CSV output passes validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from haulcast.functions.expressions import alias_exprs
from haulcast.functions.months import SCENARIO_MONTH, Month
from haulcast.functions.values import decimal_number
from haulcast.models.screening import quarantine
from haulcast.operators.joins import Lookup
from haulcast.plans.scoring import (
    checked_prices,
    price_loads,
    price_requests,
    scenario_pricing,
    set_incomplete_aside,
)
from haulcast.plans.submissions import (
    RATE_CHECKS,
    SCENARIO_CHECKS,
    expected_ids,
    validate_rates,
    scenario_findings,
)
from haulcast.runtime import create_local_df, run_concurrently
from haulcast.sources.releases import DraftRelease, publishing
from haulcast.sources.schemas import PRICE_FILE_COLUMNS, SCENARIO_FILE_COLUMNS
from haulcast.sources.tables import read_exact_csv, read_scenario_requests, read_table

_RATE_TOTAL = f"sum({decimal_number('predicted_rate')}) AS rate_total"


def deliver_checked_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    month: Month = SCENARIO_MONTH,
) -> DataFrame:
    """Round-trip the load prices and each scenario's prices through CSV, and publish the batches that pass validation.

    Valid batches are written to ``loads.csv`` and ``scenarios.csv``, and rejected ones to ``refused_loads.csv`` and
    ``refused_scenarios.csv``. The ``load_findings`` and ``scenario_findings`` tables hold the validation results.
    """
    loads = read_table(spark, data_dir, "loads_to_score")
    requests = read_scenario_requests(spark, data_dir)
    model, defaults = scenario_pricing(spark, data_dir, model_dir)
    with publishing(spark, output_dir) as release:

        def deliver_loads() -> DataFrame:
            quarantine(release, loads, "loads_to_score", strict=False)
            prices = checked_prices(
                price_loads(model, loads.filter("load_id IS NOT NULL"))
            )
            return _deliver_loads(release, prices, expected_ids(loads))

        def deliver_scenarios() -> DataFrame:
            complete_requests = set_incomplete_aside(
                release, requests, month, strict=False
            )
            prices = checked_prices(price_requests(model, defaults, complete_requests))
            return _deliver_scenarios(release, prices, requests, month)

        load_summary, scenario_summary = run_concurrently(
            spark, deliver_loads, deliver_scenarios
        )
        return release.write_table("batches", load_summary.union(scenario_summary))


def _deliver_loads(
    release: DraftRelease, prices: DataFrame, expected_load_ids: Lookup
) -> DataFrame:
    deduplicated_df = prices.groupBy("load_id").agg(
        *alias_exprs(predicted_rate="min_by(predicted_rate, row_no)")
    )
    csv_df = _round_trip_csv(deduplicated_df.select(*PRICE_FILE_COLUMNS))
    findings = validate_rates(
        csv_df.withColumn("submitter", lit("loads")), expected_load_ids
    )
    expected_count = expected_load_ids.table.count()
    empty_file_findings = dict.fromkeys(findings.columns, 0) | {
        "submitter": "loads",
        "passed": not expected_count,
    }
    empty_file_findings |= {
        "expected_rows": expected_count,
        "missing_ids": expected_count,
    }
    findings = create_local_df(
        release.spark,
        findings.collect() or [empty_file_findings.values()],
        findings.schema,
    )
    release.write_table("load_findings", findings)
    release.write_csv(
        "loads" if findings.first().passed else "refused_loads",
        csv_df.orderBy("load_id"),
    )
    rate_total = lit(csv_df.selectExpr(_RATE_TOTAL).first().rate_total).cast("double")
    return _summarise_validation(
        findings.withColumn("rate_total", rate_total), "submitter", RATE_CHECKS
    )


def _deliver_scenarios(
    release: DraftRelease, prices: DataFrame, requests: DataFrame, month: Month
) -> DataFrame:
    csv_df = _round_trip_csv(prices.select("scenario_id", *SCENARIO_FILE_COLUMNS))
    csv_df = csv_df.withColumn("scenario_id", col("scenario_id").cast("bigint"))
    totals = csv_df.groupBy("scenario_id").agg(expr(_RATE_TOTAL))
    findings = scenario_findings(csv_df, requests, month).join(totals, "scenario_id")
    findings = release.write_table("scenario_findings", findings)
    flagged_df = Lookup.of(findings.select("scenario_id", "passed")).join(
        csv_df, ["scenario_id"]
    )
    for name, condition in (
        ("scenarios", "passed"),
        ("refused_scenarios", "NOT passed"),
    ):
        sorted_df = (
            flagged_df.filter(condition)
            .drop("passed")
            .orderBy("scenario_id", "load_date")
        )
        release.meanwhile(release.write_csv, name, sorted_df)
    return _summarise_validation(findings, "scenario_id", SCENARIO_CHECKS)


def _round_trip_csv(df: DataFrame) -> DataFrame:
    with publishing(df.sparkSession, None) as temp_release:
        temp_release.write_csv("prices", df)
    return read_exact_csv(df.sparkSession, temp_release.path("prices.csv"))


def _summarise_validation(
    findings: DataFrame, batch_col: str, check_cols: tuple[str, ...]
) -> DataFrame:
    fault_count = f"{' + '.join(check_cols)} AS fault_count"
    return findings.selectExpr(
        f"string({batch_col}) AS batch_name",
        "row_count",
        fault_count,
        "passed",
        "rate_total",
    )
