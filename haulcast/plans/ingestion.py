"""Ingest raw CSV files of priced loads into a typed table, regardless of column order."""

from pyspark.sql import DataFrame, SparkSession

from haulcast.functions.csv_records import parse_csv_fields
from haulcast.functions.expressions import array, alias_exprs, text
from haulcast.functions.values import decimal_number, real_day
from haulcast.operators.joins import Lookup
from haulcast.operators.reshape import union_all
from haulcast.runtime import materialize, resolve_output_dir, run_concurrently
from haulcast.sources.changelog import ChangeLogTable
from haulcast.sources.schemas import LOAD_COLUMNS
from haulcast.sources.tables import read_raw_lines, read_table

_REQUIRED_COLUMNS_EXPR = array(map(text, LOAD_COLUMNS))
_LINE_COLUMNS = {"row_no": "bigint", "file_name": "string"}
# The key includes a content hash so that a changed line in a replaced file is not skipped as already ingested.
_LINE_KEY_COLUMNS = _LINE_COLUMNS | {"line_hash": "bigint"}
_TYPED_LOAD_COLUMNS = LOAD_COLUMNS | {"load_date": "date"}
_QUARANTINE_COLUMNS = {"status": "string", "line_text": "string"}


def check_file_headers(
    spark: SparkSession, data_dir: str, *, csv_dir: str | None = None
) -> DataFrame:
    """Check each raw file's header for the required columns before ingestion."""
    return _parse_headers(_read_lines(spark, data_dir, csv_dir)).selectExpr(
        "file_name",
        f"array_join(array_except({_REQUIRED_COLUMNS_EXPR}, names), ',') AS missing_columns",
        f"size(filter(names, name -> NOT array_contains({_REQUIRED_COLUMNS_EXPR}, name))) AS extra_columns",
        f"names = {_REQUIRED_COLUMNS_EXPR} AS exact_layout",
        "missing_columns = '' AS accepted",
        "filled_lines - if(header != '', 1, 0) AS data_lines",
    )


def ingest_load_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Append parsed CSV lines to the typed ``loads`` table and unparseable lines to ``quarantine``.

    Reads the ``load_file_lines`` table, or reads ``csv_dir`` recursively with full paths as file names.
    Lines ingested by an earlier run are skipped. Returns every stored line with its status.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    loads_table = ChangeLogTable(
        spark, f"{base_dir}/loads", _LINE_KEY_COLUMNS | _TYPED_LOAD_COLUMNS
    )
    quarantine_table = ChangeLogTable(
        spark, f"{base_dir}/quarantine", _LINE_KEY_COLUMNS | _QUARANTINE_COLUMNS
    )
    existing_keys = union_all(
        table.read().select(*_LINE_KEY_COLUMNS)
        for table in (loads_table, quarantine_table)
    )
    parsed_lines = parse_load_lines(_read_lines(spark, data_dir, csv_dir))
    new_lines = materialize(
        parsed_lines.join(existing_keys, list(_LINE_KEY_COLUMNS), "anti")
    )
    run_concurrently(
        spark,
        lambda: loads_table.apply(new_lines.filter("status = 'ok'")),
        lambda: quarantine_table.apply(new_lines.filter("status != 'ok'")),
    )
    valid_lines = loads_table.read().selectExpr(
        *_LINE_COLUMNS, "'ok' AS status", *_TYPED_LOAD_COLUMNS
    )
    return union_all(
        [valid_lines, quarantine_table.read().select(*_LINE_COLUMNS, "status")]
    )


def parse_load_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty data line, returning its ``status`` and, if that is ``ok``, its typed values."""
    layouts = _parse_headers(lines).selectExpr(
        "file_name",
        "header_row_no",
        "header",
        "size(names) AS width",
        f"transform({_REQUIRED_COLUMNS_EXPR}, name -> int(array_position(names, name)) - 1) AS places",
    )
    status_expr = (
        "CASE WHEN array_contains(places, -1) THEN 'bad_header' "
        "WHEN size(fields) = width AND line_text != header THEN 'ok' ELSE 'malformed' END"
    )
    metadata_exprs = (
        *_LINE_COLUMNS,
        "xxhash64(line_text) AS line_hash",
        "status",
        "if(status = 'ok', NULL, line_text) AS line_text",
    )
    field_exprs = (
        f"if(status = 'ok', fields[places[{i}]], NULL) AS {name}"
        for i, name in enumerate(_TYPED_LOAD_COLUMNS)
    )
    parsers = {
        "string": lambda name: f"nullif({name}, '')",
        "double": decimal_number,
        "date": real_day,
    }
    return (
        Lookup.of(layouts)
        .join(lines.filter("line_text != ''"), ["file_name"], "inner")
        .filter("row_no != header_row_no")
        .selectExpr("*", f"{parse_csv_fields('line_text')} AS fields")
        .selectExpr("*", f"{status_expr} AS status")
        .selectExpr("*", *field_exprs)
        .selectExpr(
            *metadata_exprs,
            *(
                f"{parsers[dtype](name)} AS {name}"
                for name, dtype in _TYPED_LOAD_COLUMNS.items()
            ),
        )
    )


def _read_lines(spark: SparkSession, data_dir: str, csv_dir: str | None) -> DataFrame:
    return (
        read_raw_lines(spark, csv_dir)
        if csv_dir
        else read_table(spark, data_dir, "load_file_lines")
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header line and column ``names`` (empty if the header is empty or has invalid quoting)."""
    return (
        lines.groupBy("file_name")
        .agg(
            *alias_exprs(
                first="min(struct(row_no, line_text))",
                filled_lines="count_if(line_text != '')",
            )
        )
        .selectExpr(
            "file_name",
            "filled_lines",
            "first.row_no AS header_row_no",
            "first.line_text AS header",
        )
        .selectExpr(
            "*",
            f"coalesce(if(header = '', NULL, {parse_csv_fields('header')}), array()) AS names",
        )
    )
