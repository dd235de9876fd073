"""Read input tables from Parquet or CSV and cast them to their declared schemas."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from haulcast.errors import InputError
from haulcast.functions.csv_records import (
    closes_quoted_field,
    parse_csv_fields,
    opens_quoted_field,
)
from haulcast.functions.expressions import alias_exprs
from haulcast.functions.values import try_parse_int
from haulcast.operators.joins import Lookup
from haulcast.operators.ordering import with_running_totals, with_row_numbers
from haulcast.runtime import materialize, run_concurrently
from haulcast.sources import files
from haulcast.sources.schemas import TABLE_SCHEMAS, to_ddl

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads file splits in arbitrary order; sorting by these columns restores the original line order.
_FILE_ORDER_EXPRS = {
    "_file": "_metadata.file_path",
    "_split": "_metadata.file_block_start",
    "_line": "monotonically_increasing_id()",
}
# Only these identifier columns keep their values when a CSV record is truncated.
_ID_COLUMNS = ("row_no", "scenario_id", "submitter", "event_id", "load_id")


def locate_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of ``NAME.parquet``, falling back to ``NAME.csv``; either may be a file or a directory."""
    for path in (f"{data_dir}/{name}.parquet", f"{data_dir}/{name}.csv"):
        if files.exists(spark, path):
            return path
    raise InputError(
        f"input {name} not found: {data_dir} holds neither {name}.parquet nor {name}.csv"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with exactly its declared columns; raise ``InputError`` if it or a column is missing.

    Values that cannot be cast to their declared type become null. CSV files without ``scenario_id`` are treated as
    one scenario each, numbered from 1 in path order.
    """
    return _cast_to_schema(_read_source_table(spark, data_dir, name), name)


def read_scenario_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``scenario_inputs``, adding ``unreadable_weight`` with the raw value of any non-integer weight."""
    has_weight = "lower(trim(weight)) NOT IN ('', 'nan')"
    invalid_weight_expr = (
        f"if({has_weight} AND {try_parse_int('weight')} IS NULL, string(weight), NULL)"
    )
    raw_df = _read_source_table(spark, data_dir, "scenario_inputs")
    return _cast_to_schema(
        raw_df, "scenario_inputs", f"{invalid_weight_expr} AS unreadable_weight"
    )


def _read_source_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = locate_table(spark, data_dir, name)
    if path.endswith(".csv"):
        return read_csv(
            spark, path, "scenario_id" if "scenario_id" in TABLE_SCHEMAS[name] else None
        )
    with _translate_read_errors(spark, path):
        return spark.read.parquet(path)


def _cast_to_schema(df: DataFrame, name: str, *extra_exprs: str) -> DataFrame:
    require_columns(df, TABLE_SCHEMAS[name], name)
    source_dtypes = dict(df.dtypes)

    def cast_column(column: str, dtype: str) -> str:
        if source_dtypes[column] == dtype:
            return column
        return (
            try_parse_int(column)
            if dtype == "int"
            else f"try_cast({column} AS {dtype})"
        )

    return df.selectExpr(
        *(
            f"{cast_column(column, dtype)} AS {column}"
            for column, dtype in TABLE_SCHEMAS[name].items()
        ),
        *extra_exprs,
    )


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read several input tables concurrently and return them keyed by name."""
    readers = {name: partial(read_table, spark, data_dir, name) for name in names}
    return dict(zip(readers, run_concurrently(spark, *readers.values()), strict=True))


def read_feed_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int
) -> DataFrame:
    """A stream of every delivery in ``load_feed.parquet``, which is a folder that gains files or a single file.

    Stops if the files that are there lack a declared column, which the stream would read as null.
    """
    path = f"{data_dir}/load_feed.parquet"
    if not files.exists(spark, path):
        raise InputError(
            f"input load_feed not found: {data_dir} holds no load_feed.parquet"
        )
    with _translate_read_errors(spark, path):
        if (
            not spark.read.schema(to_ddl(TABLE_SCHEMAS["load_feed"]))
            .parquet(path)
            .isEmpty()
        ):
            require_columns(
                spark.read.parquet(path), TABLE_SCHEMAS["load_feed"], "load_feed"
            )
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS["load_feed"])).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source accepts a single file only as a glob pattern. By default it would also skip
    # files whose modification time is more than a week older than the latest file's.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{data_dir}/{{load_feed.parquet}}"
    )


def require_columns(df: DataFrame, required: Iterable[str], label: str) -> None:
    """Raise ``InputError`` listing any required columns that are missing from ``df``."""
    present = set(df.columns)
    missing = [column for column in required if column not in present]
    if missing:
        raise InputError(f"{label} lacks required columns: {', '.join(missing)}")


def read_csv(
    spark: SparkSession, path: str, file_number_column: str | None = None
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, as strings plus ``row_no`` in file order.

    If ``file_number_column`` is given and not already present, it is added with each source file's sequence number.
    """
    with _translate_read_errors(spark, path):
        df = _with_file_order(_scan_csv(spark, path))
        df = (
            materialize(df)
            if "row_no" in df.columns
            else with_row_numbers(df, list(_FILE_ORDER_EXPRS), "row_no").rows
        )
    if file_number_column and file_number_column not in df.columns:
        df = Lookup.of(
            with_row_numbers(
                df.select("_file").distinct(), ["_file"], file_number_column
            ).rows
        ).join(df, ["_file"])
    return df.drop(*_FILE_ORDER_EXPRS)


def read_exact_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read and materialize a CSV file without adding columns.

    Quoted empty fields are read as empty strings, matching how the library writes them.
    """
    with _translate_read_errors(spark, path):
        return materialize(_scan_csv(spark, path, keep_empty_text=True))


def _scan_csv(
    spark: SparkSession, path: str, keep_empty_text: bool = False
) -> DataFrame:
    """Read the columns in the CSV header as strings, renaming ``date`` to ``load_date``. Empty fields become null.

    Quoted fields may span lines. A record with too few fields keeps only its identifiers, since its last value may be
    truncated, so downstream jobs quarantine it. A record with too many fields fails the read.
    """
    # Spark reads a quoted empty field as null unless nullValue is set to a different sentinel.
    options = CSV_OPTIONS | {
        "enforceSchema": False,
        "nullValue": "\0null\0" if keep_empty_text else "",
    }
    with _translate_read_errors(spark, path):
        # Files are not splittable in multiLine mode, so enable it only when needed.
        read = partial(
            spark.read.csv,
            path,
            multiLine=_has_multiline_fields(spark, path),
            **options,
        )
        header_df = read()
        names = header_df.columns
        df = read(
            schema=header_df.schema.add("_misfit", "string"),
            columnNameOfCorruptRecord="_misfit",
        )
    has_extra_fields = f"size({parse_csv_fields('_misfit')}) > {len(names)}"
    is_complete = F.expr(
        f"if({has_extra_fields}, raise_error(concat('too many fields in: ', _misfit)), _misfit IS NULL)"
    )
    columns = {name: col(f"`{name.replace('`', '``')}`") for name in names}
    df = df.select(
        *(
            when(is_complete | (name in _ID_COLUMNS), columns[name]).alias(name)
            for name in names
        )
    )
    return df if "load_date" in names else df.withColumnRenamed("date", "load_date")


def _has_multiline_fields(spark: SparkSession, path: str) -> bool:
    """Return whether any quoted field spans lines. A line whose quote is never closed is considered truncated.

    Raises ``InputError`` where Spark would silently misparse a truncated line: in multiline input, where it would
    consume the following records, or when truncated in its last field, where it would appear complete.
    """
    lines_df = _with_file_order(spark.read.text(path)).filter(
        col("value").contains('"')
    )
    quote_flags = alias_exprs(
        opens=opens_quoted_field("value"),
        closes=closes_quoted_field("value"),
        marks="1L",
    )
    flagged_df = lines_df.select("*", *quote_flags).filter("opens OR closes")
    if flagged_df.filter("opens").isEmpty():
        return False
    numbered_df = with_running_totals(
        flagged_df, ["_file"], ["_split", "_line"], ["marks"]
    )
    closed_exprs = alias_exprs(
        closed="min(marks_through) FILTER (WHERE opens) < max(marks_through) FILTER (WHERE closes)"
    )
    is_multiline = (
        not numbered_df.groupBy("_file").agg(*closed_exprs).filter("closed").isEmpty()
    )
    if is_multiline:
        is_malformed = "NOT if(marks_through % 2 = 1, opens AND marks_through < marks_total, closes)"
    else:
        repaired_fields = parse_csv_fields("""concat(value, '"')""")
        is_malformed = f"opens AND size({repaired_fields}) >= {len(spark.read.csv(path, **CSV_OPTIONS).columns)}"
    if (
        line := numbered_df.filter(is_malformed)
        .orderBy("_file", "marks_through")
        .first()
    ):
        raise InputError(
            f"cannot read {line['_file']}: a quote is left open at or before: {line.value[:200]}"
        )
    return is_multiline


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read a directory's files as raw lines: ``row_no`` (per file), ``file_name`` and ``line_text``.

    ``file_name`` is the full path. As usual in Spark, files whose names start with a dot or an underscore are ignored.
    """
    with _translate_read_errors(spark, path):
        lines_df = _with_file_order(
            spark.read.text(path, recursiveFileLookup=True)
        ).selectExpr(
            "_file AS file_name", "_split", "_line", "value AS line_text", "1L AS lines"
        )
        numbered_df = with_running_totals(
            lines_df, ["file_name"], ["_split", "_line"], ["lines"]
        )
    return numbered_df.selectExpr("lines_through AS row_no", "file_name", "line_text")


def _with_file_order(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in _FILE_ORDER_EXPRS.items())
    )


@contextmanager
def _translate_read_errors(spark: SparkSession, path: str) -> Iterator[None]:
    if not files.exists(spark, path):
        raise InputError(f"input not found: {path}")
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        reason = (
            error.java_exception.getMessage()
            if isinstance(error, Py4JJavaError)
            else str(error)
        )
        raise InputError(
            f"cannot read {path}: {str(reason).splitlines()[0]}"
        ) from error
