"""SparkSession setup, the shared working directory, and helpers for caching and checkpointing."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulcast.errors import HaulcastError
from haulcast.functions.expressions import alias_exprs

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_PARTITION_COUNT_UPPER_BOUND = 1 << 24

_shared_dir_lock = threading.Lock()


def start_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's default settings. Jobs also run on any other session."""
    return (
        SparkSession.builder.appName("haulcast")
        .config(map=SESSION_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory, accessible to all executors, used for checkpoints and as the default output location.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only a local session falls back to a temporary
    directory, which is removed on process exit.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _shared_dir_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = configured_dir or _create_temp_dir(sc.master)
            sc.setCheckpointDir(checkpoint_dir)
    return configured_dir or sc.getCheckpointDir()


def _create_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise HaulcastError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="haulcast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a unique path under the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/haulcast-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the result can be reused even after executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute global aggregates in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, *alias_exprs(**aggregates)))
    return materialized_df, observation.get


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as compressed Parquet, for wide tables whose later scans benefit from column pruning."""
    path = resolve_output_dir(rows.sparkSession, None)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition and materialize a scan with few input splits so downstream stages use every core.

    Large scans already have enough splits and single-split scans are too small to benefit; both are returned unchanged.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if (
        0 < len(rows.inputFiles()) <= parallelism // 2
        and 1 < rows.rdd.getNumPartitions() <= parallelism // 2
    ):
        return materialize(rows.repartition(parallelism))
    return rows


def break_codegen_stage(rows: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing the rows or their partitions.

    The JIT compiler skips very large methods, which then run several times slower.
    """
    return rows.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def create_local_df(
    spark: SparkSession, records: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local records, using Arrow so that reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    record_dicts = [
        dict(zip(struct_type.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(record_dicts, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
