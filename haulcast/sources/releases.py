"""Atomic publishing of job outputs.

Each run writes to a new versioned directory (``v00000001``, ``v00000002``, ...) and adds a commit marker last.
Readers use the highest committed version, so a new run replaces earlier outputs atomically, incomplete
runs are never visible, and no deletes or renames are needed.
"""

import csv
import io
import json
import logging
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from haulcast.errors import InputError
from haulcast.runtime import create_local_df, resolve_output_dir
from haulcast.sources import files
from haulcast.sources.tables import CSV_OPTIONS

log = logging.getLogger(__name__)

_VERSION_DIGITS = 8
_STARTED = "_STARTED"
_PUBLISHED = "_PUBLISHED"


@dataclass(frozen=True)
class Release:
    """One version of a job's outputs."""

    spark: SparkSession
    folder: str
    version: int

    def path(self, name: str = "") -> str:
        return f"{self.folder}/v{self.version:0{_VERSION_DIGITS}d}/{name}"

    def is_published(self) -> bool:
        return files.exists(self.spark, self.path(_PUBLISHED))

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(f"{name}.parquet"))

    def read_json(self, name: str) -> Any:
        path = self.path(f"{name}.json")
        if not files.exists(self.spark, path):
            raise InputError(f"{name} not found: {path}")
        return json.loads(files.read_text(self.spark, path))


@dataclass(frozen=True)
class DraftRelease(Release):
    """An unpublished release that is still being written."""

    pool: ThreadPoolExecutor
    pending: list[Future] = field(default_factory=list)

    def meanwhile(
        self, action: Callable[..., Any], *args: Any, **kwargs: Any
    ) -> Future:
        """Run ``action`` as a background task; the release is published only after it succeeds."""
        future = self.pool.submit(
            inheritable_thread_target(self.spark)(action), *args, **kwargs
        )
        self.pending.append(future)
        return future

    def wait(self) -> None:
        """Wait for the background tasks to finish, propagating any failure."""
        for future in self.pending:
            future.result()

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table of any size and return a DataFrame that reads it back."""
        path = self.path(f"{name}.parquet")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_csv(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a DataFrame of any size as a directory of CSV part files whose names sort in row order."""
        df.write.partitionBy(*partition_by).csv(self.path(f"{name}.csv"), **CSV_OPTIONS)

    def write_report(self, name: str, df: DataFrame, sort: bool = False) -> DataFrame:
        """Collect a bounded-size result to the driver, write it as a single CSV file and return the same rows.

        ``sort`` orders the rows by their leading columns, which must form a unique key.
        """
        records = sorted(df.collect()) if sort else df.collect()
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\n").writerows([df.columns, *records])
        files.write_text(self.spark, self.path(f"{name}.csv"), buffer.getvalue())
        return create_local_df(self.spark, records, df.schema)

    def write_json(self, name: str, content: Any) -> None:
        """Write a small JSON document, serializing dates as yyyy-MM-dd."""
        files.write_text(
            self.spark,
            self.path(f"{name}.json"),
            json.dumps(content, indent=2, default=str),
        )

    def announce(self, name: str, summary: dict[str, Any]) -> None:
        """Log a summary and save it as a JSON document."""
        log.info("%s: %s", name, json.dumps(summary, default=str))
        self.write_json(name, summary)


@contextmanager
def publishing(spark: SparkSession, output_dir: str | None) -> Iterator[DraftRelease]:
    """Create the next release in ``output_dir`` and publish it if the ``with`` block succeeds."""
    base_dir = resolve_output_dir(spark, output_dir)
    version = next(_list_versions_desc(spark, base_dir), 0) + 1
    while not files.create_marker(
        spark, Release(spark, base_dir, version).path(_STARTED)
    ):
        version += 1
    with ThreadPoolExecutor() as pool:
        draft = DraftRelease(spark, base_dir, version, pool)
        yield draft
        draft.wait()
    files.create_marker(spark, draft.path(_PUBLISHED))
    log.info("published %s", draft.path())


def latest_release(spark: SparkSession, base_dir: str) -> Release | None:
    """Return the latest published release in ``base_dir``, or None if there is none."""
    releases = (
        Release(spark, base_dir, version)
        for version in _list_versions_desc(spark, base_dir)
    )
    return next((release for release in releases if release.is_published()), None)


def require_release(
    spark: SparkSession, base_dir: str, artifact_name: str, version: int | None = None
) -> Release:
    """Return the given or latest published release; raise ``InputError`` naming ``artifact_name`` if it is missing."""
    release = (
        latest_release(spark, base_dir)
        if version is None
        else Release(spark, base_dir, version)
    )
    if release is None or not release.is_published():
        raise InputError(
            f"no saved {artifact_name} in {base_dir if release is None else release.path()}"
        )
    return release


def _list_versions_desc(spark: SparkSession, base_dir: str) -> Iterator[int]:
    return (
        int(name[1:])
        for name in files.glob_names(spark, f"{base_dir}/v{'[0-9]' * _VERSION_DIGITS}")
    )
