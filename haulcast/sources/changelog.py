"""A merge-on-read Parquet table with atomic, idempotent batch writes.

Each batch is written as a new part, so its write cost is independent of the table size. Reads deduplicate by
key, keeping the row from the latest part. Eight parts of one generation are compacted into one part of the next,
which keeps the number of parts logarithmic in the number of batches.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from haulcast.runtime import create_local_df
from haulcast.sources.releases import Release, latest_release, publishing
from haulcast.sources.schemas import to_ddl

PARTS_PER_MERGE = 8


@dataclass(frozen=True)
class ChangeLogTable:
    """A table that upserts batches on ``keys``, or appends them if no keys are set.

    Parts are sorted by ``sorted_by``, so that a filter on those columns skips most of each file.
    """

    spark: SparkSession
    folder: str
    columns: Mapping[str, str]
    keys: Sequence[str] = ()
    sorted_by: Sequence[str] = ()

    def exists(self) -> bool:
        return latest_release(self.spark, self.folder) is not None

    def read(self) -> DataFrame:
        """Return the current snapshot, which is empty before the first batch."""
        parts = self._manifest()["parts"]
        rows = self._scan(parts)
        return (self._newest(rows) if len(parts) > 1 else rows).drop("_version")

    def apply(self, rows: DataFrame, batch: int | None = None) -> None:
        """Commit ``rows``, which must have unique keys. Skip the write if the ``batch`` ID was already applied."""
        manifest = self._manifest()
        if batch is not None and batch <= manifest["batch"]:
            return
        parts, to_compact, generation, threshold = (
            manifest["parts"],
            [],
            0,
            PARTS_PER_MERGE - 1,
        )
        while [part["generation"] for part in parts[-threshold:]] == [
            generation
        ] * threshold:
            parts, to_compact, generation = (
                parts[:-threshold],
                to_compact + parts[-threshold:],
                generation + 1,
            )
        with publishing(self.spark, self.folder) as release:
            cast_exprs = (
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            )
            rows = rows.selectExpr(*cast_exprs, f"{release.version} AS _version")
            if to_compact:
                rows = self._newest(self._scan(to_compact).unionByName(rows))
            release.write_table(
                "part",
                rows.sortWithinPartitions(*self.sorted_by) if self.sorted_by else rows,
            )
            parts.append({"version": release.version, "generation": generation})
            release.write_json(
                "manifest",
                {
                    "batch": manifest["batch"] if batch is None else batch,
                    "parts": parts,
                },
            )

    def _manifest(self) -> dict[str, Any]:
        release = latest_release(self.spark, self.folder)
        return release.read_json("manifest") if release else {"batch": -1, "parts": []}

    def _scan(self, parts: list[dict[str, int]]) -> DataFrame:
        schema = to_ddl({**self.columns, "_version": "int"})
        paths = [
            Release(self.spark, self.folder, part["version"]).path("part.parquet")
            for part in parts
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(self.spark, [], schema)
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        if not self.keys:
            return versions_df
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY _version DESC) AS _age"
        return (
            versions_df.selectExpr("*", row_number_expr).filter("_age = 1").drop("_age")
        )
