"""Skew-safe joins against lookup tables of any size that have few rows per join key."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, xxhash64
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from haulcast.functions.expressions import alias_exprs
from haulcast.runtime import materialize_with_metrics

BROADCAST_BYTES = 48 << 20
HOT_KEY_ROWS = 100_000
# Hot keys are stored as hashes, so this many fit in a broadcast regardless of key length.
MAX_HOT_KEYS = 1 << 20


def equi_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    """Run an inner, left, semi or anti join on identically named keys. The left side's columns come first."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    equality_op = "<=>" if nulls_match else "="
    condition = " AND ".join(
        f"{key} {equality_op} {alias}" for key, alias in key_aliases.items()
    )
    return rows.join(table.withColumnsRenamed(key_aliases), expr(condition), how).drop(
        *key_aliases.values()
    )


def estimate_row_bytes(schema: StructType) -> str:
    """Return a SQL expression that estimates a row's broadcast size in bytes."""
    size_exprs = [f"{16 + 8 * len(schema)}L"]
    for field in schema:
        if isinstance(field.dataType, StringType):
            size_exprs.append(f"coalesce(octet_length({field.name}), 0)")
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            size_exprs.append(f"4L * coalesce(octet_length(string({field.name})), 0)")
    return " + ".join(size_exprs)


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table and its measured size, reusable across joins."""

    table: DataFrame
    size_bytes: int

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        materialized_df, metrics = materialize_with_metrics(
            table, size=f"coalesce(sum({estimate_row_bytes(table.schema)}), 0)"
        )
        return cls(materialized_df, metrics["size"])

    @property
    def is_empty(self) -> bool:
        return self.size_bytes == 0

    def select(self, *expressions: str) -> "Lookup":
        """Return a copy of the lookup with columns selected or renamed."""
        return replace(self, table=self.table.selectExpr(*expressions))

    def join(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        nulls_match: bool = False,
    ) -> DataFrame:
        """Join ``rows`` to the lookup, using a broadcast up to ``BROADCAST_BYTES`` and a salted shuffle above that.

        The shuffle join first counts ``rows`` per key. Each hot key is then salted across several tasks, with its
        lookup rows replicated for each salt. An unsalted key has at most ``HOT_KEY_ROWS`` rows or, for inputs over
        100 billion rows, a millionth of the total.
        """
        if self.size_bytes <= BROADCAST_BYTES:
            return equi_join(rows, broadcast(self.table), keys, how, nulls_match)
        key_hash = _hash_join_keys(rows, self.table, keys)
        hot_keys_df, metrics = materialize_with_metrics(
            _find_top_hot_keys(rows, key_hash), keys="count(*)"
        )
        if not metrics["keys"]:
            # Force a sort-merge join so Spark does not auto-broadcast based on its own size estimate.
            return equi_join(rows, self.table.hint("merge"), keys, how, nulls_match)

        def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
            joined_df = (
                df.select("*", key_hash)
                .join(broadcast(hot_keys_df), "_key_hash", "left")
                .fillna({"_salts": 1})
            )
            return joined_df.selectExpr(*df.columns, f"{salt_expr} AS _salt")

        # Salt by input partition ID: it is stable across task retries and, unlike a row hash, spreads duplicate rows.
        salted_df = add_salt(rows, "spark_partition_id() % _salts")
        replicated_df = add_salt(self.table, "explode(sequence(0, _salts - 1))").hint(
            "merge"
        )
        return equi_join(
            salted_df, replicated_df, [*keys, "_salt"], how, nulls_match
        ).drop("_salt")


def _hash_join_keys(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys after casting to common types, so both sides match. Colliding keys are just salted together."""
    common_schema = rows.select(*keys).union(table.select(*keys)).schema
    return xxhash64(
        *(col(field.name).cast(field.dataType) for field in common_schema)
    ).alias("_key_hash")


def _find_top_hot_keys(rows: DataFrame, key_hash: Column) -> DataFrame:
    salt_counts_df = (
        rows.groupBy(key_hash)
        .agg(*alias_exprs(_salts=f"int(ceil(count(*) / {HOT_KEY_ROWS}))"))
        .filter("_salts > 1")
    )
    return salt_counts_df.orderBy(desc("_salts")).limit(MAX_HOT_KEYS)
