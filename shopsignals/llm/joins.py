"""Join a corpus to a lookup table, broadcasting the table only if its measured size is small."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignals.operators.joins import null_safe_lookup_join
from shopsignals.workspace import materialize

BROADCAST_BYTES = 64 << 20
_ROW_OVERHEAD_BYTES = 64
_SHARES_PER_TASK = 8
_TASK_BYTES = 4 << 20


@dataclass(frozen=True)
class SideTable:
    """A lookup table and its estimated size. Rows are unique on ``keys``; null is a valid key."""

    rows: DataFrame
    keys: Sequence[str]
    size_bytes: int

    @classmethod
    def measure(cls, rows: DataFrame, keys: Sequence[str]) -> "SideTable":
        """Materialize ``rows`` to shared storage and estimate their size."""
        return cls.of_stored(materialize(rows), keys)

    @classmethod
    def of_stored(cls, rows: DataFrame, keys: Sequence[str]) -> "SideTable":
        """Estimate the size of ``rows`` that are cheap to re-read, without materializing them."""
        row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES
        size_bytes = rows.agg(F.sum(row_bytes)).first()[0] or 0
        return cls(rows.coalesce(size_bytes // _TASK_BYTES + 1), keys, size_bytes)

    def attach(self, rows: DataFrame, spread_by: Column | str) -> DataFrame:
        """Left-join this table to ``rows``. A shuffle join salts hot keys by hashing ``spread_by``.

        Rows are counted first, and each key gets salts in proportion to its row count. Only lookup
        rows for hot keys are replicated, so replication does not grow with the table.
        """
        if self.size_bytes <= BROADCAST_BYTES:
            return self.join(rows, "left")
        hot_keys = _find_hot_keys(rows, self.keys)
        n_salts = F.coalesce("_salts", F.lit(1))
        salt_values = F.explode(F.sequence(F.lit(0), n_salts - 1))
        replicated = (
            hot_keys.join(self.rows, "left")
            .withColumn("_salt", salt_values)
            .drop("_salts")
        )
        salted = hot_keys.join(rows, "left").withColumn(
            "_salt", F.pmod(F.xxhash64(spread_by), n_salts)
        )
        return null_safe_lookup_join(
            salted, replicated, [*self.keys, "_salt"], "left"
        ).drop("_salt", "_salts")

    def join(self, rows: DataFrame, how: str) -> DataFrame:
        """Join this table to ``rows`` without salting, for keys expected to be unique, like ids."""
        lookup = (
            F.broadcast(self.rows) if self.size_bytes <= BROADCAST_BYTES else self.rows
        )
        return null_safe_lookup_join(rows, lookup, self.keys, how)


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> SideTable:
    """Return the skewed keys that overflow one salt bucket, with the number needed as ``_salts``."""
    n_buckets = _SHARES_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_salts = F.ceil(F.count("*") / (rows.count() // n_buckets + 1)).alias("_salts")
    return SideTable.measure(
        rows.groupBy(*keys).agg(n_salts).filter("_salts > 1"), keys
    )


def wrap_rows(rows: DataFrame, **helper_cols: Column) -> DataFrame:
    """Nest each row in a ``row`` struct alongside ``helper_cols`` to avoid name collisions."""
    aliased_cols = (column.alias(name) for name, column in helper_cols.items())
    return rows.select(F.struct("*").alias("row"), *aliased_cols)


def unwrap_rows(wrapped: DataFrame, result_cols: dict[str, Column]) -> DataFrame:
    """Restore the original columns and add ``result_cols``, replacing any with the same name."""
    names = wrapped.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in names}
    columns |= {
        name.lower(): column.alias(name) for name, column in result_cols.items()
    }
    return wrapped.select(*columns.values())
