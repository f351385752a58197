"""A log-structured Parquet table whose upsert cost scales with batch size, not table size."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsignals.operators.joins import semi_join, apply_bloom_filter
from shopsignals.sinks.tables import consume, publish_folder, read_folders
from shopsignals.workspace import HadoopFiles

# Takes rows from multiple batches and the key columns, and returns the rows merged by key.
CombineFn = Callable[[DataFrame, Sequence[str]], DataFrame]

_METADATA_COLUMNS = ("deleted boolean", "_batch bigint", "_place bigint")
_HASH_BITS = 31
# A lookup scans at most 2**_RANGE_BITS ranges of the sort key (_place), regardless of key count.
_RANGE_BITS = 6
# Gaps this narrow skip at most 1/16 of the pages, but each adds a comparison for every row.
_NARROW_GAP = 1 << (_HASH_BITS - _RANGE_BITS - 4)
# Parquet skips whole pages, so the page size is the minimum a lookup reads per run and range.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


def combine_by(agg_fn: Callable[[str], Column]) -> CombineFn:
    """Return a combiner that aggregates each non-key column by key, e.g. with ``sum`` or ``max``."""

    def combine(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        agg_exprs = [
            agg_fn(name).alias(name) for name in rows.columns if name not in keys
        ]
        return rows.groupBy(*keys).agg(*agg_exprs)

    return combine


def combine_as_set(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key, for tables that only track which keys have been seen."""
    return rows.dropDuplicates(list(keys))


class _Run(NamedTuple):
    first: int
    last: int
    folder: str


@dataclass
class KeyedTable:
    """A merge-on-read table in which each batch writes only the keys it changes.

    The latest row per key wins, and a row marked ``deleted`` is a tombstone. With ``combine``, rows
    are instead partial aggregates, such as increments, so writers need not read the table first.

    Each batch adds a sorted *run*. Size-tiered compaction merges similarly sized runs once there
    are ``fan_in`` of them and skips larger ones, so each row is rewritten O(log n) times. Runs
    written by this instance are deleted one compaction after being superseded, so in-flight reads
    can finish.

    Runs are sorted by ``time_key``, an integer SQL expression over the keys, then by the hash of
    the key column ``hash_key``. Lookups read only the Parquet pages that may contain their keys.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    combine: CombineFn | None = None
    time_key: str | None = None
    hash_key: str | None = None
    fan_in: int = 8
    _written: list[_Run] = field(default_factory=list, init=False, repr=False)

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a batch idempotently. ``changes`` must already be combined by key."""
        runs = self._runs()
        if runs and runs[-1].last >= batch_id:
            consume(changes)
            return
        if len(runs) >= self.fan_in:
            self._compact(runs)
        self._write(changes, batch_id, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current snapshot, or the one ``before`` the latest batch when replaying it."""
        runs = self._runs(before)
        return self._current(self._versions(runs), runs)

    def rows_for(self, lookup_keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return rows matching ``lookup_keys``, whose columns are a subset of the key columns.

        The subset must include the columns that runs are sorted by. ``lookup_keys`` is read twice.
        """
        runs = self._runs(before)
        versions = self._versions(runs)
        if runs:
            versions = semi_join(
                versions.filter(_build_range_predicate(self._ranges(lookup_keys))),
                lookup_keys,
            )
        return self._current(versions, runs)

    def rows_including(self, lookup_keys: DataFrame) -> DataFrame:
        """Like ``rows_for``, but saves a shuffle by allowing a few Bloom filter false positives."""
        runs = self._runs()
        versions = self._versions(runs).filter(
            _build_range_predicate(self._ranges(lookup_keys))
        )
        return self._current(apply_bloom_filter(versions, lookup_keys), runs)

    def superseded(self) -> list[str]:
        """Return the folders of superseded runs, such as those left over from before a restart."""
        return sorted({run.folder for run in set(self._listed()) - set(self._runs())})

    def _listed(self) -> list[_Run]:
        folders = HadoopFiles(self.spark, self.path).glob(f"{self.path}/batches-*")
        return [
            _Run(*map(int, re.findall(r"\d+", folder)[-2:]), folder)
            for folder in folders
        ]

    def _runs(self, before: int | None = None) -> list[_Run]:
        """Return the active runs (those not covered by a wider compacted run), oldest first."""
        runs: list[_Run] = []
        for run in sorted(self._listed(), key=lambda run: (run.first, -run.last)):
            if (before is None or run.last < before) and not (
                runs and run.first <= runs[-1].last
            ):
                runs.append(run)
        return runs

    def _versions(self, runs: Sequence[_Run]) -> DataFrame:
        schema = ", ".join([self.schema, *_METADATA_COLUMNS])
        return read_folders(self.spark, schema, [run.folder for run in runs])

    def _resolved(self, versions: DataFrame) -> DataFrame:
        """Merge each key's row versions and return the table columns plus ``deleted``."""
        columns = versions.columns[: -len(_METADATA_COLUMNS)]
        if self.combine:
            combined = self.combine(versions.select(*columns), self.keys)
            return combined.select(*columns, F.lit(False).alias("deleted"))
        values = F.struct(
            "deleted", *(name for name in columns if name not in self.keys)
        )
        latest = versions.groupBy(*self.keys).agg(
            F.max_by(values, "_batch").alias("row")
        )
        return latest.select(*self.keys, "row.*").select(*columns, "deleted")

    def _current(self, versions: DataFrame, runs: Sequence[_Run]) -> DataFrame:
        rows = self._resolved(versions) if len(runs) > 1 else versions
        return rows.filter("deleted IS NOT TRUE").drop("deleted", "_batch", "_place")

    def _compact(self, runs: Sequence[_Run]) -> None:
        """Compact runs, starting at the oldest that is no larger than all newer runs combined."""
        fs = HadoopFiles(self.spark, self.path)
        sizes = [fs.size(run.folder) for run in runs]
        candidate_starts = range(len(runs) - self.fan_in + 1)
        start = next(
            (i for i in candidate_starts if sizes[i] <= sum(sizes[i + 1 :])), None
        )
        if start is None:
            return
        active_batch_ranges = {run[:2] for run in runs}
        for superseded_run in [
            run for run in self._written if run[:2] not in active_batch_ranges
        ]:
            fs.remove(superseded_run.folder)
            self._written.remove(superseded_run)
        versions = self._versions(runs[start:])
        # Retain tombstones as long as an older run may still contain their keys.
        merged = self._resolved(versions) if start else self._current(versions, runs)
        if self.time_key or self.hash_key:
            merged = merged.repartitionByRange(self._place())
        self._write(merged, runs[start].first, runs[-1].last)

    def _write(self, rows: DataFrame, first_batch: int, last_batch: int) -> None:
        with_metadata = rows.withColumns(
            {"_batch": F.lit(last_batch).cast("long"), "_place": self._place()}
        )
        run = _Run(
            first_batch, last_batch, f"{self.path}/batches-{first_batch}-{last_batch}"
        )
        publish_folder(
            with_metadata.sortWithinPartitions("_place"),
            run.folder,
            _SMALL_PAGE_OPTIONS,
        )
        self._written.append(run)

    def _place(self) -> Column:
        hash_expr = (
            f"pmod(xxhash64(`{self.hash_key}`), {1 << _HASH_BITS})"
            if self.hash_key
            else 0
        )
        return F.expr(
            f"shiftleft(bigint({self.time_key or 0}), {_HASH_BITS}) + {hash_expr}"
        )

    def _ranges(self, lookup_keys: DataFrame) -> list[tuple[int, int]]:
        """Return sort key ranges that cover all lookup keys and skip the widest gaps."""
        sort_key = self._place()
        window = Window.orderBy("low")
        buckets = lookup_keys.groupBy(F.shiftright(sort_key, _HASH_BITS - _RANGE_BITS))
        gaps = buckets.agg(
            F.min(sort_key).alias("low"), F.max(sort_key).alias("high")
        ).select(
            "low",
            F.lag("high").over(window).alias("previous"),
            F.max("high").over(Window.partitionBy()).alias("top"),
        )
        gap_width = F.col("low") - F.col("previous")
        wide_gaps = gaps.filter(gap_width.isNull() | (gap_width > _NARROW_GAP))
        splits = sorted(
            wide_gaps.orderBy(gap_width.desc_nulls_first()).take(1 << _RANGE_BITS)
        )
        upper_bounds = [split.previous for split in splits[1:]] + [
            split.top for split in splits[:1]
        ]
        return [(split.low, high) for split, high in zip(splits, upper_bounds)]


def _build_range_predicate(ranges: Sequence[tuple[int, int]]) -> str:
    """Build a balanced OR tree of range predicates that Spark can push down to Parquet."""
    if len(ranges) > 1:
        mid = len(ranges) // 2
        return f"({_build_range_predicate(ranges[:mid])} OR {_build_range_predicate(ranges[mid:])})"
    return "_place >= {} AND _place <= {}".format(*ranges[0]) if ranges else "false"
