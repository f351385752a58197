"""Hashes word shingles to 64 bits and counts how many each document shares across the corpus."""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignals.llm.batches import (
    split_batches,
    combine_hashes,
    hash_words,
    lists,
    lengths_to_offsets,
    pack,
    concat_ranges,
    run_start_mask,
    unpack_binary_array,
)

# Maximum fan-out (buckets per sender), which avoids shuffling many small packed rows.
RECEIVERS = 4096
_SLICE_BYTES = 2 << 20
_TEXT_BYTES_PER_BUCKET = 12 << 20
_DIGEST_DTYPE = np.dtype("V16")
_COUNTS_DTYPE = np.dtype(
    [("doc_id", "i8"), ("size", "i4"), ("unshared", "i4"), ("digest", _DIGEST_DTYPE)]
)
# Dtypes of the packed arrays in a bucket's payload. Intermediate stages need full 64-bit hashes.
_PAYLOAD_DTYPES = {
    "keys": np.uint32,
    "owners": np.int64,
    "repeated": np.uint32,
    "tallies": _COUNTS_DTYPE,
}
_RELAY_PAYLOAD_DTYPES = _PAYLOAD_DTYPES | {"keys": np.uint64, "repeated": np.uint64}


class _ShuffleStage(NamedTuple):
    """A shuffle that routes a value to the range of ``span`` buckets containing its target."""

    buckets: int
    span: int


class _BucketAssignment(NamedTuple):
    """Sorted bucket ids, and the indices that sort the values into the same order."""

    buckets: np.ndarray
    order: np.ndarray


def build_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with ``shingles``, keeping the rows whose shingle set matches ``digest``."""

    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _SLICE_BYTES):
            hashes, sizes = hash_shingles(batch["text"], width)
            shingles = lists(hashes.view(np.int64), lengths_to_offsets(sizes))
            matches_digest = _compute_digests(hashes, sizes) == unpack_binary_array(
                batch["digest"]
            )[0].view(_DIGEST_DTYPE)
            yield batch.drop_columns(["text"]).append_column(
                "shingles", shingles
            ).filter(matches_digest)

    return docs.mapInArrow(
        add_shingles, f"{docs.drop('text').schema.toDDL()}, shingles array<long>"
    )


def count_shared_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Return each ``doc_id``'s shingle set ``size`` and an upper bound on its ``shared`` shingles.

    A shingle is shared if it also occurs in another row. Equal sets have the same ``digest``.
    ``versions`` counts the id's rows that have words; the largest of their sets is reported.

    Shingles are partitioned into buckets by the high 32 bits of their hash and compared by the low
    32 bits, in packed arrays. A hash collision can only raise the bound. Shingles are deduplicated
    within each slice of documents before the shuffle, so common passages do not skew the buckets.
    More than ``RECEIVERS`` buckets require intermediate shuffles; one covers up to 200 TB of text.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    first_stage, *later_stages = _plan_shuffle_stages(
        max(text_bytes // _TEXT_BYTES_PER_BUCKET, parallelism)
    )

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _SLICE_BYTES):
            hashes, sizes = hash_shingles(batch["text"], width)
            payload = _build_slice_payload(batch["doc_id"].to_numpy(), hashes, sizes)
            yield _pack_payloads(
                payload,
                first_stage,
                sender=xxhash.xxh3_64_intdigest(payload["tallies"].tobytes()),
            )

    def correct_counts(parcels: pa.Table) -> pa.Table:
        return pa.table(
            _pack_payloads(
                {"tallies": _correct_shingle_counts(parcels)},
                first_stage,
                _get_bucket_id(parcels),
            )
        )

    payloads = docs.mapInArrow(
        partition_shingles,
        ", ".join(["bucket long", *(f"{x} binary" for x in _PAYLOAD_DTYPES)]),
    )
    payloads = reduce(_reshuffle_payloads, later_stages, payloads)
    doc_counts = payloads.groupBy("bucket").applyInArrow(
        correct_counts, "bucket long, tallies binary"
    )
    schema = "doc_id long, size long, shared long, versions long, digest binary"
    return (
        reduce(_reshuffle_payloads, later_stages, doc_counts)
        .groupBy("bucket")
        .applyInArrow(_aggregate_counts, schema)
    )


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, concatenated, and the count per text.

    A text with fewer than ``width`` words produces a single shingle of all its words.
    """
    words = hash_words(texts)
    text_offsets = lengths_to_offsets(words.per_text + width - 1)
    padded = np.zeros(text_offsets[-1] + width, np.uint64)
    padded[concat_ranges(text_offsets[:-1], words.per_text)] = words.hashes[words.codes]
    windows = np.zeros(text_offsets[-1], np.uint64)
    for shift in range(width):
        windows = combine_hashes(windows, padded[shift : shift + len(windows)])

    counts = np.maximum(words.per_text - width + 1, np.minimum(words.per_text, 1))
    hashes = windows[concat_ranges(text_offsets[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first = run_start_mask(hashes)
    is_first[offsets[:-1][counts > 0]] = True
    return hashes[is_first], np.diff(lengths_to_offsets(is_first)[offsets])


def _compute_digests(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    shingle_sets = np.split(hashes, lengths_to_offsets(sizes)[1:-1])
    return np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, shingle_sets)), _DIGEST_DTYPE
    )


def _build_slice_payload(
    ids: np.ndarray, hashes: np.ndarray, sizes: np.ndarray
) -> dict[str, np.ndarray]:
    """Build a slice's shuffle payload, initially counting locally unique shingles as unshared."""
    is_unique = _occurs_once(hashes)
    unshared = np.diff(lengths_to_offsets(is_unique)[lengths_to_offsets(sizes)])
    return {
        "keys": hashes[is_unique],
        "owners": np.repeat(ids, sizes)[is_unique],
        "repeated": hashes[~is_unique],
        "tallies": np.rec.fromarrays(
            [ids, sizes, unshared, _compute_digests(hashes, sizes)], _COUNTS_DTYPE
        ),
    }


def _plan_shuffle_stages(num_buckets: int) -> list[_ShuffleStage]:
    """Plan a radix partitioning with one stage per base-``RECEIVERS`` digit of the bucket id."""
    stages = [_ShuffleStage(num_buckets, 1)]
    while stages[0].span * RECEIVERS < num_buckets:
        stages.insert(0, _ShuffleStage(num_buckets, stages[0].span * RECEIVERS))
    return stages


def _reshuffle_payloads(parcels: DataFrame, hop: _ShuffleStage) -> DataFrame:
    def repartition_bucket(table: pa.Table) -> pa.Table:
        payload = {
            name: _unpack_payload_field(table, name, _RELAY_PAYLOAD_DTYPES)
            for name in table.column_names[1:]
        }
        return pa.table(_pack_payloads(payload, hop, _get_bucket_id(table)))

    return parcels.groupBy("bucket").applyInArrow(repartition_bucket, parcels.schema)


def _assign_buckets(
    keys: np.ndarray, hop: _ShuffleStage, sender: int
) -> _BucketAssignment:
    """Hash-partition ``keys`` into buckets for one shuffle stage.

    ``sender`` sets the offset within each bucket range, which balances the intermediate buckets.
    """
    targets = combine_hashes(np.uint64(0), keys.astype(np.uint64)) % hop.buckets
    targets = targets.astype(np.min_scalar_type(hop.buckets + hop.span))
    targets = targets // hop.span * hop.span + sender % hop.span
    order = np.argsort(targets, kind="stable")
    return _BucketAssignment(targets[order], order)


def _pack_payloads(
    payload: dict[str, np.ndarray], hop: _ShuffleStage, sender: int
) -> pa.RecordBatch:
    """Return one row per non-empty bucket, with its values for each field packed as bytes."""
    assignments = {
        "tallies": _assign_buckets(payload["tallies"]["doc_id"], hop, sender)
    }
    if "keys" in payload:
        payload = payload | {"repeated": np.unique(payload["repeated"])}
        assignments["keys"] = assignments["owners"] = _assign_buckets(
            payload["keys"] >> 32, hop, sender
        )
        assignments["repeated"] = _assign_buckets(
            payload["repeated"] >> 32, hop, sender
        )
    field_buckets = [
        assignment.buckets[run_start_mask(assignment.buckets)]
        for assignment in assignments.values()
    ]
    bucket_ids = np.unique(np.concatenate(field_buckets))
    dtypes = _PAYLOAD_DTYPES if hop.span == 1 else _RELAY_PAYLOAD_DTYPES
    columns = {"bucket": bucket_ids.astype(np.int64)}
    for name, values in payload.items():
        offsets = np.append(
            np.searchsorted(assignments[name].buckets, bucket_ids), len(values)
        )
        columns[name] = pack(
            values[assignments[name].order].astype(dtypes[name]), offsets
        )
    return pa.record_batch(columns)


def _unpack_payload_field(
    parcels: pa.Table, name: str, dtypes: dict = _PAYLOAD_DTYPES
) -> np.ndarray:
    return unpack_binary_array(parcels[name].combine_chunks())[0].view(dtypes[name])


def _get_bucket_id(parcels: pa.Table) -> int:
    return parcels["bucket"][0].as_py()


def _correct_shingle_counts(parcels: pa.Table) -> np.ndarray:
    """Return a bucket's document counts, plus corrections for shingles shared across slices."""
    keys, doc_ids, repeated, doc_counts = (
        _unpack_payload_field(parcels, name) for name in _PAYLOAD_DTYPES
    )
    is_shared = ~_occurs_once(np.concatenate([keys, repeated]))[: len(keys)]
    ids, shared_counts = np.unique(doc_ids[is_shared], return_counts=True)
    corrections = np.zeros(len(ids), _COUNTS_DTYPE)
    corrections["doc_id"], corrections["unshared"] = ids, -shared_counts
    return np.concatenate([doc_counts, corrections])


def _aggregate_counts(parcels: pa.Table) -> pa.Table:
    doc_counts = _unpack_payload_field(parcels, "tallies")
    doc_counts = doc_counts[np.argsort(doc_counts["doc_id"])]
    group_starts = np.flatnonzero(run_start_mask(doc_counts["doc_id"]))
    versions = np.add.reduceat(doc_counts["size"] > 0, group_starts)
    # Counts from rows with the same id are indistinguishable, so assume every shingle is shared.
    unshared = np.add.reduceat(doc_counts["unshared"], group_starts) * (versions == 1)

    rows = doc_counts[doc_counts["digest"] != np.zeros(1, _DIGEST_DTYPE)]
    rows = rows[np.lexsort((rows["digest"], -rows["size"], rows["doc_id"]))]
    largest = rows[run_start_mask(rows["doc_id"])]
    columns = {
        "doc_id": largest["doc_id"].copy(),
        "size": largest["size"].astype(np.int64),
        "shared": largest["size"] - unshared,
        "versions": versions,
        "digest": pack(largest["digest"].copy(), np.arange(len(largest) + 1)),
    }
    return pa.table(columns)


def _occurs_once(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    is_run_start = np.append(run_start_mask(values[order]), True)
    is_unique = np.empty(len(values), bool)
    is_unique[order] = is_run_start[:-1] & is_run_start[1:]
    return is_unique
