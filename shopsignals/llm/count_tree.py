"""Exact set similarity self-join using R-trees of count vectors.

A set's elements are hashed into groups, and the per-group counts form its count vector. The
intersection size of two sets is at most the sum of their element-wise minima, and the upper corners
of two bounding boxes bound that sum for all vectors inside (Zhang et al., 2017). Trees are
bulk-loaded by size, then by coordinate. Spark joins traverse the upper levels to find candidate
page pairs; a task then prunes each pair by leaf and by vector, and verifies the remaining candidates.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignals.llm.batches import (
    split_batches,
    lists,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from shopsignals.llm.joins import SideTable
from shopsignals.operators.joins import null_safe_lookup_join
from shopsignals.workspace import materialize

PAGE_SETS = 512
FAN_OUT = 16
_PAGE_ELEMENTS = 1 << 18
_LEAF_SETS = 64
_PAGE_SCHEMA = (
    "tree long, page long, smallest long, largest long, corner array<int>, "
    "sets array<struct<set_id: long, copies: long, shingles: array<long>>>"
)


def find_similar_sets(sets: DataFrame, threshold: Fraction, n_groups: int) -> DataFrame:
    """Find all pairs within a ``tree`` whose Jaccard similarity is at least ``threshold``.

    ``sets`` has columns ``tree``, ``set_id``, ``size``, ``copies`` and ``shingles``. Individual
    pairs are not returned. Instead, each linked set gets one row per page pair: its ``set_id``,
    ``root`` (the minimum id reachable within those pages) and ``n_links`` (the total copies of the
    sets it is linked to).
    """
    min_set_weight = _PAGE_ELEMENTS // PAGE_SETS

    def build_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "shingles", 8 * _PAGE_ELEMENTS):
            yield _pack_pages(batch, n_groups, min_set_weight)

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            summaries = []
            for left_sets, right_sets in zip(batch["sets"], batch["other_sets"]):
                left = _Page(left_sets.values, n_groups)
                right = (
                    _Page(right_sets.values, n_groups) if right_sets.is_valid else left
                )
                summaries.append(
                    _summarise_links(
                        left, right, _compute_link_matrix(left, right, threshold)
                    )
                )
            yield pa.record_batch(
                list(np.hstack(summaries)), ["set_id", "root", "n_links"]
            )

    sort_keys = ["tree", "size", "set_id"]
    sorted_sets = sets.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    position_cols = {
        "part": F.spark_partition_id(),
        "row": F.monotonically_increasing_id(),
    }
    pages = materialize(
        sorted_sets.mapInArrow(build_pages, _PAGE_SCHEMA).withColumns(position_cols)
    )
    boxes = SideTable.measure(_index_bounding_boxes(pages), ["page"])
    cross_page_pairs = _join_page_sets(
        _find_candidate_page_pairs(boxes.rows, threshold),
        boxes.join(pages, "left_semi"),
    )
    page_pairs = cross_page_pairs.unionByName(
        pages.select("sets"), allowMissingColumns=True
    )
    return page_pairs.mapInArrow(find_links, "set_id long, root long, n_links long")


def _meets_jaccard_threshold(overlap, total_size, threshold: Fraction):
    """Check the Jaccard threshold given overlap and summed set sizes, as Columns or NumPy arrays."""
    numerator, denominator = threshold.as_integer_ratio()
    return overlap * (numerator + denominator) >= total_size * numerator


def _join_page_sets(pairs: DataFrame, pages: DataFrame) -> DataFrame:
    """Look up the ``sets`` and ``other_sets`` of each page pair.

    The partition count is fixed because Spark would otherwise size partitions by bytes, and pages
    of near duplicates compress to almost nothing despite being the most expensive to process.
    """
    n_partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    page_sets = (
        pages.select("page", "sets").repartition(n_partitions, "page").hint("merge")
    )
    for join_key, sets_col in [("page", "sets"), ("other_page", "other_sets")]:
        pairs = pairs.repartition(n_partitions, join_key).join(
            page_sets.toDF(join_key, sets_col), join_key
        )
    return pairs.select("sets", "other_sets")


def _index_bounding_boxes(pages: DataFrame) -> DataFrame:
    """Return the bounding boxes of multi-page trees, with a zero-based ``node`` index by set size.

    Pages are already sorted in that order, so the window runs only over a tree's per-partition
    page counts.
    """
    tree_window = Window.partitionBy("tree")
    page_count = F.count("*")
    partition_offsets = pages.groupBy("tree", "part").agg(
        (F.sum(page_count).over(tree_window.orderBy("part")) - 1 - F.max("row")).alias(
            "shift"
        ),
        (F.sum(page_count).over(tree_window) > 1).alias("is_divided"),
    )
    boxes = null_safe_lookup_join(
        pages, partition_offsets.filter("is_divided"), ["tree", "part"]
    )
    return boxes.selectExpr(
        "tree", "page", "smallest", "largest", "corner", "row + shift AS node"
    )


def _find_candidate_page_pairs(boxes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(page, other_page)`` pairs of distinct pages in a tree not pruned at any level."""
    levels = [boxes]
    max_node = boxes.agg(F.max("node")).first()[0] or 0
    while FAN_OUT ** len(levels) <= max_node:
        levels.append(_build_parent_level(levels[-1]))

    pairs = (
        levels[0]
        .filter("node = 0")
        .select("tree", "node", F.col("node").alias("other_node"))
    )
    for level in reversed(levels):
        children = level.select("tree", _parent_node_id(), F.struct("*").alias("a"))
        pairs = pairs.join(children, ["tree", "node"])
        pairs = pairs.join(
            children.toDF("tree", "other_node", "b"), ["tree", "other_node"]
        )
        minima = F.zip_with("a.corner", "b.corner", lambda a, b: F.least(a, b))
        minima_sum = F.aggregate(minima, F.lit(0).cast("long"), lambda acc, x: acc + x)
        max_overlap = F.least(minima_sum, "a.largest", "b.largest")
        is_candidate = _meets_jaccard_threshold(
            max_overlap, F.col("a.smallest") + F.col("b.smallest"), threshold
        )
        pairs = pairs.filter(F.expr("a.node <= b.node") & is_candidate).selectExpr(
            "tree", "a.node", "b.node AS other_node", "a.page", "b.page AS other_page"
        )
    return pairs.filter("node < other_node").select("page", "other_page")


def _parent_node_id() -> Column:
    return F.expr(f"node DIV {FAN_OUT}").alias("node")


def _build_parent_level(level: DataFrame) -> DataFrame:
    def merge_corners(acc: Column, corner: Column) -> Column:
        return F.zip_with(acc, corner, lambda a, b: F.greatest(a, b))

    corner = F.aggregate(
        F.collect_list("corner"), F.array().cast("array<int>"), merge_corners
    )
    return level.groupBy("tree", _parent_node_id()).agg(
        F.min("page").alias("page"),
        F.min("smallest").alias("smallest"),
        F.max("largest").alias("largest"),
        corner.alias("corner"),
    )


def _count_vectors(
    elements: np.ndarray, sizes: np.ndarray, n_groups: int
) -> np.ndarray:
    flat_indices = (
        np.repeat(np.arange(len(sizes)) * n_groups, sizes) + elements % n_groups
    )
    return (
        np.bincount(flat_indices, minlength=len(sizes) * n_groups)
        .astype(np.int32)
        .reshape(-1, n_groups)
    )


def _pack_pages(
    batch: pa.RecordBatch, n_groups: int, min_set_weight: int
) -> pa.RecordBatch:
    """Pack consecutive sets of a tree into pages with bounded set and element counts."""
    trees, ids, sizes = (batch[name].to_numpy() for name in ("tree", "set_id", "size"))
    weight_offsets = lengths_to_offsets(np.maximum(sizes, min_set_weight))[:-1]
    weight_offsets -= np.maximum.accumulate(
        np.where(run_start_mask(trees), weight_offsets, 0)
    )
    page_starts = np.flatnonzero(
        run_start_mask(trees) | run_start_mask(weight_offsets // _PAGE_ELEMENTS)
    )
    points = _count_vectors(batch["shingles"].flatten().to_numpy(), sizes, n_groups)
    corners = np.maximum.reduceat(points, page_starts)
    fields = ["set_id", "copies", "shingles"]
    set_structs = pa.StructArray.from_arrays([batch[name] for name in fields], fields)
    columns = {
        "tree": trees[page_starts],
        "page": ids[page_starts],
        "smallest": sizes[page_starts],
        "largest": np.maximum.reduceat(sizes, page_starts),
        "corner": lists(corners.ravel(), np.arange(len(page_starts) + 1) * n_groups),
        "sets": lists(set_structs, np.append(page_starts, len(batch))),
    }
    return pa.record_batch(columns)


class _Page:
    """An R-tree page: its sets, their count vectors (``points``) and the leaves that group them."""

    def __init__(self, sets: pa.StructArray, n_groups: int):
        ids, copies, shingles = sets.flatten()
        self.ids = ids.to_numpy()
        self.copies = copies.to_numpy()
        self.sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        self.starts = lengths_to_offsets(self.sizes)
        self.elements = shingles.flatten().to_numpy()
        self.points = _count_vectors(self.elements, self.sizes, n_groups)
        self.leaves = self._halve(np.arange(len(self.ids)))

    def _halve(self, rows: np.ndarray) -> list[np.ndarray]:
        if len(rows) <= _LEAF_SETS:
            return [rows]
        split_dim = np.ptp(self.points[rows], axis=0).argmax()
        low, high = np.array_split(rows[np.argsort(self.points[rows, split_dim])], 2)
        return self._halve(low) + self._halve(high)

    def members(
        self, rows: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected sets' element ``codes`` and, for each, its set's index in ``rows``."""
        sizes = self.sizes[rows]
        return codes[concat_ranges(self.starts[rows], sizes)], np.repeat(
            np.arange(len(rows)), sizes
        )


def _compute_link_matrix(left: _Page, right: _Page, threshold: Fraction) -> np.ndarray:
    """Return the adjacency matrix between two pages. Within one page, each pair is marked once."""
    unique_elements, codes = np.unique(
        np.append(left.elements, right.elements), return_inverse=True
    )
    left_codes, right_codes = np.split(codes, [len(left.elements)])
    link_matrix = np.zeros((len(left.ids), len(right.ids)), bool)
    for left_rows, right_rows, is_candidate in _generate_candidates(
        left, right, threshold
    ):
        sides = left.members(left_rows, left_codes), right.members(
            right_rows, right_codes
        )
        total_size = left.sizes[left_rows, None] + right.sizes[right_rows]
        is_similar = _meets_jaccard_threshold(
            _intersection_sizes(sides, len(unique_elements)), total_size, threshold
        )
        link_matrix[np.ix_(left_rows, right_rows)] = is_candidate & is_similar
    return link_matrix


def _generate_candidates(
    left: _Page, right: _Page, threshold: Fraction
) -> Iterator[tuple]:
    """Yield left rows, right rows and a candidate pair mask for each left leaf with candidates."""
    corners = np.stack([right.points[leaf].max(axis=0) for leaf in right.leaves])
    min_sizes = np.array([right.sizes[leaf].min() for leaf in right.leaves])
    for left_rows in left.leaves:
        left_points, left_sizes = left.points[left_rows], left.sizes[left_rows]
        box_bounds = np.minimum(left_points.max(axis=0), corners).sum(axis=1)
        candidate_leaves = np.flatnonzero(
            _meets_jaccard_threshold(
                box_bounds, left_sizes.min() + min_sizes, threshold
            )
        )
        if not len(candidate_leaves):
            continue
        right_rows = np.concatenate([right.leaves[leaf] for leaf in candidate_leaves])
        right_points = right.points[right_rows]
        overlap_bounds = [
            np.minimum(point, right_points).sum(axis=1, dtype=np.int32)
            for point in left_points
        ]
        total_size = left_sizes[:, None] + right.sizes[right_rows]
        is_candidate = _meets_jaccard_threshold(
            np.array(overlap_bounds, np.int64), total_size, threshold
        )
        if left is right:
            is_candidate &= left_rows[:, None] < right_rows
        left_mask = is_candidate.any(axis=1)
        right_mask = is_candidate.any(axis=0)
        if left_mask.any():
            yield left_rows[left_mask], right_rows[right_mask], is_candidate[
                np.ix_(left_mask, right_mask)
            ]


def _intersection_sizes(sides: tuple, n_codes: int) -> np.ndarray:
    """Return exact pairwise intersection sizes; each side is (element codes, set indices)."""
    present = np.zeros((2, n_codes), bool)
    for side_mask, (codes, _) in zip(present, sides):
        side_mask[codes] = True
    common_codes = np.flatnonzero(present.all(axis=0))
    # Elements present on only one side map to an extra trailing column, which is dropped.
    code_to_column = np.full(n_codes, len(common_codes))
    code_to_column[common_codes] = np.arange(len(common_codes))
    matrices = []
    for codes, set_indices in sides:
        matrix = np.zeros((set_indices[-1] + 1, len(common_codes) + 1))
        matrix[set_indices, code_to_column[codes]] = 1
        matrices.append(matrix[:, :-1])
    return (matrices[0] @ matrices[1].T).astype(np.int64)


def _summarise_links(left: _Page, right: _Page, link_matrix: np.ndarray) -> np.ndarray:
    """Return a three-row array of linked set ids, their minimum reachable ids and link counts."""
    sentinel = np.iinfo(np.int64).max
    left_roots, right_roots = left.ids, right.ids
    while True:
        right_roots = np.minimum(
            right_roots,
            np.where(link_matrix, left_roots[:, None], sentinel).min(axis=0),
        )
        updated_roots = np.minimum(
            left_roots, np.where(link_matrix, right_roots, sentinel).min(axis=1)
        )
        if left is right:
            updated_roots = right_roots = np.minimum(updated_roots, right_roots)
        if np.array_equal(updated_roots, left_roots):
            break
        left_roots = updated_roots
    left_summary = np.stack([left.ids, left_roots, link_matrix @ right.copies])
    right_summary = np.stack([right.ids, right_roots, left.copies @ link_matrix])
    summary = np.hstack([left_summary, right_summary])
    return summary[:, summary[2] > 0]
