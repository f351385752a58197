"""The exact n-gram Jaccard self-join of a corpus, and the removal of near duplicates by it."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignals.llm.components import with_min_connected_hub
from shopsignals.llm.count_tree import find_similar_sets
from shopsignals.llm.joins import SideTable, unwrap_rows, wrap_rows
from shopsignals.llm.shingles import count_shared_shingles, build_shingle_sets
from shopsignals.operators.joins import null_safe_lookup_join
from shopsignals.workspace import materialize


def jaccard_join(
    docs: DataFrame, threshold: float = 0.75, width: int = 5, groups: int = 128
) -> DataFrame:
    """Link documents (``doc_id``, ``text``) whose shingle Jaccard similarity meets ``threshold``.

    Returns one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the minimum id in its
    connected component) and ``n_links`` (the number of documents it is linked to). Text is split on
    ASCII whitespace with A to Z lower-cased; a shingle is ``width`` consecutive words, or the whole
    text if it is shorter.

    Links are found using R-trees of count vectors with ``groups`` dimensions. Three lossless steps
    keep the trees small: documents with too few shared shingles are pruned, identical sets are
    deduplicated, and sets that cannot be connected are partitioned into separate trees.

    Null or blank text has no shingles and no links. Rows with a null id are ignored. Rows with the
    same id are treated as one document, using the largest of their shingle sets.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and width at least 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    shingle_counts = materialize(count_shared_shingles(texts, width))
    candidates = shingle_counts.filter(
        (F.col("size") > 0) & (F.col("shared") >= min_overlap(min_similarity))
    )
    sets = materialize(_deduplicate_sets(texts, candidates, width))

    trees = SideTable.of_stored(_assign_trees(sets, min_similarity), ["set_id"])
    links = find_similar_sets(
        trees.join(sets.drop("digest"), "inner"), min_similarity, groups
    )
    linked_sets = links.groupBy("set_id").agg(
        F.collect_set("root").alias("hubs"), F.sum("n_links").alias("n_links")
    )
    set_components = sets.drop("size").join(
        with_min_connected_hub(linked_sets, "component_id"), "set_id", "left"
    )
    return null_safe_lookup_join(
        shingle_counts, set_components, ["digest"], "left"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component_id, set_id, doc_id) AS component_id",
        "coalesce(n_links, 0) + coalesce(copies - 1, 0) AS n_links",
    )


def drop_near_duplicates(docs: DataFrame, **join_options) -> DataFrame:
    """Keep the document with the minimum id in each ``jaccard_join`` component, unchanged.

    Rows with a null id are kept. For duplicate ids, the row with the longest text is kept.
    """
    wrapped = wrap_rows(docs, doc_id=F.col("doc_id").cast("long"))
    near_duplicate_ids = (
        jaccard_join(docs, **join_options)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    deduplicated = SideTable.measure(near_duplicate_ids, ["doc_id"]).join(
        wrapped, "left_anti"
    )
    id_counts = wrapped.filter("doc_id IS NOT NULL").groupBy("doc_id").count()
    non_unique_ids = SideTable.measure(
        id_counts.filter("count > 1").select("doc_id"), ["doc_id"]
    )
    if non_unique_ids.size_bytes:
        longest_row = F.max_by(
            "row", F.struct(F.length("row.text"), F.to_json("row"))
        ).alias("row")
        longest_per_id = (
            non_unique_ids.join(deduplicated, "left_semi")
            .groupBy("doc_id")
            .agg(longest_row)
        )
        deduplicated = non_unique_ids.join(deduplicated, "left_anti").unionByName(
            longest_per_id
        )
    return unwrap_rows(deduplicated, {})


def min_overlap(threshold: Fraction) -> Column:
    """Return the minimum overlap a set of ``size`` shingles needs to meet ``threshold``."""
    numerator, denominator = threshold.as_integer_ratio()
    return F.expr(f"(size * {numerator} + {denominator - 1}) DIV {denominator}")


def select_prefix_shingles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Select each set's rarest shared shingles for prefix filtering.

    ``left`` counts the shared shingles remaining in rarest-first order, including the current one.
    The prefix ends once it drops below the set's minimum overlap.
    """
    postings = sets.select("set_id", "size", F.explode("shingles").alias("shingle"))
    frequencies = postings.groupBy("shingle").count().filter("count > 1")
    frequency_window = Window.partitionBy("set_id").orderBy(
        F.desc("count"), F.desc("shingle")
    )
    shared_postings = null_safe_lookup_join(postings, frequencies, ["shingle"])
    shared_postings = shared_postings.withColumn(
        "left", F.row_number().over(frequency_window)
    )
    return shared_postings.filter(F.col("left") >= min_overlap(threshold)).drop("count")


def _deduplicate_sets(texts: DataFrame, candidates: DataFrame, width: int) -> DataFrame:
    """Return distinct candidate sets with their ``copies`` count and minimum id as ``set_id``."""
    representatives = candidates.groupBy("digest", "size").agg(
        F.min("doc_id").alias("set_id"),
        F.count("*").alias("copies"),
        F.max("versions").alias("versions"),
    )
    representatives = SideTable.measure(representatives, ["set_id"])
    sets = build_shingle_sets(
        representatives.join(texts.toDF("set_id", "text"), "inner").drop("versions"),
        width,
    )
    has_unique_ids = representatives.rows.filter("versions > 1").isEmpty()
    return sets if has_unique_ids else sets.dropDuplicates(["set_id"])


def _assign_trees(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(set_id, tree)`` such that linked sets share a tree. Isolated sets are omitted.

    By the prefix filtering principle, two linked sets must share a shingle in their rarest-first
    prefixes. Each set is connected to the minimum set id with the same prefix shingle, which needs
    one edge per shingle rather than one per pair.
    """
    prefixes = materialize(
        select_prefix_shingles(sets, threshold).select("set_id", "shingle")
    )
    hubs = prefixes.groupBy("shingle").agg(
        F.min("set_id").alias("hub"), F.count("*").alias("sets")
    )
    edges = null_safe_lookup_join(prefixes, hubs.filter("sets > 1"), ["shingle"])
    return with_min_connected_hub(
        edges.groupBy("set_id").agg(F.collect_set("hub").alias("hubs")), "tree"
    )
