"""The groups of the exact Jaccard join, found with built-in expressions only.

Groups need fewer comparisons than a count of links does: two texts that are already in one group
are never compared.
"""

from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignals.llm.columns import bind_once, split_words
from shopsignals.llm.jaccard import select_prefix_shingles, min_overlap
from shopsignals.llm.joins import SideTable
from shopsignals.operators.cooccurrence import symmetrize_pairs
from shopsignals.operators.graphs import EDGE_COLUMNS, with_connected_component
from shopsignals.operators.joins import grid_join, null_safe_lookup_join
from shopsignals.sinks.tables import save_result
from shopsignals.workspace import materialize

_TILE_SIZE = 512
_CENTRE_STEPS = 3


def cluster_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Each ``doc_id`` with a ``component`` that is equal where that of ``jaccard_join`` is.

    ``docs`` has a ``text`` for each of its distinct ids, and is read several times. Linked sets
    lead with a common shingle. Those that lead with one are first compared with the most typical of
    them, which unites most near copies, and then with all that this has left in another group.
    """
    least = Fraction(threshold).limit_denominator(10**6)
    alone = SideTable.measure(
        _find_isolated_sets(_build_shingle_sets(docs, width), least), ["doc_id"]
    )
    sets = save_result(
        _build_shingle_sets(alone.join(docs, "left_anti"), width), None, "sets"
    )
    leading = save_result(select_prefix_shingles(sets, least), None, "leading")

    links = save_result(
        _verify_candidate_pairs(_select_seed_pairs(leading), sets, least), None, "links"
    )
    groups = save_result(_assign_initial_components(sets, links), None, "groups")
    links = links.union(
        _verify_candidate_pairs(
            _find_cross_component_pairs(leading.join(groups, "set_id")), sets, least
        )
    )
    for end in EDGE_COLUMNS:
        links = (
            links.join(groups.toDF(end, "group"), end)
            .drop(end)
            .withColumnRenamed("group", end)
        )
    placed = docs.join(groups.toDF("doc_id", "group"), "doc_id", "left")
    placed = placed.select("doc_id", F.coalesce("group", "doc_id").alias("group"))
    return with_connected_component(placed, "group", links).select(
        "doc_id", "component"
    )


def _build_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    def hashed(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
        shingles = F.transform(
            starts, lambda start: F.xxhash64(F.slice(words, start, width))
        )
        return F.when(F.size(words) > 0, F.array_distinct(shingles))

    words = split_words(F.translate("text", ascii_uppercase, ascii_lowercase))
    # As the output of a generator, the set is not computed again for each use.
    once = F.explode(F.array(bind_once(words, hashed)))
    sets = docs.select(F.col("doc_id").alias("set_id"), once.alias("shingles"))
    return sets.withColumn("size", F.array_size("shingles").cast("long"))


def _find_isolated_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """The ``doc_id`` of the sets that have too many shingles of their own for any link."""
    postings = sets.select("set_id", "size", F.explode("shingles").alias("shingle"))
    holder = (F.min(name).alias(name) for name in ("set_id", "size"))
    own = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("sets"), *holder)
        .filter("sets = 1")
    )
    counted = own.groupBy(F.col("set_id").alias("doc_id"), "size").count()
    return counted.filter(F.expr("size - count") < min_overlap(threshold)).select(
        "doc_id"
    )


def _select_seed_pairs(leading: DataFrame) -> DataFrame:
    """Each set with the ``other`` in which the fewest rarer shingles precede the same one."""
    typical = F.min(F.struct(F.expr("size - left"), "set_id", "size", "left")).alias(
        "other"
    )
    return null_safe_lookup_join(
        leading, leading.groupBy("shingle").agg(typical), ["shingle"]
    )


def _assign_initial_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """For each set, as ``component``, the most linked one among those a few links away from it."""
    ties = symmetrize_pairs(links, *EDGE_COLUMNS, pair=EDGE_COLUMNS).union(
        sets.select("set_id", "set_id")
    )
    centres = (
        ties.groupBy("source")
        .count()
        .selectExpr("source", "struct(count, source) AS centre")
    )
    for _ in range(_CENTRE_STEPS):
        reached = null_safe_lookup_join(ties, centres, ["source"]).groupBy("target")
        centres = reached.agg(F.max("centre")).toDF(*centres.columns)
    return centres.selectExpr("source AS set_id", "centre.source AS component")


def _find_cross_component_pairs(leading: DataFrame) -> DataFrame:
    """Each two sets that lead with the same shingle in different components.

    One of them lies outside the shingle's largest component, whose own pairs are never listed.
    """
    sizes = leading.groupBy("shingle", "component").count()
    largest = F.max(F.struct("count", "component"))["component"].alias("largest")
    divided = sizes.groupBy("shingle").agg(largest, F.count("*").alias("components"))
    members = materialize(
        null_safe_lookup_join(leading, divided.filter("components > 1"), ["shingle"])
    )
    outside = members.filter("component != largest").drop("largest", "components")
    others = members.selectExpr(
        "shingle", "struct(set_id, size, left, component) AS other"
    )
    return grid_join(outside, others, "shingle", _TILE_SIZE).filter(
        "component != other.component"
    )


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """The edges between those ``pairs`` of a set and an ``other`` that reach the threshold.

    From their rarest common shingle on, both must have as many ``left`` as they need in common.
    """
    top, bottom = threshold.as_integer_ratio()
    needed = F.expr(
        f"((size + other.size) * {top} + {top + bottom - 1}) DIV {top + bottom}"
    )
    ids = "set_id", "other.set_id"
    pairs = pairs.filter("set_id != other.set_id").filter(
        F.least("left", "other.left") >= needed
    )
    pairs = pairs.select(F.least(*ids), F.greatest(*ids), needed).toDF(
        *EDGE_COLUMNS, "needed"
    )
    pairs = save_result(pairs.distinct(), None, "pairs")
    compared = pairs.select(
        F.explode(F.array(*EDGE_COLUMNS)).alias("set_id")
    ).distinct()
    compared = SideTable.measure(compared, ["set_id"]).join(
        sets.drop("size"), "left_semi"
    )
    known = SideTable.of_stored(save_result(compared, None, "compared"), ["set_id"])
    for end in EDGE_COLUMNS:
        side = SideTable(
            known.rows.toDF(end, f"{end}_shingles"), [end], known.size_bytes
        )
        pairs = side.join(pairs, "inner")
    common = F.size(F.array_intersect(*(f"{end}_shingles" for end in EDGE_COLUMNS)))
    return pairs.filter(common >= F.col("needed")).select(*EDGE_COLUMNS)
