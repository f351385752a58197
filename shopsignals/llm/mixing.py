"""Mix data sources to target weights using capped water-filling."""

from dataclasses import replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignals.llm.columns import word_count
from shopsignals.llm.joins import SideTable, unwrap_rows, wrap_rows
from shopsignals.operators.joins import null_safe_lookup_join
from shopsignals.operators.ranking import with_global_row_number
from shopsignals.workspace import materialize

# Radix selection resolves each source's 63-bit hash cutoff in three passes: 10, 10 and 43 bits.
_RADIX_SHIFTS = (63, 53, 43, 0)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each row of ``docs`` (``doc_id``, ``source``) is used in training.

    The budget is ``budget_share`` of the total ``size`` (by default the word count of ``text``),
    allocated in proportion to ``weights`` (``source``, ``weight``). Each target is capped at
    ``max_epochs`` times its source's size, and the excess is redistributed by weight. Every
    document is included once per full epoch. The fractional epoch is sampled in seeded hash order
    to within half a document of the target.

    Adds or replaces ``size``, ``source_size``, ``target``, ``copies`` and ``taken``. Null is
    treated as a regular source. Sources with zero size or no positive weight get no copies. Rows
    with the same ``doc_id``, including null, all count and are sampled together. The result does
    not depend on partitioning.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "budget_share must not be negative and max_epochs must be positive"
        )
    wrapped_docs = wrap_rows(
        docs,
        source=F.col("source"),
        size=F.coalesce(word_count("text") if size is None else size, F.lit(0)).cast(
            "long"
        ),
        draw=F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1),
    )
    draws = materialize(wrapped_docs.drop("row"))
    source_sizes = draws.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = SideTable.measure(
        null_safe_lookup_join(source_sizes, weights, ["source"], "left"), ["source"]
    )

    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = _water_fill(sources.rows, budget_share, max_epochs).withColumn(
        "epochs", full_epochs
    )
    cutoffs = _compute_sampling_cutoffs(draws, replace(sources, rows=targets))
    sampling_plan = SideTable.measure(
        null_safe_lookup_join(targets, cutoffs, ["source"], "left"), ["source"]
    )

    copies = F.col("epochs") + F.when(F.col("draw") < F.col("cutoff"), 1).otherwise(0)
    output_cols = {name: F.col(name) for name in ("size", "source_size", "target")}
    output_cols |= {"copies": copies, "taken": copies * F.col("size")}
    return unwrap_rows(
        sampling_plan.attach(wrapped_docs, spread_by="draw"), output_cols
    )


def explode_epochs(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a 1-based ``epoch`` column."""
    sampled_docs = mixed_docs.filter(F.col("copies") > 0)
    return sampled_docs.withColumn("epoch", F.explode(F.sequence(F.lit(1), "copies")))


def assign_cyclic_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Assign ``weight`` round-robin from ``cycle`` to sources in code-point order, nulls last."""
    sources = materialize(docs.select("source").distinct())
    ranked_sources = with_global_row_number(
        sources, [F.asc_nulls_last("source")], "place"
    )
    weight = F.get(F.lit(list(cycle)), ((F.col("place") - 1) % len(cycle)).cast("int"))
    return ranked_sources.select("source", weight.alias("weight"))


def _water_fill(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` by raising the size per unit weight until no more sources reach their cap."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.greatest("weight", F.lit(0.0))
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        remaining_budget = F.sum("source_size") * budget_share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(cap, weight * level))
        level = next_level


def _compute_sampling_cutoffs(draws: DataFrame, targets: SideTable) -> DataFrame:
    """Find each source's ``cutoff`` so that rows with a lower ``draw`` fill its fractional epoch.

    Uses weighted radix selection, so only the bin containing the cutoff is sorted.
    """
    remaining_size = F.col("target") - F.col("epochs") * F.col("source_size")
    cutoff_bins = targets.rows.select(
        "source", remaining_size.alias("missing"), F.lit(0).alias("bin")
    )
    cutoff_bins = cutoff_bins.filter("missing > 0")
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy("bin")
    ) - F.col("size")
    for outer_shift, inner_shift in pairwise(_RADIX_SHIFTS):
        joined = replace(targets, rows=cutoff_bins.drop("size")).attach(
            draws, spread_by="draw"
        )
        draws_in_bin = joined.filter(F.shiftright("draw", outer_shift) == F.col("bin"))
        sub_bins = draws_in_bin.groupBy(
            "source", "missing", F.shiftright("draw", inner_shift).alias("bin")
        )
        cutoff_bins = sub_bins.agg(F.sum("size").alias("size"))
        cutoff_bins = cutoff_bins.withColumn(
            "missing", F.col("missing") - preceding_size
        )
        cutoff_bins = cutoff_bins.filter("0 <= missing AND missing < size")
    round_up = (2 * F.col("missing") >= F.col("size")).cast("long")
    return cutoff_bins.select("source", F.try_add("bin", round_up).alias("cutoff"))
