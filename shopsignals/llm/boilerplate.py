"""Line deduplication by per-host frequency, to remove repeated menus, footers and notices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignals.llm.columns import bind_once, word_count
from shopsignals.llm.joins import SideTable, unwrap_rows, wrap_rows
from shopsignals.llm.near_copies import cluster_near_duplicates
from shopsignals.operators.joins import null_safe_lookup_join
from shopsignals.sinks.tables import save_result
from shopsignals.workspace import materialize

_WHITESPACE = " \t\x0b\x0c\r"
# If less than this fraction of a page's words would remain, treat its repeated lines as content.
_MIN_REMAINING_RATIO = 0.1


def drop_boilerplate(
    pages: DataFrame,
    host: str = "host",
    text: str = "text",
    ratio: float = 0.02,
    min_pages: int = 5,
    spare_copies: bool = False,
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``ratio`` of the host's pages.

    Preserves all rows and columns, and adds or overwrites ``n_lines`` and ``n_dropped``. A line
    must also appear on at least ``min_pages`` pages, so that small hosts do not lose all their
    text. Lines are split on ``\\n`` and compared by a 64-bit hash, ignoring leading and trailing
    whitespace.

    A line counts once per page, and duplicate rows count as separate pages. Pages with a null host
    are grouped together. Blank lines are kept, null text stays null and has zero lines, and a page
    that loses every line gets an empty string. ``pages`` is scanned three times; counting shuffles
    only hashes.

    By default, a heavily duplicated text is removed from every copy. ``spare_copies`` prevents
    this: identical texts within a host count as one page, a line counts once per near-duplicate
    cluster, and a page that would lose over 90% of its words is left unchanged. Clusters come from
    running ``cluster_near_duplicates`` on the distinct texts that contain a frequent line.
    """
    if not 0 < ratio <= 1:
        raise ValueError("ratio must be above 0 and at most 1")
    split_pages = wrap_rows(pages, host=F.col(host), lines=F.split(text, "\n"))
    find_frequent_lines = (
        _find_frequent_lines_by_group if spare_copies else _find_frequent_lines_by_page
    )
    boilerplate = SideTable.measure(
        _collect_hashes_by_host(find_frequent_lines(split_pages, ratio, min_pages)),
        ["host"],
    )
    kept = F.filter("lines", lambda line: ~bind_once(_line_hash(line), _is_boilerplate))
    if spare_copies:
        kept = bind_once(kept, _restore_lines_if_too_short)
    cleaned_pages = boilerplate.attach(split_pages, spread_by="lines").withColumn(
        "kept", kept
    )
    n_lines, n_kept = (
        F.coalesce(F.array_size(name), F.lit(0)) for name in ("lines", "kept")
    )
    output_columns = {
        text: F.array_join("kept", "\n"),
        "n_lines": n_lines.cast("long"),
        "n_dropped": (n_lines - n_kept).cast("long"),
    }
    return unwrap_rows(cleaned_pages, output_columns)


def _find_frequent_lines_by_page(
    pages: DataFrame, ratio: float, min_pages: int
) -> DataFrame:
    lines = pages.select("host", F.explode(_line_hashes()).alias("line")).filter(
        "line IS NOT NULL"
    )
    return _filter_frequent_lines(lines, pages, ratio, min_pages)


def _find_frequent_lines_by_group(
    pages: DataFrame, ratio: float, min_pages: int
) -> DataFrame:
    """Find frequent lines in each host's distinct texts, counting once per near-duplicate cluster.

    Clustering can only lower a count, so texts with no frequent line are not clustered.
    """
    pages = pages.select("host", "lines", F.xxhash64("lines").alias("doc_id"))
    distinct_pages = materialize(
        pages.select("host", "doc_id", _line_hashes().alias("own")).distinct()
    )
    lines = distinct_pages.selectExpr("host", "doc_id", "explode(own) AS line").filter(
        "line IS NOT NULL"
    )
    candidates = SideTable.measure(
        _filter_frequent_lines(lines, distinct_pages, ratio, min_pages),
        ["host", "line"],
    )
    if not candidates.size_bytes:
        return candidates.rows
    occurrences = candidates.join(lines, "left_semi")
    affected_ids = SideTable.measure(
        occurrences.select("doc_id").distinct(), ["doc_id"]
    )
    texts = affected_ids.join(pages, "left_semi").withColumn(
        "text", F.array_join("lines", "\n")
    )
    clusters = cluster_near_duplicates(
        save_result(texts.select("doc_id", "text").distinct(), None, "texts")
    )
    cluster_lines = (
        null_safe_lookup_join(occurrences, clusters, ["doc_id"])
        .select("host", "line", "component")
        .distinct()
    )
    return _filter_frequent_lines(cluster_lines, distinct_pages, ratio, min_pages)


def _filter_frequent_lines(
    lines: DataFrame, pages: DataFrame, ratio: float, min_pages: int
) -> DataFrame:
    """Return the ``(host, line)`` pairs that pass the ``min_pages`` and ``ratio`` thresholds."""
    line_counts = (
        lines.groupBy("host", "line").count().filter(F.col("count") >= min_pages)
    )
    page_counts = pages.groupBy("host").agg(F.count("*").alias("total"))
    frequent_lines = null_safe_lookup_join(line_counts, page_counts, ["host"]).filter(
        F.col("count") / F.col("total") > ratio
    )
    return frequent_lines.select("host", "line")


def _collect_hashes_by_host(frequent_lines: DataFrame) -> DataFrame:
    """Collect each host's sorted boilerplate ``hashes`` and their binary search ``strides``.

    Regardless of page count, a host's array is shorter than its mean lines per page divided by the
    ratio.
    """
    host_hashes = frequent_lines.groupBy("host").agg(
        F.sort_array(F.collect_list("line")).alias("hashes")
    )
    strides = (
        "transform(sequence(int(log2(size(hashes))), 0), power -> shiftleft(1, power))"
    )
    return host_hashes.withColumn("strides", F.expr(strides))


def _restore_lines_if_too_short(kept: Column) -> Column:
    remaining_words, total_words = (
        word_count(F.array_join(lines, "\n")) for lines in (kept, "lines")
    )
    is_too_short = (F.size(kept) < F.size("lines")) & (
        remaining_words < total_words * _MIN_REMAINING_RATIO
    )
    return F.when(is_too_short, F.col("lines")).otherwise(kept)


def _line_hashes() -> Column:
    return F.array_distinct(F.transform("lines", _line_hash))


def _line_hash(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(_WHITESPACE))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _is_boilerplate(line: Column) -> Column:
    def binary_search_step(index: Column, stride: Column) -> Column:
        return F.when(
            F.get("hashes", index + stride) <= line, index + stride
        ).otherwise(index)

    candidate_hash = F.get(
        "hashes", F.aggregate("strides", F.lit(0), binary_search_step)
    )
    return F.coalesce(candidate_hash == line, F.lit(False))
