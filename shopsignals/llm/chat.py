"""Split conversations into token-limited training windows with a loss mask on assistant text.

A turn is formatted as ``### role:``, a newline, its text, ``</turn>`` and a newline. Delimiters
inside a role or text are backslash-escaped, so content cannot inject another turn.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignals.llm.columns import null_to_empty
from shopsignals.llm.joins import SideTable
from shopsignals.operators.joins import null_safe_lookup_join, union_all
from shopsignals.workspace import materialize

SYSTEM_ROLE, TARGET_ROLE = "system", "assistant"
TURN_START, ROLE_END, TURN_END = "### ", ":\n", "</turn>\n"
# Backslashes are escaped first and unescaped last, so each one in the output starts an escape.
_TEXT_ESCAPES = {"\\": "\\b", "###": "\\h", "</turn>": "\\e"}
_ROLE_ESCAPES = {**_TEXT_ESCAPES, "\n": "\\n"}
# Conversations with more turns than this are split across tasks.
TASK_TURNS = 4096


def estimate_tokens(text: Column) -> Column:
    """Estimate the token count as one token per three bytes, rounded up."""
    return F.ceil(F.octet_length(text) / 3)


def format_chats(
    turns: DataFrame,
    max_tokens: int = 2048,
    history_tokens: int = 512,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Split conversations (``conv_id``, ``turn``, ``role``, ``text``) into windows of whole turns.

    Every turn is new in exactly one window. Each window begins with the conversation's leading
    system turn, if any, and repeats up to ``history_tokens`` of the preceding turns as context.
    ``count_tokens`` receives a formatted turn and may also reference other columns of ``turns``.

    Returns ``conv_id``; ``position``, which orders its windows; ``text``; ``n_tokens``;
    ``new_from``, the code point offset of the first new turn; and ``loss_spans``, the ``start`` and
    ``end`` of each new assistant text. Turns are never truncated: a window exceeds ``max_tokens``,
    and is flagged ``over_budget``, only if a single turn plus the system turn exceeds it, or if the
    system turn uses more than half of the budget.

    A null role or text is treated as empty. Rows with a null ``conv_id`` form one conversation.
    Turns are ordered by ``turn`` (nulls last), then role and text; duplicate rows are kept as
    separate turns.
    """
    if not 0 <= 4 * history_tokens <= max_tokens or max_tokens < 2:
        raise ValueError("max_tokens must be at least 2 and four times history_tokens")
    tokens = (
        F.greatest(count_tokens(_format_turn()), F.lit(1)).cast("long").alias("tokens")
    )
    content_cols = (null_to_empty(name).alias(name) for name in ("role", "text"))
    prefix_sum_dfs = _with_prefix_sums(
        turns.select("conv_id", "turn", *content_cols, tokens)
    )
    spans = union_all(
        [_compute_window_spans(df, max_tokens, history_tokens) for df in prefix_sum_dfs]
    )

    def is_in_window(turn: Column) -> Column:
        history_start = F.greatest(
            F.col("first") - history_tokens, F.col("end") - F.col("room")
        )
        window_start = F.greatest(F.least("first", history_start), F.lit(0))
        return (turn["start"] >= window_start) & (turn["start"] < F.col("end"))

    system_turn = F.struct(
        (-_system_tokens()).alias("start"), F.col("system").alias("written")
    )
    system_prefix = F.array_compact(
        F.array(F.when(F.col("system").isNotNull(), system_turn))
    )
    window = _assemble_window(
        F.concat(system_prefix, F.filter("turns", is_in_window)), F.col("first")
    )
    position = (F.col("first") + _system_tokens()).alias("position")
    windows = spans.select("conv_id", position, F.inline(F.array(window)))
    return windows.withColumn("over_budget", F.col("n_tokens") > max_tokens)


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window's text and add its new ``turns`` (role, text) and its ``loss_text``."""

    def parse_turn(formatted: Column) -> Column:
        role, text = (F.split(formatted, ROLE_END, 2)[index] for index in range(2))
        role = _unescape(F.substr(role, F.lit(len(TURN_START) + 1)), _ROLE_ESCAPES)
        return F.struct(
            role.alias("role"), _unescape(text, _TEXT_ESCAPES).alias("text")
        )

    def extract_span(span: Column) -> Column:
        return F.substr("text", span["start"] + 1, span["end"] - span["start"])

    new_turns = F.array_remove(
        F.split(F.substr("text", F.col("new_from") + 1), TURN_END), ""
    )
    loss_text = F.array_join(F.transform("loss_spans", extract_span), "")
    return windows.withColumns(
        {
            "turns": F.transform(new_turns, parse_turn),
            "loss_text": _unescape(loss_text, _TEXT_ESCAPES),
        }
    )


def _escape(text: Column, escapes: Mapping[str, str]) -> Column:
    for raw, escaped in escapes.items():
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return text


def _unescape(text: Column, escapes: Mapping[str, str]) -> Column:
    return _escape(text, {escaped: raw for raw, escaped in reversed(escapes.items())})


def _format_turn_header() -> Column:
    return F.concat(
        F.lit(TURN_START),
        _escape(null_to_empty("role"), _ROLE_ESCAPES),
        F.lit(ROLE_END),
    )


def _format_turn() -> Column:
    return F.concat(
        _format_turn_header(),
        _escape(null_to_empty("text"), _TEXT_ESCAPES),
        F.lit(TURN_END),
    )


def _system_tokens() -> Column:
    return F.coalesce("system.tokens", F.lit(0))


def _turn_order() -> list[Column]:
    return [F.asc_nulls_last(name) for name in ("turn", "role", "text")]


def _with_prefix_sums(turns: DataFrame) -> list[DataFrame]:
    """Return formatted turns (``written``) with their token offset (``before``) and ``system`` turn.

    Regular and long conversations are returned as separate DataFrames, so the former stay
    partitioned by conversation and avoid a second shuffle.
    """
    long_convs = turns.groupBy("conv_id").count().filter(F.col("count") > TASK_TURNS)
    long_convs = SideTable.measure(long_convs, ["conv_id"])
    if not long_convs.size_bytes:
        return [_prefix_sums_within_groups(turns, ["conv_id"])]
    turns = long_convs.attach(
        turns.withColumn("row", F.monotonically_increasing_id()), spread_by="row"
    )
    range_partitioned = turns.filter("count IS NOT NULL").repartitionByRange(
        "conv_id", *_turn_order(), "row"
    )
    long_conv_turns = materialize(
        range_partitioned.withColumn("part", F.spark_partition_id())
    )
    return [
        _prefix_sums_within_groups(turns.filter("count IS NULL"), ["conv_id"]),
        _prefix_sums_across_parts(long_conv_turns),
    ]


def _prefix_sums_within_groups(turns: DataFrame, keys: list[str]) -> DataFrame:
    window_spec = Window.partitionBy(*keys).orderBy(*_turn_order())
    running_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    target_from = F.when(
        F.col("role") == TARGET_ROLE, F.length(_format_turn_header())
    ).alias("target_from")
    formatted = F.struct(_format_turn().alias("text"), "tokens", target_from)
    return turns.select(
        *keys,
        formatted.alias("written"),
        (F.sum("tokens").over(running_frame) - F.col("tokens")).alias("before"),
        F.first(F.when(F.col("role") == SYSTEM_ROLE, formatted))
        .over(running_frame)
        .alias("system"),
    )


def _prefix_sums_across_parts(turns: DataFrame) -> DataFrame:
    """Compute prefix sums per conversation and ``part``, offset by earlier partitions' totals."""
    keys = ["conv_id", "part"]
    window_spec = Window.partitionBy("conv_id").orderBy("part")
    local_sums = _prefix_sums_within_groups(turns, keys)
    partition_total = F.sum("written.tokens")
    partition_offsets = local_sums.groupBy(*keys).agg(
        (F.sum(partition_total).over(window_spec) - partition_total).alias("offset"),
        F.first(F.first("system")).over(window_spec).alias("system"),
    )
    with_offsets = null_safe_lookup_join(
        local_sums.drop("system"), partition_offsets, keys
    )
    return with_offsets.withColumn("before", F.col("before") + F.col("offset"))


def _compute_window_spans(
    turns: DataFrame, max_tokens: int, history_tokens: int
) -> DataFrame:
    """Return spans of new turns (``first`` to ``end``), each with the ``turns`` in and before it.

    Offsets are relative to the end of the system turn, and ``room`` is the token budget for the
    other turns. Turns are bucketed into cells of that size, which overlap by ``history_tokens``.
    A turn is new in the first cell that contains its start and is history in the next, so the list
    collected per cell is bounded. If a cell's last turn overflows the budget, it gets its own span.
    """
    turn_budget = F.greatest(max_tokens - _system_tokens(), F.lit(max_tokens // 2))
    turns = turns.withColumns(
        {"room": turn_budget, "start": F.col("before") - _system_tokens()}
    )
    cell_bounds = (
        F.expr(f"greatest(start - {lookback}, 0) DIV (room - {history_tokens})")
        for lookback in (history_tokens, 0)
    )
    exploded = turns.select(
        "*", F.posexplode(F.sequence(*cell_bounds)).alias("repeat", "cell")
    )
    cells = exploded.groupBy("conv_id", "room", "cell").agg(
        F.first("system").alias("system"),
        F.sort_array(F.collect_list(F.struct("start", "written"))).alias("turns"),
        F.min(F.when(F.col("repeat") == 0, F.col("start"))).alias("opening"),
        F.max("start").alias("last"),
        F.max(F.col("start") + F.col("written.tokens")).alias("closing"),
    )
    spans_expr = """
        inline(IF(
            closing - greatest(opening, 0) > room AND last > greatest(opening, 0),
            array((opening AS first, last AS end), (last AS first, closing AS end)),
            array((opening AS first, closing AS end))))
    """
    with_new_turns = cells.filter("opening IS NOT NULL")
    return with_new_turns.selectExpr("conv_id", "room", "system", "turns", spans_expr)


def _assemble_window(turns: Column, first_new_offset: Column) -> Column:
    """Concatenate a window's turns. Those before ``first_new_offset`` are excluded from the loss."""

    def append_turn(acc: Column, turn: Column) -> Column:
        formatted = turn["written"]
        is_new = turn["start"] >= first_new_offset
        end = acc["length"] + F.length(formatted["text"])
        span = F.struct(
            (acc["length"] + formatted["target_from"]).alias("start"),
            (end - len(TURN_END)).alias("end"),
        )
        has_loss = is_new & formatted["target_from"].isNotNull()
        spans = F.when(has_loss, F.array_append(acc["loss_spans"], span))
        return F.struct(
            end.alias("length"),
            (acc["n_tokens"] + formatted["tokens"]).alias("n_tokens"),
            F.when(is_new, acc["new_from"]).otherwise(end).alias("new_from"),
            spans.otherwise(acc["loss_spans"]).alias("loss_spans"),
        )

    initial = F.expr("""(
        0 AS length, 0L AS n_tokens, 0 AS new_from,
        CAST(array() AS array<struct<start: int, end: int>>) AS loss_spans)
    """)

    def finish(acc: Column) -> Column:
        fields = (
            acc[name].alias(name) for name in ("n_tokens", "new_from", "loss_spans")
        )
        return F.struct(
            F.array_join(turns["written"]["text"], "").alias("text"), *fields
        )

    return F.aggregate(turns, initial, append_turn, finish)
