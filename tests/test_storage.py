"""Tests for table storage, log file ingestion and the shared checkpoint directory."""

import gzip
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shopsignals.functions.payloads import EVENT_COLUMNS
from shopsignals.plans.stored_logs import backfill_signals, load_events
from shopsignals.sinks.keyed import KeyedTable, combine_by
from shopsignals.sinks.tables import BatchLog, FileLoadStore
from shopsignals.sinks.topics import PUBLISHED_SCHEMA, TopicFolder
from shopsignals.sources.log_files import read_log_files
from shopsignals.workspace import materialize, shared_folder
from tests.builders import cart, detail, make_df, search
from tests.checking import assert_rows_equal, task_metrics

SCHEMA = "key string, amount bigint"
LINE_SCHEMA = "file_name string, line_no bigint, value string"


def test_batch_append_is_atomic_and_idempotent(
    spark, tmp_path, crash_before_publishing
):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    with crash_before_publishing():
        log.append(make_df(spark, SCHEMA, [("half", 0)]), 0)
    assert list(tmp_path.glob("*/*.parquet"))
    assert_rows_equal(log.read(), [])
    for _ in range(2):
        log.append(make_df(spark, SCHEMA, [("a", 1), ("a", 1)]), 0)
    assert_rows_equal(log.read(), [("a", 1), ("a", 1)])


def test_topic_with_many_batches_uses_distributed_file_listing(spark, tmp_path):
    topic = TopicFolder(spark, str(tmp_path))
    message = ("cart", 0, "t", "7", "1")
    topic.publish(make_df(spark, PUBLISHED_SCHEMA, [message]), "cart", 0)
    for batch_id in range(1, 20_000):
        (tmp_path / "cart" / f"batch-{batch_id}").mkdir()
    client = spark.sparkContext._gateway._gateway_client
    with patch.object(
        client, "send_command", wraps=client.send_command
    ) as send_command_spy:
        messages_df = topic.read()
    assert send_command_spy.call_count < 2000
    assert_rows_equal(messages_df, [message])


def test_keyed_table_upserts_and_deletes_across_compactions_and_batch_id_gaps(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], hash_key="key", fan_in=2)
    base_rows = [(f"old {n}", n) for n in range(5000)]
    batches = {
        0: (
            [*base_rows, ("a", 1), ("b", 1, False), (None, 1)],
            [("a", 1), ("b", 1), (None, 1)],
        ),
        2: ([("a", None, True), (None, 2)], [("b", 1), (None, 2)]),
        3: ([("b", 3), *base_rows[:50]], [("b", 3), (None, 2)]),
        7: ([], [("b", 3), (None, 2)]),
        10: ([("a", 4), ("b", None, True), *base_rows], [("a", 4), (None, 2)]),
        11: ([], [("a", 4), (None, 2)]),
    }
    expected_snapshot = []
    for batch_id, (changes, expected_rows) in batches.items():
        table.merge(
            make_df(spark, f"{SCHEMA}, deleted boolean", changes).coalesce(1), batch_id
        )
        assert_rows_equal(table.read(before=batch_id), expected_snapshot)
        expected_snapshot = base_rows + expected_rows
        assert_rows_equal(table.read(), expected_snapshot)
    assert_rows_equal(
        table.rows_for(make_df(spark, "key string", [(None,), (None,), ("b",)])),
        [(None, 2)],
    )
    assert table.superseded() and (tmp_path / "batches-0-10").exists()


def test_additive_merge_is_idempotent_per_batch(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], combine_by(F.sum), fan_in=2
    )
    for batch_id in (0, 1, 2, 2, 3):
        table.merge(make_df(spark, SCHEMA, [("a", 1)]), batch_id)
    assert_rows_equal(table.read(), [("a", 4)])


def test_table_instance_removes_only_its_own_superseded_runs(spark, tmp_path):
    for batch_ids in (range(2), range(2, 12)):
        table = KeyedTable(
            spark, str(tmp_path), SCHEMA, ["key"], combine_by(F.sum), fan_in=2
        )
        for batch_id in batch_ids:
            table.merge(make_df(spark, SCHEMA, [("a", 1)]), batch_id)
    remaining_dirs = {path.name for path in tmp_path.iterdir()}
    assert {"batches-0-0", "batches-1-1"} <= remaining_dirs and len(remaining_dirs) <= 8
    assert_rows_equal(table.read(), [("a", 12)])


def test_small_batch_io_does_not_grow_with_state_size(spark, tmp_path):
    def measure_record_io(size):
        table = KeyedTable(
            spark, f"{tmp_path}/{size}", SCHEMA, ["key"], hash_key="key", fan_in=2
        )
        table.merge(
            spark.range(size, numPartitions=1).selectExpr(
                "string(id) key", "id amount"
            ),
            0,
        )

        def update_one_key():
            for batch_id in range(1, 6):
                matched_df = table.rows_for(
                    make_df(spark, "key string", [("2",)]), batch_id
                )
                table.merge(
                    matched_df.withColumn("amount", F.col("amount") + 10), batch_id
                )

        tasks = task_metrics(spark, update_one_key)
        assert table.superseded()
        assert_rows_equal(
            table.read().filter("key IN ('2', '3')"), [("2", 52), ("3", 3)]
        )
        records_read = sum(task.inputMetrics().recordsRead() for task in tasks)
        return records_read, sum(
            task.outputMetrics().recordsWritten() for task in tasks
        )

    assert measure_record_io(300_000) == pytest.approx(
        measure_record_io(30_000), rel=0.2
    )


def test_time_key_lookup_prunes_scan_even_with_many_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "slot bigint", ["slot"], time_key="slot")
    slots_df = spark.range(-50_000, 50_000, numPartitions=1).toDF("slot")
    table.merge(slots_df, 0)
    lookup_keys = [(-49_000,), *((slot,) for slot in range(0, 6000, 2))]
    matched_df = table.rows_for(make_df(spark, "slot bigint", lookup_keys))
    tasks = task_metrics(spark, lambda: assert_rows_equal(matched_df, lookup_keys))
    assert sum(task.inputMetrics().recordsRead() for task in tasks) < 10_000


def test_failed_load_preserves_existing_data(spark, tmp_path):
    store = FileLoadStore(spark, str(tmp_path))
    lines_df = make_df(spark, LINE_SCHEMA, [("a", 1, "old")])
    store.load(lines_df, {"first": lines_df, "second": lines_df})
    updated_df = lines_df.withColumn("value", F.lit("new"))
    failing_df = lines_df.withColumn("value", F.raise_error("disk full").cast("string"))
    with pytest.raises(PySparkException):
        store.load(lines_df, {"first": updated_df, "second": failing_df})
    assert_rows_equal(store.read("first", LINE_SCHEMA), [("a", 1, "old")])


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    files = {
        "big one.log": [f"line {n}" if n % 7 else "" for n in range(2000)],
        "é%+.log": ["x"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    (tmp_path / "old.log.gz").write_bytes(gzip.compress(b"a\nb\n"))
    files["old.log.gz"] = ["a", "b"]
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    expected = [
        (name, *numbered_line)
        for name in files
        for numbered_line in enumerate(files[name], 1)
    ]
    assert_rows_equal(
        read_log_files(spark, str(tmp_path), root=str(tmp_path)), expected
    )


def test_reloading_a_file_replaces_its_rows_in_every_table(spark, tmp_path):
    initial_rows = [
        ("a", 1, search(0, "7")),
        ("a", 2, "junk"),
        ("a", 3, detail(86400, "7", ["1"])),
        ("b", 1, detail(0, "8", ["1"])),
    ]
    load_events(make_df(spark, LINE_SCHEMA, initial_rows), str(tmp_path))
    reloaded_rows = [("a", 1, cart(0, "7", "2")), ("a", 2, cart(None, "7", "2"))]
    tables = load_events(make_df(spark, LINE_SCHEMA, reloaded_rows), str(tmp_path))

    expected_by_feed = {
        "search": [],
        "detail": [("b", 1, "8")],
        "cart": [("a", 1, "7")],
    }
    for feed, expected in expected_by_feed.items():
        assert tables[feed].columns == [
            "file_name",
            "line_no",
            *EVENT_COLUMNS[feed],
            "event_day",
        ]
        assert_rows_equal(
            tables[feed].select("file_name", "line_no", "user_id"), expected
        )
    assert_rows_equal(
        tables["quarantine"], [("a", 2, "bad_time", reloaded_rows[1][2], None)]
    )
    assert list(tmp_path.glob("cart/*/event_day=2024-01-01/*.parquet"))


def test_repeated_backfill_does_not_duplicate_messages(spark, tmp_path):
    topic = TopicFolder(spark, str(tmp_path / "topic"))
    lines = [("a", 1, detail(0, "7", ["1", "1"])), ("b", 1, cart(0, "7", "2"))]
    for batch in (lines[:1], lines):
        stored_df = backfill_signals(
            make_df(spark, LINE_SCHEMA, batch), str(tmp_path / "store"), "t", topic
        )
    for messages_df in (stored_df, topic.read()):
        assert_rows_equal(
            messages_df.select("job", "msg_value"),
            [("detail", "1")] * 2 + [("cart", "2")],
        )


def test_backfill_reads_input_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    lines = [search(0, "7"), detail(0, "7", ["1"]), cart(0, "7", "2")]
    lines_df = make_df(
        spark,
        LINE_SCHEMA,
        [("a", *numbered_line) for numbered_line in enumerate(lines, 1)],
    )
    topic = TopicFolder(spark, f"{tmp_path}/topic")
    backfill_signals(
        lines_df.mapInArrow(count_reads, LINE_SCHEMA), f"{tmp_path}/store", "t", topic
    )
    assert topic.read().count() == rows_read.value == 3


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(shared_folder(spark))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = materialize(spark.range(3))
    assert str(checkpoint_dir) == spark.conf.get("spark.checkpoint.dir")
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints and df.count() == 3
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
