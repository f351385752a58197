"""Test the message consumer across micro-batches. All messages and corrupt bytes are synthetic."""

from pyspark.sql import functions as F

from shopsignals.sources.feeds import MESSAGE_SCHEMA
from shopsignals.streaming.consumers import MessageConsumer
from tests.builders import at, make_df
from tests.checking import assert_rows_equal, task_metrics

NUM_WORDS = 2000


def one_message_per_word(spark, bit_index):
    rows = [
        ("signals", 0, word_index * 64 + bit_index, at(0), b"7", b"1")
        for word_index in range(NUM_WORDS)
    ]
    return make_df(spark, MESSAGE_SCHEMA, rows)


def test_reads_offset_bitmap_once_per_batch(spark):
    consumer = MessageConsumer(spark)
    consumer.apply(one_message_per_word(spark, 0), 0)
    tasks = task_metrics(
        spark, lambda: consumer.apply(one_message_per_word(spark, 1), 1)
    )
    assert (
        NUM_WORDS
        <= sum(task.inputMetrics().recordsRead() for task in tasks)
        < 2 * NUM_WORDS
    )
    assert consumer.result().count() == 2 * NUM_WORDS


def test_deduplicates_redelivered_edge_case_messages(spark):
    valid = ("signals", 0, 0, at(0), b"7", b"1")
    null_key = ("signals", 0, 1, at(0), None, b"")
    null_value = ("signals", 0, 63, at(0), b"7", None)
    invalid_utf8 = ("signals", 0, 2, at(0), b"7", b"\xff")
    null_topic_partition = (None, None, 0, at(0), b"8", b"2")
    all_messages = [valid, null_key, null_value, invalid_utf8, null_topic_partition]
    consumer = MessageConsumer(spark)
    for batch_id, rows in enumerate(
        [[], [valid, valid, null_value, null_topic_partition], *[all_messages] * 2]
    ):
        consumer.apply(make_df(spark, MESSAGE_SCHEMA, rows), batch_id)
    expected = [
        ("signals", 0, "product", "7", "1"),
        ("signals", 1, "product", None, ""),
        ("signals", 2, "bad", None, None),
        ("signals", 63, "bad", None, None),
        (None, 0, "product", "8", "2"),
    ]
    result = consumer.result().select(
        "topic", "msg_offset", "kind", "user_id", "product_id"
    )
    assert_rows_equal(result, expected)
    assert_rows_equal(consumer.quarantine.read(), [null_value, invalid_utf8])
    assert consumer.fetched.read().agg(F.sum(F.bit_count("bits"))).first()[0] == len(
        all_messages
    )
