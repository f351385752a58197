"""Test each log line parsing rule. The malformed lines here are synthetic."""

from datetime import UTC, datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopsignals.functions.lines import (
    LINE_FIELDS,
    REQUEST_FIELDS,
    RESPONSE_FIELDS,
    SEARCH_PATH,
    extract_payload_json,
)
from shopsignals.functions.payloads import payload_schema
from shopsignals.functions.text import normalize_keyword, plain_count, referrer_host
from shopsignals.operators.messages import (
    DECODED_COLUMNS,
    decode_messages,
    encode_search_messages,
)
from shopsignals.operators.parsing import infer_json_key_types, parse_lines, split_lines
from tests.builders import make_df, log_line, search
from tests.checking import assert_rows_equal, collect_rows

few_examples = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def texts(spark, values):
    return make_df(spark, "value string", [(value,) for value in values])


def test_only_well_formed_valid_timestamps_are_parsed(spark):
    cases = {
        "[2024-01-01 00:00:07,979]": (
            1704067207,
            datetime(2024, 1, 1, 0, 0, 7, 979000, UTC),
        ),
        "[1969-12-31 23:59:59,500]": (
            -1,
            datetime(1969, 12, 31, 23, 59, 59, 500000, UTC),
        ),
        "[2024-02-30 00:00:07,979]": (None, None),
        "[2024-01-01 24:00:00,000]": (None, None),
        "[2024-01-01 23:59:60,000]": (None, None),
        "[2024-01-01T00:00:07,979]": (None, None),
        "[2024-01-01 00:00:07,97]": (None, None),
        "[2024-01-01 00:00:07,979]\n": (None, None),
        "2024-01-01 00:00:07,979": (None, None),
    }
    timestamps = split_lines(texts(spark, cases)).select("access_time", "access_ts")
    assert collect_rows(timestamps) == list(cases.values())


def test_payload_parsing_rules(spark):
    malformed = (False, None, None, None)
    cases = {
        '{"user_id":7,"items":[1,true,null]}': (True, "7", ["1", "true", None], None),
        " {'user_id':'7','items':[]} and more": (True, "7", [], None),
        '{"user_id":"7","items":"1","client_args":{"page":2}}': (True, "7", None, "2"),
        '{"client_args":[{"page":"1"}],"items":["1"]}': (True, None, ["1"], None),
        '{"User_Id":"7","trial":{"user_id":"8"}}': (True, None, None, None),
        '{"user_id":"7","user_id":"8","items":["1"],"items":3}': (
            True,
            "8",
            None,
            None,
        ),
        '{"items":3,"items":["1"]}': (True, None, ["1"], None),
        '{"user_id":"<`7`>"}': (True, "7", None, None),
        '{"user_id":"7","_rejected":"x"}': (True, "7", None, None),
        '{"user_id":"a - b"}': malformed,
        '{"user_id":"a ~ b"}': malformed,
        '{"user_id":"7","items":["1"': malformed,
        '{"user_id":"7","items":[x]}': malformed,
        '[{"user_id":"7"}]': malformed,
        "null": malformed,
        "": malformed,
    }
    lines = texts(spark, [log_line(0, SEARCH_PATH, payload) for payload in cases])
    parsed = parse_lines(lines, "search").select("readable", "user_id", "items", "page")
    assert collect_rows(parsed) == list(cases.values())


line_fragments = st.sampled_from(
    [" - ", " - ", " ~ ", "`", " ", "- ", "~", "a", "\n", "é"]
)


@few_examples
@given(st.lists(st.lists(line_fragments, max_size=40), min_size=20, max_size=40))
def test_split_lines_matches_python_split(spark, fragments):
    def split_and_pad(text, separator, count):
        return ((text.split(separator) if text is not None else []) + [None] * count)[
            :count
        ]

    def split_subfields(field, count):
        return split_and_pad(field and field.replace("`", ""), " ~ ", count)

    lines = ["".join(tokens) for tokens in fragments]
    expected = [
        (*fields, *split_subfields(fields[3], 4), *split_subfields(fields[5], 3))
        for fields in (split_and_pad(line, " - ", 6) for line in lines)
    ]
    actual = split_lines(texts(spark, lines)).select(
        *LINE_FIELDS, *REQUEST_FIELDS, *RESPONSE_FIELDS
    )
    assert collect_rows(actual) == expected


def test_payload_extraction_handles_misplaced_delimiters(spark):
    def extract_expected_payload(response):
        parts = response.replace("`", "").split(" ~ ")
        return parts[2].replace("<", "").replace(">", "") if len(parts) > 2 else None

    base_response = "`200 ~ 5 ~ <{ é}>`"
    responses = [
        base_response[:position] + token + base_response[position + num_deleted :]
        for position in range(len(base_response) + 1)
        for token in ["", "`", "<", ">", "~", " ~ ", "\n"]
        for num_deleted in (0, 1)
    ]
    payloads = texts(spark, responses).select(extract_payload_json(F.col("value")))
    assert collect_rows(payloads) == [
        (extract_expected_payload(response),) for response in responses
    ]


safe_text = st.text(
    st.characters(codec="utf-8", exclude_characters="`<>-~"), max_size=8
)
item_lists = st.none() | st.lists(st.none() | safe_text, max_size=4)


@few_examples
@given(
    st.lists(
        st.tuples(st.none() | safe_text, item_lists, safe_text),
        min_size=10,
        max_size=20,
    )
)
def test_search_line_round_trip(spark, searches):
    lines = texts(spark, [search(0, *fields) for fields in searches])
    assert (
        collect_rows(parse_lines(lines, "search").select("user_id", "items", "keyword"))
        == searches
    )


@few_examples
@given(
    st.lists(
        st.tuples(st.none() | safe_text, item_lists, st.none() | st.integers(0, 2**62)),
        min_size=10,
        max_size=20,
    )
)
def test_search_message_round_trip(spark, signals):
    searches = make_df(
        spark, "user_id string, items array<string>, browsing_time bigint", signals
    )
    encoded = encode_search_messages(searches).select(
        F.col("msg_key").cast("binary"), F.col("msg_value").cast("binary")
    )
    assert collect_rows(decode_messages(encoded).select(*searches.columns)) == signals


def test_message_kinds(spark):
    malformed = ("bad", None, None, None, None)
    cases = {
        (b"7", b" 12"): ("product", "7", " 12", None, None),
        (None, b""): ("product", None, "", None, None),
        (b"end", b' {"items":[]}'): ("product", "end", ' {"items":[]}', None, None),
        (b"7", b"{'items':['<1>'],'browsing_time':-3} x"): (
            "search",
            "7",
            None,
            ["<1>"],
            -3,
        ),
        (b"7", b'{"items":7,"browsing_time":4}'): ("search", "7", None, None, 4),
        (b"7", b'{"browsing_time":"4","items":[1]}'): (
            "search",
            "7",
            None,
            ["1"],
            None,
        ),
        (b"7", b'{"browsing_time":4.0}'): ("search", "7", None, None, None),
        (b"7", b'{"browsing_time":9223372036854775808}'): (
            "search",
            "7",
            None,
            None,
            None,
        ),
        (b"7", b'{"items":'): malformed,
        (b"7", None): malformed,
        (b"7", b"\xed\xa0\x80"): malformed,
        (b"\xff", b"12"): malformed,
    }
    decoded = decode_messages(
        make_df(spark, "msg_key binary, msg_value binary", list(cases))
    )
    assert collect_rows(decoded.select(*DECODED_COLUMNS)) == list(cases.values())


def test_json_types_are_inferred_without_coercion(spark):
    payloads = [
        r"""{"a":"7","b":7e400,"c":"[","d":{"x":1,"x":2},"e":"it's \"","f":1,"f":[],"":null} x""",
        """{'g':false,'h':'say "null"'}""",
        '{"cut":',
    ]
    expected = {
        "a": "string",
        "b": "number",
        "c": "string",
        "d": "object",
        "e": "string",
    }
    expected |= {"f": "array", "": "null", "g": "boolean", "h": "string"}
    assert_rows_equal(
        infer_json_key_types(texts(spark, payloads), F.col("value")).drop("value"),
        expected.items(),
    )


@pytest.mark.parametrize(
    "function, cases",
    [
        (normalize_keyword, {" RÉD\t　 Bolt\u0085": "réd bolt", " ": None, None: None}),
        (
            referrer_host,
            {"hTTps://A.Éx:1/": "a.Éx", "http:///a": None, "ftp://a": None, "-": None},
        ),
        (
            plain_count,
            {
                "007": 7,
                "1234567890": None,
                "7\n": None,
                "-1": None,
                "٧": None,
                "": None,
            },
        ),
    ],
)
def test_text_cleaning(spark, function, cases):
    cleaned = texts(spark, cases).select("value", function(F.col("value")))
    assert dict(collect_rows(cleaned)) == cases


def test_payload_schema_rejects_unknown_feed_or_key():
    with pytest.raises(ValueError, match="unknown feed"):
        payload_schema("orders")
    with pytest.raises(ValueError, match="no quantity"):
        payload_schema("detail", ["quantity"])


def test_numbers_in_string_fields_are_coerced(spark):
    """Decimals and exponents use Spark's number formatting. NaN is not valid JSON."""
    numbers = {
        "7": "7",
        "1.50": "1.5",
        "1e3": "1000.0",
        "NaN": None,
        "-Infinity": None,
        "+INF": None,
    }
    lines = texts(
        spark, [log_line(0, "/", f'{{"user_id":{number}}}') for number in numbers]
    )
    parsed = parse_lines(lines, "detail").select("user_id", "readable")
    assert collect_rows(parsed) == [
        (text, text is not None) for text in numbers.values()
    ]
