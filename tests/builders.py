"""Builders for small shop test datasets. All log lines, ids and corrupt bytes are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopsignals.functions.lines import (
    ADD_PATH,
    CHECK_PATH,
    DETAIL_PATH,
    REMOVE_PATH,
    SEARCH_PATH,
    UPDATE_PATH,
)

START = datetime(2024, 1, 1, tzinfo=UTC)
SECONDS_PER_DAY = 86400

_TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")
_LOG_FIELDS = {
    "line_id": pa.int64(),
    "batch_no": pa.int32(),
    "received_at": _TIMESTAMP_TYPE,
    "value": pa.string(),
}
_TYPE_LIST_FIELDS = {"type_id": pa.int64(), "value": pa.string()}
_SCHEMAS = {
    "search_log": _LOG_FIELDS,
    "detail_log": _LOG_FIELDS,
    "cart_log": _LOG_FIELDS,
    "stored_log": {
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "value": pa.string(),
    },
    "signal_messages": {
        "topic": pa.string(),
        "msg_partition": pa.int32(),
        "msg_offset": pa.int64(),
        "msg_ts": _TIMESTAMP_TYPE,
        "msg_key": pa.binary(),
        "msg_value": pa.binary(),
    },
    "type_lists_main": _TYPE_LIST_FIELDS,
    "type_lists_extra": _TYPE_LIST_FIELDS,
}


def make_df(spark, schema: str, rows):
    """Create a DataFrame from ``rows`` via Arrow, so that no Python worker is needed."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def log_line(
    seconds,
    path,
    payload,
    *,
    level="INFO",
    ip="10.0.0.1",
    referrer="-",
    message="OK",
    status="200",
    duration="5",
) -> str:
    """Build a log line at ``seconds`` after ``START``; None gives an unparseable timestamp."""
    timestamp = (
        "never" if seconds is None else f"{at(seconds):%Y-%m-%d %H:%M:%S,%f}"[:-3]
    )
    body = payload if isinstance(payload, str) else json.dumps(payload)
    request = f"GET ~ {path} ~ HTTP/1.1 ~ {referrer}"
    response = f"{status} ~ {duration} ~ <{body}>"
    return f"[{timestamp}] - {level} - {ip} - `{request}` - {message} - `{response}`"


def search(seconds, user, items=("1",), keyword="bolt", page="1", **log_fields) -> str:
    client_args = {
        "order_by": "price",
        "page": page,
        "keyword": keyword,
        "reverse": "false",
    }
    tokens = keyword and keyword.split(" ")
    payload = {"user_id": user, "client_args": client_args, "keyword_tokenizer": tokens}
    return log_line(seconds, SEARCH_PATH, {**payload, "items": items}, **log_fields)


def detail(seconds, user, items, **log_fields) -> str:
    return log_line(
        seconds, DETAIL_PATH, {"user_id": user, "items": items}, **log_fields
    )


def cart(seconds, user, product_id, path=ADD_PATH, quantity="1", **log_fields) -> str:
    payload = {"user_id": user, "product_id": product_id, "quantity": quantity}
    return log_line(seconds, path, payload, **log_fields)


def check(seconds, user, items, checked="true", **log_fields) -> str:
    payload = {"user_id": user, "items": items, "checked": checked}
    return log_line(seconds, CHECK_PATH, payload, **log_fields)


def make_log_rows(*batches) -> list[tuple]:
    """Build log rows from one list of lines per batch, all received at ``START``."""
    lines = [
        (batch_no, value) for batch_no, batch in enumerate(batches) for value in batch
    ]
    return [
        (line_id, batch_no, START, value)
        for line_id, (batch_no, value) in enumerate(lines)
    ]


def messages(*key_value_pairs, seconds_apart=1) -> list[tuple]:
    """Build message rows from ``(key, value)`` pairs, all in one topic partition."""
    return [
        ("signals", 0, offset, at(offset * seconds_apart), key, value)
        for offset, (key, value) in enumerate(key_value_pairs)
    ]


def write_shop(folder: Path, **tables) -> str:
    """Write the shop tables as Parquet files; tables that are not given are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in _SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )
    return str(folder)


class EdgeCaseShop:
    """Generate random rows from few users, products and timestamps to hit ties and boundaries."""

    USERS = ["7"] * 6 + [
        "1000",
        "999",
        "8",
        "9",
        "10",
        "11",
        " 7",
        "",
        "10.0.0.1",
        None,
        None,
    ]
    PRODUCTS = ["1"] * 4 + ["2", "3", "4", "5", "10", "k1", "K1", "1 ", "", 'a"é', None]
    KEYWORDS = [
        "bolt",
        "Bolt ",
        "red  bolt",
        "red　bolt",
        "nut nut",
        "a - b",
        "<c>",
        " ",
        None,
    ]
    ADDRESSES = ["10.0.0.1"] * 3 + ["10.0.0.2", "::1", ""]
    REFERRERS = [
        "-",
        "",
        "None",
        "HTTP://Shop.example:80/a",
        "https://b.example?q",
        "http://",
    ]
    # Time offsets at and around second, minute, session timeout and day boundaries.
    ANCHORS = [
        0,
        60,
        1800,
        3600,
        7200,
        SECONDS_PER_DAY - 1800,
        SECONDS_PER_DAY,
        SECONDS_PER_DAY + 1800,
        2 * SECONDS_PER_DAY,
        9 * SECONDS_PER_DAY,
        -7300 * SECONDS_PER_DAY,
    ]
    NUDGES = [0, 0, 0, 0.001, -0.001, 0.9, 1, 5, 10]
    DELAYS = [0, 1, 1, 1, -30, 600, 600.000001, SECONDS_PER_DAY]
    JUNK = ["", "junk", "a - b - c", "[2024-01-01 00:00:00,000] - INFO - 10.0.0.2"]
    BROKEN_PAYLOADS = ["", "null", '{"user_id":"7","items":["1"', "[1]"]
    UNUSUAL_PAYLOADS = [
        "{}",
        "{'user_id':'8','items':['2']}",
        '{"user_id":7,"items":[1,null],"checked":true,"quantity":2,"product_id":3}',
        '{"user_id":"9","items":"1","client_args":7,"score":1.5,"trial":{"arm":"b"}}',
    ]

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self, lines: int = 300, batches: int = 3) -> dict[str, list[tuple]]:
        choice = self.random.choice
        builders = {
            "search_log": self._search,
            "detail_log": self._detail,
            "cart_log": self._cart,
        }
        tables = {
            name: self._log(builder, lines, batches)
            for name, builder in builders.items()
        }
        stored_rows = [
            (
                choice(["a.log", "b c.log"]),
                line_no,
                self._line(choice(list(builders.values())))[1],
            )
            for line_no in range(1, lines)
        ]
        tables["stored_log"] = stored_rows + stored_rows[:20]
        tables["signal_messages"] = self._messages(lines)
        tables["type_lists_main"] = [(1, "1,2,k1")] * 2 + [
            (2, "2, 3,"),
            (None, "4"),
            (3, None),
        ]
        tables["type_lists_extra"] = [(2, "K1,10,10"), (3, ""), (None, None), (1, "2")]
        return tables

    def _log(self, builder, lines, batches):
        rows = []
        for line_id in self.random.sample(range(400_000), lines):
            seconds, value = self._line(builder)
            if rows and self.random.random() < 0.1:
                value = self.random.choice(rows)[3]
            received_at = at(seconds + self.random.choice(self.DELAYS))
            rows.append(
                (line_id, 2 + 3 * self.random.randrange(batches), received_at, value)
            )
        return rows

    def _line(self, builder):
        choice = self.random.choice
        random_value = self.random.random()
        seconds = choice(self.ANCHORS) + choice(self.NUDGES)
        log_fields = {
            "level": choice(["INFO"] * 12 + ["ERROR", "info"]),
            "message": choice(["OK"] * 12 + ["Failed", "OK - again"]),
            "ip": choice(self.ADDRESSES),
            "referrer": choice(self.REFERRERS),
            "status": choice(["200", "200", "500", "5000", ""]),
            "duration": choice(["1", "5", "5", "012", "70", "-1", "1.5", "1234567890"]),
        }
        if random_value < 0.03:
            return seconds, choice(self.JUNK)
        if random_value < 0.12:
            path = choice(
                [SEARCH_PATH, DETAIL_PATH, ADD_PATH, f"{ADD_PATH}?x=1", "/index"]
            )
            payload = choice(self.BROKEN_PAYLOADS + self.UNUSUAL_PAYLOADS)
            return seconds, log_line(seconds, path, payload, **log_fields)
        return seconds, builder(
            None if random_value < 0.17 else seconds, choice(self.USERS), **log_fields
        )

    def _items(self):
        length = self.random.choice([None, 0, 1, 1, 1, 2, 3, 4])
        return None if length is None else self.random.choices(self.PRODUCTS, k=length)

    def _search(self, seconds, user, **log_fields):
        keyword = self.random.choice(self.KEYWORDS)
        page = self.random.choice(["1", "2", None])
        return search(seconds, user, self._items(), keyword, page, **log_fields)

    def _detail(self, seconds, user, **log_fields):
        return detail(seconds, user, self._items(), **log_fields)

    def _cart(self, seconds, user, **log_fields):
        choice = self.random.choice
        path = choice([ADD_PATH] * 3 + [CHECK_PATH] * 3 + [UPDATE_PATH, REMOVE_PATH])
        if path == CHECK_PATH:
            checked = choice(["true", "true", "false", None])
            return check(seconds, user, self._items(), checked, **log_fields)
        quantity = choice(["1", "0", "two", None])
        return cart(seconds, user, choice(self.PRODUCTS), path, quantity, **log_fields)

    def _messages(self, count):
        choice, rows = self.random.choice, []
        malformed_values = [
            None,
            b"\xff\xfe",
            b'{"items":["1"',
            b'{"items":[3],"browsing_time":"soon"}',
        ]
        for offset in self.random.sample(
            range((1 << 20) - count, (1 << 20) + count), count
        ):
            seconds = choice([None, -5, 0, 7, 1.5, 2**70])
            payload = json.dumps({"items": self._items(), "browsing_time": seconds})
            value = choice(
                [choice(self.PRODUCTS), str(self.random.randrange(60))] * 3 + [payload]
            )
            value = choice([value] * 9 + [choice(malformed_values)])
            key = choice([choice(self.USERS)] * 30 + [b"\xc3"])
            sent_at = at(choice(self.ANCHORS[:9]))
            rows.append(
                (choice(["a", "b"]), choice([0, 1]), offset, sent_at, key, value)
            )
        return rows + rows[:15]
