"""Parse raw log lines into typed rows, in batch or streaming. Malformed lines never raise."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignals.functions import lines as line_format
from shopsignals.functions.payloads import EVENT_COLUMNS, FIELD_TYPES, payload_schema

_CORRUPT_RECORD_COLUMN = "_rejected"
# Patterns that a raw JSON value must match for each non-string Spark type.
_JSON_TYPE_PATTERNS = {"array": r"\A\[", "struct": r"\A\{", "bigint": r"\A-?\d+\z"}
# Matches a single- or double-quoted JSON string, capturing the opening quote and the remainder.
_JSON_STRING_PATTERN = r"""(?s)(")((?:[^"\\]++|\\.)*+")|(')((?:[^'\\]++|\\.)*+')"""


def with_column_evaluated_once(
    df: DataFrame, output_col: str, value: Column
) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Predicate pushdown inlines an ordinary column's expression into every filter pushed past it.
    Generator output is never inlined, and filters on other columns can still be pushed down.
    """
    return df.select("*", F.explode(F.array(value)).alias(output_col))


def project_fields(
    df: DataFrame, fields: Mapping[str, Column], *drop_cols: str
) -> DataFrame:
    """Add or replace ``fields`` in a single projection, then drop ``drop_cols``."""
    return df.withColumns(dict(fields)).drop(*drop_cols)


def split_lines(lines: DataFrame) -> DataFrame:
    """Add the time, request and response fields parsed from the log line in ``value``.

    ``access_ts`` has millisecond precision and ``access_time`` is in epoch seconds. Fields that
    the caller does not select are never computed.
    """
    fields = line_format.array_to_columns(F.col("_pieces"), line_format.LINE_FIELDS)
    request = line_format.split_parts(fields["request_info"])
    response = line_format.split_parts(fields["response_info"])
    access_ts = line_format.parse_access_timestamp(fields["time_text"])
    fields |= line_format.array_to_columns(request, line_format.REQUEST_FIELDS)
    fields |= line_format.array_to_columns(response, line_format.RESPONSE_FIELDS)
    fields |= {"access_ts": access_ts, "access_time": F.unix_seconds(access_ts)}
    raw_fields = line_format.split_on_separator(
        F.col("value"), line_format.FIELD_SEPARATOR
    )
    return project_fields(
        with_column_evaluated_once(lines, "_pieces", raw_fields), fields, "_pieces"
    )


def decode_json(
    df: DataFrame, json_text: Column, schema: Mapping[str, str]
) -> DataFrame:
    """Parse ``json_text`` into one column per key in ``schema``, plus a ``readable`` flag.

    ``readable`` is true if the text starts with a complete JSON object; otherwise every field is
    null. A type mismatch nulls only the affected field. ``from_json`` marks both cases as corrupt
    and may return a partial row for either, so the few corrupt records are parsed again with an
    all-string schema, which fails only on syntax errors.
    """
    df = with_column_evaluated_once(
        df.withColumn("_json", json_text), "_typed", _parse_json("_json", schema)
    )
    reparsed = _parse_json(
        f"_typed.{_CORRUPT_RECORD_COLUMN}", dict.fromkeys(schema, "string")
    )
    df = with_column_evaluated_once(df, "_as_text", reparsed)

    parsed = F.col("_typed")
    reparsed = F.col("_as_text")
    is_well_formed = parsed.isNotNull() & reparsed[_CORRUPT_RECORD_COLUMN].isNull()
    fields = {"readable": is_well_formed}
    for name, spark_type in schema.items():
        is_valid = is_well_formed
        if type_pattern := _JSON_TYPE_PATTERNS.get(spark_type.partition("<")[0]):
            is_valid &= reparsed.isNull() | reparsed[name].rlike(type_pattern)
        fields[name] = F.when(is_valid, parsed[name])
    return project_fields(df, fields, "_json", "_typed", "_as_text")


def _parse_json(json_col: str, schema: Mapping[str, str]) -> Column:
    ddl_schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in {**schema, _CORRUPT_RECORD_COLUMN: "string"}.items()
    )
    options = {
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
        "allowNonNumericNumbers": "false",
    }
    return F.from_json(json_col, ddl_schema, options)


def infer_json_key_types(df: DataFrame, json_text: Column) -> DataFrame:
    """Return one row per top-level key of each valid JSON object, with ``field`` and ``json_type``.

    In a map of strings, "7" and 7 would be indistinguishable, so every JSON string is first
    prefixed with ``s``. For duplicate keys, the last occurrence is used.
    """
    prefixed_json = F.regexp_replace(json_text, _JSON_STRING_PATTERN, "$1$3s$2$4")
    decoded = decode_json(df.withColumn("_marked", prefixed_json), F.col("_marked"), {})
    objects = with_column_evaluated_once(
        decoded.filter("readable"),
        "_object",
        F.from_json("_marked", "map<string,string>"),
    )
    keys = F.map_keys("_object")
    first_char = F.substring("_text", 1, 1)
    is_last_occurrence = F.array_position(F.reverse(keys), F.col("_key")) + F.col(
        "_index"
    ) == F.size(keys)
    json_type = (
        F.when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return (
        objects.select("*", F.posexplode("_object").alias("_index", "_key", "_text"))
        .filter(is_last_occurrence)
        .withColumns({"field": F.substr("_key", F.lit(2)), "json_type": json_type})
        .select(*df.columns, "field", "json_type")
    )


def decode_payload(
    records: DataFrame, schema: Mapping[str, str] = FIELD_TYPES
) -> DataFrame:
    """Add the payload fields to the output of ``split_lines``, flattening ``client_args``.

    The default schema covers the keys of all feeds, to support logs that mix them.
    """
    decoded = decode_json(
        records, line_format.extract_payload_json(F.col("response_info")), schema
    )
    return decoded.select("*", "client_args.*") if "client_args" in schema else decoded


def parse_lines(
    lines: DataFrame, feed: str, payload_keys: Iterable[str] = ()
) -> DataFrame:
    """Split one feed's lines and decode their payload, limited to ``payload_keys`` if given."""
    return decode_payload(split_lines(lines), payload_schema(feed, payload_keys))


def build_event_table(
    lines: DataFrame, feed: str, keep: Iterable[str] = ()
) -> DataFrame:
    """Build a feed's typed event table, one row per line, with the ``keep`` input columns first."""
    return parse_lines(lines, feed).select(*keep, *EVENT_COLUMNS[feed])
