"""Event timestamp parsing and JSON message encoding and decoding."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    forall,
    from_json,
    get,
    lit,
    regexp_replace,
    split,
    struct,
    to_json,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, StringType

from cartflow.functions.fields import parse_timestamp
from cartflow.schemas import EVENT_FIELDS, layout

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A random JSON key that producers can't predict.
_SENTINEL = f"seal_{uuid.uuid4().hex}"

# Patterns for JSON numbers that the parser would reformat, and for the text up to the next one.
_REFORMATTED_NUMBER = r"(?:-?(?:0|[1-9]\d*+)(?:(?:\.\d++)?[eE][+-]?\d++|\.\d++)|-0)"
_UP_TO_REFORMATTED_NUMBER = (
    rf"""\G((?:[^":]++|"(?:[^"\\]++|\\.)*+"|:(?!\s*+{_REFORMATTED_NUMBER}))*+:\s*+)"""
)


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse its value instead of recomputing it.

    The optimizer inlines a regular column's expression into every filter that it pushes down. It
    can't do that with the output of a generator; filters on other columns still reach the scan.
    """
    return df.withColumn(name, explode(array(expr)))


def with_event_time(clicks: DataFrame) -> DataFrame:
    """Parse ``event_time`` into the timestamp column ``event_ts``, which is null if parsing fails."""
    return with_column_computed_once(clicks, "event_ts", parse_timestamp("event_time"))


def timed_events(clicks: DataFrame) -> DataFrame:
    """Add ``event_ts`` and drop clicks without a valid timestamp."""
    return with_event_time(clicks).where(col("event_ts").isNotNull())


def encode_events(clicks: DataFrame) -> DataFrame:
    """Serialize each row to a UTF-8 JSON object in ``payload``, including null fields."""
    as_json = to_json(struct("*"), {"ignoreNullFields": "false"})
    return clicks.select(as_json.cast("binary").alias("payload"))


def decode_messages(
    messages: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Add the payload's top-level ``fields`` as string columns, plus an ``is_object`` flag.

    All fields are null unless the payload is exactly one UTF-8 JSON object. The parser ignores
    trailing content after the first object, so the payload is wrapped in an array whose second and
    last element must parse as a sentinel. Unquoted numbers keep their original text.
    """
    element_schema = layout(
        **dict.fromkeys(fields, StringType()), **{_SENTINEL: BooleanType()}
    )
    payload = col("payload").cast("string")
    text = when(try_validate_utf8(payload).isNotNull(), _with_numbers_quoted(payload))
    wrapped = concat(lit("["), text, lit(f',{{"{_SENTINEL}":true}}]'))
    parsed = from_json(wrapped, ArrayType(element_schema), _STRICT_JSON_OPTIONS)
    event = get("parsed", 0)
    sentinel = get("parsed", 1)[_SENTINEL]
    is_object = sentinel.isNotNull() & event.isNotNull()
    field_cols = [when(is_object, event[field]).alias(field) for field in fields]
    decoded = with_column_computed_once(messages, "parsed", parsed)
    return decoded.select(*messages.columns, is_object.alias("is_object"), *field_cols)


def _with_numbers_quoted(json: Column) -> Column:
    quoted = regexp_replace(
        json, f"{_UP_TO_REFORMATTED_NUMBER}({_REFORMATTED_NUMBER})", '$1"$2"'
    )
    # The regex is slow, so skip it if a string or null precedes every comma and the closing brace.
    only_strings_or_nulls = forall(split(json, ","), _ends_in_string_or_null)
    return when(
        ~only_strings_or_nulls & json.rlike(rf":\s*+{_REFORMATTED_NUMBER}"), quoted
    ).otherwise(json)


def _ends_in_string_or_null(piece: Column) -> Column:
    ends_in_string = piece.endswith('"') | piece.endswith('"}')
    return ends_in_string | piece.endswith("null") | piece.endswith("null}")


def decode_timed_events(
    messages: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Decode messages and keep those with a valid event timestamp."""
    return timed_events(decode_messages(messages, fields))
