"""Tests for parsing payloads, timestamps, prices and CSV cells. Malformed inputs are synthetic."""

import csv
import io
from decimal import Decimal

from hypothesis import given
from hypothesis import strategies as st

from cartflow import decode_messages
from cartflow.functions.csv_cells import cell_count, cells, has_open_quote
from cartflow.functions.fields import exact_price, float_price, parse_timestamp
from cartflow.operators.events import encode_events
from cartflow.operators.groups import create_small_dataframe
from cartflow.schemas import CLICK_FIELDS
from tests.compare import assert_rows, assert_results_equal
from tests.shop import at, click, clicks


def texts(spark, values):
    return create_small_dataframe(spark, [(value,) for value in values], "text string")


def test_payload_must_be_a_single_valid_json_object(spark):
    user_by_payload = {
        b'{"user_id": "ann"}': "ann",
        b' {\n"x": [1, {"user_id": 2}], "user_id" : " ann"} \n': " ann",
        b'{"user_id": 100000001}': "100000001",
        b'{"user_id": 123456789012345678901234567890}': "123456789012345678901234567890",
        b'{"user\\u005fid": "Zo\\u00eb"}': "Zoë",
        b'{"user_id": 1.50}': "1.50",
        b'{"a": ": 1.0,", "b\\":": [2.0], "user_id" : 12345678.0, "c": 0.0}': "12345678.0",
        b'{"user_id": -1E+2}': "-1E+2",
        b'{"user_id": -0}': "-0",
        b'{"price": 1.0, "user_id": "a\\": 1.50"}': 'a": 1.50',
        b'{"trail": "%b", "user_id": 0.10}' % (b"x\\n:" * 50_000): "0.10",
        b'{"user_id": ""}': "",
        b'{"user_id": null}': None,
        b'{"USER_ID": "ann"}': None,
        b'{"inner": {"user_id": "ann"}}': None,
        b"{}": None,
    }
    malformed_payloads = [
        None,
        b"",
        b" ",
        b"null",
        b'"ann"',
        b'[{"user_id": "ann"}]',
        b'{"user_id": "ann"',
        b'{"user_id": "ann", "inner": {"a": 1}',
        b'{"user_id": "ann", "price": "1',
        b'{"user_id": "ann",}',
        b'{"user_id": "ann"} tail',
        b'{"user_id": "ann"}}',
        b'{"user_id": "ann"}]',
        b'{"user_id": "ann"},{"user_id": "bo"}',
        b'{"user_id": "ann"},"x":1',
        b'{"user_id": "ann"},"sealed":true} junk',
        b'null,"event":{"user_id": "ann"}',
        b'{"user_id": 01.5}',
        b'{"user_id": 1.}',
        b'{"user_id": "ann"}{"user_id": "bo"}',
        b"{'user_id': 'ann'}",
        b'{"user_id": "ann", "price": NaN}',
        b'{"user_id": "ann", "brand": "\xe9"}',
        '{"user_id": "ann"}'.encode("utf-16"),
    ]
    messages_df = create_small_dataframe(
        spark,
        [(payload,) for payload in [*user_by_payload, *malformed_payloads]],
        "payload binary",
    )
    assert_rows(
        decode_messages(messages_df, ["user_id"]),
        [(payload, True, user) for payload, user in user_by_payload.items()]
        + [(payload, False, None) for payload in malformed_payloads],
    )


def test_unquoted_number_keeps_original_text_regardless_of_field_position(spark):
    price_by_payload = {
        b'{"a": null, "price": "1.50", "b": null}': "1.50",
        b'{"a": "at 08:04:39.25", "price": "1.50"}': "1.50",
        b'{"price": 1.50, "a": "x", "b": null}': "1.50",
        b'{"a": null,"price":1.50 ,"b": "x"}': "1.50",
        b'{"a": "x", "b": null, "price": 1.50}': "1.50",
        b'{"a": "null,\\",\\"},", "price": 1e2, ",": ","}': "1e2",
        b'{"a": {"b": "x"}, "price": -0, "c": {"d": null}, "e": ""}': "-0",
        b'{"price": null}': None,
        b'{"price": 1.50"}': None,
        b'{"price": "1.50", "a": "\xe9"}': None,
        b",": None,
        b"": None,
        None: None,
    }
    messages_df = create_small_dataframe(
        spark, [(payload,) for payload in price_by_payload] * 2, "payload binary"
    )
    assert_rows(
        decode_messages(messages_df, ["price"]).drop("is_object"),
        list(price_by_payload.items()) * 2,
    )


@given(brands=st.lists(st.none() | st.text(), min_size=5, max_size=30))
def test_encode_decode_round_trips_arbitrary_text(spark, brands):
    clicks_df = clicks(spark, [click("view", brand=brand) for brand in brands])
    assert_results_equal(
        decode_messages(encode_events(clicks_df), CLICK_FIELDS).select(*CLICK_FIELDS),
        clicks_df,
    )


def test_parse_timestamp_respects_time_zone_and_returns_null_if_invalid(spark):
    expected = {
        "2025-03-03 08:04:39 UTC": at("08:04:39"),
        "2025-03-03 08:04:39": at("08:04:39"),
        "2025-03-03T08:04:39.25Z": at("08:04:39.250"),
        "2025-03-03T10:04:39+02:00": at("08:04:39"),
    }
    invalid_timestamps = [
        None,
        "",
        "now",
        "1741000000",
        "03/03/2025",
        "2025-02-30 08:04:39 UTC",
    ]
    expected |= dict.fromkeys(invalid_timestamps)
    assert_rows(
        texts(spark, expected).withColumn("at", parse_timestamp("text")),
        list(expected.items()),
    )


def test_price_parsing_rounds_half_up_and_returns_null_if_invalid(spark):
    expected = [
        (" 1e2 ", 100.0, Decimal("100.00")),
        ("0.125", 0.125, Decimal("0.13")),
        ("-0.125", -0.125, Decimal("-0.13")),
        ("18014398509481984", 2.0**54, Decimal(2**54)),
        ("Infinity", float("inf"), None),
        *[(text, None, None) for text in (None, "", "n/a", "12,50", "$12.50")],
    ]
    prices_df = texts(spark, [row[0] for row in expected])
    parsed_df = prices_df.withColumns(
        {"float": float_price("text"), "exact": exact_price("text")}
    )
    assert_rows(parsed_df, expected)


RECORDS = st.lists(
    st.lists(st.text(' a,"\\é木'), min_size=1, max_size=5), min_size=10, max_size=40
)


@given(records=RECORDS, quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
def test_csv_parsing_round_trips_csv_writer_output(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines_df = texts(spark, buffer.getvalue().splitlines())
    parsed_df = lines_df.select(
        cells("text"), cell_count("text"), has_open_quote("text")
    )
    assert_rows(parsed_df, [(record, len(record), False) for record in records])


def test_csv_parsing_handles_stray_and_unclosed_quotes(spark):
    long_cell = "x" * 200_000
    expected = [
        ("", [""], False),
        ('5" disk,b', ['5" disk', "b"], False),
        ('"a"b,c', ["ab", "c"], False),
        ('a,"b,c', ["a", "b,c"], True),
        ('a,"b""', ["a", 'b"'], True),
        (f'"{long_cell}",', [long_cell, ""], False),
    ]
    lines_df = texts(spark, [row[0] for row in expected])
    assert_rows(
        lines_df.select("text", cells("text"), has_open_quote("text")), expected
    )
