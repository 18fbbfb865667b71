"""A small synthetic dataset full of edge cases and deliberately corrupted records.

Timestamps are coarse and ids have low cardinality, so ties, duplicates and boundary events are
frequent. The data is skewed: one shared account and session holds a third of the clicks.
"""

import csv
import io
import json
from dataclasses import asdict
from datetime import datetime, timedelta
from random import Random

from cartflow import ScoringRules
from cartflow.schemas import CLICK_FIELDS, SCORED_EXPORT

USERS = [None, "", "Zoë", " 7", *map(str, range(1, 30))]
PRODUCTS = [None, "", *map(str, range(5, 25))]
EVENT_TYPES = [None, "", "CART", "cart ", "wishlist", "remove_from_cart", "purchase"]
EVENT_TYPES += ["view"] * 12 + ["cart"] * 6
CATEGORIES = [
    None,
    "",
    "unknown",
    "home",
    "home.bed",
    "Home.bed",
    "home..lamp",
    "café.b.c.d",
]
BRANDS = [None, "", "plain", 'say "hi", twice', "back\\slash", "木"]
PRICES = [None, "", "n/a", "12,50", "$12.50", "0", "-30", " 90.00 ", "1e3", "0.125"]
PRICES += ["100.00", "299.99", "200.01", "500", "449.99", "450.00"] * 3
INVALID_TIMESTAMPS = [
    None,
    "",
    "soon",
    "1741000000",
    "03/03/2025",
    "2025-02-30 10:00:00 UTC",
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"[]",
    b"7",
    b"null",
    b'{"event_type": "ca',
    b"\xff\xfe{}",
    b"{}",
]
SESSION_OFFSETS_SECONDS = [
    0,
    0,
    1,
    30,
    30,
    60,
    150.5,
    299,
    299,
    299,
    300,
    1800,
    1801,
    3600,
]


def generate_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = Random(seed)
    return {
        "click_log": _generate_click_log(rng),
        "topic_messages": _generate_topic_messages(rng),
        "click_lines": _generate_click_lines(rng),
        "scored_archive": _add_duplicates(
            rng, [_generate_scored_cart(rng) for _ in range(900)]
        ),
        "export_files": [_generate_export_file(rng, index) for index in range(130)],
        "rule_sets": rule_sets(),
    }


def rule_sets() -> list[dict]:
    """Return the default scoring rules plus variants with extreme or contradictory settings."""
    candidates = [
        ScoringRules(),
        ScoringRules(
            base_points=0, excess_points=-50, views_high=3, views_low=1, score_cap=40
        ),
        ScoringRules(mid_value=900.0, high_value=300.0, views_low=9, views_high=2),
        ScoringRules(score_floor=80, score_cap=60),
    ]
    return [
        {"rule_id": rule_id, **asdict(rules)}
        for rule_id, rules in enumerate(candidates)
    ]


def _add_duplicates[Row](rng: Random, rows: list[Row]) -> list[Row]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _format_timestamp(rng: Random, ts: datetime) -> str:
    local_iso = (ts + timedelta(hours=2)).isoformat()
    return rng.choice(
        [f"{ts} UTC", f"{ts} UTC", str(ts), f"{ts.isoformat()}Z", f"{local_iso}+02:00"]
    )


def _generate_session_clicks(
    rng: Random, start: datetime, hours: int, num_sessions: int
) -> list[tuple[datetime, dict]]:
    """Generate ``(true event time, click)`` pairs for ``num_sessions`` sessions."""
    timed_clicks = []
    for index in range(num_sessions):
        session_start = start + timedelta(minutes=30 * rng.randrange(2 * hours))
        user = rng.choice(USERS)
        session = rng.choice(
            [None, "", 'a,"b"', f"shared-{index % 8}", *[f"of-{user}"] * 5]
        )
        if index % 3 == 0:
            user, session = "guest", "kiosk"
        for _ in range(rng.choice([1, 3, 8, 8, 20, 70])):
            event_time = session_start + timedelta(
                seconds=rng.choice(SESSION_OFFSETS_SECONDS)
            )
            raw_time = (
                rng.choice(INVALID_TIMESTAMPS)
                if rng.random() < 0.05
                else _format_timestamp(rng, event_time)
            )
            pools = (
                EVENT_TYPES,
                PRODUCTS,
                [None, "", "1", "2"],
                CATEGORIES,
                BRANDS,
                PRICES,
            )
            values = (raw_time, *map(rng.choice, pools), user, session)
            timed_clicks.append((event_time, dict(zip(CLICK_FIELDS, values))))
    return _add_duplicates(rng, timed_clicks)


def _generate_click_log(rng: Random) -> list[dict]:
    timed_clicks = _generate_session_clicks(rng, datetime(2025, 3, 20), 12 * 24, 200)
    timed_clicks += _generate_session_clicks(
        rng, datetime(2001, 1, 1), 2, 3
    ) + _generate_session_clicks(rng, datetime(2099, 1, 1), 2, 3)
    return [click for _, click in timed_clicks]


def _generate_payload(rng: Random, click: dict) -> bytes | None:
    if rng.random() < 0.05:
        return rng.choice(MALFORMED_PAYLOADS)
    extras = [
        {},
        {},
        {},
        {"price": 250},
        {"USER_ID": "x"},
        {"context": {"user_id": "x"}},
    ]
    fields = {name: value for name, value in click.items() if rng.random() > 0.02}
    return json.dumps(
        fields | rng.choice(extras), ensure_ascii=rng.random() < 0.5
    ).encode()


def _generate_topic_messages(rng: Random) -> list[dict]:
    delays = [-300, -61, -60, 600, 601, 4000, 90_000, *[0, 1, 2.5] * 8]
    return [
        {
            "shard": index % 3,
            "msg_offset": 100 + 2 * index,
            "appended_at": event_time + timedelta(seconds=rng.choice(delays)),
            "payload": _generate_payload(rng, click),
        }
        for index, (event_time, click) in enumerate(
            _generate_session_clicks(rng, datetime(2025, 3, 31, 18), 12, 120)
        )
    ]


def _format_csv_line(cells: list, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(cells)
    return buffer.getvalue()


def _generate_click_lines(rng: Random) -> list[dict]:
    headers = {
        "b.csv": list(CLICK_FIELDS),
        "a [1].csv": ["referrer", *reversed(CLICK_FIELDS)],
        "é.csv": ["user_id", "event_type", "event_time", "Price"],
    }
    rows = [{"file_name": "bare.csv", "line_no": 1, "line_text": "event_time,,price"}]
    for file_name, header in headers.items():
        lines = [_format_csv_line(header)]
        for _, click in _generate_session_clicks(rng, datetime(2025, 4, 3), 6, 25):
            cells = [click.get(field, "other") for field in header]
            ragged_lines = [_format_csv_line(cells[:3]), _format_csv_line([*cells, ""])]
            edge_cases = [
                "",
                lines[0],
                _format_csv_line(cells, csv.QUOTE_ALL),
                *ragged_lines,
            ]
            lines.append(
                rng.choice(edge_cases)
                if rng.random() < 0.1
                else _format_csv_line(cells)
            )
        rows += [
            {"file_name": file_name, "line_no": 7 + 1000 * index, "line_text": line}
            for index, line in enumerate(lines)
        ]
    rng.shuffle(rows)
    return rows


def _generate_scored_cart(rng: Random) -> dict:
    day = rng.choice([0, 1, 6, 7, 8, 14, 21, 27])
    second = rng.choice([0, 300, 301, 86_100])
    window_start = datetime(2025, 1, 27) + timedelta(day, second)
    amounts = [0.0, -12.5, 499.99, 500.0, 1000.0, 1237.5, rng.randrange(120_000) / 100]
    values = (
        window_start,
        rng.choice(USERS + ["guest"] * 16),
        rng.choice(["", "s1", "s1", 'a,"b"']),
        rng.choice([0, 1, 1, 2, 9]),
        rng.choice([-1, 0, 4, 5, 20, 21]),
        rng.choice(amounts * 5 + [float("nan"), float("inf")]),
        rng.choice([0, 4, 5, 50, 51, 75, 76, 99, 100, 101]),
        window_start
        + timedelta(
            seconds=rng.choice([-5, 299.9, 300, 900, 905.5, rng.randrange(9000)])
        ),
    )
    values_with_nulls = [None if rng.random() < 0.04 else value for value in values]
    return dict(zip(SCORED_EXPORT.names, values_with_nulls))


def _generate_export_file(rng: Random, file_index: int) -> dict:
    columns = SCORED_EXPORT.names
    header = rng.choice(
        [columns, columns, columns[::-1], columns[:-2], ["note", *columns]]
    )

    def format_cell(value: object) -> object:
        if rng.random() < 0.02:
            return "n/a"
        return _format_timestamp(rng, value) if isinstance(value, datetime) else value

    carts = [_generate_scored_cart(rng) for _ in range(rng.choice([0, 1, 5, 12]))]
    lines = [
        _format_csv_line(header),
        *[
            _format_csv_line([format_cell(cart.get(name)) for name in header])
            for cart in carts
        ],
    ]
    malformed_endings = [["2025-02-03 00:05:00,7"], ['x,"cut'], ["," * 9]]
    endings = [[], [], [""], [""], ["", lines[-1]], *malformed_endings]
    text = rng.choice(["\n", "\r\n"]).join(lines + rng.choice(endings))
    return {
        "file_name": f"part {file_index}.csv",
        "modified_at": datetime(2025, 3, 1) + timedelta(hours=rng.randrange(20)),
        "file_text": rng.choice(
            [None, "", "\n\r\n", "junk\nmore", "\n" + text, *[text] * 15]
        ),
    }
