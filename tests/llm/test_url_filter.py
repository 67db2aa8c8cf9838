"""All URLs and blocklist entries in this module are synthetic test data."""

from __future__ import annotations

import random
from datetime import timedelta

from rehouse.llm.url_filter import (
    ACTIONS,
    flag_blocked_captures,
    build_validity_intervals,
)
from rehouse.operators.frames import literal_frame
from tests.helpers import (
    NEW_YEAR,
    NO_COALESCING,
    assert_rows_equal,
    final_plan,
    settings,
)
from tests.llm.corpus import with_conflicting_columns

ENTRIES_SCHEMA = (
    "pattern string, action string, category string, effective_at timestamp_ntz"
)
CAPTURES_SCHEMA = "url string, fetched_at timestamp_ntz"


def timestamp_at_hour(hour: int):
    return NEW_YEAR + timedelta(hours=hour)


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("A.example.", "block", "x", timestamp_at_hour(1)),
        ("a.example", "remove", None, timestamp_at_hour(1)),
    ] * 2
    entries += [
        ("a.example", "Allow", None, timestamp_at_hour(5)),
        ("a.example/", "remove", None, timestamp_at_hour(90)),
    ]
    entries += [
        ("a.example", "block", "y", timestamp_at_hour(200)),
        (None, "block", "x", timestamp_at_hour(0)),
        ("", "block", "x", timestamp_at_hour(0)),
    ]
    entries += [
        ("a.example", "block", "x", None),
        ("a.example", None, "x", timestamp_at_hour(2)),
        ("a.example", "?", "x", timestamp_at_hour(3)),
    ]
    expected = [
        ("block", "x", timestamp_at_hour(1), timestamp_at_hour(5)),
        ("allow", None, timestamp_at_hour(5), timestamp_at_hour(90)),
        ("block", "y", timestamp_at_hour(200), None),
    ]
    assert_rows_equal(
        build_validity_intervals(literal_frame(spark, entries, ENTRIES_SCHEMA)),
        [("a.example", *row) for row in expected],
    )


def test_flags_match_point_in_time_blocklist_replay(spark, no_broadcast):
    rng = random.Random(0)
    hosts = ["example", "a.example", "w.a.example", "ba.example"]
    paths = ["", "/p", "/p/q", "/pq"]
    changelog = [
        (
            timestamp_at_hour(rng.randrange(0, 400, 6)),
            rng.randrange(3),
            rng.choice("xy"),
            rng.choice(hosts),
            rng.choice(paths),
        )
        for _ in range(150)
    ]
    fetches = [
        (
            rng.choice(hosts),
            rng.choice(paths),
            timestamp_at_hour(rng.randrange(-12, 450, 3)),
        )
        for _ in range(600)
    ]
    expected = []
    for host, path, time in fetches:
        state = {entry[3:]: entry for entry in sorted(changelog) if entry[0] <= time}
        matching_keys = [
            key
            for key in state
            if f".{host}".endswith(f".{key[0]}") and f"{path}/".startswith(f"{key[1]}/")
        ]
        key = max(
            (key for key in matching_keys if state[key][1]),
            key=lambda key: tuple(map(len, key)),
            default=None,
        )
        decision = (
            (state[key][1] == 2, "".join(key), state[key][2], state[key][0])
            if key
            else (False, None, None, None)
        )
        expected.append((f"https://{host}{path}", time, *decision))
    entries = [
        (host + path, ACTIONS[action], category, time)
        for time, action, category, host, path in changelog
    ]
    captures = literal_frame(spark, [row[:2] for row in expected], CAPTURES_SCHEMA)
    with settings(spark, NO_COALESCING):
        flagged_df = flag_blocked_captures(
            captures, literal_frame(spark, entries, ENTRIES_SCHEMA)
        )
    assert_rows_equal(flagged_df, expected)
    assert not any(
        node in final_plan(flagged_df) for node in ("Python", "Cartesian", "NestedLoop")
    )


def test_handles_edge_case_captures(spark):
    entries = literal_frame(
        spark,
        [
            ("a.example", "block", None, timestamp_at_hour(0)),
            ("[::1]", "block", None, timestamp_at_hour(0)),
        ],
        ENTRIES_SCHEMA,
    )
    blocked_urls = [
        "HTTP://me:pw@W.A.Example.:8080?q",
        " a.example:80/x",
        "//[::1]/",
        f"{'x.' * 9000}a.example",
    ]
    allowed_urls = [
        None,
        "",
        "://",
        "http://b.example/a.example",
        "http://a.example@b.example/",
        "http://a.example.org",
    ]
    rows = [
        (url, timestamp_at_hour(1), url in blocked_urls)
        for url in blocked_urls + allowed_urls + blocked_urls[:1]
    ] + [("a.example", None, True)]
    captures = with_conflicting_columns(
        literal_frame(spark, rows, f"{CAPTURES_SCHEMA}, expected boolean"),
        "Blocked",
        "moment",
        "row",
    )
    actual = flag_blocked_captures(
        captures, with_conflicting_columns(entries, "day", "next")
    ).collect()
    assert len(actual) == len(rows) and all(
        row.blocked == row.expected for row in actual
    )
    assert actual[0][3:6] == ("moment", "row", "a.b")


def test_empty_tables(spark):
    captures = literal_frame(
        spark, [("a.example", timestamp_at_hour(0))], CAPTURES_SCHEMA
    )
    empty_entries = literal_frame(spark, [], ENTRIES_SCHEMA)
    assert_rows_equal(
        flag_blocked_captures(captures, empty_entries),
        [("a.example", timestamp_at_hour(0), False, None, None, None)],
    )
    assert flag_blocked_captures(captures.limit(0), empty_entries).count() == 0
