"""Tests for detecting noise and unknown date formats injected among normal edits. All rows are synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from changetrail.analytics.date_recovery import recover_dates
from changetrail.analytics.noise_discovery import propose_noise_rules
from changetrail.operators.cleaning import build_edit_log
from changetrail.plans import feed
from tests.support.builders import NOON, make_df
from tests.support.compare import assert_same_rows, fetch_sql_rows

FIELD_ORDER_BY_DATE_FORMAT = {
    "%d.%m.%Y %H:%M": "DMY",
    "%m/%d/%y %H:%M": "MDY",
    "%y-%m-%d %I:%M %p": "YMD",
    "%Y/%m/%d %H:%M:%S": "YMD",
    "%d-%b-%Y %H:%M": "DMY",
    "%A, %B %d, %Y at %H:%M": "MDY",
    "%Y-%m-%dT%H:%M:%S.000Z": "YMD",
    "%Y%m%d %H:%M": "YMD",
}


def make_dated_feed(spark, dates):
    """Build a change feed with one edit per (date string, received timestamp) pair."""
    rows = [
        ("1", seq, seq, "ann", text, "Price", "1", "2", received_at)
        for seq, (text, received_at) in enumerate(dates)
    ]
    return make_df(spark, "raw_changes", rows)


def test_recovers_dates_in_unknown_formats(spark):
    rng = Random(2)
    # Days are at most 12, so every string also parses with day and month swapped.
    timestamps = [
        datetime(2024, *(rng.randint(1, 12) for _ in "MD"), rng.randrange(24), 30)
        for _ in range(40)
    ]
    cases = {
        ts.strftime(fmt): (order, ts)
        for fmt, order in FIELD_ORDER_BY_DATE_FORMAT.items()
        for ts in timestamps
    }
    result_df = recover_dates(
        make_dated_feed(
            spark, [(text, ts + timedelta(hours=2)) for text, (_, ts) in cases.items()]
        )
    )
    assert_same_rows(
        result_df.select("action_date_raw", "field_order", "action_ts", "support"),
        [(text, order, ts, 1.0) for text, (order, ts) in cases.items()],
    )


def test_invalid_dates_remain_unparsed(spark):
    invalid_dates = [
        "pending",
        "Q1 2024",
        "30.02.2024 10:00",
        "05.01.2024 25:00",
        "2024-13-01 10:00",
        "1.2.3",
    ]
    dates = [
        (text, NOON)
        for text in [*invalid_dates, "05.01.2024 10:00", "2024-01-05 10:00", "—", None]
    ]
    result_df = recover_dates(make_dated_feed(spark, dates * 2)).select(
        "action_date_raw", "action_ts", "row_count"
    )
    recovered_row = ("05.01.2024 10:00", datetime(2024, 1, 5, 10), 2)
    assert_same_rows(
        result_df, [recovered_row, *((text, None, 2) for text in invalid_dates)]
    )


def test_recovery_covers_every_unparsed_date_string(spark, data_dir):
    unparsed_counts = [
        (text, count)
        for text, _, ts, count in fetch_sql_rows(data_dir, "parse_action_dates")
        if ts is None
    ]
    assert_same_rows(
        feed.recover_free_form_dates(spark, data_dir).select(
            "action_date_raw", "row_count"
        ),
        unparsed_counts,
    )


def test_proposes_rules_only_for_injected_noise(spark):
    rng, rows = Random(4), []
    for transaction_id in map(str, range(30)):
        fields = [f"Option {number}" for number in rng.sample(range(12), 5)]
        normal_edits = [
            ("ann", 10, "Price", str(rng.randrange(100)), str(rng.randrange(100, 200))),
            ("bo", 14, "Status", *rng.sample(["Draft", "Sent", "Won"], 2)),
            *[
                ("ann", 11, field, *rng.sample(["Yes", "No"], 2))
                for field in fields[:3]
            ],
        ]
        noise_edits = [
            ("ann", 9, fields[3], "(select one)", rng.choice(["Yes", "No"])),
            ("bo", 9, fields[4], rng.choice(["Yes", "No"]), "N/A"),
            ("bo", 9, "Surcharge", *rng.choice([("-nothing-", "$0.00"), ("3", "4")])),
            ("ann", 9, "Synced", "false", "true"),
            ("nightly", 2, "Total", transaction_id, transaction_id),
        ]
        for seq, (user, hour, *edit) in enumerate(normal_edits + noise_edits):
            rows.append(
                (transaction_id, seq, seq, user, f"2024-01-05 {hour}:00", *edit, NOON)
            )

    proposals_df = propose_noise_rules(
        build_edit_log(make_df(spark, "raw_changes", rows))
    )
    assert_same_rows(
        proposals_df.select("finding", "attribute", "value", "action_user"),
        [
            ("placeholder", None, "(select one)", None),
            ("placeholder", None, "N/A", None),
            ("default_zero", "Surcharge", "$0.00", None),
            ("constant_edit", "Synced", "true", None),
            ("rewrite", "Total", None, None),
            ("machine_user", None, None, "nightly"),
        ],
    )
