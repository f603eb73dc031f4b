import random
from datetime import date, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from repotide.operators.history import build_scd2_history
from repotide.operators.joins import null_safe_join
from repotide.operators.sessions import with_session_start
from repotide.operators.timeseries import fill_gaps
from repotide.operators.windows import (
    first_per_key,
    last_per_key,
    magnitude_block,
    with_running_total,
    with_global_row_number,
    with_row_number,
)
from tests.support import assert_same_rows, parse_timestamp, make_df, rows


@pytest.mark.parametrize("blocked", [False, True])
def test_running_total_accumulates_row_by_row(spark, blocked):
    rng = random.Random(1)
    data = [
        (
            rng.choice(["hot", "hot", "cold", None]),
            rng.choice([None, *range(-9, 30)]),
            rng.choice([None, -1, 2, 2]),
        )
        for _ in range(300)
    ]
    df = make_df(spark, "key string, position int, amount bigint", data)
    expected = []
    for _, group in groupby(rows(df), lambda row: row[0]):
        total = None
        for key, position, amount in group:
            total = total if amount is None else (total or 0) + amount
            expected.append((key, position, amount, total))

    block = F.floor(F.col("position") / 4) if blocked else None
    assert_same_rows(
        rows(
            with_running_total(
                df, "amount", ["position", "amount"], "total", ["key"], block
            )
        ),
        expected,
    )


def test_row_number_by_magnitude_block_covers_64_bit_range(spark):
    amounts = [1, 2, 3, 1000, 1001, 2**53, 2**53 + 1, 2**63 - 2, 2**63 - 1]
    df = make_df(spark, "amount bigint", [(amount,) for amount in amounts])
    ranked_df = with_row_number(
        df, [F.desc("amount")], -magnitude_block("amount"), "place"
    )
    assert rows(
        with_global_row_number(df.repartition(3), [F.desc("amount")], "place")
    ) == rows(ranked_df)
    assert rows(ranked_df) == list(zip(amounts, range(len(amounts), 0, -1)))


def test_first_and_last_per_key_return_intact_rows_and_sort_nulls_first(spark):
    df = make_df(
        spark,
        "key int, version int, note string",
        [(None, None, "a"), (None, 1, None), (1, 2, "b")],
    )
    assert rows(first_per_key(df, ["key"], ["version"])) == [
        (None, None, "a"),
        (1, 2, "b"),
    ]
    assert rows(last_per_key(df, ["key"], ["version"])) == [
        (None, 1, None),
        (1, 2, "b"),
    ]


def test_null_safe_join_matches_null_only_to_null(spark):
    left_df = make_df(spark, "key int", [(None,), (0,), (1,)])
    right_df = make_df(spark, "key int, note string", [(None, "null"), (1, "one")])
    assert rows(null_safe_join(left_df, right_df, ["key"], "left")) == [
        (None, "null"),
        (0, None),
        (1, "one"),
    ]


def test_gaps_are_filled_only_within_each_group(spark):
    data = [
        ("a", date(2023, 11, 1), 4),
        ("a", date(2024, 2, 1), 1),
        ("b", date(2024, 1, 1), 2),
    ]
    filled_df = fill_gaps(
        make_df(spark, "key string, month date, n bigint", data),
        "month",
        "month",
        ["key"],
    )
    assert_same_rows(
        rows(filled_df),
        [*data, ("a", date(2023, 12, 1), 0), ("a", date(2024, 1, 1), 0)],
    )


def test_session_continues_when_gap_equals_timeout(spark):
    times = [
        "10:59:59",
        "11:59:59",
        "12:00:00",
        "13:00:00.000001",
        "13:00:00.000001",
        "16:00:00",
    ]
    events_df = make_df(
        spark,
        "time timestamp",
        [(parse_timestamp(f"2024-01-01T{time}"),) for time in times],
    )
    session_starts = [
        start for _, start in rows(with_session_start(events_df, "time", 3600, []))
    ]
    assert session_starts == [
        parse_timestamp(f"2024-01-01T{times[index]}") for index in (0, 0, 0, 3, 3, 5)
    ]


def test_scd2_versions_span_days_and_reverted_value_starts_new_version(spark):
    timestamps = [
        parse_timestamp("2024-01-01") + timedelta(hours=10 * step) for step in range(9)
    ]
    values = [1, 1, 1, 1, 1, None, None, 1, 2]
    snapshots_df = make_df(
        spark, "time timestamp, load int, value int", zip(timestamps, range(9), values)
    )
    assert rows(build_scd2_history(snapshots_df, "time", "load", ["value"])) == [
        (1, timestamps[0], timestamps[5], 1, 5),
        (2, timestamps[5], timestamps[7], None, 2),
        (3, timestamps[7], timestamps[8], 1, 1),
        (4, timestamps[8], None, 2, 1),
    ]
