from datetime import date

import pytest
from pyspark.sql import functions as F

from repotide.functions.calendar import epoch_to_date_label, period_start, weekday_name
from repotide.functions.identifiers import normalize_column_name, safe_name_of
from repotide.functions.parsing import (
    iso_instant,
    json_elements,
    parse_json_records,
    whole_number,
)
from tests.support import parse_timestamp, make_df, collect_rows


def apply_to_cases(spark, column_fn, data_type, cases):
    df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
    return dict(
        zip(
            cases,
            (
                result
                for (result,) in collect_rows(df.select(column_fn(F.col("value"))))
            ),
        )
    )


def test_iso_instant_parses_only_iso_timestamps_with_timezone(spark):
    cases = {
        "2023-12-31T23:59:59Z": parse_timestamp("2023-12-31T23:59:59"),
        "2023-12-31T23:30:00-02:00": parse_timestamp("2024-01-01T01:30:00"),
        "2024-01-01T05:30:00.25+0530": parse_timestamp("2024-01-01T00:00:00.25"),
        "2024-01-01T10:00Z": parse_timestamp("2024-01-01T10:00:00"),
        "20240101T103005,5+01": parse_timestamp("2024-01-01T09:30:05.5"),
        "2024-02-30T00:00:00Z": None,
        "2024-01-01T00:00:00Z\n": None,
        "2024-01-01 00:00:00": None,
        "2024-01-01": None,
        "2024": None,
        "unknown": None,
        "": None,
    }
    assert apply_to_cases(spark, iso_instant, "string", cases) == cases


def test_whole_number_preserves_64_bit_precision(spark):
    cases = {
        "9007199254740993": 9007199254740993,
        "-4": -4,
        "12.0": 12,
        "1.2E3": 1200,
        "1.5": None,
        "x": None,
    }
    cases |= {
        "99999999999999999999": None,
        "NaN": None,
        "12d": None,
        "0x1p3": None,
        "9007199254740993.0": 2**53 + 1,
    }
    assert apply_to_cases(spark, whole_number, "string", cases) == cases


def test_json_elements_parses_only_valid_json_arrays(spark):
    # The malformed JSON strings are synthetic test data.
    cases = {' [1, "a", {"b": null}]\n': ["1", "a", '{"b":null}'], "[]": []}
    cases |= dict.fromkeys(
        [
            "[1,",
            "[1] x",
            "[1][2]",
            "[1]}",
            "['a']",
            "[NaN]",
            '{"a": 1}',
            "null",
            "",
            None,
        ]
    )
    assert apply_to_cases(spark, json_elements, "string", cases) == cases


def test_non_object_json_elements_do_not_affect_other_records(spark):
    cases = {
        '[{"a": 1}, 5, null, [], {"a": {"z": 1, "b": 2}}]': [
            "1",
            None,
            None,
            None,
            '{"z":1,"b":2}',
        ]
    }
    assert (
        apply_to_cases(
            spark,
            lambda text: parse_json_records(text, "struct<a: string>")["a"],
            "string",
            cases,
        )
        == cases
    )


def test_weekday_names_start_on_sunday(spark):
    cases = {
        0: "Sunday",
        3: "Wednesday",
        6: "Saturday",
        7: None,
        -1: None,
        2**32: None,
        None: None,
    }
    assert apply_to_cases(spark, weekday_name, "bigint", cases) == cases


def test_epoch_labels_are_utc_dates(spark):
    cases = {
        1703980800: "2023-12-31",
        1703980799: "2023-12-30",
        -1: "1969-12-31",
        2**62: None,
        None: None,
    }
    assert apply_to_cases(spark, epoch_to_date_label, "bigint", cases) == cases


@pytest.mark.parametrize(
    ("grain", "before_midnight", "at_midnight"),
    [
        ("day", date(2022, 12, 31), date(2023, 1, 1)),
        ("week", date(2022, 12, 25), date(2023, 1, 1)),
        ("month", date(2022, 12, 1), date(2023, 1, 1)),
        ("year", date(2022, 1, 1), date(2023, 1, 1)),
    ],
)
def test_periods_start_at_utc_midnight(spark, grain, before_midnight, at_midnight):
    cases = {
        parse_timestamp("2022-12-31T23:59:59.999999"): before_midnight,
        parse_timestamp("2023-01-01"): at_midnight,
        None: None,
    }
    assert (
        apply_to_cases(spark, lambda ts: period_start(ts, grain), "timestamp", cases)
        == cases
    )


def test_distinct_keys_normalize_to_unique_column_names(spark):
    keys = [
        "name",
        "Name",
        "NAME",
        "a_b",
        "a__b",
        "a.b",
        "a b",
        "_a_b",
        "",
        "+1",
        "-1",
        "ü",
    ]
    names = [normalize_column_name(key) for key in keys]
    assert len(set(names)) == len(keys)
    assert apply_to_cases(spark, safe_name_of, "string", keys) == dict(zip(keys, names))
    assert all(normalize_column_name(name) == name for name in names)
    assert (
        normalize_column_name("name")
        == "name"
        != normalize_column_name("name", taken=["name"])
    )
