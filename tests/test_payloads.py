import json
from collections import Counter

import pytest

from repotide.functions.identifiers import normalize_column_name
from repotide.ingest.payloads import (
    infer_records,
    normalize_open_payloads,
    run_fork_records,
    run_load_undeclared_resources,
    run_normalize_open_payloads,
)
from repotide.operators.open_keys import FieldLimits
from repotide.sources.resources import FORKS
from repotide.sources.responses import extract_landed_records
from tests.support import (
    parse_timestamp,
    get_data_folder,
    make_response,
    responses,
    rows,
    query_rows,
)


@pytest.fixture
def load(spark, tmp_path):
    """Return a function that loads record lists, keyed by load ID, as resource `t`."""

    def load_records(loads, folder="open", limits=FieldLimits()):
        responses_df = responses(
            spark,
            [
                make_response("t", records, load_id)
                for load_id, records in loads.items()
            ],
        )
        return normalize_open_payloads(
            responses_df, str(tmp_path / folder), ["t"], limits
        )

    return load_records


def test_normalizes_nested_records_into_typed_parent_and_child_tables(load):
    record = {
        "id": 1,
        "at": "2024-01-01T02:00:00+02:00",
        "day": "2024-01-01",
        "a": {"b": {"c": {"d": {"e": {"f": {"g": {"h": 0.5}}}}}}},
        "grid": [[1, 2], [], [3]],
        "tags": [{"value": "x", "ok": True}, "y", None],
        "nothing": None,
    }
    tables = load({1: [record]})
    assert set(tables) == {"t", "t__grid", "t__grid___items", "t__tags"}
    parent_df = tables["t"].drop("repo", "_load_id", "_row_id")
    assert dict(zip(parent_df.columns, *rows(parent_df))) == {
        "id": 1,
        "at": parse_timestamp("2024-01-01"),
        "day": "2024-01-01",
        "a__b__c__d__e__f__g__h": 0.5,
    }
    assert rows(tables["t__tags"], "_list_idx", "value", "ok") == [
        (0, "x", True),
        (1, "y", None),
        (2, None, None),
    ]
    grid_rows_df = tables["t__grid"].selectExpr(
        "_row_id AS _parent_id", "_list_idx AS line"
    )
    cells_df = tables["t__grid___items"].join(grid_rows_df, "_parent_id")
    assert rows(cells_df, "line", "_list_idx", "value") == [
        (0, 0, 1),
        (0, 1, 2),
        (2, 0, 3),
    ]


def test_all_null_array_preserves_indexes(load):
    assert rows(load({1: [{"days": [None, None]}]})["t__days"], "_list_idx") == [
        (0,),
        (1,),
    ]


def test_column_name_collisions_preserve_all_values(load):
    record = {
        "name": 1,
        "Name": 2,
        "a": {"b": 3},
        "a__b": 4,
        "a.b": 5,
        "it's \"?`": 6,
        "": 7,
        "repo": 8,
        "_row_id": 9,
    }
    record |= {"json": 10, "load_id": 11, "_value": 12}
    parent_df = load({1: [record]})["t"]
    values = dict(zip(parent_df.columns, *rows(parent_df)))
    assert (
        values["repo"],
        values["name"],
        values["a__b"],
        values[normalize_column_name("Name")],
    ) == ("a/a", 1, 3, 2)
    assert sorted(*rows(parent_df.drop("repo", "_load_id", "_row_id"))) == list(
        range(1, 13)
    )


def test_schema_evolution_matches_for_batched_and_incremental_loads(load):
    loads = {
        1: [{"id": 1, "size": 12, "old": True}],
        2: [
            {"id": 2, "size": "large", "new": "x"},
            {"id": 3, "size": "007"},
            {"id": 4, "size": 8.0},
        ],
        3: [
            {"id": 5, "size": 0.5, "new": 4},
            {"id": 6, "size": {"kb": 1}},
            {"id": 7, "size": [9], "old": 0},
        ],
    }
    batch_tables = load(loads, "together")
    for load_id in [1, 2, 3, 2]:
        incremental_tables = load({load_id: loads[load_id]}, "one_by_one")

    columns = [
        "id",
        "size",
        "size__v_string",
        "size__v_double",
        "size__kb",
        "old",
        "old__v_bigint",
        "new",
    ]
    for tables in (batch_tables, incremental_tables):
        assert set(tables["t"].columns) == {"repo", "_load_id", "_row_id", *columns}
        assert rows(tables["t__size"], "value") == [(9,)]
        assert rows(tables["t"], *columns) == [
            (1, 12, None, None, None, True, None, None),
            (2, None, "large", None, None, None, None, "x"),
            (3, 7, None, None, None, None, None, None),
            (4, 8, None, None, None, None, None, None),
            (5, None, None, 0.5, None, None, None, "4"),
            (6, None, None, None, 1, None, None, None),
            (7, None, None, None, None, None, 0, None),
        ]


def test_records_exceeding_field_limits_go_to_overflow_regardless_of_batching(load):
    wide_record = {"id": 1, "by_user": {"ann": 1, "bo": 2, "cy": 3, "di": 4, "ed": 5}}
    deep_record = {"id": 3, "a": {"b": {"c": [[[0.5]]]}}}
    long_key_record = {"id": 4, "k" * 300: [1]}
    late_record = {"id": 6, "by_user": {"ann": 8}, "y": 1, "z": 2}
    first_load = [
        wide_record,
        {"id": 2, "by_user": {"ann": 6}},
        deep_record,
        long_key_record,
    ]
    loads = {1: first_load, 2: [{"id": 5, "by_user": {"bo": 7}}], 3: [late_record]}
    limits = FieldLimits(fields=6, keys=4, depth=6)
    batch_tables = load(loads, "together", limits)
    for load_id, records in loads.items():
        incremental_tables = load({load_id: records}, "one_by_one", limits)

    for tables in (batch_tables, incremental_tables):
        parent_df = tables["t"].drop("repo", "_load_id", "_row_id")
        assert sorted(parent_df.columns) == ["by_user__ann", "by_user__bo", "id", "y"]
        assert rows(
            parent_df.filter("id NOT IN (3, 4)"),
            "id",
            "by_user__ann",
            "by_user__bo",
            "y",
        ) == [
            (1, 1, None, None),
            (2, 6, None, None),
            (5, None, 7, None),
            (6, 8, None, 1),
        ]
        overflow = [
            json.loads(record) for (record,) in rows(tables["t___overflow"], "record")
        ]
        assert sorted(overflow, key=lambda record: record["id"]) == [
            wide_record,
            deep_record,
            long_key_record,
            late_record,
        ]


def test_preserves_oversized_integers_and_allows_different_structures_with_same_name(
    load,
):
    large_int = 123456789012345678901
    first_record = {"old": 1, "new": large_int, "x": {"y": [1]}, "size": 1}
    tables = load(
        {
            1: [first_record],
            2: [
                {"old": -large_int, "x": [{"y": [2]}], "size": "large"},
                {"size": {"v_string": 3}},
            ],
        }
    )
    assert rows(tables["t"], "old", "old__v_digits", "new", "size__v_string")[1:] == [
        (None, str(-large_int), None, "large"),
        (1, None, str(large_int), None),
    ]
    assert rows(tables["t__x__y"], "value") == [(1,), (2,)]


def test_infers_numeric_types_from_literals_and_ignores_string_records(spark):
    body = r'[{"n": 123456789012345678901, "e": 1e2, "k": "x", "k": -1, "t": "1.5, 2e3]"}, "{\"ghost\":1}"]'
    inferred_df = infer_records(responses(spark, [make_response("forks", body)] * 2))
    expected_types = {"e": "double", "k": "bigint", "n": "bigint", "t": "text"}
    assert rows(inferred_df) == [
        ("forks", name, data_type, 1) for name, data_type in expected_types.items()
    ]


def test_string_columns_preserve_number_formatting(spark):
    body = r"""[{"license": 1.10, "mirror_url": 1e2}, {"id": "12d", "license": {"z": 12345678.90, "a": ["\" 1.0", -0]}},
               "{\"id\": 3}"]"""
    forks_df = extract_landed_records(
        responses(spark, [make_response("forks", body)]), FORKS
    )
    assert rows(forks_df, "record_index", "id", "license", "mirror_url") == [
        (0, None, "1.10", "1e2"),
        (1, None, r'{"z":12345678.90,"a":["\" 1.0",-0]}', None),
        (2, None, None, None),
    ]


def test_infers_narrowest_type_that_fits_all_values(spark):
    values_by_type = {
        "bigint": [1, -2],
        "double": [1, 2.0],
        "boolean": [True, False],
        "list": [[], [{"unseen": 1}]],
        "timestamp": ["2024-01-01T00:00:00Z", "2024-01-01T00:00:00+01:00"],
        "text": ["2024-01-01T00:00:00Z", "2024-01-01"],
        "mixed": [1, "1"],
    }
    records = [
        {"A": {name: value}}
        for name, values in values_by_type.items()
        for value in [*values, None, {}]
    ]
    inferred_df = infer_records(responses(spark, [make_response("forks", records)]))
    assert rows(inferred_df) == sorted(
        ("forks", f"A__{name}", name, 2) for name in values_by_type
    )


def get_scalar_value_tables(value, table_name):
    """Yield the target table name for each non-null scalar in `value`."""
    if isinstance(value, dict):
        for key, child in value.items():
            yield from get_scalar_value_tables(
                child, f"{table_name}__{key}" if isinstance(child, list) else table_name
            )
    elif isinstance(value, list):
        for element in value:
            yield from get_scalar_value_tables(element, table_name)
    elif value is not None:
        yield table_name


def test_each_landed_value_is_stored_in_exactly_one_column(spark):
    folder = get_data_folder("sf0.001")
    query = "SELECT resource, body FROM (SELECT DISTINCT * FROM responses) WHERE status = 200 AND json_valid(body)"
    landed_counts = Counter(
        table
        for name, body in query_rows(folder, query)
        for table in get_scalar_value_tables(json.loads(body), name)
    )
    metadata_columns = ("repo", "_load_id", "_row_id", "_parent_id", "_list_idx")

    stored_counts = Counter()
    for table, column, _, _, n_values in rows(
        run_normalize_open_payloads(spark, folder)
    ):
        stored_counts[table] += n_values * (column not in metadata_columns)
    assert stored_counts == landed_counts

    forks_df = run_fork_records(spark, folder)
    n_license_objects = forks_df.filter("startswith(license, '{')").count()
    n_non_null = sum(
        value is not None
        for row in rows(forks_df.drop(*metadata_columns))
        for value in row
    )
    assert (
        n_non_null + n_license_objects == landed_counts["forks"]
    ), "a license object's two fields are one text here"


def test_undeclared_resources_store_all_values_in_columns_or_overflow(spark):
    folder = get_data_folder("sf0.001")
    query = "SELECT resource, body FROM (SELECT DISTINCT * FROM open_responses) WHERE status = 200 AND json_valid(body)"
    landed_counts = Counter(
        name
        for name, body in query_rows(folder, query)
        for _ in get_scalar_value_tables(json.loads(body), name)
    )
    stored_counts = Counter()
    overflow_resources = set()
    for table, column, _, _, n_values in rows(
        run_load_undeclared_resources(spark, folder)
    ):
        if table.endswith("___overflow"):
            overflow_resources.add(table.partition("__")[0])
        elif not (
            column == "repo" or column.startswith("_") or column.endswith("__v_digits")
        ):
            stored_counts[table.partition("__")[0]] += n_values
    assert overflow_resources <= {"releases"}, "only downloads are keyed by data"
    assert all(
        stored_counts[name] == landed_counts[name]
        for name in landed_counts.keys() - overflow_resources
    )
