from collections import defaultdict

import pytest

from repotide.ingest.payloads import run_with_row_id
from repotide.ingest.payloads_sql import SHARED_ROW_IDS
from repotide.operators.nested import (
    apply_type_hints,
    evolve_schema,
    flatten_structs,
    split_arrays,
    with_row_id,
)
from tests.support import assert_same_rows, parse_timestamp, make_df, rows, query_rows


def test_flatten_structs_follows_schema_and_keeps_rows_with_null_structs(spark):
    schema = "id int, a struct<`b.c`: int, d: struct<e: string>>"
    flattened_df = flatten_structs(
        make_df(
            spark,
            schema,
            [(1, {"b.c": 2, "d": {"e": "x"}}), (2, {"b.c": 3}), (3, None)],
        )
    )
    assert flattened_df.columns == ["id", "a__b.c", "a__d__e"]
    assert rows(flattened_df) == [(1, 2, "x"), (2, 3, None), (3, None, None)]


def test_flatten_structs_raises_on_column_name_collision(spark):
    with pytest.raises(ValueError, match="a__b"):
        flatten_structs(make_df(spark, "a struct<B: int>, a__b int", []))


def test_arrays_can_be_reconstructed_from_child_tables(spark):
    arrays_by_id = {1: [["x", None, "x"], [], None, ["y"]], 2: [], 3: None}
    data = [
        (id, items and [{"choices": choices} for choices in items])
        for id, items in arrays_by_id.items()
    ]
    df = with_row_id(
        make_df(spark, "id int, items array<struct<choices: array<string>>>", data),
        ["id"],
    )
    tables = split_arrays(df, "t")
    assert list(tables) == ["t", "t__items", "t__items__choices"]
    assert tables["t"].columns == ["id", "_row_id"]

    children = defaultdict(list)
    for parent_id, _, value in rows(
        tables["t__items__choices"], "_parent_id", "_list_idx", "value"
    ):
        children[parent_id].append(value)
    for parent_id, _, row_id in rows(
        tables["t__items"], "_parent_id", "_list_idx", "_row_id"
    ):
        children[parent_id].append(children[row_id])
    reconstructed = {id: children[row_id] for id, row_id in rows(tables["t"])}
    assert reconstructed == {1: [["x", None, "x"], [], [], ["y"]], 2: [], 3: []}


def test_row_ids_are_unique_per_key_and_independent_of_session_timezone(
    spark, settings
):
    timestamp = parse_timestamp("2024-01-01")
    keys = [
        ("a", None, None),
        (None, "a", None),
        ("a", "", None),
        ("a", "null", None),
        ("A", None, None),
        ('a","1":"b', "", None),
        ("a", "b", timestamp),
        ("a", "b", timestamp.replace(microsecond=1)),
    ]
    df = make_df(spark, "x string, y string, time timestamp", keys)
    ids = rows(with_row_id(df, df.columns), "_row_id")
    assert len(set(ids)) == len(keys)
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    assert rows(with_row_id(df.repartition(3), df.columns), "_row_id") == ids


@pytest.mark.parametrize("folder", ["sf0.01", "awkward"], indirect=True)
def test_records_for_same_fork_share_row_id(spark, folder):
    assert_same_rows(
        rows(run_with_row_id(spark, folder).drop("row_id")),
        query_rows(folder, SHARED_ROW_IDS),
    )


def test_type_hints_cast_existing_columns_and_add_missing_columns(spark):
    df = make_df(
        spark,
        "license struct<key: string, name: string>, size string",
        [({"key": "k"}, "7"), (None, "big")],
    )
    typed_df = apply_type_hints(
        df, {"license": "string", "size": "bigint", "mirror_url": "string"}
    )
    assert typed_df.dtypes == [
        ("license", "string"),
        ("size", "bigint"),
        ("mirror_url", "string"),
    ]
    assert rows(typed_df) == [(None, None, None), ('{"key":"k","name":null}', 7, None)]


def test_schema_evolution_keeps_existing_types_and_moves_incompatible_values_to_variant_columns(
    spark,
):
    existing_df = make_df(
        spark, "id int, size bigint, score bigint, gone string", [(1, 12, 3, "old")]
    )
    incoming_schema = "id int, size string, score double, new boolean"
    incoming_df = make_df(
        spark, incoming_schema, [(2, "large", 2.0, True), (3, "5", 0.5, None)]
    )
    evolved_df = evolve_schema(existing_df, incoming_df)
    assert evolved_df.columns == [
        "id",
        "size",
        "score",
        "gone",
        "new",
        "size__v_string",
        "score__v_double",
    ]
    assert rows(evolved_df) == [
        (1, 12, 3, "old", None, None, None),
        (2, None, 2, None, True, "large", None),
        (3, 5, None, None, None, None, 0.5),
    ]
