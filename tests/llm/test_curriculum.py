from collections import Counter

import pytest
from pyspark.sql import functions as F

from repotide.llm.curriculum import Curriculum, build_ramp_schedule, run_curriculum_mix
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    assert_no_python_udfs,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    get_executed_plan,
    rows,
)

SCHEDULE_SCHEMA = "source string, time double, weight double"


def allocate_capped_targets(sizes):
    """Allocate targets by cycling weights 5, 2, 1, capping each at 3x its source size and redistributing the excess."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sources)
    }, {}
    while True:
        uncapped = [source for source in sources if source not in capped]
        rate = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        if not (
            over_cap := [
                source
                for source in uncapped
                if rate * weights[source] > 3 * sizes[source]
            ]
        ):
            return {
                source: float(capped.get(source, rate * weights[source]))
                for source in sources
            }
        capped |= {source: 3 * sizes[source] for source in over_cap}


def test_targets_are_capped_redistributed_and_met_within_tolerance(spark, tmp_path):
    doc_counts = {"Z": 3, "a": 300, "b": 25, "é": 40, "￿": 9, "😀": 30, None: 60}
    records = [
        (source, "w " * (1 + i % 17))
        for source, count in doc_counts.items()
        for i in range(count)
    ]
    records += [("a", None), ("empty", ""), ("empty", None)]
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(i, text, source) for i, (source, text) in enumerate(records)],
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    mix = run_curriculum_mix(spark, str(tmp_path)).collect()

    sizes, sampled_sizes = Counter(), Counter()
    for row in mix:
        assert row.size == len((records[row.doc_id][1] or "").split())
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = allocate_capped_targets(sizes)
    assert len(mix) == len(records)
    assert_same_rows(
        {(r.source, r.source_size, r.target) for r in mix},
        [(s, sizes[s], targets[s]) for s in sizes],
    )
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= 17 / 2 for source in sizes
    )


def test_order_follows_the_integral_of_each_weight(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"),
        F.expr("array('up', 'down', 'late')[id % 3] source"),
    )
    knots = [
        ("up", 0, 0),
        ("up", 1, 2),
        ("up", None, 9),
        ("down", 0, 2),
        ("down", 1, 0),
    ]
    knots += [("late", 0, 0), ("late", 0.5, -1), ("late", 1, 4)]
    plan = Curriculum(docs, make_df(spark, SCHEDULE_SCHEMA, knots), F.lit(10)).plan()
    samples = collect_rows(plan, "position", "row.source")
    assert [position for position, _ in samples] == sorted(
        position for position, _ in samples
    )
    for time in (0.1, 0.5, 0.75, 1.0):
        expected_fractions = {
            "up": time**2,
            "down": 2 * time - time**2,
            "late": 4 * max(time - 0.5, 0) ** 2,
        }
        counts = Counter(source for position, source in samples if position <= time)
        assert all(
            abs(counts[source] - 1000 * fraction) <= 1
            for source, fraction in expected_fractions.items()
        )
    assert_no_python_udfs(physical_plan := get_executed_plan(plan))
    assert (
        "rangepartitioning" in physical_plan and "SinglePartition" not in physical_plan
    )


def test_mix_is_independent_of_partitioning_and_handles_edge_case_rows(spark, settings):
    records = [
        (i % 40 or None, "w " * (1 + i % 7) + str(i % 3), (None, "a", "b", "b")[i % 4])
        for i in range(200)
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, records + records[:20])
    )
    mix = Curriculum(docs, build_ramp_schedule(docs)).documents()
    assert mix.dtypes == docs.dtypes
    baseline = collect_rows(mix, "doc_id", "text", "source")
    settings({"spark.sql.shuffle.partitions": "3"})
    repartitioned_mix = Curriculum(
        docs.repartition(5), build_ramp_schedule(docs)
    ).documents()
    assert collect_rows(repartitioned_mix, "doc_id", "text", "source") == baseline


def test_excludes_unscheduled_sources_and_clamps_budget_to_caps(spark):
    docs = make_df(spark, DOCUMENTS_SCHEMA, [(1, "a b", "in"), (2, "c " * 100, "out")])
    curriculum = Curriculum(
        docs, make_df(spark, SCHEDULE_SCHEMA, [("in", 0, 1), ("in", 1, 1)])
    )
    assert rows(curriculum.targets(), "source", "target") == [("in", 6.0), ("out", 0.0)]
    assert collect_rows(curriculum.plan(), "row.doc_id", "epoch") == [
        (1, 0),
        (1, 1),
        (1, 2),
    ]


@pytest.mark.parametrize("made", [[], [(1, None, None), (2, " ", "a")]])
def test_corpus_without_words_returns_empty_mix(spark, made):
    docs = make_df(spark, DOCUMENTS_SCHEMA, made)
    assert rows(Curriculum(docs, build_ramp_schedule(docs)).documents()) == []


def test_documents_with_null_ids_are_shuffled_by_text_and_seed(spark):
    docs = make_df(
        spark, DOCUMENTS_SCHEMA, [(None, "w " * size, "web") for size in range(1, 60)]
    )
    schedule = make_df(spark, SCHEDULE_SCHEMA, [("web", 0, 1), ("web", 1, 1)])
    first, second = (
        collect_rows(Curriculum(docs, schedule, seed=seed).plan(), "size")
        for seed in (1, 2)
    )
    assert sorted(first) == sorted(second) == [(size,) for size in range(1, 60)]
    assert first not in (second, sorted(first))
