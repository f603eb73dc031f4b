"""Check that operators with exact results match their reference SQL."""

import pytest

from repotide.llm import corpus_sql
from repotide.llm.curriculum import run_curriculum_mix
from repotide.llm.near_duplicates import run_near_duplicates
from repotide.llm.quality_rules import run_quality_rules
from repotide.llm.repeated_passages import run_repeated_passages
from tests.support import assert_matches_sql

# Each case is (job, reference SQL, output columns not covered by the SQL).
CASES = [
    (run_quality_rules, corpus_sql.BASE_MEASURES, ["kept", "broken_rules"]),
    (run_repeated_passages, corpus_sql.WORDS_OUTSIDE_REPEATS, []),
    (run_near_duplicates, corpus_sql.NEAR_DUPLICATE_CLASSES, []),
    (
        run_curriculum_mix,
        corpus_sql.SOURCE_SIZES,
        ["target", "taken", "source", "first_position"],
    ),
]


@pytest.mark.parametrize("folder", ["sf0.01"], indirect=True)
@pytest.mark.parametrize(
    ("job", "sql", "unstated"), CASES, ids=[job.__name__ for job, *_ in CASES]
)
def test_job_matches_reference_sql_with_auto_broadcast_disabled(
    spark, settings, folder, job, sql, unstated
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_matches_sql(job(spark, folder).drop(*unstated), folder, sql)
