"""Predict which active developers will stop committing to a repository.

Training examples are built at regular snapshot dates across the full history, wherever the label was known by the
cutoff. A logistic regression is fitted on them and then scores the developers who were active at the cutoff.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.functions.calendar import DAY, MICROS
from repotide.operators.joins import null_safe_join
from repotide.operators.windows import with_running_total
from repotide.session import checkpoint
from repotide.sources.folders import read_table
from repotide.sources.tables import Table
from repotide.sources.warehouse import create_scratch_warehouse

DEFAULT_CUTOFF = datetime(2025, 6, 1, tzinfo=UTC)

# A developer is active if they commit in this window before a date, and churned if they do not in the window after.
WINDOW_DAYS = 180

_FEATURES = [
    "idle_days",
    "tenure_days",
    "all_commits",
    "recent_commits",
    "active_weeks",
]
_NUM_SCORE_BUCKETS = 4096


def predict_contributor_churn(
    commits: DataFrame, cut: datetime, report: Table, step_days: int = 90
) -> DataFrame:
    """Return the churn probability and actual outcome for each developer active at `cut`.

    Evaluation metrics are written to `report`. Training snapshots are `step_days` apart and go back to the first
    commit; as long as `step_days` is at most `WINDOW_DAYS`, no period of activity is missed between two snapshots.
    """
    examples = checkpoint(_build_labeled_examples(commits, cut, step_days))
    probability = _fit_churn_model(examples.filter("days_back > 0"))
    predictions = examples.filter("days_back = 0").select(
        "repo",
        "author_id",
        "recent_commits",
        "churned",
        probability.alias("churn_probability"),
    )
    report.replace(evaluate_predictions(predictions))
    return predictions


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the churn rate, Brier score and exact area under the ROC curve."""
    score_stats = predictions.groupBy("churn_probability").agg(
        F.expr("count_if(churned) AS n_churned"),
        F.expr("count_if(NOT churned) AS n_retained"),
        F.expr("sum(pow(churn_probability - int(churned), 2)) AS squared_error"),
    )
    concordant_pairs = "sum(n_churned * (retained_so_far - n_retained / 2))"
    score_bucket = F.floor(F.col("churn_probability") * _NUM_SCORE_BUCKETS)
    return with_running_total(
        score_stats,
        "n_retained",
        ["churn_probability"],
        "retained_so_far",
        block=score_bucket,
    ).selectExpr(
        "coalesce(sum(n_churned + n_retained), 0) AS n_developers",
        "sum(n_churned) / sum(n_churned + n_retained) AS churn_rate",
        "sum(squared_error) / sum(n_churned + n_retained) AS brier_score",
        f"try_divide({concordant_pairs}, double(sum(n_churned)) * sum(n_retained)) AS auc",
    )


def run_predict_contributor_churn(
    spark: SparkSession, folder: str, cut: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict churn from a folder's commits and write evaluation metrics to the audit table `churn_quality`."""
    report = create_scratch_warehouse(spark).audit("churn_quality")
    return predict_contributor_churn(read_table(spark, folder, "commits"), cut, report)


def _build_labeled_examples(
    commits: DataFrame, cut: datetime, step_days: int
) -> DataFrame:
    """Build features and a churn label for every developer active `days_back` days before the cutoff."""
    developer_key = ["repo", "author_id"]
    micros_per_day = F.lit(DAY * MICROS)
    valid_commits = (
        commits.select(*developer_key, "sha", "committer_date").dropna().distinct()
    )
    micros_before_cutoff = F.unix_micros(F.lit(cut)) - F.unix_micros("committer_date")

    # Each commit makes its developer active at the few training snapshots within `WINDOW_DAYS` after it.
    steps = F.sequence(
        *[
            F.floor(
                (micros_before_cutoff / micros_per_day - n_windows * WINDOW_DAYS)
                / step_days
            )
            for n_windows in (2, 1)
        ]
    )
    snapshot_offsets = F.transform(
        F.filter(steps, lambda step: step >= 0),
        lambda step: WINDOW_DAYS + step * step_days,
    )
    snapshots = valid_commits.select(
        *developer_key,
        F.explode(F.concat(F.lit([0]), snapshot_offsets)).alias("days_back"),
    ).distinct()

    age_days = (
        micros_before_cutoff - F.col("days_back") * micros_per_day
    ) / micros_per_day
    is_recent = f"age > 0 AND age <= {WINDOW_DAYS}"
    return (
        null_safe_join(valid_commits, snapshots, developer_key)
        .withColumn("age", age_days)
        .groupBy("repo", "author_id", "days_back")
        .agg(
            F.expr("min(age) FILTER (WHERE age > 0) AS idle_days"),
            F.expr("max(age) AS tenure_days"),
            F.expr("count_if(age > 0) AS all_commits"),
            F.expr(f"count(DISTINCT IF({is_recent}, sha, NULL)) AS recent_commits"),
            F.expr(
                f"bit_count(bit_or(IF({is_recent}, 1L << int(age / 7), 0))) AS active_weeks"
            ),
            F.expr(f"every(age > 0 OR age <= -{WINDOW_DAYS}) AS churned"),
        )
        .filter("recent_commits > 0")
    )


def _fit_churn_model(examples: DataFrame) -> Column:
    """Return the fitted churn probability as an expression, or the smoothed churn rate if a class is absent."""
    n_examples, n_churned = examples.agg(F.count("*"), F.count_if("churned")).first()
    if n_churned in (0, n_examples):
        return F.lit((n_churned + 1) / (n_examples + 2))
    features = [F.log1p(name) for name in _FEATURES]
    training_data = examples.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.expr("double(churned) AS label"),
    )
    model = LogisticRegression(regParam=0.02, tol=1e-5).fit(training_data)
    # The last digits depend on the merge order of partial sums, so round to keep reruns reproducible.
    intercept, *weights = (
        round(float(weight), 4) for weight in (model.intercept, *model.coefficients)
    )
    return 1 / (
        1
        + F.exp(
            -sum(
                (weight * feature for weight, feature in zip(weights, features)),
                F.lit(intercept),
            )
        )
    )
