"""Forecast each repository's stars for a month.

The forecast is a scaled, exponentially weighted mean of all earlier months. The mean is computed on square
roots to dampen one-off spikes. The decay and scale are fitted on the earlier months of all repositories
pooled together, since most have too few stars to be fitted individually.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.functions.calendar import month_number, utc_date
from repotide.reports.events import filter_attributed_events, star_events
from repotide.session import checkpoint
from repotide.sources.folders import read_table
from repotide.sources.tables import Table
from repotide.sources.warehouse import create_scratch_warehouse

DEFAULT_MONTH = date(2025, 11, 1)

_DECAYS = [0.0, 0.3, 0.5, 0.7, 0.85, 1.0]
_SCALES = [0.7, 0.8, 0.9, 1.0, 1.1, 1.25]


def forecast_monthly_stars(
    stargazers: DataFrame, month: date, report: Table
) -> DataFrame:
    """Forecast `month` from earlier stars only, returning the predicted, actual and previous month's counts.

    Writes the fitted parameters to `report`, with the total absolute error of the model and two naive baselines.
    """
    series = checkpoint(_build_monthly_series(stargazers, month))
    decay, scale = _fit_smoothing_params(series)
    forecasts = series.withColumns(
        {"decay": F.lit(decay), "scales": F.lit([scale])}
    ).select(
        "repo",
        F.element_at("earlier", -1).alias("previous_stars"),
        "actual_stars",
        (_exponential_smoothing()["level"] * scale).alias("predicted_stars"),
    )
    metrics = forecasts.selectExpr(
        "count(*) AS n_repos",
        "sum(abs(predicted_stars - actual_stars)) AS model_error",
        "sum(abs(previous_stars - actual_stars)) AS last_month_error",
        "sum(actual_stars) AS zero_error",
    )
    report.replace(metrics.withColumns({"decay": F.lit(decay), "scale": F.lit(scale)}))
    return forecasts


def run_forecast_monthly_stars(
    spark: SparkSession, folder: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Forecast a month from a folder's stars and write error metrics to the audit table `forecast_quality`."""
    report = create_scratch_warehouse(spark).audit("forecast_quality")
    return forecast_monthly_stars(
        read_table(spark, folder, "stargazers"), month, report
    )


def _build_monthly_series(stargazers: DataFrame, month: date) -> DataFrame:
    """Return each previously starred repository's `actual_stars` and `earlier` monthly counts since its first star."""
    months_back = month_number(F.lit(month)) - month_number(utc_date("time"))
    monthly_counts = (
        filter_attributed_events(star_events(stargazers))
        .groupBy("repo", months_back.alias("back"))
        .count()
        .filter("back >= 0")
    )
    repo_histories = monthly_counts.groupBy("repo").agg(
        F.expr("map_from_entries(collect_list(struct(back, count))) AS stars"),
        F.max("back").alias("age"),
    )
    return repo_histories.filter("age > 0").selectExpr(
        "repo",
        "coalesce(stars[0], 0) AS actual_stars",
        "transform(sequence(age, 1), back -> coalesce(stars[back], 0)) AS earlier",
    )


def _exponential_smoothing() -> Column:
    """Smooth the `earlier` months in one pass, returning the final `level` and the forecast `errors` per scale.

    Errors are summed as integer thousandths, so row order cannot affect which parameters are selected.
    """
    weighted_sum = "sqrt(stars) + decay * so_far.weighted"
    total_weight = "1 + decay * so_far.weights"
    error = (
        "IF(so_far.weights = 0, 0, bigint(1000 * abs(so_far.level * scale - stars)))"
    )
    return F.expr(f"""aggregate(
            earlier,
            struct(0D AS weighted, 0D AS weights, 0D AS level, transform(scales, scale -> 0L) AS errors),
            (so_far, stars) -> struct(
                {weighted_sum} AS weighted,
                {total_weight} AS weights,
                pow(({weighted_sum}) / ({total_weight}), 2) AS level,
                zip_with(so_far.errors, scales, (total, scale) -> total + {error}) AS errors
            )
        )""")


def _fit_smoothing_params(series: DataFrame) -> tuple[float, float]:
    """Grid-search the decay and scale by absolute error; use a last-month forecast if history is too short."""
    param_grid = {"decay": F.explode(F.lit(_DECAYS)), "scales": F.lit(_SCALES)}
    trials = series.filter("size(earlier) > 1").withColumns(param_grid)
    errors = trials.select(
        "decay",
        F.posexplode(_exponential_smoothing()["errors"]).alias("scale", "error"),
    )
    total_errors = errors.groupBy("decay", "scale").agg(F.sum("error").alias("error"))
    best = total_errors.orderBy("error", "decay", "scale").first()
    return (best.decay, _SCALES[best.scale]) if best else (0.0, 1.0)
