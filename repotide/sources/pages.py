"""Determine which landed pages are reachable by paginating through each listing from page 1.

Response bodies are reduced to summary statistics in the scan stage, so resolving pagination never shuffles them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.functions.parsing import allow_duplicate_json_keys, parse_json_array
from repotide.operators.bloom import bloom_prefilter
from repotide.operators.joins import null_safe_join
from repotide.sources.resources import (
    COMMIT_ACTIVITY,
    PAGE_SIZE,
    PAGED_RESOURCES,
    build_record_schema,
)
from repotide.sources.responses import (
    EVENT_TIME_FIELDS,
    LISTING_KEY,
    HTTP_OK,
    PAGE_KEY,
    REQUEST_KEY,
    parse_body_records,
    field_by_resource,
    is_definitive_response,
)


def get_reachable_pages(responses: DataFrame) -> DataFrame:
    """Return each listing's pages from page 1 up to and including the page where pagination stops.

    `state` is `full` for every page but the last. For the last it is either `short` (parsed successfully
    and ends the listing) or the reason it could not be read: `missing`, `pending`, `failed` or `unreadable`.

    `attempt` and `status` come from the first definitive response. A parsed page also has `n_records`,
    `n_days` (the total size of the records' `days` arrays), `newest` (the maximum event time), `last_time`
    (the last record's event time) and `untimed` (the indexes of events without a valid timestamp).
    """
    pages = _resolve_pages(responses)
    stop_pages = (
        pages.filter("state != 'full'")
        .groupBy(*LISTING_KEY)
        .agg(F.min("page").alias("stop"))
    )
    return (
        null_safe_join(pages, stop_pages, LISTING_KEY)
        .filter("page <= stop")
        .drop("stop")
    )


def get_complete_listings(pages: DataFrame) -> DataFrame:
    """Return the keys of the fully read listings in the output of `get_reachable_pages`."""
    return pages.filter("state = 'short'").select(*LISTING_KEY)


def get_latest_listing_pages(pages: DataFrame) -> DataFrame:
    """Return the pages with the highest `load_id` for each repository and resource."""
    latest_loads = pages.groupBy("repo", "resource").agg(
        F.max("load_id").alias("load_id")
    )
    return null_safe_join(pages, latest_loads, LISTING_KEY, "left_semi")


def with_bodies(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each page to the `body` of its first definitive response.

    If `pages` is small enough to broadcast, Spark pushes the semi-join below the deduplication. Otherwise
    a Bloom filter drops unmatched pages at the scan. Either way, only the required bodies are shuffled.
    """
    bodies = bloom_prefilter(responses.select(*REQUEST_KEY, "body"), pages, REQUEST_KEY)
    matched_bodies = bodies.dropDuplicates(REQUEST_KEY).join(
        pages, REQUEST_KEY, "left_semi"
    )
    return (
        matched_bodies.join(pages, REQUEST_KEY)
        if set(pages.columns) - set(REQUEST_KEY)
        else matched_bodies
    )


def _resolve_pages(responses: DataFrame) -> DataFrame:
    """Return one row per landed page, plus `missing` rows for page 1 and each landed page's successor if absent."""
    candidate_pages = _summarize_responses(responses).selectExpr(
        *LISTING_KEY,
        "stack(3, page, true, answer, try_add(page, 1), false, NULL, 1, false, NULL) AS (page, landed, answer)",
    )
    # Using one aggregate for the flags and the summary lets Spark reuse this shuffle, whichever a consumer selects.
    best_response = F.expr(
        "min(struct(NOT landed AS missing, answer IS NULL AS pending, answer)) AS best"
    )
    pages = candidate_pages.filter("page >= 1").groupBy(*PAGE_KEY).agg(best_response)
    state = (
        F.when(F.col("best.missing"), "missing")
        .when(F.col("best.pending"), "pending")
        .when(~F.col("best.answer.status").eqNullSafe(HTTP_OK), "failed")
        .when(F.col("best.answer.n_records").isNull(), "unreadable")
        .when(
            F.col("resource").isin(*PAGED_RESOURCES)
            & (F.col("best.answer.n_records") >= PAGE_SIZE),
            "full",
        )
        .otherwise("short")
    )
    return pages.select(*PAGE_KEY, state.alias("state"), "best.answer.*")


def _summarize_responses(responses: DataFrame) -> DataFrame:
    """Return each response's page key and a summary struct, `answer`, which is null for non-definitive responses."""
    allow_duplicate_json_keys(responses.sparkSession)
    records = parse_body_records(build_record_schema(*EVENT_TIME_FIELDS.values()))
    weeks = F.when(
        (F.col("resource") == COMMIT_ACTIVITY.name) & (F.col("status") == HTTP_OK),
        parse_json_array(F.col("body")),
    )
    event_times = F.transform(
        "records", lambda record: field_by_resource(record, EVENT_TIME_FIELDS)
    )
    summary = F.expr("""struct(
            attempt,
            status,
            array_size(records) AS n_records,
            aggregate(
                weeks, 0L, (n, week) -> n + coalesce(array_size(try_variant_get(week, '$.days', 'array<variant>')), 0)
            ) AS n_days,
            array_max(times) AS newest,
            try_element_at(times, -1) AS last_time,
            array_compact(transform(times, (time, position) -> IF(time IS NULL, position, NULL))) AS untimed
        )""")
    return (
        responses.withColumns({"records": records, "weeks": weeks})
        .withColumn(
            "times", F.when(F.col("resource").isin(*EVENT_TIME_FIELDS), event_times)
        )
        .select(*PAGE_KEY, F.when(is_definitive_response(), summary).alias("answer"))
    )
