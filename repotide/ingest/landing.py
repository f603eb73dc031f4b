"""Inspect landed responses before loading: extract records, resolve request outcomes and report quota usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repotide.functions.parsing import (
    JSON_TIME_FORMAT,
    parse_json_map,
    parse_json_records,
)
from repotide.operators.incremental import get_saved_cursors
from repotide.session import materialize
from repotide.sources.folders import read_table
from repotide.sources.pages import get_reachable_pages
from repotide.sources.resources import (
    COMMIT_ACTIVITY,
    COMMITS,
    CONTRIBUTORS,
    INITIAL_CURSOR,
    MAX_ATTEMPTS,
    PAGED_RESOURCES,
    RESOURCES,
    STARGAZERS,
    Field,
    Resource,
    build_record_schema,
)
from repotide.sources.responses import (
    EVENT_TIME_FIELDS,
    LISTING_KEY,
    HTTP_ACCEPTED,
    HTTP_OK,
    PAGE_KEY,
    REQUEST_KEY,
    parse_body_records,
    explode_records,
    field_by_resource,
    is_definitive_response,
    extract_landed_records,
    extract_overview_records,
    filter_successful_responses,
    deduplicate_responses,
)
from repotide.sources.schemas import SCHEMAS
from repotide.sources.tables import Table
from repotide.sources.warehouse import create_scratch_warehouse

# HTTP status codes that the API returns when the rate limit is exceeded.
RATE_LIMIT_STATUS_CODES = (403, 429)


def scan_responses(responses: DataFrame, error_table: Table) -> DataFrame:
    """Extract the key and event time of every record of all six resources in a single pass over the bodies.

    Failed or unparseable responses yield no records and are written to `error_table`.
    """
    key_fields = {
        name: Field(resource.columns[resource.key].path)
        for name, resource in RESOURCES.items()
    }
    records = F.transform(
        parse_body_records(
            build_record_schema(*key_fields.values(), *EVENT_TIME_FIELDS.values())
        ),
        lambda record, index: F.struct(
            index.cast("bigint").alias("record_index"),
            field_by_resource(record, key_fields).alias("record_key"),
            field_by_resource(record, EVENT_TIME_FIELDS).alias("record_time"),
        ),
    )
    supported_responses = responses.filter(F.col("resource").isin(*RESOURCES))
    parsed_responses = materialize(
        supported_responses.select(
            *REQUEST_KEY, "status", records.alias("records")
        ).dropDuplicates(REQUEST_KEY)
    )
    problem_type = F.when(F.col("status") == HTTP_OK, "unreadable").otherwise("failed")
    error_table.replace(
        parsed_responses.filter("records IS NULL").select(
            *REQUEST_KEY, "status", problem_type.alias("problem")
        )
    )
    return parsed_responses.select(*REQUEST_KEY, F.inline("records"))


def resolve_attempts(responses: DataFrame) -> DataFrame:
    """Classify each polled request as `ok`, `empty`, `error`, or `pending` if it never got a definitive response."""
    body = F.col("body")
    element_count = F.coalesce(
        F.array_size(parse_json_records(body, "struct<>")),
        F.array_size(F.map_keys(parse_json_map(body))),
    )
    is_pending = (F.col("attempt") < MAX_ATTEMPTS) & (F.col("status") == HTTP_ACCEPTED)
    requests = (
        responses.withColumn("size", F.when(F.col("status") == HTTP_OK, element_count))
        .groupBy(*PAGE_KEY)
        .agg(
            F.min(
                F.when(is_definitive_response(), F.struct("attempt", "status", "size"))
            ).alias("answer"),
            F.collect_set(F.when(is_pending, F.col("attempt"))).alias("waits"),
        )
    )
    return requests.selectExpr(
        *PAGE_KEY,
        """CASE WHEN answer IS NULL THEN 'pending' WHEN answer.size > 0 THEN 'ok'
                WHEN answer.size = 0 THEN 'empty' ELSE 'error' END AS outcome""",
        "answer.attempt AS deciding_attempt",
        "answer.status",
        "bigint(size(filter(waits, wait -> answer IS NULL OR wait < answer.attempt))) AS n_waits",
    )


def page_completeness(responses: DataFrame, forks: DataFrame) -> DataFrame:
    """Return the last readable page of each paginated listing and whether the listing is complete.

    Forks are sorted newest first, so a fork listing is also complete once it reaches a record older than
    the cursor, which is the latest timestamp already stored or read by an earlier load.
    """
    pages = get_reachable_pages(
        responses.filter(F.col("resource").isin(*PAGED_RESOURCES))
    )
    readable_page = F.when(F.col("n_records").isNotNull(), F.col("page"))
    listings = pages.groupBy(*LISTING_KEY).agg(
        F.coalesce(F.max(readable_page), F.lit(0)).alias("last_page"),
        F.coalesce(F.sum("n_records"), F.lit(0)).alias("n_records"),
        F.bool_or(F.col("state") == "short").alias("ended"),
        F.max("newest").alias("newest"),
        F.max_by("last_time", readable_page).alias("last_time"),
    )
    prior_loads_window = (
        Window.partitionBy("repo", "resource")
        .orderBy("load_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cursor = F.coalesce(
        F.greatest("saved_cursor", F.max("newest").over(prior_loads_window)),
        F.lit(INITIAL_CURSOR),
    )
    is_caught_up = F.coalesce(
        (F.col("resource") == "forks") & (F.col("last_time") < cursor), F.lit(False)
    )
    return listings.join(
        get_saved_cursors(forks, "created_at", ["repo"]), "repo", "left"
    ).select(
        *LISTING_KEY,
        "last_page",
        "n_records",
        (F.col("ended") | is_caught_up).alias("complete"),
    )


def request_quota_report(responses: DataFrame) -> DataFrame:
    """Count the requests per load and resource, broken down by response status."""
    requests = responses.select(
        *REQUEST_KEY, "status", F.octet_length("body").alias("n_bytes")
    ).dropDuplicates(REQUEST_KEY)
    status = F.col("status")
    return requests.groupBy("load_id", "resource").agg(
        F.count("*").alias("n_requests"),
        F.count_distinct("repo").alias("n_repos"),
        F.count_if(status == HTTP_OK).alias("n_ok"),
        F.count_if(status == HTTP_ACCEPTED).alias("n_waiting"),
        F.count_if(status.isin(*RATE_LIMIT_STATUS_CODES)).alias("n_limited"),
        F.count_if(status.isNull()).alias("n_lost"),
        F.count_if(
            ~status.isin(HTTP_OK, HTTP_ACCEPTED, *RATE_LIMIT_STATUS_CODES)
        ).alias("n_other"),
        F.coalesce(F.sum("n_bytes"), F.lit(0)).alias("body_bytes"),
    )


def write_json_responses(responses: DataFrame, path: str) -> None:
    """Write responses as JSON Lines to a new folder. Each body is a single string field, so it is preserved as is."""
    responses.write.json(path, timestampFormat=JSON_TIME_FORMAT)


def read_json_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read responses from JSON Lines files, keeping the text of malformed lines in `_corrupt_record`."""
    return spark.read.schema(SCHEMAS["responses"] + ", _corrupt_record string").json(
        path
    )


def read_record_files(
    spark: SparkSession, path: str, resource: Resource, quarantine_table: Table
) -> DataFrame:
    """Read a resource's records from a folder of JSON response files.

    Malformed lines and responses with truncated or non-array bodies are written to `quarantine_table`.
    """
    responses = read_json_responses(spark, path)
    is_successful = (F.col("resource") == resource.name) & (F.col("status") == HTTP_OK)
    is_unparseable = parse_body_records(
        build_record_schema(resource.columns[resource.key])
    ).isNull()
    quarantine_table.replace(
        responses.filter(
            F.col("_corrupt_record").isNotNull() | (is_successful & is_unparseable)
        )
    )
    return explode_records(
        filter_successful_responses(responses, resource.name), resource
    ).drop("resource")


def run_scan_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Scan a folder's responses for records and write failures to the `failed_responses` audit table."""
    return scan_responses(
        read_table(spark, folder, "responses"),
        create_scratch_warehouse(spark).audit("failed_responses"),
    )


def run_resolve_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of each polled request in a folder's responses."""
    return resolve_attempts(read_table(spark, folder, "responses"))


def run_page_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Check which of a folder's listings are complete."""
    return page_completeness(
        read_table(spark, folder, "responses"), read_table(spark, folder, "forks")
    )


def run_request_quota_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report request quota usage for a folder's loads."""
    return request_quota_report(read_table(spark, folder, "responses"))


def run_read_commit_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export the successful commit pages as JSON files and read the commits back."""
    warehouse = create_scratch_warehouse(spark)
    path = f"{warehouse.root}/landing/commits"
    pages = read_table(spark, folder, "responses").filter(
        (F.col("resource") == "commits") & (F.col("status") == HTTP_OK)
    )
    write_json_responses(deduplicate_responses(pages), path)
    return read_record_files(
        spark, path, COMMITS, warehouse.audit("broken_commit_pages")
    )


def run_overview_records(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the repository overview counters from a folder's responses, including those already stored."""
    return extract_overview_records(read_table(spark, folder, "responses"))


def run_star_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return all landed stars as flattened records, without cursor filtering."""
    return _read_declared_columns(spark, folder, STARGAZERS)


def run_commit_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return all landed commits as flattened records, without cursor filtering."""
    return _read_declared_columns(spark, folder, COMMITS)


def run_contributor_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the landed contributors from all pages of all listings."""
    return _read_declared_columns(spark, folder, CONTRIBUTORS)


def run_weekly_activity_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return all landed weekly commit statistics, with each week's UTC start date."""
    return _read_declared_columns(spark, folder, COMMIT_ACTIVITY)


def _read_declared_columns(
    spark: SparkSession, folder: str, resource: Resource
) -> DataFrame:
    return extract_landed_records(
        read_table(spark, folder, "responses"), resource
    ).drop("resource", "json")
