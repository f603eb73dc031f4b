"""Extract records from landed API responses.

A collector lands one row per request attempt, with the HTTP status and the body as a string. Failed and
malformed responses produce no records and raise no error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.functions.calendar import epoch_to_date_label, truncate_time
from repotide.functions.parsing import (
    allow_duplicate_json_keys,
    parse_json_map,
    parse_json_record,
    parse_json_records,
    parse_json_array,
    quote_json_numbers,
    whole_number,
)
from repotide.operators.bloom import might_match
from repotide.operators.windows import first_per_key
from repotide.session import materialize
from repotide.sources.resources import (
    COMMIT_ACTIVITY,
    CONTRIBUTORS,
    EVENT_LOGS,
    MAX_ATTEMPTS,
    REPO_OVERVIEW,
    Field,
    Resource,
    build_record_schema,
)

# A listing is the set of pages for one repository, resource and load. Each page may have several attempts.
LISTING_KEY = ["repo", "resource", "load_id"]
PAGE_KEY = [*LISTING_KEY, "page"]
REQUEST_KEY = [*PAGE_KEY, "attempt"]

HTTP_OK = 200
HTTP_ACCEPTED = 202

EVENT_TIME_FIELDS = {log.name: log.columns[log.cursor] for log in EVENT_LOGS}


def filter_successful_responses(
    responses: DataFrame, *resource_names: str
) -> DataFrame:
    """Return the request key and body of each HTTP 200 response for the given resources."""
    return responses.filter(
        F.col("resource").isin(*resource_names) & (F.col("status") == HTTP_OK)
    ).select(*REQUEST_KEY, "body")


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by request key, shuffling only the bodies of possible duplicates."""
    is_possible_duplicate = might_match(
        materialize(responses.groupBy(*REQUEST_KEY).count().filter("count > 1")),
        REQUEST_KEY,
    )
    return responses.filter(~is_possible_duplicate).unionByName(
        responses.filter(is_possible_duplicate).dropDuplicates(REQUEST_KEY)
    )


def with_marked_bodies(responses: DataFrame) -> DataFrame:
    """Quote numbers in `body` and allow duplicate keys, so parsing preserves every field and numeric literal."""
    allow_duplicate_json_keys(responses.sparkSession)
    return responses.withColumn("body", quote_json_numbers(F.col("body")))


def is_definitive_response() -> Column:
    """Return whether a response is within the attempt limit and not HTTP 202. A page uses its first such attempt."""
    return (F.col("attempt") < MAX_ATTEMPTS) & ~F.col("status").eqNullSafe(
        HTTP_ACCEPTED
    )


def parse_body_records(record_schema: str) -> Column:
    """Parse any resource's `body` into an array of records; null if the request failed or the body is malformed."""
    body = F.col("body")
    singleton_array = F.when(
        F.size(parse_json_map(body)) > 0,
        F.array(parse_json_record(body, record_schema)),
    )
    records = F.when(
        F.col("resource") == REPO_OVERVIEW.name, singleton_array
    ).otherwise(parse_json_records(body, record_schema))
    return F.when(F.col("status") == HTTP_OK, records)


def field_by_resource(record: Column, fields: dict[str, Field]) -> Column:
    """Extract the field that `fields` specifies for the row's resource; null for other resources."""
    return F.coalesce(
        *[
            F.when(F.col("resource") == name, field.read(record))
            for name, field in fields.items()
        ]
    )


def explode_records(responses: DataFrame, resource: Resource) -> DataFrame:
    """Explode `body` into one row per record, with the other input columns, `record_index` and the declared columns.

    Open resources also include the full record in the variant column `json`. Commit activity also includes
    each week's date as `week_start`.
    """
    passthrough_columns = [name for name in responses.columns if name != "body"]
    numbers_quoted = resource.open or bool(resource.hinted)
    if numbers_quoted:
        responses = with_marked_bodies(responses)
    records = parse_json_records(
        F.col("body"), build_record_schema(*resource.columns.values())
    )
    if resource.open:
        variants = parse_json_array(F.col("body"))
        pairs = F.zip_with(
            records,
            variants,
            lambda record, variant: F.struct(
                record.alias("_record"), variant.alias("json")
            ),
        )
        exploded = responses.select(
            *passthrough_columns, F.posexplode(pairs)
        ).selectExpr(*passthrough_columns, "pos AS record_index", "col.*")
    else:
        exploded = responses.select(
            *passthrough_columns, F.posexplode(records).alias("record_index", "_record")
        )
    columns = {
        name: field.read(F.col("_record"), numbers_quoted)
        for name, field in resource.columns.items()
    }
    exploded = exploded.withColumns(
        {"record_index": F.col("record_index").cast("bigint"), **columns}
    ).drop("_record")
    if resource.name == COMMIT_ACTIVITY.name:
        exploded = exploded.withColumn("week_start", epoch_to_date_label(F.col("week")))
    return exploded


def extract_landed_records(responses: DataFrame, resource: Resource) -> DataFrame:
    """Extract all records from a list resource's successful responses, across all pages and attempts."""
    return explode_records(
        deduplicate_responses(filter_successful_responses(responses, resource.name)),
        resource,
    )


def extract_overview_records(responses: DataFrame) -> DataFrame:
    """Extract one timestamped snapshot of counters per repository and load with a successful overview response.

    A missing counter defaults to 0, while an explicit null stays null. `total_commits` sums the contributions
    on the first contributors page of the same load, and is 0 if that page failed.
    """
    body = F.col("body")
    is_successful = F.col("status") == HTTP_OK
    is_overview = F.col("resource") == REPO_OVERVIEW.name
    is_contributors = (
        (F.col("resource") == CONTRIBUTORS.name)
        & F.col("repo").isNotNull()
        & F.col("load_id").isNotNull()
    )
    contributions_field = CONTRIBUTORS.columns["contributions"]
    parsed = responses.filter(
        (is_overview | is_contributors)
        & (F.col("page") == 1)
        & is_definitive_response()
    ).withColumns(
        {
            "_fields": F.when(is_successful & is_overview, parse_json_map(body)),
            "_people": F.when(
                is_successful & is_contributors,
                parse_json_records(body, build_record_schema(contributions_field)),
            ),
        }
    )

    fields = F.col("_fields")
    zero = F.lit(0).cast("bigint")
    counters = {
        name: F.when(
            F.map_contains_key(fields, field.path), whole_number(fields[field.path])
        ).when(is_overview, 0)
        for name, field in REPO_OVERVIEW.columns.items()
        if name != REPO_OVERVIEW.key
    }
    snapshot_time = F.when(F.size(fields) > 0, truncate_time("fetched_at", 1))
    total_commits = F.aggregate(
        "_people",
        zero,
        lambda acc, x: F.try_add(acc, F.coalesce(contributions_field.read(x), zero)),
    )
    columns = {
        "snapshot_date": snapshot_time,
        **counters,
        "total_commits": total_commits,
    }
    first_pages = first_per_key(
        parsed.withColumns(columns).select(*LISTING_KEY, "attempt", *columns),
        LISTING_KEY,
        ["attempt"],
    )

    # Merge each load's overview and contributors rows. Each value comes from one row and is null in the other.
    return (
        first_pages.groupBy("repo", "load_id")
        .agg(*[F.max(name).alias(name) for name in columns])
        .filter("snapshot_date IS NOT NULL")
        .withColumn("total_commits", F.coalesce("total_commits", zero))
    )
