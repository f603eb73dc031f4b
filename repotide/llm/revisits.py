"""Reconstruct full responses from the "not modified" revisit records of a web archive.

A crawler that receives a 304 stores only headers. The payload comes from the latest earlier full response for the
same URL, provided that the validators match, and its headers are updated using HTTP cache rules (RFC 9111, 3.2).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.llm.corpus import let, materialize_to_storage
from repotide.operators.bloom import might_match
from repotide.operators.joins import null_safe_join
from repotide.operators.windows import with_running_total

# Headers that a 304 must not change: they describe the stored payload or are hop-by-hop.
PROTECTED_HEADERS = (
    "connection",
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

_URL_PATTERN = (
    r"(?s)^([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#]*@)?([^/?#]*)([^?#]*)(?:\?([^#]*))?"
)
_TRACKING_PARAM_PATTERN = r"(?i)^(?:utm_\w*|gclid|fbclid|msclkid)(?:=|$)|^$"
_DEFAULT_PORT_PATTERN = r"^(http://.*):80$|^(https://.*):443$"

# Each URL's history is sorted in blocks of 2 ** _BLOCK_BITS records.
_BLOCK_BITS = 16


def canonical_url(url: Column) -> Column:
    """Normalize a URL for use as a join key.

    Lower-cases the scheme and host, removes user info, default port, fragment and tracking parameters, and sorts
    the remaining parameters. An empty path becomes `/`. Values that are not absolute URLs are only trimmed, and
    empty values become null.
    """
    url = F.nullif(F.trim(url), F.lit(""))
    scheme, host, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in range(1, 5)
    )
    origin = F.regexp_replace(
        F.lower(F.concat(scheme, host)), _DEFAULT_PORT_PATTERN, "$1$2"
    )
    normalized_query = F.array_join(
        F.sort_array(
            F.filter(
                F.split(query, "&"), lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN)
            )
        ),
        "&",
    )
    normalized_url = F.concat_ws(
        "?",
        F.concat(origin, F.regexp_replace(path, "^$", "/")),
        F.nullif(normalized_query, F.lit("")),
    )
    return F.when(scheme != "", normalized_url).otherwise(url)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per revisit (not-modified profile or status 304) in `warc.WARC_RECORD_SCHEMA` records.

    Each row has the revisit's `record_id`, `url`, `canonical_url` and `date`, the `original_id` and `original_date`
    of the latest strictly earlier full response (status 200 and not truncated), and an `outcome`:

    * `resolved`: the ETags match under weak comparison or, if either is missing, the Last-Modified values match.
    * `unvalidated`: the revisit has no validator, so it falls back to the latest response.
    * `validator_mismatch`: the revisit refers to a version missing from the archive.
    * `no_original`: there is no earlier full response, or the revisit has no URL or date.

    The first two get the original's `status` and `payload` and the merged `headers`; the others keep their own
    status and headers, with a null payload. Timestamp ties between responses are broken by highest record id, then
    highest content hash. Duplicate revisits are preserved, and extra columns are ignored.

    The input is read once. Only URLs and timestamps are sorted, in blocks, to tolerate any skew by URL.
    A Bloom filter excludes unreferenced payloads from the shuffle.
    """
    is_not_modified = F.col("profile").endswith("/server-not-modified") | (
        F.col("status") == 304
    )
    is_revisit = F.lower("warc_type").isin("revisit", "response") & is_not_modified
    is_full_response = (
        (F.lower("warc_type") == "response")
        & (F.col("status") == 200)
        & F.isnull("truncated")
    )
    stored = materialize_to_storage(
        records.filter(is_revisit | is_full_response).select(
            F.monotonically_increasing_id().alias("number"),
            F.coalesce(is_full_response, F.lit(False)).alias("full"),
            canonical_url(F.col("url")).alias("canonical_url"),
            F.xxhash64("headers", "payload").alias("content"),
            *["record_id", "url", "date", "status", "headers", "payload"],
        )
    )
    originals = stored.filter("full").selectExpr(
        "number AS original",
        "record_id AS original_id",
        "date AS original_date",
        "status AS original_status",
        "headers AS original_headers",
        "payload",
    )
    revisits = stored.filter("NOT full").drop("payload", "content")
    revisits = materialize_to_storage(
        revisits.join(_asof_join_originals(stored), "number", "left")
    )
    joined = null_safe_join(
        revisits,
        originals.filter(might_match(revisits, ["original"])),
        ["original"],
        "left",
    )

    old_headers, new_headers = (
        F.coalesce(name, F.array()) for name in ("original_headers", "headers")
    )
    use_original = F.col("outcome").isin("resolved", "unvalidated")
    return joined.withColumn(
        "outcome", _classify_revisit(old_headers, new_headers)
    ).select(
        *[
            "record_id",
            "url",
            "canonical_url",
            "date",
            "outcome",
            "original_id",
            "original_date",
        ],
        F.when(use_original, F.col("original_status"))
        .otherwise(F.col("status"))
        .alias("status"),
        F.when(use_original, merge_headers(old_headers, new_headers))
        .otherwise(F.col("headers"))
        .alias("headers"),
        F.when(use_original, F.col("payload")).alias("payload"),
    )


def _asof_join_originals(stored: DataFrame) -> DataFrame:
    """Map each revisit's `number` to that of its `original` response with an as-of join.

    The join key is a running count of full responses per URL, which a revisit shares with the preceding response.
    """
    sort_columns = ["canonical_url", "date", "full", "record_id", "content"]
    events = (
        stored.dropna(subset=["canonical_url", "date"])
        .select("number", *sort_columns)
        .orderBy(*sort_columns)
    )
    events = events.select("number", "canonical_url", F.col("full").cast("int"))
    events = materialize_to_storage(
        events.withColumn("place", F.monotonically_increasing_id())
    )
    block = F.shiftright("place", _BLOCK_BITS)
    versioned = materialize_to_storage(
        with_running_total(
            events, "full", ["place"], "version", ["canonical_url"], block
        )
    )
    responses = versioned.filter("full = 1").selectExpr(
        "canonical_url", "version", "number AS original"
    )
    return null_safe_join(
        versioned.filter("full = 0"), responses, ["canonical_url", "version"]
    ).select("number", "original")


def get_header_value(headers: Column, name: str) -> Column:
    """Return the header's first value, or null if it is missing or blank. `name` must be lower-case."""
    return F.nullif(F.trim(F.get(_get_header_values(headers, name), 0)), F.lit(""))


def merge_headers(old: Column, new: Column) -> Column:
    """Upsert `new` headers into `old`, skipping protected and hop-by-hop updates. Retained old headers come first."""
    hop_by_hop = F.split(
        F.lower(F.trim(F.array_join(_get_header_values(new, "connection"), ","))),
        r"\s*,\s*",
    )

    def get_names(headers: Column) -> Column:
        return F.transform(headers, lambda header: F.lower(header["name"]))

    def drop_headers(headers: Column, names: Column) -> Column:
        return let(
            names,
            lambda excluded: F.filter(
                headers, lambda h: ~F.array_contains(excluded, F.lower(h["name"]))
            ),
        )

    allowed_updates = drop_headers(
        new, F.concat(F.lit(list(PROTECTED_HEADERS)), hop_by_hop)
    )
    return let(
        allowed_updates,
        lambda updates: F.concat(drop_headers(old, get_names(updates)), updates),
    )


def _get_header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: F.lower(header["name"]) == name)["value"]


def _classify_revisit(old: Column, new: Column) -> Column:
    old_etag, new_etag = (
        F.regexp_replace(get_header_value(headers, "etag"), "^W/", "")
        for headers in (old, new)
    )
    old_last_modified, new_last_modified = (
        get_header_value(headers, "last-modified") for headers in (old, new)
    )
    return (
        F.when(F.isnull("original"), "no_original")
        .when(
            F.coalesce(old_etag == new_etag, old_last_modified == new_last_modified),
            "resolved",
        )
        .when(F.isnull(new_etag) & F.isnull(new_last_modified), "unvalidated")
        .otherwise("validator_mismatch")
    )
