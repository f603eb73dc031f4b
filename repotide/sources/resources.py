"""Definitions and column mappings for the six API resources collected for each repository."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from repotide.functions.identifiers import SEPARATOR, is_plain_name
from repotide.functions.parsing import (
    NUMBER_MARKER,
    parse_iso_date,
    iso_instant,
    unquote_json_numbers,
    whole_number,
)
from repotide.operators.nested import variant_column_name

# API request settings: records per page, polling attempts per request and the initial cursor value.
PAGE_SIZE = 100
MAX_ATTEMPTS = 10
INITIAL_CURSOR = datetime(2021, 10, 1, tzinfo=UTC)

HINT_TYPES = ("string", "bigint", "double", "boolean", "date", "timestamp")

# Columns reserved for record provenance or for the loader's internal use.
_RESERVED_COLUMNS = (
    "repo",
    "resource",
    "load_id",
    "page",
    "attempt",
    "record_index",
    "json",
    "cursor",
    "week_start",
)


@dataclass(frozen=True)
class Field:
    """A column's dot-separated path in the source record, and its data type.

    If `misfits` is set, the column instead holds the raw text of values that cannot be converted to that type.
    """

    path: str
    data_type: str = "string"
    misfits: bool = False

    def read(self, record: Column, numbers_quoted: bool = False) -> Column:
        """Extract the typed value from a struct parsed with `build_record_schema`; null if missing or invalid.

        Set `numbers_quoted` if the JSON was preprocessed with `quote_json_numbers`. Without that step, a
        `double` accepts digits only.
        """
        raw = reduce(Column.getField, self.path.split("."), record)
        text = unquote_json_numbers(raw) if numbers_quoted else raw
        match self.data_type:
            case "bigint":
                value = whole_number(text)
            case "double":
                value = F.when(raw.rlike(rf"^{NUMBER_MARKER}|^\d+\z"), text).try_cast(
                    "double"
                )
            case "boolean":
                value = F.when(text.isin("true", "false"), text == "true")
            case "date":
                value = parse_iso_date(text)
            case "timestamp":
                value = iso_instant(text)
            case _:
                value = text
        return F.when(value.isNull(), text) if self.misfits else value


def build_record_schema(*fields: Field) -> str:
    """Build the DDL string for a struct containing only the given fields.

    Every leaf is parsed as a string and cast afterwards, so a malformed value does not affect other fields.
    """
    subfields_by_key: dict[str, list[Field]] = {}
    for field in fields:
        key, _, subpath = field.path.partition(".")
        subfields_by_key.setdefault(key, []).extend([Field(subpath)] if subpath else [])
    field_definitions = (
        f"`{key}`: {build_record_schema(*subfields) if subfields else 'string'}"
        for key, subfields in subfields_by_key.items()
    )
    return f"struct<{', '.join(field_definitions)}>"


@dataclass(frozen=True)
class Resource:
    """An API resource and its declared columns.

    `key` identifies a record. A resource with a `cursor` is an event log, appended incrementally using that
    timestamp column. An `open` resource also retains all undeclared fields.
    """

    name: str
    columns: Mapping[str, Field]
    key: str
    cursor: str | None = None
    paged: bool = True
    open: bool = False
    hinted: tuple[str, ...] = ()

    def with_hints(self, hints: Mapping[str, str]) -> Resource:
        """Return a copy with each hinted column declared as one of `HINT_TYPES`, overriding type inference.

        A `string` accepts any value and stores objects and arrays as JSON. For other types, values that fail
        conversion are stored as text in `<column>__v_string`. The key and the cursor determine which records
        are loaded, so their types cannot be overridden.
        """
        hinted_columns = {}
        for name, data_type in hints.items():
            if data_type not in HINT_TYPES or not all(
                map(is_plain_name, name.split(SEPARATOR))
            ):
                raise ValueError(
                    f"{self.name}.{name}: a hint needs a snake-case column and a type of {HINT_TYPES}"
                )
            if (
                name in (self.key, self.cursor, *_RESERVED_COLUMNS)
                or self.name == REPO_OVERVIEW.name
            ):
                raise ValueError(f"{self.name}.{name} has a fixed type")
            path = (
                self.columns[name].path
                if name in self.columns
                else name.replace(SEPARATOR, ".")
            )
            hinted_columns[name] = Field(path, data_type)
            if data_type != "string":
                hinted_columns[variant_column_name(name, "string")] = Field(
                    path, data_type, misfits=True
                )
        columns = {**self.columns, **hinted_columns}
        paths = {field.path for field in columns.values()}
        if any(child.startswith(f"{parent}.") for parent in paths for child in paths):
            raise ValueError(
                f"{self.name}: an object and a field inside it cannot both be declared"
            )
        return replace(self, columns=columns, hinted=tuple(hinted_columns))

    def only(self, *names: str) -> Resource:
        """Return a copy restricted to the given columns, so that parsing skips all other fields."""
        return replace(
            self, columns={name: self.columns[name] for name in names}, open=False
        )


REPO_OVERVIEW = Resource(
    "repo_overview",
    {
        "full_name": Field("full_name"),
        "stars": Field("stargazers_count", "bigint"),
        "forks": Field("forks_count", "bigint"),
        "watchers": Field("watchers_count", "bigint"),
        "open_issues": Field("open_issues_count", "bigint"),
        "size_kb": Field("size", "bigint"),
    },
    key="full_name",
    paged=False,
)

FORKS = Resource(
    "forks",
    {
        "id": Field("id", "bigint"),
        "created_at": Field("created_at", "timestamp"),
        # Declared as strings: `license` can be an object or a string, and `mirror_url` is nearly always null.
        "license": Field("license"),
        "mirror_url": Field("mirror_url"),
    },
    key="id",
    cursor="created_at",
    open=True,
)

STARGAZERS = Resource(
    "stargazers",
    {
        "starred_at": Field("starred_at", "timestamp"),
        "user_id": Field("user.id", "bigint"),
        "user_login": Field("user.login"),
        "user_avatar_url": Field("user.avatar_url"),
        "user_html_url": Field("user.html_url"),
    },
    key="user_id",
    cursor="starred_at",
)

CONTRIBUTORS = Resource(
    "contributors",
    {
        "id": Field("id", "bigint"),
        "login": Field("login"),
        "avatar_url": Field("avatar_url"),
        "html_url": Field("html_url"),
        "contributions": Field("contributions", "bigint"),
    },
    key="id",
    open=True,
)

COMMIT_ACTIVITY = Resource(
    "commit_activity",
    {"week": Field("week", "bigint"), "total": Field("total", "bigint")},
    key="week",
    paged=False,
    open=True,
)

COMMITS = Resource(
    "commits",
    {
        "sha": Field("sha"),
        "author_date": Field("commit.author.date", "timestamp"),
        "author_name": Field("commit.author.name"),
        "author_email": Field("commit.author.email"),
        "message": Field("commit.message"),
        "committer_date": Field("commit.committer.date", "timestamp"),
        "committer_name": Field("commit.committer.name"),
        "html_url": Field("html_url"),
        "login": Field("author.login"),
        "author_id": Field("author.id", "bigint"),
    },
    key="sha",
    cursor="author_date",
)

RESOURCES = {
    resource.name: resource
    for resource in (
        REPO_OVERVIEW,
        FORKS,
        STARGAZERS,
        CONTRIBUTORS,
        COMMIT_ACTIVITY,
        COMMITS,
    )
}
EVENT_LOGS = tuple(resource for resource in RESOURCES.values() if resource.cursor)
OPEN_RESOURCES = tuple(name for name, resource in RESOURCES.items() if resource.open)
PAGED_RESOURCES = tuple(name for name, resource in RESOURCES.items() if resource.paged)
