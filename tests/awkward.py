"""Small synthetic test tables with frequent ties, nulls, duplicates and malformed responses.

Values are sampled from small pools to force collisions. Timestamps fall on or near the boundaries the jobs
depend on: the initial cursor, the ends of days, weeks and years, and gaps of an hour, a day or a week.
"""

from __future__ import annotations

import json
import random
from datetime import timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from repotide.sources.resources import RESOURCES
from repotide.sources.schemas import SCHEMAS
from tests.support import parse_timestamp

FORK_PAYLOADS = (
    "record_id bigint, repo string, load_id bigint, id bigint, full_name string, description string, "
    "created_at timestamp, pushed_at timestamp, size bigint, stargazers_count bigint, archived boolean, "
    "mirror_url string, owner struct<id bigint, login string, type string>, "
    "license struct<key string, name string>, security struct<scanning struct<status string>>, "
    "topics array<string>, custom_properties array<struct<name string, choices array<string>>>"
)

REPOS = ["a/a", "A/a", "b/b", "ü/～", "ü/\U0001f600", ""]
_TEXTS = ["", " ", "ann", "Ann", 'say "hi"\n', "ムヮ", "\U0001f600"]
_ANCHOR_DATES = [
    "2021-10-01",
    "2023-12-31",
    "2024-02-29",
    "2025-06-01",
    "2025-11-01",
    "2025-12-01",
]
_OFFSET_SECONDS = [
    0,
    0,
    0,
    -0.000001,
    0.000001,
    0.5,
    3600,
    3600.000001,
    86400,
    86400.000001,
    -604800,
    604800,
]


class _RowGenerator(random.Random):
    def maybe(self, values):
        return None if self.random() < 0.12 else self.choice(values)

    def time(self, anchor_dates=_ANCHOR_DATES):
        return parse_timestamp(self.choice(anchor_dates)) + timedelta(
            seconds=self.choice(_OFFSET_SECONDS)
        )

    def stored_time(self, repo):
        """Return a nullable timestamp. Some repos end early, so incoming records fall on both sides of their cursor."""
        return self.maybe(
            [self.time(_ANCHOR_DATES[: len(_ANCHOR_DATES) - REPOS.index(repo)])]
        )

    def time_text(self):
        tz = timezone(timedelta(minutes=self.choice([0, 0, 330, -480])))
        iso_timestamp = self.time().astimezone(tz).isoformat().replace("+00:00", "Z")
        return self.maybe(
            [iso_timestamp] * 12 + ["", "unknown", "2024-02-30T00:00:00Z", "2024-01-01"]
        )

    def account(self):
        return self.maybe([1, 1, 1, 2, 3, 4, 5, -6, 2**40, self.randrange(30)])

    def sparse(self, **fields):
        return {key: value for key, value in fields.items() if self.random() > 0.08}

    def person(self):
        return self.maybe(
            [self.sparse(id=self.account(), login=self.maybe(_TEXTS), type="User")] * 8
            + [{}]
        )

    def texts(self):
        return self.maybe([[self.maybe(_TEXTS) for _ in range(self.randrange(3))]])

    def record(self, resource):
        if resource == "stargazers":
            return self.sparse(starred_at=self.time_text(), user=self.person())
        if resource == "commits":
            author = self.sparse(
                name=self.maybe(_TEXTS), email=self.maybe(_TEXTS), date=self.time_text()
            )
            commit = self.sparse(
                message=self.maybe(_TEXTS),
                author=author,
                committer={"date": self.time_text()},
            )
            return self.sparse(
                sha=self.maybe("abcdefghijkA"), author=self.person(), commit=commit
            )
        if resource == "forks":
            return self.sparse(
                id=self.account(),
                created_at=self.time_text(),
                owner=self.person(),
                full_name=self.maybe(_TEXTS),
                license=self.maybe([{"name": "N", "key": "k"}, "k", 7, [True]]),
                mirror_url=self.maybe(["", False]),
                size=self.maybe([12, -3, 12.0, 0.5, "012", "-4", "", "large"]),
                has_downloads=self.maybe([True, False]),
                topics=self.texts(),
            )
        if resource == "commit_activity":
            days = [self.maybe([0, 1, -1, 5]) for _ in range(self.choice([0, 7, 8]))]
            return self.sparse(
                week=self.maybe([-1, 1703980800]),
                total=self.maybe([0, 4]),
                days=self.maybe([days]),
            )
        return self.sparse(
            id=self.account(),
            login=self.maybe(_TEXTS),
            contributions=self.maybe([0, 1, 2, 9]),
        )

    def body(self, resource, page):
        if resource == "repo_overview":
            payload = self.sparse(
                full_name="x", stargazers_count=self.maybe([3]), size=self.maybe([0, 8])
            )
        else:
            page_size = self.choice(
                [100, 100, 101, 99, 3, 1, 0] if page < 3 else [0, 2, 100]
            )
            payload = [
                self.record(resource) if self.random() > 0.01 else self.maybe([5])
                for _ in range(page_size)
            ]
        text = json.dumps(
            payload, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )
        invalid_bodies = [
            None,
            "",
            "{}",
            "null",
            '{"message": "no"}',
            "<html>",
            text[:-1],
            text + "]",
            text + " x",
        ]
        return text if self.random() < 0.85 else self.choice(invalid_bodies)

    def responses(self):
        for repo in REPOS[1:]:
            for resource in [*RESOURCES, "unheard_of"]:
                for load_id in self.sample([4, 5, 6, 7], 3):
                    for page in [
                        page
                        for page in (0, 1, 2, 3)
                        if self.random() < (0.9 if page else 0.1)
                    ]:
                        for attempt in self.choice(
                            [[0], [0], [0], [0, 1], [3, 9, 10], [10]]
                        ):
                            row = {
                                "repo": repo,
                                "resource": resource,
                                "load_id": load_id + 10 * (resource not in RESOURCES),
                                "page": page,
                                "attempt": attempt,
                                "status": self.choice(
                                    [200] * 24
                                    + [202, 202, 202, 204, 403, 429, 500, None]
                                ),
                                "fetched_at": self.time(),
                                "body": self.body(resource, page),
                            }
                            yield from [row] * self.choice([1, 1, 2])

    def stored(self, count, generate_fields):
        for _ in range(count):
            repo = self.choice(REPOS[:-1])
            yield from [
                {"repo": repo, "_load_id": self.randrange(6), **generate_fields(repo)}
            ] * self.choice([1, 1, 1, 3])


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    generator = _RowGenerator(seed)
    maybe = generator.maybe
    emails = ["", "  ", "a@x", " A@X ", "b@x", "c@x", "d@x", "\te@x", "é@x", "É@x"]
    week_timestamps = [int(generator.time().timestamp()) for _ in range(8)]
    return {
        "responses": list(generator.responses()),
        "stargazers": list(
            generator.stored(
                150,
                lambda repo: {
                    "starred_at": generator.stored_time(repo),
                    "user_id": generator.account(),
                    "user_login": maybe(_TEXTS),
                },
            )
        ),
        "forks": list(
            generator.stored(
                120,
                lambda repo: {
                    "id": generator.account(),
                    "created_at": generator.stored_time(repo),
                    "owner__id": generator.account(),
                    "owner__login": maybe(_TEXTS),
                    "full_name": maybe([*REPOS[1:], "c/c", "d/d"]),
                    "size": maybe([1, 2]),
                    "stargazers_count": maybe([1, 2]),
                },
            )
        ),
        "commits": list(
            generator.stored(
                120,
                lambda repo: {
                    "sha": generator.choice("abcdefgh"),
                    "author_date": generator.stored_time(repo),
                    "committer_date": generator.stored_time(repo),
                    "author_name": maybe(_TEXTS),
                    "author_email": (
                        maybe(emails) if generator.random() < 0.15 else None
                    ),
                    "login": maybe(_TEXTS),
                    "author_id": generator.account(),
                },
            )
        ),
        "contributors": list(
            generator.stored(
                400,
                lambda repo: {
                    "id": generator.account(),
                    "login": maybe(_TEXTS),
                    "contributions": maybe([-1, 0, 1, 2, 9]),
                },
            )
        ),
        "commit_activity": [
            {
                "_row_id": str(row_id),
                "repo": REPOS[row_id % 4],
                "week": maybe(week_timestamps),
                "total": maybe([7, 7, 0, -2]),
                "week_start": maybe(["2023-12-31", "2024-01-07", "", "soon/%"]),
                "_load_id": generator.randrange(6),
            }
            for row_id in range(60)
        ],
        "commit_activity__days": [
            {
                "_parent_id": str(parent_id),
                "repo": (
                    REPOS[parent_id % 4]
                    if generator.random() < 0.9
                    else generator.choice(REPOS)
                ),
                "_list_idx": index,
                "value": 1 if generator.random() < 0.9 else maybe([0, -1, 6]),
                "_load_id": generator.randrange(6),
            }
            for parent_id in range(5, 65)
            for index in generator.choice(
                [range(7)] * 6 + [range(8), range(-1, 6), [2**40]]
            )
        ],
        "repo_overview": [
            row
            for repo in REPOS[:-1]
            for load_id in generator.sample(range(-30, 6), generator.choice([1, 30]))
            for row in [
                {
                    "repo": repo,
                    "snapshot_date": generator.time(),
                    "stars": maybe([1, 1, 1, 2]),
                    "forks": maybe([3]),
                    "total_commits": 0,
                    "_load_id": load_id,
                }
            ]
            * generator.choice([1, 2])
        ],
        "fork_payloads": [
            {
                "record_id": record_id,
                "repo": (repo := generator.choice(REPOS)),
                "load_id": generator.choice([2, 6, 7]),
                "id": generator.account(),
                "created_at": generator.stored_time(repo),
                "size": maybe([1, 2]),
                "owner": generator.person(),
                "license": maybe([{"key": "k", "name": maybe(["N"])}]),
                "security": maybe([{"scanning": maybe([{"status": "on"}])}]),
                "topics": generator.texts(),
                "custom_properties": maybe(
                    [
                        [],
                        [maybe([{"name": maybe(_TEXTS), "choices": generator.texts()}])]
                        * 2,
                    ]
                ),
            }
            for record_id in range(200)
        ],
    }


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table to `<table>.parquet`. Requires an active Spark session to parse the schemas."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(name, FORK_PAYLOADS)))
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)
