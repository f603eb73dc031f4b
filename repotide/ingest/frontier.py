"""Restore an event log's cursors from the destination without a full scan on every hourly run."""

from __future__ import annotations

from pyspark.sql import DataFrame

from repotide.operators.incremental import (
    get_boundary_candidates,
    get_boundary_rows,
    get_saved_cursors,
)
from repotide.operators.joins import null_safe_join, union_all
from repotide.session import materialize
from repotide.sources.resources import Resource
from repotide.sources.sinks import load_replace, read_groups
from repotide.sources.warehouse import Warehouse


def restore_frontier(warehouse: Warehouse, resource: Resource) -> DataFrame:
    """Return the frontier: the distinct keys at each repository's latest stored timestamp.

    This is the only state an incremental load needs from the log. It is saved with the log version it covers,
    so the next run reads only later batches. The saved frontier is just a cache: if it is missing, or rows
    may have been deleted since it was saved, it is rebuilt from a full scan.
    """
    log = warehouse.raw(resource.name)
    cache = warehouse.frontier(resource.name)
    cached_version = cache.last_label()
    if not log.parts():
        return log.read().select("repo", resource.key, resource.cursor)
    if cached_version is None or not log.only_grew_since(cached_version):
        return _save_frontier(warehouse, resource, log.read())
    new_parts = [part for part in log.parts() if part.batch > cached_version]
    return (
        _save_frontier(warehouse, resource, cache.read(), log.read(parts=new_parts))
        if new_parts
        else cache.read()
    )


def delete_events(warehouse: Warehouse, resource: Resource, keys: DataFrame) -> None:
    """Delete events matching `keys` on `repo` and the resource key, and update the saved frontier if there is one.

    Only repositories with a deleted event at their cursor need to be rescanned.
    """
    log = warehouse.raw(resource.name)
    old_frontier = (
        restore_frontier(warehouse, resource)
        if warehouse.frontier(resource.name).version()
        else None
    )
    load_replace(log, {}, keys)
    if old_frontier is not None:
        affected_repos = materialize(
            null_safe_join(old_frontier, keys, keys.columns, "left_semi")
            .select("repo")
            .distinct()
        )
        _save_frontier(
            warehouse,
            resource,
            null_safe_join(old_frontier, affected_repos, ["repo"], "left_anti"),
            read_groups(log, affected_repos),
        )


def _save_frontier(
    warehouse: Warehouse, resource: Resource, *sources: DataFrame
) -> DataFrame:
    """Save the frontier of `sources` in one scan, deriving cursors and boundary keys from a small candidate set."""
    events = union_all(
        source.select("repo", resource.key, resource.cursor) for source in sources
    )
    candidates = materialize(get_boundary_candidates(events, resource.cursor, ["repo"]))
    cursors = get_saved_cursors(candidates, resource.cursor, ["repo"]).dropna()
    boundary_rows = get_boundary_rows(candidates, cursors, resource.cursor, ["repo"])
    return warehouse.frontier(resource.name).replace(
        boundary_rows, label=warehouse.raw(resource.name).version()
    )
