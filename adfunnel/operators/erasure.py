"""Erasing people from an event log on request."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame

from adfunnel.sources.facttable import ManifestTable


class Erased(NamedTuple):
    """What an erasure did: rows removed, and the files that still hold them until they are deleted."""
    rows: int
    superseded: list[str]


def without_users(log: DataFrame, requests: DataFrame) -> DataFrame:
    """``log`` without the rows of the user ids in ``requests`` (column ``uid``), and without rows that
    have no user id but lie in one of those users' sessions. All other rows stay as often as they are."""
    requested = requests.select("uid").where("uid is not null").distinct()
    sessions = log.where("id is not null").join(requested, "uid", "left_semi").select("id").distinct()
    known = log.where("uid is not null").join(requested, "uid", "left_anti")
    unnamed = log.where("uid is null and id is not null").join(sessions, "id", "left_anti")
    return (known.select(*log.columns).unionByName(unnamed.select(*log.columns))
            .unionByName(log.where("uid is null and id is null")))


def erase_users(log: ManifestTable, requests: DataFrame) -> Erased:
    """Write the remaining log in place of the old one, in one step: a run that fails changes nothing,
    and events committed meanwhile stay. The old files aren't deleted here; the result names them."""
    old, name = log.loads(), f"remaining-{uuid.uuid4().hex}"
    before = log.read_loads(list(old))
    log.replace(without_users(before, requests), name, read=list(old))
    return Erased(before.count() - log.read_load(name).count(), [entry["path"] for entry in old.values()])
