"""Versioned directories with atomic overwrites and incremental updates.

Every write goes to a new numbered subdirectory and becomes visible only once it is committed. An interrupted job
therefore leaves the previous state readable, and a job may read the table it is overwriting. Commits are small,
consecutively numbered files, so the latest is found by binary search, with no directory listing as the log grows.
This module never deletes data; `list_superseded_paths` returns the paths that a retention policy may expire.
Concurrent writers to the same directory are not supported.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import SparkSession

from matchform.sources import folders


class Version(NamedTuple):
    """A single write: a full snapshot in some file format, a delta, or a model. `facts` holds the writer's metadata."""

    number: int
    kind: str
    path: str
    facts: Mapping


def _make_version(folder: str, number: int, kind: str, metadata: Mapping) -> Version:
    return Version(number, kind, f"{folder}/v{number:06d}-{kind}", metadata)


def commit_path(folder: str, commit_number: int) -> str:
    """Return the path of the commit file that lists the live versions as of `commit_number`."""
    return f"{folder}/_commits/{commit_number:09d}.json"


def _read_latest_commit(spark: SparkSession, folder: str) -> tuple[int, list[Version]]:
    def is_missing(commit_number: int) -> bool:
        return not folders.exists(spark, commit_path(folder, commit_number))

    upper_bound = next(1 << power for power in count() if is_missing(1 << power))
    n_commits = (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )
    entries = (
        json.loads(folders.read_text(spark, commit_path(folder, n_commits)))
        if n_commits
        else []
    )
    return n_commits, [_make_version(folder, *entry) for entry in entries]


def list_live_versions(spark: SparkSession, folder: str) -> list[Version]:
    """Return the versions referenced by the latest commit, oldest first."""
    return _read_latest_commit(spark, folder)[1]


def publish_version(
    spark: SparkSession,
    folder: str,
    kind: str,
    write_version: Callable[[Version], Mapping | None],
    base_versions: Sequence[Version] = (),
) -> None:
    """Call `write_version` to write the next version and return its metadata, then commit on top of `base_versions`."""
    n_commits, live_versions = _read_latest_commit(spark, folder)
    candidates = (
        _make_version(folder, number, kind, {})
        for number in count(live_versions[-1].number + 1 if live_versions else 1)
    )
    # Skip any directories left behind by interrupted writes.
    version = next(
        version for version in candidates if not folders.exists(spark, version.path)
    )
    version = version._replace(facts=write_version(version) or {})
    entries = [
        (number, kind, metadata)
        for number, kind, _, metadata in (*base_versions, version)
    ]
    folders.write_new_text(
        spark, commit_path(folder, n_commits + 1), json.dumps(entries)
    )


def list_superseded_paths(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of older versions that are not live, which new readers will never open."""
    live_versions = list_live_versions(spark, folder)
    name_matches = (
        re.fullmatch(r"v(\d+)-\w+", name) for name in folders.child_names(spark, folder)
    )
    older_paths = {
        f"{folder}/{m[0]}"
        for m in name_matches
        if m and live_versions and int(m[1]) < live_versions[-1].number
    }
    return sorted(older_paths - {version.path for version in live_versions})
