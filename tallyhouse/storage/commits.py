"""Atomic commits for Parquet directories.

Jobs never overwrite data. They write to a new directory, then create a small versioned commit
file listing the directories in the new snapshot. Readers use the latest version, so uncommitted
output from failed jobs is never visible and running queries keep their original snapshot.
"""

import json
import re
from collections.abc import Collection
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from tallyhouse.storage.files import Folder, OwnedFolder


@dataclass(frozen=True)
class Commit:
    """A committed snapshot. Version 0 is the empty state before the first commit."""

    version: int = 0
    content: dict[str, Any] = field(default_factory=dict)


class CommitLog:
    """Commit history of the table or layer under ``root``, with consecutive versions from 1."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = Folder(spark, root)
        self._folder = Folder(spark, f"{root}/_commits")
        self._spark = spark
        self._known = Commit()

    def latest(self) -> Commit:
        """Return the latest commit, using exponential search to avoid listing a long log."""
        commit = self._known
        version, step = commit.version, 1
        while step:
            if self._folder.has(_file_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != commit.version:
            commit = Commit(
                version, json.loads(self._folder.read_text(_file_name(version)))
            )
            self._known = commit
        return commit

    def new_folder(self, after: Commit) -> OwnedFolder:
        """Return a new data directory for the version following ``after``."""
        return OwnedFolder(self._spark, self._root.path, f"v{after.version + 1}")

    def folders_other_than(self, excluded: Collection[str]) -> list[str]:
        """Return the paths of all data directories whose names are not in ``excluded``."""
        data_dirs = (
            name for name in self._root.names() if re.fullmatch(r"v\d+-[0-9a-f]+", name)
        )
        return [
            f"{self._root.path}/{name}" for name in data_dirs if name not in excluded
        ]

    def publish(self, content: dict[str, Any], after: Commit) -> Commit:
        """Commit ``content`` as the next version. Raise ``FileExistsError`` if ``after`` is stale."""
        self._folder.create_text(_file_name(after.version + 1), json.dumps(content))
        return Commit(after.version + 1, content)


class MultiTableCommit:
    """Commits changes to multiple tables under one ``root`` atomically."""

    def __init__(self, spark: SparkSession, root: str, table_names: Collection[str]):
        self._log = CommitLog(spark, root)
        self._commit = self._log.latest()
        self.logs = {
            name: _StagedCommitLog(
                spark, f"{root}/{name}", Commit(**self._commit.content.get(name, {}))
            )
            for name in table_names
        }

    def publish(self) -> None:
        """Commit all changes staged in ``logs`` since the last publish."""
        table_commits = {name: asdict(log.latest()) for name, log in self.logs.items()}
        self._commit = self._log.publish(table_commits, after=self._commit)


class _StagedCommitLog(CommitLog):
    """A log that stages its latest commit in memory until a ``MultiTableCommit`` publishes it."""

    def __init__(self, spark: SparkSession, root: str, start: Commit):
        super().__init__(spark, root)
        self._known = start

    def latest(self) -> Commit:
        return self._known

    def publish(self, content: dict[str, Any], after: Commit) -> Commit:
        self._known = Commit(after.version + 1, content)
        return self._known


def _file_name(version: int) -> str:
    return f"{version:012d}.json"
