"""Fault injection: a store that simulates a writer crash during a commit."""

from __future__ import annotations

from pyspark.sql import SparkSession

from sensorfuse.sources.store import Commit, Store


class Stopped(Exception):
    """Raised to simulate a process crash."""


class CrashingStore(Store):
    """Complete ``after_commits`` commits, then crash just before publishing the next (just after, if ``published``)."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        after_commits: int = 0,
        published: bool = False,
    ) -> None:
        super().__init__(spark, path)
        self._commits_left = after_commits
        self._published = published

    def _publish(self, commit: Commit, batch_id: int | None) -> None:
        if self._commits_left or self._published:
            super()._publish(commit, batch_id)
        if not self._commits_left:
            raise Stopped
        self._commits_left -= 1
