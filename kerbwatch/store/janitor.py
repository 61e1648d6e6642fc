"""Cleanup of stale files written by a long-running job."""

import time
from collections import defaultdict
from collections.abc import Collection
from datetime import timedelta

from kerbwatch.sources.folders import HadoopFolder


class StalePathCleaner:
    """Deletes paths that have been unused for ``grace_period``, so in-flight reads can finish.

    Only paths created by the current run are tracked, and only in memory, so no file,
    argument or setting can cause it to delete anything else.
    """

    def __init__(self, grace_period: timedelta) -> None:
        self._grace = grace_period.total_seconds()
        self._unused_since: defaultdict[str, dict[str, float | None]] = defaultdict(
            dict
        )

    def note(self, folder: HadoopFolder, *created_paths: str) -> None:
        """Register newly created paths in ``folder`` for later cleanup."""
        self._unused_since[folder.path] |= dict.fromkeys(created_paths)

    def tidy(self, folder: HadoopFolder, active_paths: Collection[str]) -> None:
        """Start the grace period for newly unused paths and delete those that have expired."""
        unused_since = self._unused_since[folder.path]
        now = time.monotonic()
        for path in [path for path in unused_since if path not in active_paths]:
            if unused_since[path] is None:
                unused_since[path] = now
            elif now - unused_since[path] >= self._grace:
                folder.remove(path)
                del unused_since[path]
