"""Clean up superseded versions written by the current run of a long-running job."""

from collections import deque
from collections.abc import Iterable

from townledger.errors import check_count
from townledger.sources.folders import Folder


class RetentionPolicy:
    """Retain the paths referenced by this run's last ``keep_commits`` commits.

    Paths written by other runs are never deleted.
    """

    def __init__(self, root: Folder, keep_commits: int):
        check_count("the commits to keep", keep_commits)
        self._root = root
        self._recent: deque[set[str]] = deque(maxlen=keep_commits)
        self._own: set[str] = set()

    def after_commit(
        self, created_paths: Iterable[str], referenced_paths: Iterable[str]
    ) -> None:
        """Record the paths a commit created and references, then delete expired paths."""
        self._own.update(created_paths)
        self._recent.append(set(referenced_paths))
        for path in self._own.difference(*self._recent):
            self._root.remove(path)
            self._own.remove(path)
