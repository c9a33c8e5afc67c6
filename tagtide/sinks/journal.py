"""A single-writer metadata journal with atomic updates and lookups that stay cheap as the number of runs grows."""

import json
from bisect import bisect_left

from tagtide.folders import Folder

_MAX_RETAINED_ENTRIES = 3


class Journal:
    """A log stored as ``run=<number>/journal/entry=<number>``. The latest entry of the latest run is the current one.

    Each writer starts its own run and deletes only its own old entries. Run numbers are contiguous, so the latest run
    is found by binary search rather than by a directory listing.
    """

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._known_runs = 0
        self._own_run: int | None = None
        self._own_entries = 0

    def read(self) -> dict | None:
        """Return the latest entry, or None if the journal is empty."""
        for run in reversed(range(self._count_runs())):
            journal_dir = self._run_folder(run) / "journal"
            if entry_ids := journal_dir.partition_values("entry"):
                return json.loads(
                    (journal_dir / f"entry={max(map(int, entry_ids))}").read_text()
                )
        return None

    def write(self, entry: dict) -> None:
        journal_dir = self.own_folder() / "journal"
        (journal_dir / f"entry={self._own_entries}").write_text(json.dumps(entry))
        if self._own_entries >= _MAX_RETAINED_ENTRIES:
            (
                journal_dir / f"entry={self._own_entries - _MAX_RETAINED_ENTRIES}"
            ).remove()
        self._own_entries += 1

    def own_folder(self) -> Folder:
        """Return this writer's run directory, starting a new run unless it already owns the latest one."""
        run_count = self._count_runs()
        if self._own_run != run_count - 1:
            self._own_run, self._own_entries = run_count, 0
            self._run_folder(run_count).create()
        return self._run_folder(self._own_run)

    def _run_folder(self, run: int) -> Folder:
        return self._folder / f"run={run}"

    def _count_runs(self) -> int:
        low, step = self._known_runs, 1
        while self._run_folder(low + step - 1).exists():
            low, step = low + step, step * 2
        candidates = range(low, low + step - 1)
        self._known_runs = low + bisect_left(
            candidates, True, key=lambda run: not self._run_folder(run).exists()
        )
        return self._known_runs
