"""A Parquet state table with idempotent batch upserts."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tagtide.folders import Folder
from tagtide.functions.clock import shifted
from tagtide.sinks.batches import read_folders
from tagtide.sinks.journal import Journal

Rewrite = Callable[[DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


def make_retention_rule(retention_s: int, time_col: str) -> Rewrite:
    """Return a rule that retains rows whose ``time_col`` is within ``retention_s`` seconds of the latest value."""
    return lambda rows: rows.filter(
        col(time_col) >= shifted(rows.agg(F.max(time_col)).scalar(), -retention_s)
    )


class _Part(NamedTuple):
    """A table subdirectory holding the batches after the previous part, up to and including ``last_batch``."""

    path: str
    last_batch: int
    size: int
    is_folded: bool


class StateTable:
    """A merge-on-read table. A journal entry tracks its active parts, so no directory listing is needed to find them.

    ``merge`` reduces each key to one row and must give the same result when applied incrementally. An upsert writes
    only its own delta. Every ``compact_every`` deltas are compacted into one part, together with each older part that
    is less than twice the total size of the parts after it. Both the number of parts and the write amplification
    therefore grow logarithmically with table size, regardless of how often the job restarts.

    A table with an ``expire`` rule stays small, so it always gets a full compaction.
    """

    compact_every = 12

    def __init__(
        self,
        folder: Folder,
        schema: str,
        merge: Rewrite = unchanged,
        expire: Rewrite = unchanged,
    ) -> None:
        self._folder = folder
        self._schema = StructType.fromDDL(schema)
        self._merge = merge
        self._expire = expire
        self._journal = Journal(folder)
        self._made_here: dict[str, Folder] = {}
        self._superseded: list[_Part] = []

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Merge a batch into the table. Batch IDs must increase, except that replaying the latest one is a no-op."""
        parts = self._parts()
        if parts and parts[-1].last_batch == batch_id:
            # Stateful streaming operators commit only when their output is read.
            changes.write.save(format="noop", mode="append")
            return
        # Exclude the previous batch from compaction so that its changes are still readable if this batch is replayed.
        retained, to_compact = self._split_for_folding(parts[:-1])
        if to_compact:
            retained.append(
                self._write(
                    self._expire(self._read(to_compact)),
                    to_compact[-1].last_batch,
                    is_folded=True,
                )
            )
        self._journal.write(
            {
                "parts": [
                    *retained,
                    *parts[-1:],
                    self._write(self._merge(changes), batch_id),
                ]
            }
        )
        if to_compact:
            self._retire(to_compact)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding batch ``before``, which must be the latest batch or later."""
        return self._read(
            [
                part
                for part in self._parts()
                if before is None or part.last_batch < before
            ]
        )

    def changes(self, batch_id: int) -> DataFrame:
        """Read the delta of one of the last two batches. The result is empty for the ID preceding the first batch."""
        return self._read(
            [part for part in self._parts()[-2:] if part.last_batch == batch_id]
        )

    def next_batch_id(self) -> int:
        return max((part.last_batch for part in self._parts()), default=-1) + 1

    def _parts(self) -> list[_Part]:
        return [
            _Part(*part) for part in (self._journal.read() or {"parts": []})["parts"]
        ]

    def _read(self, parts: list[_Part]) -> DataFrame:
        rows = read_folders(
            self._folder.spark,
            [f"{self._folder.path}/{part.path}" for part in parts],
            self._schema,
        )
        return self._merge(rows) if len(parts) > 1 else rows

    def _write(
        self, rows: DataFrame, last_batch: int, is_folded: bool = False
    ) -> _Part:
        folder = (
            self._journal.own_folder() / f"through-{last_batch}-{uuid.uuid4().hex[:8]}"
        )
        rows.select(self._schema.names).write.parquet(folder.path)
        path = folder.path.removeprefix(f"{self._folder.path}/")
        self._made_here[path] = folder
        return _Part(path, last_batch, folder.size(), is_folded)

    def _split_for_folding(self, parts: list[_Part]) -> tuple[list[_Part], list[_Part]]:
        """Split ``parts`` into the older parts to retain and the newer parts to compact, if any."""
        split_idx = sum(part.is_folded for part in parts)
        if len(parts) - split_idx < self.compact_every:
            return parts, []
        has_expiry = self._expire is not unchanged
        while split_idx and (
            has_expiry
            or parts[split_idx - 1].size < 2 * sum(p.size for p in parts[split_idx:])
        ):
            split_idx -= 1
        return parts[:split_idx], parts[split_idx:]

    def _retire(self, parts: list[_Part]) -> None:
        """Delete this run's parts superseded by the previous compaction. Defer ``parts``, which may still be in use."""
        for part in self._superseded:
            if folder := self._made_here.pop(part.path, None):
                folder.remove()
        self._superseded = parts
