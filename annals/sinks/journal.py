"""Track the partitions changed by each write to a published table, for incremental catalog sync."""

import bisect
import itertools
import json
from collections.abc import Collection

from annals.sinks.hadoop import Folder
from annals.sinks.partitions import Partition


class Journal:
    """A write-ahead log with one small numbered file per write, stored next to the data. Inactive until started.

    Each entry precedes its write. It may list a partition that a failed write left unchanged, but a crash
    between writing and publishing never loses a change. A write whose partitions are not known in advance
    logs a pending entry, then resolves it with a second entry on success.
    """

    def __init__(self, folder: Folder):
        self._folder = folder

    def length(self) -> int:
        """Return the entry count using exponential search, which relies on entries being numbered without gaps."""

        def is_missing(position: int) -> bool:
            return not self._folder.exists(_name(position))

        upper_bound = next(
            filter(is_missing, ((1 << power) - 1 for power in itertools.count()))
        )
        return bisect.bisect_left(
            range(upper_bound), True, upper_bound // 2, key=is_missing
        )

    def start(self) -> int:
        """Enable journaling for subsequent writes and return the position of the next entry."""
        return self.length() or self._add(0, None)

    def record(self, partitions: Collection[Partition] | None) -> None:
        """Log a write. Pass None if its partitions are not known in advance."""
        if position := self.length():
            self._add(position, None if partitions is None else list(partitions))

    def settle(self, partitions: Collection[Partition]) -> None:
        """Resolve the last logged write with the partitions it actually changed."""
        if position := self.length():
            self._add(position, {"settled": list(partitions)})

    def between(self, start: int, end: int) -> set[Partition] | None:
        """Return the partitions changed by the entries in ``[start, end)``, or None if they are unknown."""
        changed_partitions, is_pending = set(), False
        for position in range(start, end):
            entry = json.loads(self._folder.read_text(_name(position)))
            if isinstance(entry, dict):
                entry = entry["settled"]
            elif is_pending:
                return None
            is_pending = entry is None
            changed_partitions.update(map(tuple, entry or ()))
        return changed_partitions if start <= end and not is_pending else None

    def _add(self, position: int, entry: list | dict | None) -> int:
        self._folder.create_text(_name(position), json.dumps(entry))
        return position + 1


def _name(position: int) -> str:
    return f"_journal/{position:010d}.json"
