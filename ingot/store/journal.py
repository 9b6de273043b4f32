"""An append-only log of numbered JSON entries, used for optimistic concurrency control."""

from __future__ import annotations

import threading
from bisect import bisect_left
from typing import Any

from ingot.errors import ConcurrentWrite, IngestionError
from ingot.store.files import Files

# A rename on a local disk overwrites its target, so appends within a process must be serialized.
_APPEND_LOCK = threading.Lock()


class Journal:
    """A sequence of write-once entries, numbered from 1.

    Each instance tracks the last entry it has seen and appends directly after it. If another
    writer has already written that entry, the append fails instead of building on stale state.
    """

    def __init__(self, fs: Files, journal_dir: str) -> None:
        self._files, self._folder = fs, journal_dir
        self.length = self._count()
        self.last = fs.read_json(self._path(self.length)) if self.length else {}
        if self.last is None:
            raise IngestionError(f"Unreadable entry: {self._path(self.length)}")

    def append(self, entry: dict[str, Any]) -> None:
        """Write the next entry. Raise ``ConcurrentWrite`` if it already exists."""
        try:
            with _APPEND_LOCK:
                self._files.create_json(self._path(self.length + 1), entry)
        except FileExistsError as error:
            raise self._overtaken() from error
        self.length, self.last = self.length + 1, entry

    def require_current(self) -> None:
        """Raise ``ConcurrentWrite`` if another writer has appended a newer entry."""
        if self._has(self.length + 1):
            raise self._overtaken()

    def _count(self) -> int:
        """Count entries with an exponential search to avoid listing a long history."""
        limit = 1
        while self._has(limit):
            limit *= 2
        return bisect_left(
            range(1, limit), True, lo=limit // 2, key=lambda n: not self._has(n)
        )

    def _has(self, entry_no: int) -> bool:
        return self._files.exists(self._path(entry_no))

    def _path(self, entry_no: int) -> str:
        return f"{self._folder}/{entry_no:010d}.json"

    def _overtaken(self) -> ConcurrentWrite:
        return ConcurrentWrite(f"Another writer has taken over {self._folder}")
