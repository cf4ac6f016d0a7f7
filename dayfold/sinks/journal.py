"""Write-ahead journal that applies a set of file moves exactly once, even if the process crashes midway."""

from __future__ import annotations

import json
import posixpath
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from dayfold.storage import Storage

Move = tuple[str, str]

# Renames are I/O-bound, so large commits run them in parallel.
_MOVE_THREADS = 16
_BULK_MOVE_THRESHOLD = 100


class MissingFileError(OSError):
    """Raised when a file in a pending entry exists at neither its staged nor its final path."""


@dataclass(frozen=True)
class JournalEntry:
    """The files a commit adds to a table and those it then removes, as (source, target) pairs."""

    name: str
    arriving: Sequence[Move]
    leaving: Sequence[Move]


class Journal:
    """Records an entry under ``<root>/_pending``, applies it, and keeps it as a commit marker.

    ``on_commit`` is called after the files have moved. Like the moves, it may be retried and must be idempotent.
    """

    def __init__(
        self, storage: Storage, root: str, on_commit: Callable[[JournalEntry], None]
    ) -> None:
        self._storage = storage
        self._pending = f"{root}/_pending"
        self._receipts = f"{root}/_committed"
        self._finishing = on_commit

    def has_done(self, name: str) -> bool:
        return self._storage.exists(f"{self._receipts}/{name}")

    def note(self, entry: JournalEntry) -> None:
        """Persist an entry. This is the commit point: this run or a later one will apply it."""
        self._storage.write_whole(
            f"{self._pending}/{entry.name}", json.dumps(asdict(entry))
        )

    def complete_pending(self) -> None:
        """Apply all pending entries. A concurrent job may be applying them too, and may finish first.

        An entry with a missing staged file raises :class:`MissingFileError` before any more files are moved.
        """
        for name in self._storage.children(self._pending):
            entry_path = f"{self._pending}/{name}"
            marker_path = f"{self._receipts}/{name}"
            if (entry_json := self._storage.read_text(entry_path)) is None:
                continue
            entry = JournalEntry(**json.loads(entry_json))
            if missing := [
                move[0]
                for move in entry.arriving
                if not any(map(self._storage.exists, move))
            ]:
                if not self._storage.exists(entry_path):
                    continue
                raise MissingFileError(
                    f"{missing[0]} is gone; put it back, or undo what {entry_path} lists and remove that note"
                )
            self._move_all(entry.arriving)
            self._move_all(
                [
                    move
                    for move in entry.leaving
                    if not self._storage.discard_if_own(move[0])
                ]
            )
            self._finishing(entry)
            self._move_all([(entry_path, marker_path)])
            self._storage.follow(entry_path, marker_path)

    def forget(self, name: str) -> None:
        """Delete the marker of a commit that this run made and that will not be retried."""
        self._storage.discard_if_own(f"{self._receipts}/{name}")

    def _move_all(self, moves: Sequence[Move]) -> None:
        with ThreadPoolExecutor(_MOVE_THREADS) as pool:
            map_fn = pool.map if len(moves) >= _BULK_MOVE_THRESHOLD else map
            list(
                map_fn(
                    self._storage.make_folder,
                    {posixpath.dirname(target) for _, target in moves},
                )
            )
            list(map_fn(lambda move: self._storage.move(*move), moves))
