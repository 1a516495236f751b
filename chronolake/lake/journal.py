"""An append-only log of numbered JSON entries, used for all commits, locking and persisted job state."""

from __future__ import annotations

from bisect import bisect_left
from itertools import count

from chronolake.errors import ConcurrentWriteError
from chronolake.folders import Folder


class Journal:
    """A directory of entries numbered sequentially from 1. The first writer of each sequence number wins."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder

    def last_number(self) -> int:
        """Return the latest sequence number, or 0 if the journal is empty.

        Sequence numbers are contiguous, so an exponential search finds it without listing the directory.
        """

        def is_unused(seq_no: int) -> bool:
            return not (self._folder / _file_name(seq_no)).exists()

        upper_bound = next(2**power for power in count() if is_unused(2**power))
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )

    def read(self, seq_no: int) -> dict:
        """Return an entry, or an empty dict for sequence number 0."""
        return self._folder.read_json(_file_name(seq_no)) if seq_no else {}

    def write(self, seq_no: int, entry: dict) -> None:
        """Append an entry, raising ``ConcurrentWriteError`` if its sequence number already exists."""
        if not self._folder.create_json(_file_name(seq_no), entry):
            raise ConcurrentWriteError(
                f"another writer added entry {seq_no} to {self._folder.path}"
            )


def _file_name(seq_no: int) -> str:
    return f"{seq_no:010d}.json"
