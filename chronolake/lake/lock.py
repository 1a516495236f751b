"""A lease-based lock that serializes batch runs on a lake across threads, processes and machines."""

from __future__ import annotations

import math
import threading
import time
from contextlib import suppress

from chronolake.errors import ConcurrentWriteError, LockTimeoutError
from chronolake.folders import Folder
from chronolake.lake.journal import Journal

_HEARTBEAT_SECONDS = 120
_POLL_SECONDS = 0.5


class RunLock:
    """A lock held by the writer of the latest journal entry until its lease expires. Use it as a context manager.

    A heartbeat thread renews the lease, so it expires automatically if the holder crashes. A holder that was only
    suspended detects the lost lease on its next ``renew``, and its late commits conflict with those of the new holder
    instead of overwriting them.
    """

    def __init__(
        self, folder: Folder, wait_seconds: float = math.inf, lease_seconds: float = 600
    ) -> None:
        self._journal = Journal(folder)
        self._wait_seconds = wait_seconds
        self._lease_seconds = lease_seconds
        self._number = 0
        self._writing = threading.Lock()

    def __enter__(self) -> RunLock:
        deadline = time.monotonic() + self._wait_seconds
        while not self._try_acquire():
            if time.monotonic() >= deadline:
                raise LockTimeoutError(
                    f"another run still holds the lock after {self._wait_seconds} seconds"
                )
            time.sleep(_POLL_SECONDS)
        self._released = threading.Event()
        self._heartbeat = threading.Thread(target=self._keep_alive, daemon=True)
        self._heartbeat.start()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._released.set()
        self._heartbeat.join()
        with suppress(ConcurrentWriteError):
            self._hold_until(0)

    def renew(self) -> None:
        """Renew the lease, or raise ``ConcurrentWriteError`` if it expired and another caller acquired it."""
        self._hold_until(time.time() + self._lease_seconds)

    def _try_acquire(self) -> bool:
        self._number = self._journal.last_number()
        if self._journal.read(self._number).get("until", 0) <= time.time():
            with suppress(ConcurrentWriteError):
                self.renew()
                return True
        return False

    def _keep_alive(self) -> None:
        with suppress(ConcurrentWriteError):
            while not self._released.wait(_HEARTBEAT_SECONDS):
                self.renew()

    def _hold_until(self, expires_at: float) -> None:
        with self._writing:
            self._journal.write(self._number + 1, {"until": expires_at})
            self._number += 1
