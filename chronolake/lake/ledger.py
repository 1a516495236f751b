"""Track the stages each batch has completed. A restarted run recovers from this ledger and the tables alone."""

from __future__ import annotations

import re
from collections.abc import Iterable
from enum import StrEnum
from itertools import takewhile
from typing import Any

from chronolake.errors import BatchOutOfOrderError
from chronolake.folders import Folder
from chronolake.lake.journal import Journal

# ID suffix for a batch containing the valid rows of a rejected batch. It takes that batch's place in the run order.
RESOLVED_SUFFIX = "-resolved"


class Stage(StrEnum):
    """The stages of a batch, in execution order. A rejected batch stops after the first."""

    CHECKED = "checked"
    SILVER = "silver"
    SNAPSHOT = "snapshot"
    GOLD = "gold"


class Ledger:
    """A log of completed stages. Each entry has a ``step`` number, a ``batch_id``, a ``stage`` and the stage's results.

    Checking or rolling back a batch starts a new attempt. Earlier attempts stay in the log but are superseded.
    """

    def __init__(self, folder: Folder) -> None:
        self._journal = Journal(folder)
        self.entries: list[dict] = []
        self.refresh()

    def refresh(self) -> None:
        """Load the entries appended by other runs."""
        self.entries += map(
            self._journal.read,
            range(len(self.entries) + 1, self._journal.last_number() + 1),
        )

    def record(self, batch_id: str, stage: Stage, **results: Any) -> dict:
        """Record that a batch has completed a stage. Fails if another run has written since the last refresh."""
        entry = {
            "step": len(self.entries) + 1,
            "batch_id": batch_id,
            "stage": stage,
            **results,
        }
        self._journal.write(entry["step"], entry)
        self.entries.append(entry)
        return entry

    @property
    def standing(self) -> list[dict]:
        """The active entries: those from each batch's latest attempt."""
        start_steps = {
            entry["batch_id"]: entry["step"]
            for entry in self.entries
            if entry["stage"] == Stage.CHECKED
        }
        return [
            entry
            for entry in self.entries
            if entry["step"] >= start_steps.get(entry["batch_id"], 0)
        ]

    def last(self, stage: Stage, **filters: Any) -> dict | None:
        """Return the latest active entry for a stage that matches ``filters``, or ``None``."""
        criteria = {"stage": stage, **filters}.items()
        return next(
            (entry for entry in reversed(self.standing) if criteria <= entry.items()),
            None,
        )

    def require(self, stage: Stage, before: str) -> None:
        """Raise ``BatchOutOfOrderError`` unless all batches accepted ahead of ``before`` have completed ``stage``."""
        completed_ids = {
            entry["batch_id"] for entry in self.standing if entry["stage"] == stage
        }
        accepted_ids = (
            entry["batch_id"]
            for entry in self.standing
            if entry.get("status") == "applied"
        )
        for batch_id in takewhile(lambda batch_id: batch_id != before, accepted_ids):
            if batch_id not in completed_ids:
                raise BatchOutOfOrderError(
                    f"finish the {stage} stage of batch {batch_id} before batch {before}"
                )

    def numbers(
        self, batch_ids: Iterable[str], *, late_too: bool = False
    ) -> dict[str, int]:
        """Assign batch numbers in run order. A numeric ID is used as its own batch number.

        A batch keeps its number across attempts. A late batch, one that arrives after a higher-numbered batch, is
        skipped unless ``late_too`` is set.
        """
        assigned = {
            entry["batch_id"]: entry["batch_no"]
            for entry in self.entries
            if entry.get("batch_no") is not None
        }
        batch_numbers = {}
        for batch_id in batch_ids:
            next_batch_no = max(assigned.values(), default=0) + 1
            batch_no = assigned.get(
                batch_id, assigned.get(batch_id.removesuffix(RESOLVED_SUFFIX))
            )
            if batch_no is None:
                batch_no = int(batch_id) if _is_number(batch_id) else next_batch_no
                if assigned and batch_no < next_batch_no and not late_too:
                    continue
                batch_no = next_batch_no if batch_no in assigned.values() else batch_no
            batch_numbers[batch_id] = assigned[batch_id] = batch_no
        return batch_numbers


def sort_batch_ids(batch_ids: Iterable[str]) -> list[str]:
    """Sort batch IDs: numeric IDs first, by value, then the rest in natural sort order."""

    def sort_key(batch_id: str) -> tuple:
        base_id = batch_id.removesuffix(RESOLVED_SUFFIX)
        tokens = [
            int(token) if index % 2 else token
            for index, token in enumerate(re.split(r"([0-9]+)", base_id))
        ]
        return (
            (0, int(base_id), batch_id)
            if _is_number(base_id)
            else (1, tokens, batch_id)
        )

    return sorted(batch_ids, key=sort_key)


def _is_number(batch_id: str) -> bool:
    return re.fullmatch(r"-?\d+", batch_id) is not None
