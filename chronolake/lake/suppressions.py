"""Track customers whose PII was erased, so that later loads cannot reintroduce it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chronolake.folders import Folder
from chronolake.lake.dataset import Dataset
from chronolake.operators.erasure import erase_pii, has_pii_columns

_SUBJECTS = "subjects"


class SuppressionList:
    """An append-only list of erased data subjects. Writes to silver, history and quarantine go through ``screen``."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder

    def read(self) -> DataFrame:
        """Read the list, with one row per ``subject``."""
        return Dataset(self._folder).read(_SUBJECTS, "subject string")

    def add(self, subjects: DataFrame) -> None:
        """Append the subjects that are not yet in the list. The input must be deduplicated."""
        new_subjects = subjects.join(self.read(), "subject", "left_anti")
        if not new_subjects.isEmpty():
            dataset = Dataset(self._folder)
            dataset.append(_SUBJECTS, new_subjects)
            dataset.commit()

    def screen(self, df: DataFrame) -> DataFrame:
        """Redact the PII of erased customers. If the lake has none, the query plan is unchanged."""
        if not (self._folder.exists() and has_pii_columns(df)):
            return df
        return erase_pii(df, self.read()).drop("was_blanked")
