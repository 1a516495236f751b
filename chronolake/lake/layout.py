"""Directory layout of the layers under a lake root."""

from __future__ import annotations

from pyspark.sql import SparkSession

from chronolake.contract import Contract
from chronolake.entities import CUSTOMERS, ENTITIES
from chronolake.folders import Folder
from chronolake.lake.bronze import Bronze
from chronolake.lake.dataset import Dataset
from chronolake.lake.gold import Gold
from chronolake.lake.history import HistoryTable
from chronolake.lake.ledger import Ledger
from chronolake.lake.lock import RunLock
from chronolake.lake.silver import Quarantine, SilverTable
from chronolake.lake.suppressions import SuppressionList


class Lake:
    """Entry point to a deployment's persisted state. The object is stateless, so any process can open the same root."""

    def __init__(
        self, spark: SparkSession, root: str, *, gzip_bronze: bool = False
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self.bronze = Bronze(self.root, ENTITIES, compressed=gzip_bronze)
        self.suppressions = SuppressionList(self.root / "suppressions")
        self.quarantine = Quarantine(self.root / "quarantine", self.suppressions)
        self.gold = Gold(self.root / "gold")

    def silver(self, contract: Contract, version: int | None = None) -> SilverTable:
        """Open an entity's Silver table, at the latest version by default."""
        return SilverTable(
            self.root / "silver" / contract.name, contract, self.suppressions, version
        )

    def history(self, version: int | None = None) -> HistoryTable:
        """Open the customer history table, at the latest version by default."""
        return HistoryTable(
            self.root / "history" / CUSTOMERS.name,
            CUSTOMERS,
            self.suppressions,
            version,
        )

    def ledger(self) -> Ledger:
        """Load the ledger of completed stages."""
        return Ledger(self.root / "ledger")

    def lock(self, **timing_options: float) -> RunLock:
        """Return the lock that serialises runs."""
        return RunLock(self.root / "lock", **timing_options)

    def job_folder(self, job: str) -> Folder:
        """Return the output directory for a job that runs outside the batch pipeline."""
        return self.root / "marts" / job

    def marts(self) -> dict[str, tuple[Dataset, str]]:
        """Return the mart tables, keyed by ``<job>_<table>``, or just ``<job>`` if the two names match."""
        datasets = {
            job: Dataset(self.job_folder(job)) for job in (self.root / "marts").names()
        }
        return {
            job if table == job else f"{job}_{table}": (dataset, table)
            for job, dataset in datasets.items()
            for table in dataset
        }

    def customer_datasets(self) -> list[Dataset]:
        """Open all datasets downstream of Bronze that may contain customer PII."""
        layer_paths = [
            f"silver/{CUSTOMERS.name}",
            f"history/{CUSTOMERS.name}",
            "quarantine",
            "gold",
        ]
        mart_paths = [f"marts/{job}" for job in (self.root / "marts").names()]
        return [Dataset(self.root / path) for path in layer_paths + mart_paths]

    def register_views(self) -> None:
        """Register temporary views for Silver, the quarantine, the history, the marts and the published Gold tables.

        A published Gold table takes precedence over a mart with the same name.
        """
        for contract in ENTITIES:
            self.silver(contract).read().createOrReplaceTempView(
                f"silver_{contract.name}"
            )
        self.quarantine.read().createOrReplaceTempView("quarantine")
        self.history().read().createOrReplaceTempView("customer_history")
        for name, (dataset, table) in self.marts().items():
            dataset.read(table).createOrReplaceTempView(name)
        self.gold.published().register_views()
