"""Erase customer PII (names and email addresses) from every version of a lake's tables.

Version keys, validity intervals and amounts are unchanged, so facts and revenue need no rebuild. No files are deleted:
the job writes redacted copies, points all versions at them, and reports the originals for an authorised user to purge.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from chronolake.lake.catalog import refresh_catalog
from chronolake.lake.layout import Lake
from chronolake.operators.erasure import (
    erase_pii,
    has_pii_columns,
    resolve_erasure_subjects,
)
from chronolake.parallel import map_concurrently


@dataclass(frozen=True)
class ResidualData:
    """Locations that still contain erased PII: immutable ``bronze`` and the unreferenced directories ``to_purge``."""

    bronze: str
    to_purge: list[str]


def erase_customers(lake: Lake, requests: DataFrame) -> ResidualData:
    """Redact PII for each requested ``customer_id`` in Silver, the history, the quarantine, Gold and the marts.

    Rejected rows without a key are matched on email addresses from the customer's history; other accounts sharing an
    address are unaffected. Requests are persisted first, so any later call completes an interrupted erasure.
    Repeating an erasure writes nothing. Holds the lake's lock and refreshes both catalog and temporary views.
    """
    with lake.lock():
        lake.suppressions.add(resolve_erasure_subjects(requests, lake.history().read()))
        subjects = lake.suppressions.read()

        def redact_pii(df: DataFrame) -> DataFrame | None:
            if not has_pii_columns(df):
                return None
            redacted_df = erase_pii(df, subjects)
            return (
                None
                if redacted_df.filter("was_blanked").isEmpty()
                else redacted_df.drop("was_blanked")
            )

        superseded = map_concurrently(
            lake.spark,
            lake.customer_datasets(),
            lambda dataset: dataset.rewrite(redact_pii),
        )
        refresh_catalog(lake)
        lake.register_views()
    residual = ResidualData(
        (lake.root / "bronze").address,
        sorted(path for paths in superseded.values() for path in paths),
    )
    message = (
        "erased values remain in %s, and in %d unused folders until those are purged"
    )
    logging.getLogger(__name__).warning(
        message, residual.bronze, len(residual.to_purge)
    )
    return residual
