"""Register a lake's tables as persistent views in the Spark catalog.

The lake stores the schemas it is published to, and its jobs update the views to each new table version. With a
metastore, the views persist across sessions. With Spark's in-memory catalog, a new process can recreate them from the
lake root by calling ``refresh_catalog``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from chronolake.entities import ENTITIES
from chronolake.errors import LakeError
from chronolake.lake.gold import SCHEMAS
from chronolake.lake.journal import Journal
from chronolake.lake.layout import Lake

HISTORY_TABLE = "customer_history"


def publish_tables(
    lake: Lake, silver: str = "silver", gold: str = "gold", marts: str = "marts"
) -> list[str]:
    """Save the target schemas, publish the tables as views and return their qualified names. No table is modified."""
    schemas = {"silver": silver, "gold": gold, "marts": marts}
    if unsafe_names := [
        name
        for name in schemas.values()
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name)
    ]:
        raise LakeError(f"unsafe schema names: {unsafe_names}")
    if schemas != get_published_schemas(lake):
        journal = _journal(lake)
        journal.write(journal.last_number() + 1, schemas)
    return refresh_catalog(lake)


def get_published_schemas(lake: Lake) -> dict[str, str]:
    """Return the catalog schema for each layer, or an empty dict if the lake is not published."""
    journal = _journal(lake)
    return journal.read(journal.last_number())


def refresh_catalog(lake: Lake) -> list[str]:
    """Update a published lake's views to the current table versions and return their qualified names.

    Gold views show the latest refresh even if it failed its quality checks. Use ``lake.gold.published()`` for the
    latest refresh that passed.
    """
    schemas = get_published_schemas(lake)
    if not schemas:
        return []
    gold, history = lake.gold.latest(), lake.history()
    tables = {
        **{
            ("marts", name): (mart.read(table), mart.files(table))
            for name, (mart, table) in lake.marts().items()
        },
        **{
            ("silver", table.contract.name): (table.read(), table.files)
            for table in map(lake.silver, ENTITIES)
        },
        **{
            ("gold", name): (gold.read(name, schema), gold.files(name))
            for name, schema in SCHEMAS.items()
        },
        ("gold", HISTORY_TABLE): (history.read(), history.files),
    }
    for layer in {layer for layer, _ in tables}:
        lake.spark.sql(f"create schema if not exists `{schemas[layer]}`")
    for (layer, name), table in tables.items():
        lake.spark.sql(
            f"create or replace view `{schemas[layer]}`.`{name}` as {_build_select_sql(*table)}"
        )
    return sorted(f"{schemas[layer]}.{name}" for layer, name in tables)


def _build_select_sql(df: DataFrame, paths: list[str]) -> str:
    if not paths:
        return f"select {', '.join(f'cast(null as {dtype}) as `{name}`' for name, dtype in df.dtypes)} where false"
    columns = ", ".join(f"`{name}`" for name in df.columns)
    return " union all ".join(
        f"select {columns} from parquet.`{path.replace('`', '``')}`" for path in paths
    )


def _journal(lake: Lake) -> Journal:
    return Journal(lake.root / "catalog")
