"""Tests for JDBC extraction using the in-memory Derby bundled with Spark, which needs no server or open port."""

import pytest

from chronolake.plans.extraction import database_snapshot_source
from chronolake.sources.database import Database
from tests.support import rows

URL = "jdbc:derby:memory:catalogue"
PRODUCTS = [
    ("P1", " Kettle ", "", "2026-03-08 02:30:00"),
    ("P2", "Kite", None, "2026-01-01 00:00:00.120000"),
]


@pytest.fixture(scope="module", autouse=True)
def catalogue(spark, tmp_path_factory):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path_factory.mktemp("derby") / "log")
    )
    products_df = spark.createDataFrame(
        PRODUCTS, ["product_id", "product_name", "category", "updated_at"]
    )
    typed_df = products_df.selectExpr(
        *products_df.columns[:3],
        "cast(updated_at as timestamp_ntz)",
        "length(product_name) as shelf",
    )
    typed_df.write.jdbc(f"{URL};create=true", "products")


def test_reads_table_as_unmodified_strings(spark):
    assert (
        rows(database_snapshot_source(spark, "", Database(URL, "products"))) == PRODUCTS
    )


def test_partitioned_read_returns_each_product_once(spark):
    predicates = ['"shelf" < 5', '"shelf" >= 5']
    source = Database(
        URL, "products", slices=predicates, pin_snapshot="SET ISOLATION SERIALIZABLE"
    )
    assert rows(database_snapshot_source(spark, "", source)) == PRODUCTS


def test_partitioned_read_requires_pinned_snapshot():
    with pytest.raises(ValueError, match="pin_snapshot"):
        Database(URL, "products", slices=["a < 5", "a >= 5"])
