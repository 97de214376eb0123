import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tests.compare import duck_views

TABLES = ["shop_orders", "shop_order_items", "shop_customers", "shop_products",
          "shop_sellers", "shop_payments", "shop_reviews"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="shoplake-test-")
    session = (SparkSession.builder.master("local[8]").appName("shoplake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", checkpoints)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    return duck_views(sf001, TABLES)


@pytest.fixture(scope="session")
def duck_odd(odd):
    return duck_views(odd, TABLES)
