"""Set up a store and load its product dimension."""

from pyspark.sql import DataFrame, SparkSession

from policylake.plans.ingestion.ingest import new_store
from policylake.sources import schemas
from policylake.sources.dataset import Dataset
from policylake.sources.store import EventStore

# Default seed products for a new store, as (code, name, type).
STANDARD_PRODUCTS = (
    ("LIFE-TERM-20", "定期壽險20年", "LIFE"),
    ("LIFE-WHOLE", "終身壽險", "LIFE"),
    ("CI-MAJOR", "重大疾病險", "HEALTH"),
    ("HOSP-DAILY", "住院日額險", "HEALTH"),
    ("ANNUITY-DFR", "利率變動型年金", "ANNUITY"),
)


def build_standard_products(spark: SparkSession) -> DataFrame:
    active_products = [(*product, True) for product in STANDARD_PRODUCTS]
    return spark.createDataFrame(active_products, schemas.PRODUCTS).coalesce(1)


def load_product_feed(store: EventStore, feed: DataFrame) -> None:
    """Insert the first feed row for each new product code, defaulting ``is_active`` to true."""
    store.add_products(feed.fillna({"is_active": True}), first_by=["feed_seq"])


def set_up_store(
    store: EventStore, products: DataFrame | None = None, feed: DataFrame | None = None
) -> None:
    """Create the tables, then load ``products`` followed by ``feed``. Reruns are idempotent.

    If ``products`` is omitted, a store with no products is seeded with the standard ones.
    """
    store.create()
    if products is not None:
        store.add_products(products)
    elif store.products().isEmpty():
        store.add_products(build_standard_products(store.spark))
    if feed is not None:
        load_product_feed(store, feed)


def run_init_store_and_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up a store twice to simulate repeated deployments, and return its products."""
    dataset = Dataset(spark, data_dir)
    store = new_store(spark)
    for _ in range(2):
        set_up_store(store, dataset.products(), dataset.product_feed())
    return store.products()
