"""Declared schemas of the sales tables and a loader that enforces them.

Reading with a declared schema (instead of trusting whatever the files say)
keeps every job's types stable and lets Parquet push filters and column
selections into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    # Raw rows as dealers deliver them; one row per delivered file line.
    "sale_feed": (
        "sale_id string, sale_date string, brand string, model string, fuel_type string, "
        "region string, dealer string, units_sold bigint, unit_price double, "
        "discount_pct double, revenue bigint, remarks string, batch_file string, "
        "line_no bigint, received_at timestamp_ntz"
    ),
    # Curated, typed sales: the analysis dataset.
    "sale_ledger": (
        "sale_id string, sale_date date, brand string, model string, fuel_type string, "
        "region string, dealer string, units_sold bigint, unit_price bigint, "
        "discount_pct bigint, revenue bigint"
    ),
    "dealer_directory": (
        "dealer_id bigint, dealer_name string, region string, city string, "
        "opened_on date, status string"
    ),
    "model_catalog": (
        "model_id bigint, brand string, model string, fuel_type string, body_type string, "
        "list_price bigint, launched_on date"
    ),
    "cleaning_rules": "rule_id bigint, column_name string, rule_name string",
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, "
        "value double, props string"
    ),
}

# The feed's sale columns: everything but the delivery bookkeeping.
FEED_SALE_COLUMNS = (
    "sale_id", "sale_date", "brand", "model", "fuel_type", "region", "dealer",
    "units_sold", "unit_price", "discount_pct", "revenue", "remarks",
)
FEED_DELIVERY_COLUMNS = ("batch_file", "line_no", "received_at")
LINE_KEY = ("batch_file", "line_no")


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, with the declared schema when known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
