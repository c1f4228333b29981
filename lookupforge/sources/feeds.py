"""The five raw feeds of the online shop and their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)

from lookupforge.spec import RefreshRefused


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ORDER_FEED = _schema(("order_id", StringType()), ("customer_id", StringType()),
                     ("order_date", DateType()), ("order_status", StringType()),
                     ("total_amount", DoubleType()), ("updated_at", TimestampNTZType()))
CUSTOMER_FEED = _schema(("customer_id", StringType()), ("customer_name", StringType()),
                        ("customer_email", StringType()), ("loyalty_tier", StringType()),
                        ("signup_date", DateType()), ("updated_at", TimestampNTZType()))
ORDER_LINES = _schema(("order_id", StringType()), ("line_no", IntegerType()),
                      ("product_id", StringType()), ("quantity", LongType()),
                      ("unit_price", DoubleType()))
SHIPMENT_SCANS = _schema(("event_id", LongType()), ("order_id", StringType()),
                         ("carrier", StringType()), ("tracking_number", StringType()),
                         ("ship_date", DateType()), ("delivery_status", StringType()),
                         ("event_timestamp", TimestampNTZType()),
                         ("received_at", TimestampNTZType()))
SUPPORT_TICKETS = _schema(("ticket_id", StringType()), ("order_id", StringType()),
                          ("customer_id", StringType()), ("ticket_status", StringType()),
                          ("created_at", TimestampNTZType()), ("subject", StringType()),
                          ("body", StringType()))

FEED_SCHEMAS: dict[str, StructType] = {
    "order_feed": ORDER_FEED,
    "customer_feed": CUSTOMER_FEED,
    "order_lines": ORDER_LINES,
    "shipment_scans": SHIPMENT_SCANS,
    "support_tickets": SUPPORT_TICKETS,
}

# Each feed's change-time column; order_lines has none.
FEED_CHANGE_TIME = {
    "order_feed": "updated_at",
    "customer_feed": "updated_at",
    "shipment_scans": "received_at",
    "support_tickets": "created_at",
}

# Contract type names as used in reports (Spark's simpleString spelling).
TYPE_NAMES = {StringType(): "string", DateType(): "date", DoubleType(): "double",
              LongType(): "bigint", IntegerType(): "int", BooleanType(): "boolean",
              TimestampNTZType(): "timestamp_ntz"}


def type_name(dtype) -> str:
    return TYPE_NAMES.get(dtype, dtype.simpleString())


#: Where feeds lie: a folder with ``<feed>.parquet`` each, or each feed's own path.
Delivery = str | Mapping[str, str]


def feed_path(delivery: Delivery, name: str) -> str:
    return f"{delivery.rstrip('/')}/{name}.parquet" if isinstance(delivery, str) else delivery[name]


class FeedDriftError(RefreshRefused):
    """A delivered feed lacks a declared column or has it with another type."""

    reason = "schema_drift"


class MissingFeedError(RefreshRefused):
    """A feed was not delivered, or holds no readable file."""

    reason = "missing_feed"


def delivered_feed(spark: SparkSession, delivery: Delivery, name: str) -> DataFrame:
    """One feed as it came, with its own schema; only file footers are read."""
    try:
        return spark.read.parquet(feed_path(delivery, name))
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise MissingFeedError(f"{name} is missing: {feed_path(delivery, name)}") from error
        raise


def schema_drift(delivered: StructType, name: str) -> list[tuple[str, str, str | None]]:
    """``(column, declared type, delivered type or None)`` where a feed's own schema departs.

    Columns that aren't declared do no harm.
    """
    types = {field.name: field.dataType for field in delivered}
    return [(field.name, type_name(field.dataType), type_name(types[field.name]) if field.name in types else None)
            for field in FEED_SCHEMAS[name] if types.get(field.name) != field.dataType]


def _declared(delivered: DataFrame, name: str) -> DataFrame:
    if drift := schema_drift(delivered.schema, name):
        detail = "; ".join(f"{column} is {actual or 'missing'}, not {declared}" for column, declared, actual in drift)
        raise FeedDriftError(f"{name}: {detail}")
    return delivered.select(FEED_SCHEMAS[name].fieldNames())


def read_feed(spark: SparkSession, delivery: Delivery, name: str) -> DataFrame:
    """Read one feed with its declared columns.

    Raises ``MissingFeedError`` if it isn't there and ``FeedDriftError`` if it
    hasn't the declared schema: with a schema imposed, a lost column would silently
    be NULL on every row.
    """
    return _declared(delivered_feed(spark, delivery, name), name)


def read_feeds(spark: SparkSession, delivery: Delivery,
               names: Iterable[str] = tuple(FEED_SCHEMAS)) -> dict[str, DataFrame]:
    """Read several feeds side by side. A missing one is reported before any drift."""
    names = list(names)
    with ThreadPoolExecutor(max_workers=len(names) or 1) as pool:
        delivered = list(pool.map(lambda name: delivered_feed(spark, delivery, name), names))
    return {name: _declared(feed, name) for name, feed in zip(names, delivered)}
