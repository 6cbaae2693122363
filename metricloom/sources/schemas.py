"""Declared schemas of the input tables. Timestamps are timezone-naive and represent UTC."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


FEED_ACTIONS = _build_schema(
    user_id=LongType(),
    time=TimestampNTZType(),
    action=StringType(),
    source=StringType(),
    exp_group=IntegerType(),
    received_at=TimestampNTZType(),
)

MESSAGE_ACTIONS = _build_schema(
    user_id=LongType(),
    time=TimestampNTZType(),
    received_at=TimestampNTZType(),
)

CUSTOMERS = _build_schema(
    customer_id=StringType(),
    customer_unique_id=StringType(),
    customer_city=StringType(),
)

ORDERS = _build_schema(
    order_id=StringType(),
    customer_id=StringType(),
    order_status=StringType(),
    order_purchase_timestamp=TimestampNTZType(),
    order_approved_at=TimestampNTZType(),
    order_delivered_carrier_date=TimestampNTZType(),
    order_delivered_customer_date=TimestampNTZType(),
    order_estimated_delivery_date=TimestampNTZType(),
)

ORDER_ITEMS = _build_schema(
    order_id=StringType(),
    product_id=StringType(),
    price=DecimalType(18, 2),
    shipping_limit_date=TimestampNTZType(),
)

EXPORT_LINES = _build_schema(
    line_id=LongType(),
    file_name=StringType(),
    exported_at=TimestampNTZType(),
    line_text=StringType(),
)

TABLES = {
    "feed_actions": FEED_ACTIONS,
    "message_actions": MESSAGE_ACTIONS,
    "shop_customers": CUSTOMERS,
    "shop_orders": ORDERS,
    "shop_order_items": ORDER_ITEMS,
    "csv_customers": EXPORT_LINES,
    "csv_orders": EXPORT_LINES,
    "csv_order_items": EXPORT_LINES,
}

LOGS = ("feed_actions", "message_actions")

# Record schema for the lines of each export. The first field is the key and is required.
EXPORT_RECORDS = {
    "csv_customers": CUSTOMERS,
    "csv_orders": ORDERS,
    "csv_order_items": ORDER_ITEMS,
}


def check_schema(df: DataFrame, expected_schema: StructType) -> None:
    """Raise ``ValueError`` unless ``df`` has exactly the expected columns and types."""
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString() for field in expected_schema
    }
    mismatches = [
        f"{name} is {actual_types.get(name, 'absent')} but should be {expected_types.get(name, 'absent')}"
        for name in expected_types | actual_types
        if actual_types.get(name) != expected_types.get(name)
    ]
    if mismatches:
        raise ValueError("The input does not fit its schema: " + "; ".join(mismatches))
