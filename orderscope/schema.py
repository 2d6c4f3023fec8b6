"""Column names and declared schemas of the order data."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The 16 order columns, in the fixed order of the order table and its CSV form.
ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_name",
    "product_id",
    "product_name",
    "product_category",
    "payment_type",
    "qty",
    "product_price",
    "datetime",
    "country",
    "city",
    "website",
    "txn_id",
    "txn_success",
    "failure_reason",
)

ORDER_TYPES = {
    "order_id": LongType(),
    "customer_id": LongType(),
    "customer_name": StringType(),
    "product_id": LongType(),
    "product_name": StringType(),
    "product_category": StringType(),
    "payment_type": StringType(),
    "qty": IntegerType(),
    "product_price": DoubleType(),
    "datetime": TimestampNTZType(),
    "country": StringType(),
    "city": StringType(),
    "website": StringType(),
    "txn_id": LongType(),
    "txn_success": StringType(),
    "failure_reason": StringType(),
}

ORDER_SCHEMA = StructType([StructField(c, ORDER_TYPES[c], True) for c in ORDER_COLUMNS])

# Columns that identify a landed feed line and its file.
LINEAGE_COLUMNS = ("file_name", "line_no", "received_at")

FEED_ROW_SCHEMA = StructType(
    list(ORDER_SCHEMA.fields)
    + [
        StructField("file_name", StringType(), True),
        StructField("line_no", LongType(), True),
        StructField("received_at", TimestampNTZType(), True),
    ]
)

# Columns that must be present for an order row to be loaded.
REQUIRED_COLUMNS = ("order_id", "qty", "product_price")

# Sentinel written into id columns when the id is corrupted.
SENTINEL_ID = -1

# Columns whose corrupted value is the sentinel id rather than NULL.
SENTINEL_COLUMNS = ("customer_id", "product_id")

# Columns never corrupted by the error injector: identity, quantity, price.
UNCORRUPTED_COLUMNS = ("order_id", "qty", "product_price")

CORRUPTIBLE_COLUMNS = tuple(c for c in ORDER_COLUMNS if c not in UNCORRUPTED_COLUMNS)

CUSTOMER_FIELDS = ("customer_name", "city", "country")
