"""Schemas of the jobs' input and output tables, and the feature sets derived from them."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampNTZType()


def _fields(**columns: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in columns.items()]


INVOICE_LINES = StructType(
    _fields(
        invoice=_TEXT,
        stock_code=_TEXT,
        description=_TEXT,
        quantity=_LONG,
        invoice_date=_TIME,
        price=_DOUBLE,
        customer_id=_LONG,
        country=_TEXT,
    )
)
SALES_LINES = StructType(INVOICE_LINES.fields + _fields(line_total=_DOUBLE))
INVOICE_FEED = StructType(_fields(line_id=_LONG, sent_at=_TIME) + INVOICE_LINES.fields)
FEED_SALES_LINES = StructType(INVOICE_FEED.fields + _fields(line_total=_DOUBLE))
INVOICE_EXPORTS = StructType(_fields(export_id=_LONG, line_no=_LONG, csv_line=_TEXT))

CUSTOMER_FEATURES = StructType(
    _fields(
        customer_id=_LONG,
        frequency=_LONG,
        total_quantity=_LONG,
        total_spent=_DOUBLE,
        avg_order_value=_DOUBLE,
        avg_price=_DOUBLE,
        std_price=_DOUBLE,
        unique_products=_LONG,
        avg_quantity_per_order=_DOUBLE,
        spent_per_transaction=_DOUBLE,
        products_per_transaction=_DOUBLE,
    )
)
CUSTOMER_MATRIX = StructType(
    CUSTOMER_FEATURES.fields
    + _fields(future_spent=_DOUBLE, log_future_spent=_DOUBLE, high_value=_INT)
)
SEGMENTED_CUSTOMERS = StructType(
    CUSTOMER_MATRIX.fields
    + _fields(
        kmeans_cluster=_INT,
        kmedoids_cluster=_INT,
        dbscan_cluster=_INT,
        hier_cluster=_INT,
    )
)
PREDICTION_LOG = StructType(
    _fields(
        customer_id=_LONG,
        model=_TEXT,
        task=_TEXT,
        fold=_INT,
        label=_DOUBLE,
        prediction=_DOUBLE,
        score=_DOUBLE,
    )
)

CUSTOMER_SCORES = StructType(
    _fields(
        customer_id=_LONG,
        kmeans_cluster=_INT,
        spend_model=_TEXT,
        predicted_log_spend=_DOUBLE,
        value_model=_TEXT,
        predicted_high_value=_INT,
        probability=_DOUBLE,
    )
)
RETURN_PROBABILITIES = StructType(
    _fields(
        customer_id=_LONG,
        is_test=BooleanType(),
        returned=_INT,
        return_probability=_DOUBLE,
    )
)

TABLES = {
    "invoice_lines": INVOICE_LINES,
    "invoice_feed": INVOICE_FEED,
    "invoice_exports": INVOICE_EXPORTS,
    "customer_baseline": CUSTOMER_MATRIX,
    "customer_segmented": SEGMENTED_CUSTOMERS,
    "prediction_log": PREDICTION_LOG,
}

PURCHASE_FEATURES = tuple(CUSTOMER_FEATURES.names[1:])

# Features used for customer segmentation.
SEGMENT_FEATURES = (
    "frequency",
    "total_quantity",
    "total_spent",
    "avg_price",
    "unique_products",
    "spent_per_transaction",
)

# Input features of the spend regressors and the high-value classifiers.
MODEL_FEATURES = (
    "frequency",
    "total_quantity",
    "total_spent",
    "avg_price",
    "avg_order_value",
    "unique_products",
    "avg_quantity_per_order",
    "std_price",
    "spent_per_transaction",
    "products_per_transaction",
    "kmeans_cluster",
)

# Maps each segmentation method to its cluster label column.
SEGMENT_LABEL_COLUMNS = {
    "kmeans": "kmeans_cluster",
    "kmedoids": "kmedoids_cluster",
    "dbscan": "dbscan_cluster",
    "hier": "hier_cluster",
}
NOISE_LABEL = -1
