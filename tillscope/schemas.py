"""Column names and types of the shopper, purchase and feed tables."""

from pyspark.sql import types as T

# The seven conformed shopper columns, in output order.
SHOPPER_COLUMNS = [
    "person_id",
    "postcode",
    "state",
    "gender",
    "age",
    "account_type",
    "loyal_customer",
]

SHOPPER_TYPES = {
    "person_id": "string",
    "postcode": "string",
    "state": "string",
    "gender": "string",
    "age": "int",
    "account_type": "string",
    "loyal_customer": "boolean",
}

# The thirteen conformed purchase columns, in output order.
PURCHASE_COLUMNS = [
    "customer_id",
    "product_line",
    "unit_price",
    "quantity",
    "tax_5pct",
    "total",
    "date",
    "time",
    "payment",
    "cogs",
    "gross_margin_pct",
    "gross_income",
    "rating",
]

PURCHASE_TYPES = {
    "customer_id": "string",
    "product_line": "string",
    "unit_price": "double",
    "quantity": "int",
    "tax_5pct": "double",
    "total": "double",
    "date": "string",
    "time": "string",
    "payment": "string",
    "cogs": "double",
    "gross_margin_pct": "double",
    "gross_income": "double",
    "rating": "double",
}

# All fifteen columns of the stored purchase table, in table order.
RAW_PURCHASE_COLUMNS = ["invoice_id"] + PURCHASE_COLUMNS + ["received_at"]

RAW_PURCHASE_TYPES = {"invoice_id": "bigint", **PURCHASE_TYPES, "received_at": "timestamp"}

# Header names used by delivered purchase CSV files, mapped to our columns.
PURCHASE_CSV_NAMES = {
    "CustomerID": "customer_id",
    "Product line": "product_line",
    "Unit price": "unit_price",
    "Quantity": "quantity",
    "Tax 5%": "tax_5pct",
    "Total": "total",
    "Date": "date",
    "Time": "time",
    "Payment": "payment",
    "cogs": "cogs",
    "gross margin percentage": "gross_margin_pct",
    "gross income": "gross_income",
    "Rating": "rating",
}

# Shopper CSV files use the table's own column names.
SHOPPER_CSV_NAMES = {name: name for name in SHOPPER_COLUMNS}

# The joined shopper-purchase row: seven shopper then thirteen purchase columns.
JOINED_COLUMNS = SHOPPER_COLUMNS + PURCHASE_COLUMNS


_SPARK_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
}


def struct_type(types: dict) -> T.StructType:
    """Build a nullable StructType from a name -> SQL type mapping."""
    return T.StructType([T.StructField(n, _SPARK_TYPES[t], True) for n, t in types.items()])


SHOPPERS_SCHEMA = struct_type(SHOPPER_TYPES)
RAW_PURCHASES_SCHEMA = struct_type(RAW_PURCHASE_TYPES)
FEED_LINES_SCHEMA = struct_type({"file_name": "string", "line_no": "int", "line": "string"})
