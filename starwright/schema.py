"""Column names, types and CSV headers of the feed and the star."""

from __future__ import annotations

from pyspark.sql import types as T

# Feed columns in file order, as named in staging.
FEED_COLUMNS = [
    "Row_ID", "OrderID", "OrderDate", "ShipDate", "ShipMode",
    "CustomerID", "CustomerName", "Segment",
    "Country", "City", "State", "PostalCode", "Region",
    "ProductID", "Category", "SubCategory", "ProductName", "Sales",
]

# Headers of a feed CSV file, in the same order as FEED_COLUMNS.
CSV_HEADERS = [
    "Row ID", "Order ID", "Order Date", "Ship Date", "Ship Mode",
    "Customer ID", "Customer Name", "Segment",
    "Country", "City", "State", "Postal Code", "Region",
    "Product ID", "Category", "Sub-Category", "Product Name", "Sales",
]

# Provenance columns carried by every landed feed line.
ARRIVAL_COLUMNS = ["file_name", "line_no"]

# Columns a line must carry to be accepted (ShipDate, PostalCode and SubCategory may be blank).
REQUIRED_COLUMNS = [
    "OrderID", "OrderDate", "ShipMode", "CustomerID", "CustomerName", "Segment",
    "Country", "City", "State", "Region", "ProductID", "Category", "ProductName", "Sales",
]

PRODUCT_ATTRIBUTES = ["ProductName", "Category", "SubCategory"]
CUSTOMER_ATTRIBUTES = ["CustomerName", "Segment"]
LOCATION_KEY = ["PostalCode", "City", "State", "Country"]
CUSTOMER_COLUMNS = ["CustomerID", "CustomerName", "Segment"]
LOCATION_COLUMNS = ["Country", "City", "State", "PostalCode", "Region"]
PRODUCT_COLUMNS = ["ProductID", "Category", "SubCategory", "ProductName"]

MONEY = T.DecimalType(18, 4)


def header_to_column(header: str) -> str:
    """Staging name of a CSV header: spaces and hyphens removed, 'Row ID' kept as Row_ID."""
    if header == "Row ID":
        return "Row_ID"
    return header.replace(" ", "").replace("-", "")


FEED_TEXT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in FEED_COLUMNS]
    + [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
)

MASTER_SCHEMA = T.StructType([
    T.StructField("Row_ID", T.LongType()),
    T.StructField("OrderID", T.StringType()),
    T.StructField("OrderDate", T.DateType()),
    T.StructField("ShipDate", T.DateType()),
    T.StructField("ShipMode", T.StringType()),
    T.StructField("CustomerID", T.StringType()),
    T.StructField("CustomerName", T.StringType()),
    T.StructField("Segment", T.StringType()),
    T.StructField("Country", T.StringType()),
    T.StructField("City", T.StringType()),
    T.StructField("State", T.StringType()),
    T.StructField("PostalCode", T.StringType()),
    T.StructField("Region", T.StringType()),
    T.StructField("ProductID", T.StringType()),
    T.StructField("Category", T.StringType()),
    T.StructField("SubCategory", T.StringType()),
    T.StructField("ProductName", T.StringType()),
    T.StructField("Sales", MONEY),
])
MASTER_COLUMNS = [f.name for f in MASTER_SCHEMA.fields]

DIM_PRODUCTS_COLUMNS = ["ProductKey", "ProductID", "ProductName", "Category", "SubCategory"]
DIM_CUSTOMERS_COLUMNS = [
    "CustomerKey", "CustomerID", "CustomerName", "Segment", "StartDate", "EndDate", "IsCurrent",
]
DIM_GEOGRAPHY_COLUMNS = ["GeoKey", "PostalCode", "City", "State", "Country", "Region"]
FACT_COLUMNS = [
    "Row_ID", "OrderID", "OrderDate", "ShipDate", "ShipMode",
    "ProductKey", "CustomerKey", "GeoKey", "Sales",
]

STAR_TABLES = ["dim_products", "dim_customers", "dim_geography", "fact_sales"]

# Ship modes and the delivery delay, in whole days, that each promises (inclusive).
SHIP_MODE_RANGES = {
    "Same Day": (0, 1),
    "First Class": (1, 3),
    "Second Class": (2, 5),
    "Standard Class": (4, 7),
}
