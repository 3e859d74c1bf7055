"""Column lists, types and value domains shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 fields of an order line, in source order, as staged column names.
SOURCE_FIELDS: tuple[str, ...] = (
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
    "product_id",
    "category",
    "sub_category",
    "product_name",
    "sales",
)

# Delivery metadata carried by every landed row.
LANDED_FIELDS: tuple[str, ...] = SOURCE_FIELDS + ("source_file", "ingested_at")

# Header line of an order-line CSV export, in file order.
CSV_HEADER = (
    "Row_ID,Order_ID,Order_Date,Ship_Date,Ship_Mode,Customer_ID,Customer_Name,Segment,"
    "Country,City,State,Postal_Code,Region,Product_ID,Category,Sub_Category,Product_Name,Sales"
)

# Field names of a CSV export: the header in lower case, which is the staged order.
CSV_FIELDS: tuple[str, ...] = tuple(name.lower() for name in CSV_HEADER.split(","))

# Names whose surrounding space separators are removed during staging.
TRIMMED_FIELDS: tuple[str, ...] = ("customer_name", "product_name")

# Declared value domains checked on the staged lines and the customer mart.
SHIP_MODES: tuple[str, ...] = ("Second Class", "Standard Class", "First Class", "Same Day")
REGIONS: tuple[str, ...] = ("South", "West", "Central", "East")
SEGMENTS: tuple[str, ...] = ("Consumer", "Corporate", "Home Office")

# RFM segment labels, in the order they are tested (first match wins).
RFM_CHAMPION = "Champion"
RFM_LOYAL = "Client fidèle"
RFM_AT_RISK = "À risque"
RFM_STANDARD = "Standard"
RFM_LABELS: tuple[str, ...] = (RFM_CHAMPION, RFM_LOYAL, RFM_AT_RISK, RFM_STANDARD)

ALL_TEXT_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in CSV_FIELDS])

LANDED_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in SOURCE_FIELDS]
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("ingested_at", T.TimestampType(), True),
    ]
)

STAGING_TYPES: dict[str, str] = {
    name: "string" for name in SOURCE_FIELDS
} | {"row_id": "bigint", "order_date": "date", "ship_date": "date", "sales": "double"}

STAGING_COLUMNS: tuple[str, ...] = SOURCE_FIELDS

DIM_CUSTOMER_COLUMNS = ("customer_key", "customer_id", "customer_name", "segment")
DIM_PRODUCT_COLUMNS = ("product_key", "product_id", "product_name", "category", "sub_category")
DIM_LOCATION_COLUMNS = ("location_key", "city", "state", "postal_code", "region", "country")
DIM_SHIP_MODE_COLUMNS = ("ship_mode_key", "ship_mode")
DIM_DATE_COLUMNS = (
    "date_key",
    "date_day",
    "year",
    "quarter",
    "month",
    "day",
    "day_name",
    "day_of_week",
    "iso_year",
    "iso_week",
)
FACT_COLUMNS = (
    "row_id",
    "order_id",
    "customer_key",
    "product_key",
    "location_key",
    "ship_mode_key",
    "order_date_key",
    "ship_date_key",
    "sales",
)
