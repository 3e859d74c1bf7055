"""A small hand-worked order-line set. The rows are invented for the tests; the
expected values in the tests were worked out by hand from the job rules."""

from __future__ import annotations

import datetime as dt

from salesmart.schemas import LANDED_SCHEMA

GOLDEN_ROWS = [
    # row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country,
    # city, state, postal_code, region, product_id, category, sub_category, product_name, sales
    ("1", "O-1", "2016-01-03", "2016-01-05", "First Class", "C-1", " Ada ", "Consumer", "US", "Alpha", "AA", "05401", "East", "P-1", "Furniture", "Chairs", "Chair", "100.0"),
    ("1", "O-1", "2016-01-03", "2016-01-05", "First Class", "C-1", " Ada ", "Consumer", "US", "Alpha", "AA", "05401", "East", "P-1", "Furniture", "Chairs", "Chair", "100.0"),
    ("2", "O-1", "2016-01-03", "2016-01-05", "First Class", "C-1", "Ada", "Consumer", "US", "Alpha", "AA", "05401", "East", "P-2", "Technology", "Phones", 'Phone, 5"', "100.0"),
    ("3", "O-2", "2016-02-20", "2016-02-25", "First Class", "C-3", "Cy", "Corporate", "US", "Alpha", "AA", None, "East", "P-1", "Furniture", "Chairs", "Chair v2", "50.0"),
    ("4", "O-3", "2016-04-01", "2016-04-01", "Same Day", "C-1", "Ada", "Consumer", "US", "Beta", "BB", "90001", "West", "P-2", "Technology", "Phones", 'Phone, 5"', "300.0"),
    ("5", "O-4", "2016-02-10", "2016-02-14", "Standard Class", "C-2", "Bo", "Home Office", "US", "Beta", "BB", "90001", "West", "P-3", "Furniture", "Tables", "Chair v2", "300.0"),
    ("6", "O-5", "2016-01-20", "2016-01-26", "Standard Class", "C-4", "Di", "Consumer", "US", "Alpha", "AA", "05401", "East", "P-4", "Technology", "Phones", "Cable", "25.0"),
]

LANDED_AT = dt.datetime(2016, 5, 1, 12, 0, 0)


def landed(spark, rows=GOLDEN_ROWS, source_file="landing/2016/05/01/orders.csv", at=LANDED_AT):
    return spark.createDataFrame([(*r, source_file, at) for r in rows], LANDED_SCHEMA)
