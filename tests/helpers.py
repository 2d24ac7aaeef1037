"""Small hand-built masters and deliveries for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerline.schema import MASTER_SCHEMA
from ledgerline.sources.tables import read_table

DEFAULTS = {
    "Order_ID": "ORD-1", "Order_Date": dt.date(2020, 1, 1), "Customer_Name": "Ana", "Customer_Segment": "Consumer",
    "Region": "East", "Country": "United States", "Category": "Technology", "Sub_Category": "Phones",
    "Product_Name": "P1", "Quantity": 1, "Unit_Price": Decimal("100.00"), "Discount": Decimal("0.00"),
    "Sales": Decimal("100.00"), "Profit": Decimal("10.00"), "Shipping_Cost": Decimal("5.000"),
    "Ship_Mode": "Standard Class", "Year": 2020, "Profit_Margin_Pct": Decimal("10.00"), "Revenue_Band": "Low",
}


def master_frame(spark, rows: list[dict]):
    """A master DataFrame; unspecified columns take DEFAULTS (money given as str or Decimal)."""
    out = []
    for r in rows:
        full = dict(DEFAULTS, **r)
        for f in MASTER_SCHEMA.fields:
            v = full[f.name]
            if isinstance(v, (str, int, float)) and f.dataType.typeName() == "decimal":
                full[f.name] = Decimal(str(v))
        out.append(tuple(full[f.name] for f in MASTER_SCHEMA.fields))
    return spark.createDataFrame(out, MASTER_SCHEMA)


HEADER = ["Order_ID", "Order_Date", "Customer_Name", "Customer_Segment", "Region", "Country", "Category", "Sub_Category",
          "Product_Name", "Quantity", "Unit_Price", "Discount", "Sales", "Profit", "Shipping_Cost", "Ship_Mode"]


def manifest(spark, rows):
    """Deliveries from (id, folder, file name, day and hour in 2020, header)."""
    base = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, f, n, base + dt.timedelta(days=d, hours=h), header, 1) for i, f, n, d, h, header in rows],
                                 "delivery_id long, folder string, file_name string, landed_at timestamp, header array<string>, file_bytes long")


def lines_of(spark, small, ids):
    """Lines of the workbooks in the test tables, dealt to the given deliveries, some to several."""
    lines = read_table(spark, small, "extract_rows").where("Sales > 0").orderBy("Order_ID", "Product_Name").limit(400).toPandas()
    parts = [lines.iloc[k * 40:k * 40 + 120].assign(delivery_id=i) for k, i in enumerate(ids)]
    schema = read_table(spark, small, "extract_rows").schema
    rows = [tuple(None if v != v else v for v in r) for p in parts for r in p[schema.names].itertuples(index=False)]
    rows = [tuple(int(v) if isinstance(v, float) and f.dataType.typeName() in ("integer", "long") else v for v, f in zip(r, schema)) for r in rows]
    return spark.createDataFrame(rows, schema)
