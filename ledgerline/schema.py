"""Column names and types of the sales fact table at each stage."""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen extract columns of a yearly workbook, in delivery order.
EXTRACT_COLUMNS = [
    "Order_ID", "Order_Date", "Customer_Name", "Customer_Segment", "Region", "Country",
    "Category", "Sub_Category", "Product_Name", "Quantity", "Unit_Price", "Discount",
    "Sales", "Profit", "Shipping_Cost", "Ship_Mode",
]

# Header names a workbook may carry besides the extract columns.
OPTIONAL_HEADER_COLUMNS = ["Notes"]

# A workbook is rejected unless its header binds all of these.
REQUIRED_COLUMNS = [
    "Order_ID", "Order_Date", "Region", "Quantity", "Unit_Price", "Discount",
    "Sales", "Profit", "Shipping_Cost",
]

# The six categorical text columns that are trimmed and title-cased.
CATEGORICAL_COLUMNS = ["Category", "Sub_Category", "Region", "Customer_Segment", "Ship_Mode", "Country"]

TEXT_COLUMNS = [
    "Order_ID", "Order_Date", "Customer_Name", "Customer_Segment", "Region", "Country",
    "Category", "Sub_Category", "Product_Name", "Ship_Mode",
]

# Typed money and rate columns of ingested lines.
INGEST_DECIMALS = {
    "Unit_Price": T.DecimalType(10, 2),
    "Discount": T.DecimalType(5, 2),
    "Sales": T.DecimalType(12, 2),
    "Profit": T.DecimalType(12, 2),
    "Shipping_Cost": T.DecimalType(10, 2),
}

# A delivered workbook's line: its cells under the columns they were delivered for.
EXTRACT_ROW_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    *[T.StructField(c, T.StringType() if c in TEXT_COLUMNS else T.IntegerType() if c == "Quantity" else T.DoubleType()) for c in EXTRACT_COLUMNS],
    *[T.StructField(c, T.StringType()) for c in OPTIONAL_HEADER_COLUMNS],
])

# Shipping cost after median imputation can end in half a cent.
IMPUTED_SHIPPING_TYPE = T.DecimalType(11, 3)
MASTER_MARGIN_TYPE = T.DecimalType(18, 2)

# Workbook key: one branch folder and one file year.
WORKBOOK_KEY = ["folder", "Year"]

MASTER_COLUMNS = EXTRACT_COLUMNS + ["Year", "Profit_Margin_Pct", "Revenue_Band"]

MASTER_SCHEMA = T.StructType([
    T.StructField("Order_ID", T.StringType()),
    T.StructField("Order_Date", T.DateType()),
    T.StructField("Customer_Name", T.StringType()),
    T.StructField("Customer_Segment", T.StringType()),
    T.StructField("Region", T.StringType()),
    T.StructField("Country", T.StringType()),
    T.StructField("Category", T.StringType()),
    T.StructField("Sub_Category", T.StringType()),
    T.StructField("Product_Name", T.StringType()),
    T.StructField("Quantity", T.IntegerType()),
    T.StructField("Unit_Price", T.DecimalType(10, 2)),
    T.StructField("Discount", T.DecimalType(5, 2)),
    T.StructField("Sales", T.DecimalType(12, 2)),
    T.StructField("Profit", T.DecimalType(12, 2)),
    T.StructField("Shipping_Cost", IMPUTED_SHIPPING_TYPE),
    T.StructField("Ship_Mode", T.StringType()),
    T.StructField("Year", T.IntegerType()),
    T.StructField("Profit_Margin_Pct", MASTER_MARGIN_TYPE),
    T.StructField("Revenue_Band", T.StringType()),
])

# The warehouse table: surrogate id, then the master in SQL column types.
WAREHOUSE_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + [
        T.StructField(f.name, {
            "Shipping_Cost": T.DecimalType(10, 2),
            "Profit_Margin_Pct": T.DecimalType(8, 2),
        }.get(f.name, f.dataType))
        for f in MASTER_SCHEMA.fields
    ]
)
WAREHOUSE_COLUMNS = [f.name for f in WAREHOUSE_SCHEMA.fields]

# Column length limits of the warehouse table, in characters.
WAREHOUSE_LENGTH_LIMITS = {
    "Order_ID": 30,
    "Customer_Name": 100,
    "Product_Name": 150,
    "Customer_Segment": 50,
    "Region": 50,
    "Country": 50,
    "Category": 50,
    "Sub_Category": 50,
    "Ship_Mode": 50,
}

# The CSV export names the margin column with a percent sign.
CSV_HEADER_NAMES = [("Profit_Margin_%" if c == "Profit_Margin_Pct" else c) for c in MASTER_COLUMNS]

# Numeric master columns profiled by describe_numeric and the correlation matrix.
NUMERIC_PROFILE_COLUMNS = ["Sales", "Profit", "Quantity", "Unit_Price", "Discount", "Shipping_Cost", "Profit_Margin_Pct"]
CORRELATION_COLUMNS = ["Sales", "Profit", "Discount", "Quantity", "Unit_Price", "Shipping_Cost", "Profit_Margin_Pct"]
VALUE_COUNT_COLUMNS = ["Category", "Region", "Customer_Segment", "Ship_Mode", "Revenue_Band"]
