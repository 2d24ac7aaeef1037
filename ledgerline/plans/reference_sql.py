"""DuckDB SQL that states what the cleaning chain and the yearly trend return.

It is a second, independent statement of the rules (used by the tests as an oracle over
the same Parquet tables, registered as views named like the tables).  DuckDB divides
decimals as doubles, so every half-away-from-zero rounding of a quotient is done here in
integer cents.
"""

from __future__ import annotations

# Characters Python's str.strip() removes, as DuckDB chr() codes.
_WS_CODES = [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, 8192, 8193, 8194, 8195, 8196, 8197,
             8198, 8199, 8200, 8201, 8202, 8232, 8233, 8239, 8287, 12288]
_WS = " || ".join(f"chr({c})" for c in _WS_CODES)
_TOKENS = "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None')"
_MONTHS = "['january','february','march','april','may','june','july','august','september','october','november','december']"
_REQUIRED = "['Order_ID','Order_Date','Region','Quantity','Unit_Price','Discount','Sales','Profit','Shipping_Cost']"


def _strip(e: str) -> str:
    return f"trim({e}, {_WS})"


def _title(e: str) -> str:
    """Python's str.title over a stripped value."""
    s = _strip(e)
    return (f"CASE WHEN {s} IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length({s}) + 1), "
            f"lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substr({s}, i - 1, 1), '\\p{{L}}') "
            f"THEN upper(substr({s}, i, 1)) ELSE lower(substr({s}, i, 1)) END), '') END")


def _header(e: str) -> str:
    n = f"replace({_title(e)}, ' ', '_')"
    return f"CASE WHEN {n} = 'Order_Id' THEN 'Order_ID' ELSE {n} END"


def _date(e: str) -> str:
    s = _strip(e)
    iso = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( ([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,2}))?)?$"
    us = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
    named = r"^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$"

    def ymd(y, m, d):
        return (f"CAST(try_strptime({y} || '-' || lpad({m}, 2, '0') || '-' || lpad({d}, 2, '0'), '%Y-%m-%d') "
                f"AS DATE)")

    g = lambda p, i: f"regexp_extract({s}, '{p}', {i})"
    time_ok = (f"(regexp_extract({s}, '{iso}', 4) = '' OR (CAST({g(iso, 5)} AS INTEGER) < 24 AND "
               f"CAST({g(iso, 6)} AS INTEGER) < 60 AND (regexp_extract({s}, '{iso}', 7) = '' OR "
               f"CAST({g(iso, 8)} AS INTEGER) < 60)))")
    month = f"CAST(list_position({_MONTHS}, lower({g(named, 1)})) AS VARCHAR)"
    return (f"CASE WHEN regexp_matches({s}, '{iso}') AND {time_ok} THEN {ymd(g(iso, 1), g(iso, 2), g(iso, 3))} "
            f"WHEN regexp_matches({s}, '{us}') THEN {ymd(g(us, 3), g(us, 1), g(us, 2))} "
            f"WHEN regexp_matches({s}, '{named}') AND list_position({_MONTHS}, lower({g(named, 1)})) IS NOT NULL "
            f"THEN {ymd(g(named, 3), month, g(named, 2))} END")


def _text(c: str) -> str:
    return f"CASE WHEN list_contains(names, '{c}') AND e.{c} NOT IN {_TOKENS} THEN e.{c} END AS {c}"


def _money(c: str, t: str) -> str:
    return f"CASE WHEN list_contains(names, '{c}') AND NOT isnan(e.{c}) THEN CAST(e.{c} AS {t}) END AS {c}"


def round_ratio_sql(num_cents: str, den_cents: str, factor: int = 100) -> str:
    """factor * num / den rounded half away from zero to 2 places, from integer cents; NULL for 0."""
    n = f"(CAST({num_cents} AS HUGEINT) * {factor * 100})"
    d = f"CAST({den_cents} AS HUGEINT)"
    q = f"((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    return (f"CASE WHEN {d} = 0 OR {d} IS NULL OR {n} IS NULL THEN NULL ELSE "
            f"CAST(sign({n}) * sign({d}) * {q} AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) END")


def cents(e: str) -> str:
    return f"CAST(({e}) * 100 AS HUGEINT)"


_CATS = ["Customer_Segment", "Region", "Country", "Category", "Sub_Category", "Ship_Mode"]
_MASTER = ("Order_ID, Order_Date, Customer_Name, Customer_Segment, Region, Country, Category, Sub_Category, "
           "Product_Name, Quantity, Unit_Price, Discount, Sales, Profit, Shipping_Cost, Ship_Mode, Year, "
           "Profit_Margin_Pct, Revenue_Band")

CLEANING_STAGES_SQL = f"""
yearly AS (
  SELECT *, CAST(substr(file_name, 7, 4) AS INTEGER) AS Year,
         row_number() OVER (PARTITION BY folder, file_name ORDER BY landed_at DESC, delivery_id DESC) AS rn
  FROM deliveries WHERE regexp_full_match(file_name, 'sales_[0-9]{{4}}\\.xlsx')),
books AS (
  SELECT delivery_id, folder, Year, list_transform(header, lambda h: {_header('h')}) AS names
  FROM yearly WHERE rn = 1),
accepted AS (SELECT * FROM books WHERE list_has_all(names, {_REQUIRED})),
ingested AS (
  SELECT a.folder, a.Year, {_text('Order_ID')}, {_text('Order_Date')}, {_text('Customer_Name')},
         {_text('Customer_Segment')}, {_text('Region')}, {_text('Country')}, {_text('Category')},
         {_text('Sub_Category')}, {_text('Product_Name')},
         CASE WHEN list_contains(names, 'Quantity') THEN e.Quantity END AS Quantity,
         {_money('Unit_Price', 'DECIMAL(10,2)')}, {_money('Discount', 'DECIMAL(5,2)')},
         {_money('Sales', 'DECIMAL(12,2)')}, {_money('Profit', 'DECIMAL(12,2)')},
         {_money('Shipping_Cost', 'DECIMAL(10,2)')}, {_text('Ship_Mode')}
  FROM extract_rows e JOIN accepted a USING (delivery_id)),
restored AS (
  SELECT * REPLACE ({', '.join(f"nullif({_title(c)}, 'Nan') AS {c}" for c in _CATS)}) FROM ingested),
stats AS (
  SELECT folder, Year, count(*) AS Raw_Rows,
         count(*) FILTER (WHERE Discount IS NULL) AS Missing_Discount,
         count(*) FILTER (WHERE Shipping_Cost IS NULL) AS Missing_ShipCost,
         count(*) FILTER (WHERE Region IS NULL) AS Missing_Region,
         CAST(quantile_cont(CAST(Shipping_Cost AS DOUBLE), 0.5) AS DECIMAL(11,3)) AS ship_median
  FROM restored GROUP BY folder, Year),
region_counts AS (
  SELECT folder, Year, Region, row_number() OVER (PARTITION BY folder, Year ORDER BY count(*) DESC, Region) AS k
  FROM restored WHERE Region IS NOT NULL GROUP BY folder, Year, Region),
imputed AS (
  SELECT r.folder, r.Year, r.Order_ID, {_date('r.Order_Date')} AS Order_Date, r.Customer_Name,
         r.Customer_Segment, coalesce(r.Region, m.Region) AS Region, r.Country, r.Category, r.Sub_Category,
         r.Product_Name, r.Quantity, r.Unit_Price, coalesce(r.Discount, CAST(0 AS DECIMAL(5,2))) AS Discount,
         r.Sales, r.Profit, coalesce(CAST(r.Shipping_Cost AS DECIMAL(11,3)), s.ship_median) AS Shipping_Cost,
         r.Ship_Mode
  FROM restored r JOIN stats s USING (folder, Year)
  LEFT JOIN (SELECT * FROM region_counts WHERE k = 1) m USING (folder, Year)),
distinct_lines AS (SELECT *, count(*) AS copies FROM imputed GROUP BY ALL),
flagged AS (
  SELECT *, coalesce(abs(round(Quantity * Unit_Price * (1 - Discount), 2) - Sales) > 0.01 * abs(Sales), false)
              AS Sales_Mismatch,
         CAST({round_ratio_sql(cents('Profit'), cents('Sales'))} AS DECIMAL(18,2)) AS Profit_Margin_Pct,
         CASE WHEN Sales <= 500 THEN 'Low' WHEN Sales <= 2000 THEN 'Medium' ELSE 'High' END AS Revenue_Band
  FROM distinct_lines WHERE Sales IS NOT NULL AND Sales <> 0),
master AS (SELECT {_MASTER} FROM flagged)"""

# clean_sales: the consolidated master table.
CLEAN_SALES_SQL = f"WITH {CLEANING_STAGES_SQL}\nSELECT * FROM master"

# quality_log: per-workbook counters, each at its own stage.
QUALITY_LOG_SQL = f"""WITH {CLEANING_STAGES_SQL},
after AS (
  SELECT folder, Year, sum(copies - 1) AS dups,
         count(*) FILTER (WHERE Sales IS NULL OR Sales = 0) AS zero,
         count(*) FILTER (WHERE Sales IS NOT NULL AND Sales <> 0) AS clean
  FROM distinct_lines GROUP BY folder, Year),
mism AS (SELECT folder, Year, count(*) FILTER (WHERE Sales_Mismatch) AS mm FROM flagged GROUP BY folder, Year)
SELECT a.folder, a.Year,
       CAST(coalesce(s.Raw_Rows, 0) AS BIGINT) AS Raw_Rows, CAST(coalesce(s.Missing_Discount, 0) AS BIGINT) AS Missing_Discount,
       CAST(coalesce(s.Missing_ShipCost, 0) AS BIGINT) AS Missing_ShipCost, CAST(coalesce(s.Missing_Region, 0) AS BIGINT) AS Missing_Region,
       CAST(coalesce(f.dups, 0) AS BIGINT) AS Duplicates_Removed, CAST(coalesce(f.zero, 0) AS BIGINT) AS Zero_Null_Sales,
       CAST(coalesce(m.mm, 0) AS BIGINT) AS Sales_Mismatches, CAST(coalesce(f.clean, 0) AS BIGINT) AS Clean_Rows
FROM (SELECT DISTINCT folder, Year FROM accepted) a
LEFT JOIN stats s USING (folder, Year) LEFT JOIN after f USING (folder, Year) LEFT JOIN mism m USING (folder, Year)"""

_KPIS = f"""
kpis AS (
  SELECT Year, CAST(coalesce(sum(Sales), 0) AS DECIMAL(22,2)) AS Total_Revenue,
         CAST(coalesce(sum(Profit), 0) AS DECIMAL(22,2)) AS Total_Profit,
         CAST(count(DISTINCT Order_ID) AS BIGINT) AS Total_Orders
  FROM master GROUP BY Year),
kpis2 AS (
  SELECT *, CAST({round_ratio_sql(cents('Total_Profit'), cents('Total_Revenue'))} AS DECIMAL(10,2)) AS Profit_Margin_Pct,
         CAST({round_ratio_sql(cents('Total_Revenue'), 'Total_Orders * 100', 1)} AS DECIMAL(22,2)) AS Avg_Order_Value
  FROM kpis)"""

# yearly_kpis: revenue, profit, distinct orders, margin and revenue per order by year.
YEARLY_KPIS_SQL = f"""WITH {CLEANING_STAGES_SQL},{_KPIS}
SELECT Year, Total_Revenue, Total_Profit, Total_Orders, Profit_Margin_Pct, Avg_Order_Value FROM kpis2"""

# yoy_trend: yearly KPIs, growth against the previous year present, best category and region.
YOY_TREND_SQL = f"""WITH {CLEANING_STAGES_SQL},{_KPIS},
lagged AS (
  SELECT *, lag(Total_Revenue) OVER (ORDER BY Year) AS pr, lag(Total_Profit) OVER (ORDER BY Year) AS pp FROM kpis2),
best_cat AS (
  SELECT Year, arg_min(Category, (-rev, Category)) AS Best_Category
  FROM (SELECT Year, Category, sum(Sales) AS rev FROM master WHERE Category IS NOT NULL GROUP BY Year, Category)
  GROUP BY Year),
best_reg AS (
  SELECT Year, arg_min(Region, (-rev, Region)) AS Best_Region
  FROM (SELECT Year, Region, sum(Sales) AS rev FROM master WHERE Region IS NOT NULL GROUP BY Year, Region)
  GROUP BY Year)
SELECT Year, Total_Revenue, Total_Profit, Total_Orders, Profit_Margin_Pct, Avg_Order_Value,
       CAST({round_ratio_sql(cents('Total_Revenue - pr'), cents('pr'))} AS DECIMAL(10,2)) AS YoY_Revenue_Growth_Pct,
       CAST({round_ratio_sql(cents('Total_Profit - pp'), cents('abs(pp)'))} AS DECIMAL(10,2)) AS YoY_Profit_Growth_Pct,
       Best_Category, Best_Region
FROM lagged LEFT JOIN best_cat USING (Year) LEFT JOIN best_reg USING (Year)
ORDER BY Year"""


def _over_master(body: str) -> str:
    return f"WITH {CLEANING_STAGES_SQL}\n{body}"


_WAREHOUSE = """,
warehouse AS (
  SELECT * REPLACE (CAST(round(Shipping_Cost, 2) AS DECIMAL(10,2)) AS Shipping_Cost,
                    CAST(Profit_Margin_Pct AS DECIMAL(8,2)) AS Profit_Margin_Pct)
  FROM master
  WHERE Order_ID IS NOT NULL AND length(Order_ID) <= 30 AND coalesce(length(Customer_Name), 0) <= 100
    AND coalesce(length(Product_Name), 0) <= 150 AND coalesce(length(Customer_Segment), 0) <= 50
    AND coalesce(length(Region), 0) <= 50 AND coalesce(length(Country), 0) <= 50
    AND coalesce(length(Category), 0) <= 50 AND coalesce(length(Sub_Category), 0) <= 50
    AND coalesce(length(Ship_Mode), 0) <= 50)"""


def _over_warehouse(body: str) -> str:
    return f"WITH {CLEANING_STAGES_SQL}{_WAREHOUSE}\n{body}"


def _pct(num: str, den: str) -> str:
    return f"CAST({round_ratio_sql(cents(num), cents(den))} AS DECIMAL(10,2))"


def _avg2(col: str) -> str:
    return f"CAST({round_ratio_sql(cents(f'sum({col})'), f'count({col}) * 100', 1)} AS DECIMAL(22,2))"


_SUM = "CAST(coalesce(sum({c}), 0) AS DECIMAL(22,2))"
_SQLSUM = "CAST(sum({c}) AS DECIMAL(22,2))"

REPORT_BY_CATEGORY_SQL = _over_master(f"""
SELECT Year, Category, {_SUM.format(c='Sales')} AS Revenue, {_SUM.format(c='Profit')} AS Profit,
       {_pct('coalesce(sum(Profit), 0)', 'coalesce(sum(Sales), 0)')} AS Profit_Margin_Pct
FROM master WHERE Category IS NOT NULL GROUP BY Year, Category""")

REPORT_BY_REGION_SQL = _over_master(f"""
SELECT Year, Region, {_SUM.format(c='Sales')} AS Revenue, CAST(count(DISTINCT Order_ID) AS BIGINT) AS Orders
FROM master WHERE Region IS NOT NULL GROUP BY Year, Region""")

REPORT_BY_SEGMENT_SQL = _over_master(f"""
SELECT Year, Customer_Segment, {_SUM.format(c='Sales')} AS Revenue, {_SUM.format(c='Profit')} AS Profit,
       CAST(count(DISTINCT Order_ID) AS BIGINT) AS Orders
FROM master WHERE Customer_Segment IS NOT NULL GROUP BY Year, Customer_Segment""")

REPORT_TOP_PRODUCTS_SQL = _over_master(f"""
SELECT Product_Name, {_SUM.format(c='Sales')} AS Total_Revenue, {_SUM.format(c='Profit')} AS Total_Profit,
       CAST(count(Order_ID) AS BIGINT) AS Total_Orders,
       {_pct('coalesce(sum(Profit), 0)', 'coalesce(sum(Sales), 0)')} AS Profit_Margin_Pct
FROM master WHERE Product_Name IS NOT NULL GROUP BY Product_Name
ORDER BY Total_Revenue DESC, Product_Name LIMIT 10""")

REPORT_BY_SHIP_MODE_SQL = _over_master(f"""
SELECT Ship_Mode, {_SUM.format(c='Sales')} AS Revenue, CAST(count(Order_ID) AS BIGINT) AS Orders
FROM master WHERE Ship_Mode IS NOT NULL GROUP BY Ship_Mode""")

CATEGORY_MARGIN_SQL = _over_master(f"""
SELECT Category, {_SUM.format(c='Sales')} AS Revenue, {_SUM.format(c='Profit')} AS Profit,
       {_pct('coalesce(sum(Profit), 0)', 'coalesce(sum(Sales), 0)')} AS Margin_Pct
FROM master WHERE Category IS NOT NULL GROUP BY Category""")

DATASET_OVERVIEW_SQL = _over_master("""
SELECT CAST(count(*) AS BIGINT) AS Row_Count, 19 AS Column_Count, min(Order_Date) AS First_Date,
       max(Order_Date) AS Last_Date, list_sort(list_distinct(list(Year))) AS Years FROM master""")

CALENDAR_YEAR_CHANGE_SQL = _over_master(f"""
SELECT y.Year, y.Revenue, CAST(y.Revenue - p.Revenue AS DECIMAL(22,2)) AS Change
FROM (SELECT Year, {_SUM.format(c='Sales')} AS Revenue FROM master GROUP BY Year) y
LEFT JOIN (SELECT Year, {_SUM.format(c='Sales')} AS Revenue FROM master GROUP BY Year) p ON p.Year = y.Year - 1""")

YEAR_TOTAL_PER_ROW_SQL = _over_master(f"""
SELECT m.Year, m.Order_ID, m.Sales, t.Year_Total FROM master m
JOIN (SELECT Year, {_SUM.format(c='Sales')} AS Year_Total FROM master GROUP BY Year) t USING (Year)""")

VALUE_COUNTS_SQL = _over_master("""
SELECT "Column", Value, CAST(count(*) AS BIGINT) AS Count FROM (
  SELECT 'Category' AS "Column", Category AS Value FROM master UNION ALL
  SELECT 'Region', Region FROM master UNION ALL
  SELECT 'Customer_Segment', Customer_Segment FROM master UNION ALL
  SELECT 'Ship_Mode', Ship_Mode FROM master UNION ALL
  SELECT 'Revenue_Band', Revenue_Band FROM master)
WHERE Value IS NOT NULL GROUP BY ALL""")

LOSS_SHARE_BY_REGION_SQL = _over_master("""
SELECT Region, 100.0 * count(*) FILTER (WHERE Profit < 0) / count(*) AS Loss_Pct
FROM master WHERE Region IS NOT NULL GROUP BY Region""")

OVERALL_SUMMARY_SQL = _over_warehouse(f"""
SELECT {_SQLSUM.format(c='Sales')} AS Total_Revenue, {_SQLSUM.format(c='Profit')} AS Total_Profit,
       {_pct('sum(Profit)', 'sum(Sales)')} AS Overall_Profit_Margin_Pct,
       CAST(count(DISTINCT Order_ID) AS BIGINT) AS Total_Orders,
       CAST(count(DISTINCT Customer_Name) AS BIGINT) AS Unique_Customers FROM warehouse""")

REVENUE_BY_YEAR_SQL = _over_warehouse(f"""
SELECT Year, {_SQLSUM.format(c='Sales')} AS Total_Revenue, {_SQLSUM.format(c='Profit')} AS Total_Profit,
       {_pct('sum(Profit)', 'sum(Sales)')} AS Profit_Margin_Pct, CAST(count(DISTINCT Order_ID) AS BIGINT) AS Total_Orders
FROM warehouse GROUP BY Year""")

REVENUE_BY_CATEGORY_SQL = _over_warehouse(f"""
SELECT Category, {_SQLSUM.format(c='Sales')} AS Total_Revenue, {_SQLSUM.format(c='Profit')} AS Total_Profit,
       {_pct('sum(Profit)', 'sum(Sales)')} AS Profit_Margin_Pct, CAST(count(DISTINCT Order_ID) AS BIGINT) AS Total_Orders
FROM warehouse GROUP BY Category""")

SEGMENT_SUMMARY_SQL = _over_warehouse(f"""
SELECT Customer_Segment, {_SQLSUM.format(c='Sales')} AS Total_Revenue, {_SQLSUM.format(c='Profit')} AS Total_Profit,
       CAST(count(DISTINCT Order_ID) AS BIGINT) AS Total_Orders, {_avg2('Sales')} AS Avg_Order_Value
FROM warehouse GROUP BY Customer_Segment""")

SHIP_MODE_SUMMARY_SQL = _over_warehouse(f"""
SELECT Ship_Mode, CAST(count(DISTINCT Order_ID) AS BIGINT) AS Total_Orders, {_avg2('Sales')} AS Avg_Order_Value,
       {_avg2('Shipping_Cost')} AS Avg_Shipping_Cost, {_SQLSUM.format(c='Sales')} AS Total_Revenue
FROM warehouse GROUP BY Ship_Mode""")

YEAR_REGION_SUMMARY_SQL = _over_warehouse(f"""
SELECT Year, Region, CAST(count(DISTINCT Order_ID) AS BIGINT) AS Total_Orders,
       {_SQLSUM.format(c='Sales')} AS Total_Revenue, {_avg2('Sales')} AS Avg_Order_Value
FROM warehouse GROUP BY Year, Region""")

MONTHLY_REVENUE_SQL = _over_warehouse(f"""
SELECT Year, CAST(month(Order_Date) AS INTEGER) AS Month_Num, monthname(Order_Date) AS Month_Name,
       {_SQLSUM.format(c='Sales')} AS Monthly_Revenue, CAST(count(DISTINCT Order_ID) AS BIGINT) AS Monthly_Orders
FROM warehouse GROUP BY ALL""")

LOSS_MAKING_PRODUCTS_SQL = _over_warehouse(f"""
SELECT * FROM (
  SELECT Product_Name, Category, Sub_Category, {_SQLSUM.format(c='Sales')} AS Total_Revenue,
         {_SQLSUM.format(c='Profit')} AS Total_Profit, {_pct('sum(Profit)', 'sum(Sales)')} AS Profit_Margin_Pct,
         CAST(count(*) AS BIGINT) AS Times_Sold
  FROM warehouse GROUP BY Product_Name, Category, Sub_Category) WHERE Profit_Margin_Pct < 0""")

CUMULATIVE_REVENUE_SQL = _over_warehouse("""
SELECT Year, CAST(rev AS DECIMAL(22,2)) AS Annual_Revenue,
       CAST(sum(rev) OVER (ORDER BY Year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2))
         AS Cumulative_Revenue
FROM (SELECT Year, sum(Sales) AS rev FROM warehouse GROUP BY Year)""")

PRODUCT_RANK_VARIANTS_SQL = _over_warehouse("""
SELECT Category, Product_Name, Total_Revenue,
       CAST(rank() OVER (PARTITION BY Category ORDER BY Total_Revenue DESC) AS INTEGER) AS Revenue_Rank_In_Category,
       CAST(dense_rank() OVER (PARTITION BY Category ORDER BY Total_Revenue DESC) AS INTEGER) AS Dense_Rank,
       CAST(row_number() OVER (PARTITION BY Category ORDER BY Total_Revenue DESC, Product_Name NULLS FIRST) AS INTEGER)
         AS Row_Num
FROM (SELECT Category, Product_Name, CAST(sum(Sales) AS DECIMAL(22,2)) AS Total_Revenue
      FROM warehouse GROUP BY Category, Product_Name)""")

REGION_MARGIN_SQL = _over_warehouse(f"""
SELECT Region, {_pct('sum(Profit)', 'sum(Sales)')} AS Profit_Margin_Pct FROM warehouse GROUP BY Region""")

FILTER_ORDERS_SQL = _over_warehouse("""
SELECT Order_ID, Year, Category, Sales FROM warehouse WHERE Year = 2020 AND Category = 'Technology' AND Sales > 500""")

VERIFY_LOAD_SQL = _over_warehouse("""
SELECT CAST(count(*) AS BIGINT) AS Total_Rows_Loaded, min(Year) AS First_Year, max(Year) AS Last_Year,
       min(Order_Date) AS Earliest_Order, max(Order_Date) AS Latest_Order FROM warehouse""")

TOP_CUSTOMERS_SQL = _over_warehouse(f"""
SELECT Customer_Name, Customer_Segment, Region, {_SQLSUM.format(c='Sales')} AS Total_Revenue,
       {_SQLSUM.format(c='Profit')} AS Total_Profit, CAST(count(DISTINCT Order_ID) AS BIGINT) AS Total_Orders
FROM warehouse GROUP BY Customer_Name, Customer_Segment, Region
ORDER BY Total_Revenue DESC NULLS LAST, Customer_Name NULLS FIRST, Customer_Segment NULLS FIRST, Region NULLS FIRST
LIMIT 10""")

PRODUCT_RANK_IN_CATEGORY_SQL = _over_warehouse("""
SELECT Category, Product_Name, Total_Revenue,
       CAST(rank() OVER (PARTITION BY Category ORDER BY Total_Revenue DESC) AS INTEGER) AS Revenue_Rank_In_Category
FROM (SELECT Category, Product_Name, CAST(sum(Sales) AS DECIMAL(22,2)) AS Total_Revenue
      FROM warehouse GROUP BY Category, Product_Name)""")

_YEARLY = """,
by_year AS (SELECT Year, sum(Sales) AS rev, sum(Profit) AS prof FROM warehouse GROUP BY Year),
lagged AS (SELECT *, lag(rev) OVER (ORDER BY Year) AS prev FROM by_year)"""

BEST_WORST_YEAR_SQL = f"WITH {CLEANING_STAGES_SQL}{_WAREHOUSE}{_YEARLY}" + """
SELECT arg_min(Year, (-rev, Year)) AS Best_Year, CAST(max(rev) AS DECIMAL(22,2)) AS Best_Revenue,
       arg_min(Year, (rev, -Year)) AS Worst_Year, CAST(min(rev) AS DECIMAL(22,2)) AS Worst_Revenue
FROM by_year HAVING count(*) > 0"""

REVENUE_GROWTH_LAG_SQL = f"WITH {CLEANING_STAGES_SQL}{_WAREHOUSE}{_YEARLY}" + f"""
SELECT Year, CAST(rev AS DECIMAL(22,2)) AS Total_Revenue, CAST(prev AS DECIMAL(22,2)) AS Prev_Year_Revenue,
       CAST({round_ratio_sql(cents('rev - prev'), cents('prev'))} AS DECIMAL(10,2)) AS YoY_Revenue_Growth_Pct
FROM lagged"""

YEAR_CLASSIFICATION_SQL = f"WITH {CLEANING_STAGES_SQL}{_WAREHOUSE}{_YEARLY}" + f""",
classified AS (
  SELECT Year, CAST(rev AS DECIMAL(22,2)) AS Total_Revenue, CAST(rev - prev AS DECIMAL(22,2)) AS Revenue_Change_vs_Prior,
         CAST({round_ratio_sql(cents('rev - prev'), cents('prev'))} AS DECIMAL(10,2)) AS Growth_Pct
  FROM lagged)
SELECT *, CASE WHEN Growth_Pct IS NULL THEN 'Baseline' WHEN Growth_Pct >= 5 THEN 'Growth'
               WHEN Growth_Pct <= -5 THEN 'Decline' ELSE 'Stable' END AS Year_Classification
FROM classified"""

CUMULATIVE_MARGIN_SQL = f"WITH {CLEANING_STAGES_SQL}{_WAREHOUSE}{_YEARLY}" + f"""
SELECT Year, CAST(rev AS DECIMAL(22,2)) AS Annual_Revenue, CAST(prof AS DECIMAL(22,2)) AS Annual_Profit,
       CAST({round_ratio_sql(cents('prof'), cents('rev'))} AS DECIMAL(10,2)) AS Annual_Margin_Pct,
       CAST({round_ratio_sql(cents('sum(prof) OVER (ORDER BY Year)'), cents('sum(rev) OVER (ORDER BY Year)'))}
            AS DECIMAL(10,2)) AS Cumulative_Margin_Pct
FROM by_year"""

REGION_REVENUE_SHARE_SQL = _over_warehouse(f"""
SELECT Region, Total_Revenue, Total_Profit,
       CAST({round_ratio_sql(cents('Total_Revenue'), cents('sum(Total_Revenue) OVER ()'))} AS DECIMAL(10,2))
         AS Revenue_Share_Pct
FROM (SELECT Region, {_SQLSUM.format(c='Sales')} AS Total_Revenue, {_SQLSUM.format(c='Profit')} AS Total_Profit
      FROM warehouse GROUP BY Region)""")
