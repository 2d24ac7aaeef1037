"""A plain-Python statement of the cleaning rules, used to check the Spark plans on small tables.

Row by row, with Python's own ``str.title``/``str.strip``, ``decimal`` and ``datetime``;
slow and single-machine by design, it shares no code with the library.
"""

from __future__ import annotations

import collections
import datetime as dt
import math
import re
from decimal import ROUND_HALF_UP, Decimal

EXTRACT = ["Order_ID", "Order_Date", "Customer_Name", "Customer_Segment", "Region", "Country", "Category",
           "Sub_Category", "Product_Name", "Quantity", "Unit_Price", "Discount", "Sales", "Profit",
           "Shipping_Cost", "Ship_Mode"]
REQUIRED = ["Order_ID", "Order_Date", "Region", "Quantity", "Unit_Price", "Discount", "Sales", "Profit",
            "Shipping_Cost"]
CATEGORICAL = ["Category", "Sub_Category", "Region", "Customer_Segment", "Ship_Mode", "Country"]
MONEY = ["Unit_Price", "Discount", "Sales", "Profit", "Shipping_Cost"]
TOKENS = {"", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None"}
MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september",
          "october", "november", "december"]
CENT = Decimal("0.01")


def q2(x) -> Decimal | None:
    if x is None:
        return None
    return Decimal(repr(float(x))).quantize(CENT, ROUND_HALF_UP)


def header_name(raw: str) -> str:
    name = raw.strip().title().replace(" ", "_")
    return "Order_ID" if name == "Order_Id" else name


def select(deliveries: list[dict]) -> list[dict]:
    best: dict = {}
    for d in deliveries:
        if not re.fullmatch(r"sales_[0-9]{4}\.xlsx", d["file_name"]):
            continue
        k = (d["folder"], d["file_name"])
        if k not in best or (d["landed_at"], d["delivery_id"]) > (best[k]["landed_at"], best[k]["delivery_id"]):
            best[k] = d
    return list(best.values())


def parse_date(text):
    if text is None:
        return None
    s = text.strip()
    try:
        m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?)?", s)
        if m:
            return dt.date(int(m[1]), int(m[2]), int(m[3]))
        m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", s)
        if m:
            return dt.date(int(m[3]), int(m[1]), int(m[2]))
        m = re.fullmatch(r"([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})", s)
        if m and m[1].lower() in MONTHS:
            return dt.date(int(m[3]), MONTHS.index(m[1].lower()) + 1, int(m[2]))
    except ValueError:
        return None
    return None


def ingest(deliveries: list[dict], lines: list[dict]) -> tuple[list[dict], list[dict]]:
    """(accepted workbooks, typed lines with folder and Year)."""
    accepted = {}
    for d in select(deliveries):
        names = {header_name(h) for h in d["header"]}
        if all(r in names for r in REQUIRED):
            accepted[d["delivery_id"]] = (d, names)
    out = []
    for line in lines:
        if line["delivery_id"] not in accepted:
            continue
        d, names = accepted[line["delivery_id"]]
        row = {"folder": d["folder"], "Year": int(d["file_name"][6:10])}
        for c in EXTRACT:
            v = line[c] if c in names else None
            if isinstance(v, float) and math.isnan(v):
                v = None
            if isinstance(v, str) and v in TOKENS:
                v = None
            if c in MONEY:
                v = q2(v)
            row[c] = v
        out.append(row)
    return [d for d, _ in accepted.values()], out


def median(values: list[Decimal]) -> Decimal | None:
    if not values:
        return None
    v = sorted(values)
    n = len(v)
    return v[n // 2] if n % 2 else (v[n // 2 - 1] + v[n // 2]) / 2


def clean(deliveries: list[dict], lines: list[dict]) -> tuple[list[dict], dict]:
    """(master rows, quality log keyed by (folder, Year))."""
    books, rows = ingest(deliveries, lines)
    log = {(d["folder"], int(d["file_name"][6:10])): collections.Counter() for d in books}
    by_book = collections.defaultdict(list)
    for r in rows:
        for c in CATEGORICAL:
            if r[c] is not None:
                r[c] = r[c].strip().title()
                if r[c] == "Nan":
                    r[c] = None
        by_book[(r["folder"], r["Year"])].append(r)
    master = []
    for key, rs in by_book.items():
        lg = log[key]
        lg["Raw_Rows"] = len(rs)
        lg["Missing_Discount"] = sum(r["Discount"] is None for r in rs)
        lg["Missing_ShipCost"] = sum(r["Shipping_Cost"] is None for r in rs)
        lg["Missing_Region"] = sum(r["Region"] is None for r in rs)
        med = median([r["Shipping_Cost"] for r in rs if r["Shipping_Cost"] is not None])
        counts = collections.Counter(r["Region"] for r in rs if r["Region"] is not None)
        mode = min(counts, key=lambda v: (-counts[v], v)) if counts else None
        seen = set()
        for r in rs:
            r = dict(r)
            r["Order_Date"] = parse_date(r["Order_Date"])
            if r["Discount"] is None:
                r["Discount"] = Decimal("0.00")
            if r["Shipping_Cost"] is None:
                r["Shipping_Cost"] = med
            if r["Region"] is None:
                r["Region"] = mode
            k = tuple(r[c] for c in ["folder", "Year"] + EXTRACT)
            if k in seen:
                lg["Duplicates_Removed"] += 1
                continue
            seen.add(k)
            if r["Sales"] is None or r["Sales"] == 0:
                lg["Zero_Null_Sales"] += 1
                continue
            if None not in (r["Quantity"], r["Unit_Price"], r["Sales"]):
                calc = (r["Quantity"] * r["Unit_Price"] * (1 - r["Discount"])).quantize(CENT, ROUND_HALF_UP)
                if abs(calc - r["Sales"]) > Decimal("0.01") * abs(r["Sales"]):
                    lg["Sales_Mismatches"] += 1
            lg["Clean_Rows"] += 1
            r["Profit_Margin_Pct"] = (None if r["Profit"] is None
                                      else (100 * r["Profit"] / r["Sales"]).quantize(CENT, ROUND_HALF_UP))
            s = r["Sales"]
            r["Revenue_Band"] = "Low" if s <= 500 else ("Medium" if s <= 2000 else "High")
            master.append(r)
    return master, log
