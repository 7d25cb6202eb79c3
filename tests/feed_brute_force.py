"""A plain-Python reading of delivered CSV lines, used to check the Spark parser."""

import pandas as pd

SHOPPER_NAMES = ["person_id", "postcode", "state", "gender", "age", "account_type", "loyal_customer"]
PURCHASE_NAMES = [
    "CustomerID", "Product line", "Unit price", "Quantity", "Tax 5%", "Total", "Date", "Time",
    "Payment", "cogs", "gross margin percentage", "gross income", "Rating",
]


def clean(line: str) -> str:
    if line.startswith("﻿"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def split(line: str) -> list[str]:
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out


def parse(feed: pd.DataFrame, prefix: str, required: list[str]):
    """Yield (file_name, line_no, reason, record) for each data line of matching files."""
    files = feed[feed.file_name.str.startswith(prefix)]
    for name, lines in files.groupby("file_name"):
        lines = lines.sort_values("line_no")
        header_rows = lines[lines.line_no == 1]
        header = split(clean(header_rows.line.iloc[0])) if len(header_rows) else []
        has_all = all(r in header for r in required)
        for _, row in lines[lines.line_no > 1].iterrows():
            text = clean(row.line)
            fields = split(text)
            if not has_all:
                yield name, row.line_no, "missing_column", None
            elif text == "":
                yield name, row.line_no, "blank", None
            elif len(fields) != len(header):
                yield name, row.line_no, "field_count", None
            else:
                rec = {}
                for r in required:
                    v = fields[header.index(r)]
                    rec[r] = v if v != "" else None
                yield name, row.line_no, None, rec
