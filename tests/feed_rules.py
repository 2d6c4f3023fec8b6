"""A plain-Python statement of the feed line rules, used as a test oracle."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

COLUMNS = [
    "order_id", "customer_id", "customer_name", "product_id", "product_name", "product_category",
    "payment_type", "qty", "product_price", "datetime", "country", "city", "website", "txn_id",
    "txn_success", "failure_reason",
]
LONGS = {"order_id", "customer_id", "product_id", "txn_id"}
REQUIRED = {"order_id", "qty", "product_price"}


def split_fields(s: str):
    """Fields of a line, as (text, quoted) pairs; None when a quote is left
    unclosed or a closing quote is not followed by a comma."""
    out = []
    i, n = 0, len(s)
    while True:
        if i < n and s[i] == '"':
            j = i + 1
            buf = []
            while True:
                if j >= n:
                    return None
                if s[j] == '"':
                    if j + 1 < n and s[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(s[j])
                j += 1
            out.append(("".join(buf), True))
            j += 1
            if j == n:
                return out
            if s[j] != ",":
                return None
            i = j + 1
        else:
            k = s.find(",", i)
            if k < 0:
                out.append((s[i:], False))
                return out
            out.append((s[i:k], False))
            i = k + 1


def convert(name, text):
    if name in LONGS or name == "qty":
        if not re.fullmatch(r"[+-]?[0-9]+", text):
            raise ValueError
        v = int(text)
        lim = 2**63 if name in LONGS else 2**31
        if not -lim <= v < lim:
            raise ValueError
        return v
    if name == "product_price":
        if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
            raise ValueError
        return float(text)
    if name == "datetime":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z", text):
            raise ValueError
        base = datetime.strptime(text[:19], "%Y-%m-%dT%H:%M:%S")
        return base + timedelta(milliseconds=int(text[20:23]))
    return text


def check_line(line: str):
    """(reason, column_name, values) for one raw line; reason None if valid."""
    s = line[1:] if line.startswith("﻿") else line
    s = s[:-1] if s.endswith("\r") else s
    if s == "":
        return "empty", None, None
    fields = split_fields(s)
    if fields is not None and len(fields) == 16 and [t for t, _ in fields] == COLUMNS:
        return "header", None, None
    if fields is None or len(fields) != 16:
        return "field_count", None, None
    values = []
    for name, (text, quoted) in zip(COLUMNS, fields):
        if text == "null" and not quoted:
            if name in REQUIRED:
                return "missing_required", name, None
            values.append(None)
            continue
        try:
            values.append(convert(name, text))
        except ValueError:
            return "bad_value", name, None
    return None, None, values
