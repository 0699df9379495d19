"""Order-insensitive comparison of query results from Spark and SQL."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def canon(value):
    """A comparable text form: exact for decimals, 9 significant digits for doubles."""
    if value is None:
        return "<null>"
    if isinstance(value, bool):
        return str(value)
    if isinstance(value, Decimal):
        return format(value.normalize(), "f") if value != 0 else "0"
    if isinstance(value, float):
        if math.isnan(value):
            return "<nan>"
        text = f"{value:.9g}"
        return "0" if text in ("-0", "0") else text
    if isinstance(value, int):
        return str(value)
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    if isinstance(value, dict):   # a struct from SQL; Spark gives a row
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return "[" + ",".join(canon(v) for v in value) + "]"
    return str(value)


def rows_of(records, columns=None):
    out = []
    for r in records:
        values = list(r.asDict().values()) if hasattr(r, "asDict") else list(r)
        out.append(tuple(canon(v) for v in values))
    return sorted(out)


def assert_same_rows(spark_df, con, sql, columns=None):
    """The Spark result and the SQL result hold the same rows (any order)."""
    left = rows_of(spark_df.collect())
    result = con.execute(sql)
    right = rows_of(result.fetchall())
    names_left = spark_df.columns
    names_right = [d[0] for d in result.description]
    assert names_left == names_right, (names_left, names_right)
    assert len(left) == len(right), (len(left), len(right))
    diffs = [(a, b) for a, b in zip(left, right) if a != b]
    assert not diffs, diffs[:5]
