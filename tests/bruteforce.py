"""Plain-Python staging written straight from the rules, one load at a time.

It is slow and simple on purpose: tests compare the Spark plans with it.
"""

from __future__ import annotations

import re
from decimal import Decimal

import pandas as pd

WS = "[ \t\n\x0b\f\r]"
BLANK_NULL = re.compile(rf"{WS}*(null)?{WS}*", re.I)
NUMBER = re.compile(rf"{WS}*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?{WS}*")


def _strip(s: str) -> str:
    return s.strip(" \t\n\x0b\f\r")


def int_rule(s):
    """(value, failed, out_of_range)."""
    if s is None or BLANK_NULL.fullmatch(s):
        return None, False, False
    if not NUMBER.fullmatch(s):
        return None, True, False
    v = int(Decimal(_strip(s)))
    if not -(2**31) <= v <= 2**31 - 1:
        return None, True, True
    return v, False, False


def double_rule(s):
    if s is None or BLANK_NULL.fullmatch(s):
        return None, False
    if not NUMBER.fullmatch(s):
        return None, True
    return float(_strip(s)), False


def clean(row: dict, spec):
    values, failed = {}, []
    for col in spec.columns:
        s = row.get(col.name)
        fail = False
        if col.kind == "int":
            v, fail, _ = int_rule(s)
        elif col.kind == "double":
            v, fail = double_rule(s)
        else:
            v = s
            if col.width is not None and v is not None and len(v) > col.width:
                if spec.truncate:
                    v = v[: col.width]
                else:
                    fail = True
        if col.name in spec.key and v is None:
            fail = True
        if fail:
            v = None
            failed.append(col.name)
        values[col.name] = v
    return values, failed


def clean_key_before_cut(row: dict, spec):
    out = []
    for k in spec.key:
        col = spec.column(k)
        s = row.get(k)
        out.append(int_rule(s)[0] if col.kind == "int" else s)
    return tuple(out)


def stage(df: pd.DataFrame, spec) -> pd.DataFrame:
    """One row per line: landing columns, disposition and cleaned values."""
    rows = df.to_dict("records")
    for r in rows:
        for c in spec.names:
            v = r.get(c)
            if v is not None and not isinstance(v, str):
                r[c] = None if pd.isna(v) else v
    loads = sorted({(r["landed_at"], r["batch_id"]) for r in rows})
    by_load: dict = {}
    for r in rows:
        by_load.setdefault((r["landed_at"], r["batch_id"]), []).append(r)
    staged: dict = {}
    out = []
    for load in loads:
        lines = sorted(by_load[load], key=lambda r: r["line_no"])
        seen_raw, seen_clean, added = set(), set(), {}
        for r in lines:
            values, failed = clean(r, spec)
            vt = tuple(values[c] for c in spec.names)
            if spec.hash_raw:
                vt = tuple(r.get(c) for c in spec.names)
            if spec.key:
                raw_key = tuple(r.get(k) for k in spec.key)
                if raw_key in seen_raw:
                    disp = "batch_repeat"
                else:
                    seen_raw.add(raw_key)
                    ck = clean_key_before_cut(r, spec)
                    if failed:
                        disp = "rejected"
                    elif spec.key_has_number and ck in seen_clean:
                        disp = "batch_repeat"
                    else:
                        seen_clean.add(ck)
                        key = tuple(values[k] for k in spec.key)
                        if key not in staged:
                            disp = "new"
                            added.setdefault(key, set()).add(vt)
                        elif vt in staged[key]:
                            disp = "duplicate"
                        else:
                            disp = "collision"
            else:
                if failed:
                    disp = "rejected"
                elif vt in staged:
                    disp = "duplicate"
                else:
                    disp = "new"
                    added[vt] = True
            out.append(
                {
                    "batch_id": r["batch_id"],
                    "line_no": r["line_no"],
                    "landed_at": r["landed_at"],
                    "disposition": disp,
                    **values,
                    "_values": vt,
                    "failed_columns": failed,
                }
            )
        for k, v in added.items():
            if spec.key:
                staged.setdefault(k, set()).update(v)
            else:
                staged[k] = True
    return pd.DataFrame(out)
