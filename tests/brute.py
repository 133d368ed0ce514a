"""Plain-Python statements of the validation, cleaning and merge rules, for comparison.

They process small inputs in a loop and serve only as independent references in tests.
"""

from __future__ import annotations

import datetime as dt
import json
import re

# Python's str.strip() white space, written out: ASCII space and controls, U+001C..U+001F,
# U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WS = ("\u0020\t\n\r\x0b\x0c\u001c\u001d\u001e\u001f\u0085\u00a0\u1680"
      + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000")
ISO = re.compile(r"(\d{4}-\d{2}-\d{2})(?:[Tt ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?([Zz]|[+-]\d{2}(?::?\d{2})?)?)?")
DEC = re.compile(r"[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))")
TEXT = ["inspection_type", "borough", "zip_code", "result", "nta", "community_board"]


def parse_time(v):
    """(ok, value) for a JSON value as a time."""
    if v is None:
        return True, None
    if isinstance(v, bool):
        return False, None
    if isinstance(v, (int, float)):
        return True, dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=round(v * 1_000_000))
    if not isinstance(v, str):
        return False, None
    m = ISO.fullmatch(v)
    if not m:
        return False, None
    d, hh, mm, ss, frac, zone = m.groups()
    try:
        base = dt.datetime.strptime(d, "%Y-%m-%d")
        if hh is not None:
            base = base.replace(hour=int(hh), minute=int(mm), second=int(ss or 0),
                                microsecond=int((frac or "0").ljust(6, "0")))
    except ValueError:
        return False, None
    if zone and zone not in "Zz":
        digits = zone[1:].replace(":", "")
        off = dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:4] or 0))
        base = base - off if zone[0] == "+" else base + off
    return True, base


def coord(v):
    if isinstance(v, bool):
        x = float(v)
    elif isinstance(v, (int, float)):
        x = float(v)
    elif isinstance(v, str) and DEC.fullmatch(v.strip(WS)):
        x = float(v.strip(WS))
    else:
        return None
    return None if abs(x) < 1e-10 else x


def check_element(el):
    """(error_fields, cleaned dict or None) for one array element."""
    if not isinstance(el, dict):
        return ["element"], None
    errs, out = [], {}
    sid = el[":id"] if ":id" in el else el.get("socrata_id", KeyError)
    if sid is KeyError or not isinstance(sid, str):
        errs.append("socrata_id")
    else:
        out["socrata_id"] = sid.strip(WS)
    for n in ("created_at", "updated_at"):
        key = ":" + n if ":" + n in el else n
        if key not in el:
            errs.append(n)
            continue
        ok, val = parse_time(el[key])
        if not ok:
            errs.append(n)
        out[n] = val
    for n in ("inspection_date", "approved_date"):
        ok, val = parse_time(el.get(n))
        if not ok:
            errs.append(n)
        out[n] = val
    for n in TEXT:
        v = el.get(n)
        if n == "zip_code" and type(v) is int and v == 0:
            out[n] = None
        elif v is None or isinstance(v, str):
            s = v.strip(WS) if v is not None else None
            out[n] = None if (n == "zip_code" and s == "0") else s
        else:
            errs.append(n)
    for n in ("latitude", "longitude"):
        out[n] = coord(el.get(n))
    return sorted(errs), (out if not errs else None)


def elements(body):
    try:
        arr = json.loads(body)
    except ValueError:
        return None
    return arr if isinstance(arr, list) else None


def fold(arrivals):
    """Newer-wins fold over (key, updated_at, payload) in arrival order."""
    cur = {}
    for key, ts, payload in arrivals:
        if key not in cur:
            cur[key] = (ts, payload)
        else:
            old_ts = cur[key][0]
            if old_ts is not None and ts is not None and ts > old_ts:
                cur[key] = (ts, payload)
    return cur
