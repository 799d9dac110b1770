"""Plain-Python statement of the trip CSV rules, read one character at a time."""

from __future__ import annotations

import datetime as dt
import re

KINDS = ["int", "time", "time", "int", "str", "float", "float", "int", "str", "float", "float",
         "int", "str", "str", "int", "int"]
INTEGER = re.compile(r"^[+-]?[0-9]+$")
DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
ISO = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?$")
US = re.compile(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$")
WS = " "


def split(line: str) -> list:
    fields, cur, quoted, i = [], [], False, 0
    while i < len(line):
        c = line[i]
        if quoted:
            if c == '"' and line[i + 1:i + 2] == '"':
                cur.append('"')
                i += 1
            elif c == '"':
                quoted = False
            else:
                cur.append(c)
        elif c == '"':
            quoted = True
        elif c == "\\" and line[i + 1:i + 2] == ",":
            cur.append(",")
            i += 1
        elif c == ",":
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(c)
        i += 1
    fields.append("".join(cur))
    return [f if f != "" else None for f in fields]


def convert(text, kind):
    """(ok, value)."""
    if text is None or kind == "str":
        return True, text
    t = text.strip(WS)
    if kind == "int":
        if INTEGER.match(t) and -2**63 <= int(t) < 2**63:
            return True, int(t)
        return False, None
    if kind == "float":
        return (True, float(t)) if DECIMAL.match(t) else (False, None)
    m = ISO.match(t)
    try:
        if m:
            y, mo, d, h, mi, s = (int(g) for g in m.groups()[:6])
            micros = int((m.group(7) or ".")[1:7].ljust(6, "0"))
            return True, dt.datetime(y, mo, d, h, mi, s) + dt.timedelta(microseconds=micros)
        m = US.match(t)
        if m:
            mo, d, y, h, mi, s = (int(g) for g in m.groups())
            return True, dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return False, None
    return False, None


def parse(line: str):
    """(accepted, 16 typed values)."""
    raw = (split(line) + [None] * 16)[:16]
    out, ok = [], True
    for text, kind in zip(raw, KINDS):
        good, value = convert(text, kind)
        ok &= good
        out.append(value)
    return ok, tuple(out)
