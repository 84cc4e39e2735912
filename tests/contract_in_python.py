"""A plain-Python statement of the claim contract, used to check the Spark jobs.

It reads the same landed lines row by row, so it is only meant for the small
test tables; it is the brute-force version the distributed operators must
agree with.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

FIELDS = (
    "claim_id", "policy_id", "vehicle_id", "event_time", "accident_date", "claim_type", "status",
    "claim_amount", "paid_amount", "city", "source_system",
)
TYPES = {"COLLISION", "THEFT", "FIRE", "GLASS", "NATURAL_DISASTER"}
STATUSES = {"OPEN", "UNDER_REVIEW", "APPROVED", "REJECTED", "PAID"}
NUM = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
DATE = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})")
DATETIME = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?"
)


class Num(str):
    """A JSON number kept as its written token."""


def parse(line: str):
    """(is_corrupt, record) with numbers kept as tokens."""
    try:
        obj = json.loads(line, parse_float=Num, parse_int=Num, parse_constant=Num)
    except ValueError:
        return True, None
    if not isinstance(obj, dict):
        return True, None
    return False, obj


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


def numeric(t):
    if t is None:
        return None
    s = t.strip()
    if not NUM.fullmatch(s):
        return None
    v = float(s)
    return v if math.isfinite(v) else None


def strict_date(t):
    if not isinstance(t, str):
        return None
    m = DATE.fullmatch(t)
    if not m:
        return None
    y, mo, d = map(int, m.groups())
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


def event_local_date(t):
    if not isinstance(t, str):
        return None
    m = DATETIME.fullmatch(t)
    if not m:
        return None
    y, mo, d, hh, mi, ss, _frac, off = m.groups()
    try:
        day = dt.date(int(y), int(mo), int(d))
    except ValueError:
        return None
    if hh is not None and (int(hh) > 23 or int(mi) > 59):
        return None
    if ss is not None and int(ss) > 59:
        return None
    if off and off != "Z" and (int(off[1:3]) > 23 or int(off[4:6]) > 59):
        return None
    return day


def reasons(corrupt: bool, rec) -> list[str]:
    if corrupt:
        return ["invalid_json"]
    out = []
    values = {f: text(rec.get(f)) for f in FIELDS}
    missing = sorted(f for f in FIELDS if values[f] is None or values[f] == "")
    if missing:
        out.append("missing_required:" + ",".join(missing))
    ct, st = rec.get("claim_type"), rec.get("status")
    if not (isinstance(ct, str) and not isinstance(ct, Num) and ct in TYPES):
        out.append("invalid_claim_type")
    if not (isinstance(st, str) and not isinstance(st, Num) and st in STATUSES):
        out.append("invalid_status")
    c, p = numeric(values["claim_amount"]), numeric(values["paid_amount"])
    if c is None or p is None:
        out.append("invalid_amount")
    else:
        if c < 0 or p < 0:
            out.append("negative_amount")
        if p > c:
            out.append("paid_exceeds_claim")
    a, e = strict_date(rec.get("accident_date")), event_local_date(rec.get("event_time"))
    if a is None or e is None:
        out.append("invalid_date")
    elif a > e:
        out.append("accident_after_event")
    return out


def run(rows):
    """rows: dicts with feed_file, line_number, received_at, line. Returns per-line results."""
    live = [r for r in rows if r["line"].strip() != ""]
    live.sort(key=lambda r: (r["received_at"], r["feed_file"], r["line_number"]))
    accepted_ids = set()
    out = []
    for r in live:
        corrupt, rec = parse(r["line"])
        rs = reasons(corrupt, rec)
        claim_id = None if corrupt else text(rec.get("claim_id"))
        valid = not rs
        if claim_id is not None and claim_id in accepted_ids:
            disposition, final = "duplicate", ["duplicate_claim_id"]
        elif valid:
            disposition, final = "accepted", []
            accepted_ids.add(claim_id)
        else:
            disposition, final = "invalid", rs
        values = {} if corrupt else {f: text(rec.get(f)) for f in FIELDS}
        out.append(
            dict(
                key=(r["feed_file"], r["line_number"]),
                corrupt=corrupt,
                values=values,
                record=rec,
                valid=valid,
                reasons=rs,
                claim_id=claim_id,
                disposition=disposition,
                final_reasons=final,
            )
        )
    return out
