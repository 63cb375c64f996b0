"""A plain-Python statement of the HAR statistics, for checking the Spark jobs.

It parses with Python's strict json module (no NaN, no repeated keys, no
trailing text) and walks the entries one by one.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

START = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,3})?(Z|[+-]\d{2}:\d{2})$")
INT_MAX = 2**31 - 1


class _Invalid(Exception):
    pass


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Invalid("repeated key")
    return dict(pairs)


def _no_constant(name):
    raise _Invalid(name)


def strict_json(text):
    """The parsed value, or raise _Invalid."""
    if text is None:
        raise _Invalid("null")
    try:
        return json.loads(text, object_pairs_hook=_no_dupes, parse_constant=_no_constant)
    except (ValueError, _Invalid) as e:
        raise _Invalid(str(e))


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def start_ms(v):
    if not isinstance(v, str):
        return None
    m = START.match(v)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    ms = int(((frac or ".0")[1:] + "000")[:3])
    offset = 0
    if zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        oh, om = int(zone[1:3]), int(zone[4:6])
        if oh > 18 or om > 59:
            return None
        offset = sign * (oh * 3600 + om * 60)
    return int((t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds()) * 1000 + ms - offset * 1000


def trunc(v):
    return int(math.trunc(v))


def entries_of(doc):
    if isinstance(doc, dict) and isinstance(doc.get("log"), dict) and isinstance(doc["log"].get("entries"), list):
        return doc["log"]["entries"]
    return []


def status_of(e):
    if isinstance(e, dict) and isinstance(e.get("response"), dict):
        s = e["response"].get("status")
        if is_number(s):
            t = trunc(s)
            return t if -2**31 <= t <= INT_MAX else None
    return None


def measure(testresult_id, testcase_id, datetime_run, har):
    """(reason, stats) where stats = (n200, n400, n500, runtime) for accepted runs."""
    if testresult_id is None or testcase_id is None or datetime_run is None or har is None:
        return "missing_field", None
    try:
        doc = strict_json(har)
    except _Invalid:
        return "bad_json", None
    entries = entries_of(doc)
    starts, ends = [], []
    for e in entries:
        if not isinstance(e, dict):
            return "bad_entry", None
        s = start_ms(e.get("startedDateTime"))
        t = e.get("time")
        if s is None or not is_number(t):
            return "bad_entry", None
        starts.append(s)
        ends.append(s + trunc(t))
    counts = []
    for base in (200, 400, 500):
        counts.append(sum(1 for e in entries if (st := status_of(e)) is not None and base <= st < base + 100))
    if not entries:
        return None, (*counts, -1)
    span = max(ends) - min(starts)
    if span > INT_MAX or span < -2**31:
        return "overflow", None
    return None, (*counts, span)


def entry_rows(testresult_id, har):
    """har_entries rows of one staged run: (id, position, start_ms, time_ms, status, url)."""
    try:
        doc = strict_json(har)
    except _Invalid:
        return None
    rows = []
    for pos, e in enumerate(entries_of(doc)):
        if not isinstance(e, dict):
            rows.append((testresult_id, pos, None, None, None, None))
            continue
        t = e.get("time")
        time_ms = trunc(t) if is_number(t) and -2**31 <= trunc(t) <= INT_MAX else None
        req = e.get("request")
        url = req.get("url") if isinstance(req, dict) and isinstance(req.get("url"), str) else None
        rows.append((testresult_id, pos, start_ms(e.get("startedDateTime")), time_ms, status_of(e), url))
    return rows


def host_of(url):
    m = re.match(r"^[^:/?#]+://([^/:?#]*)", url or "")
    return m.group(1).lower() if m and m.group(1) else None
