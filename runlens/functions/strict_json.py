"""Strict JSON inside Spark tasks: HARs and export records of any size.

A text must be exactly one RFC 8259 value. Repeated keys, text after the value, single quotes, NaN and
empty text are invalid. Objects without a field that is asked for are dropped while the text is
read, so response bodies and headers never pile up in memory.

``read_har``, ``record_fields`` and ``record_with_har`` take one text each and run as plain Python functions. Spark hands those a hundred rows
at a time; an Arrow batch would hold thousands of texts of any size.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from decimal import Decimal

INT, BIGINT = 31, 63
# What the HAR operators read, wherever it stands in the document.
HAR_FIELDS = frozenset(["log", "entries", "startedDateTime", "time", "request", "url", "response", "status",
                        "pages", "id", "pageref", "timings", "blocked", "dns", "connect", "wait", "receive"])
TIMING_PHASES = ["blocked", "dns", "connect", "wait", "receive"]
_NOTHING: dict = {}


def _refuse(name: str):
    raise ValueError(f"{name} is not JSON")


def decoder(keep: Callable[[dict], bool], number: Callable = Decimal, whole: Callable | None = None) -> json.JSONDecoder:
    """A strict decoder that replaces objects by an empty one unless ``keep`` says otherwise."""
    def checked(pairs):
        found = dict(pairs)
        if len(found) != len(pairs):
            raise ValueError("repeated key")
        return found if keep(found) else _NOTHING

    return json.JSONDecoder(object_pairs_hook=checked, parse_constant=_refuse, parse_float=number, parse_int=whole)


_HAR = decoder(lambda found: not HAR_FIELDS.isdisjoint(found))
# Whole numbers of more than 4,300 digits need a parser of their own.
_HAR_LONG_NUMBERS = decoder(lambda found: not HAR_FIELDS.isdisjoint(found), whole=Decimal)


def parse_har(text: str):
    """(whether the text is strict JSON, its value reduced to what the HAR operators read)."""
    for reader in (_HAR, _HAR_LONG_NUMBERS):
        try:
            return True, reader.decode(text)
        except (ValueError, RecursionError):
            continue
    return False, None


def is_number(value) -> bool:
    return type(value) in (int, Decimal)


def truncated(value, bits: int) -> int | None:
    """A JSON number without its fraction; none for other values and for numbers of more bits."""
    if not is_number(value) or type(value) is Decimal and value.adjusted() > 20:
        return None
    value = int(value)
    return value if -(1 << bits) <= value < 1 << bits else None


def member(value, name: str):
    """A field of an object; none of anything else."""
    return value.get(name) if type(value) is dict else None


def text_or_none(value) -> str | None:
    """A JSON string, its unpaired surrogates replaced; none for other values."""
    return value.encode("utf-8", "replace").decode() if type(value) is str else None


ENTRY_TYPE = ("struct<started:string,time_is_number:boolean,time_ms:bigint,status:int,url:string,page_no:int,"
              + ",".join(f"{p}:double" for p in TIMING_PHASES) + ">")
HAR_TYPE = f"struct<json_ok:boolean,entries:array<{ENTRY_TYPE}>>"


def har_entries(document) -> list[tuple]:
    """The elements of ``log.entries`` when it is an array, as rows of ENTRY_TYPE."""
    log = member(document, "log")
    entries, pages = member(log, "entries"), member(log, "pages")
    if type(entries) is not list:
        return []
    page_no = {}
    for position, page in enumerate(pages if type(pages) is list else [], start=1):
        name = member(page, "id")
        if type(name) is str:
            page_no.setdefault(name, position)
    rows = []
    for entry in entries:
        time, timings, page = member(entry, "time"), member(entry, "timings"), member(entry, "pageref")
        phases = [timings.get(p) for p in TIMING_PHASES] if type(timings) is dict else [None] * len(TIMING_PHASES)
        rows.append((
            text_or_none(member(entry, "startedDateTime")), is_number(time), truncated(time, BIGINT),
            truncated(member(member(entry, "response"), "status"), INT), text_or_none(member(member(entry, "request"), "url")),
            page_no.get(page) if type(page) is str else None, *(float(Decimal(v)) if is_number(v) else None for v in phases)))
    return rows


def read_har(har: bytes | None) -> tuple[bool, list[tuple]]:
    """(whether a HAR is strict JSON, its entries); (False, []) for a null."""
    ok, document = (False, None) if har is None else parse_har(har.decode("utf-8", "replace"))
    return ok, har_entries(document)


class Literal(str):
    """A number as it is written."""


_RECORD = decoder(lambda found: True, number=Literal, whole=Literal)


def compact(value) -> str:
    """JSON text without white space, numbers as they were written."""
    if type(value) is dict:
        return "{" + ",".join(f"{compact(k)}:{compact(v)}" for k, v in value.items()) + "}"
    if type(value) is list:
        return "[" + ",".join(map(compact, value)) + "]"
    return str(value) if type(value) is Literal else json.dumps(value, ensure_ascii=False)


def record_fields(text: bytes | None, fields: list[str]) -> list[str | None] | None:
    """Fields of a JSON object as text: strings decoded, other values as compact JSON; none if the text is no object."""
    if text is None:
        return None
    try:
        found = _RECORD.decode(text.decode("utf-8", "replace"))
    except (ValueError, RecursionError):
        return None
    if type(found) is not dict:
        return None
    values = [found.get(name) for name in fields]
    return [None if v is None else text_or_none(v) if type(v) is str else text_or_none(compact(v)) for v in values]


def record_with_har(text: bytes | None, fields: list[str]) -> list | None:
    """``record_fields`` with the field ``har`` already read by ``read_har``, so that the HAR's text goes nowhere else."""
    found = record_fields(text, fields)
    if found and (har := found[at := fields.index("har")]) is not None:
        found[at] = read_har(har.encode())
    return found
