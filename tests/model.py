"""A plain-Python model of the feed rules, used as a brute-force check of the Spark jobs.

It follows the written rules record by record, with the standard library's
XML and JSON parsers, so it shares no code with the library.
"""

from __future__ import annotations

import json
import math
import re
import xml.etree.ElementTree as ET
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

NON_BLANK = re.compile(r"[^ \t\n\x0b\f\r]")
DECL = re.compile(r"<\?xml.*?\?>", re.S)
TIME_SHAPE = re.compile(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}")
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
WS = " \t\n\x0b\f\r"


def frame(content: str) -> list[str]:
    text = DECL.sub("", content)
    return [p for p in re.split(r"(?=<data>)", text) if NON_BLANK.search(p)]


def extract(piece: str):
    """(well_formed, city, time_text, [(unit, text), ...])."""
    try:
        root = ET.fromstring(piece.strip(WS))
    except ET.ParseError:
        return False, None, None, None
    if root.tag != "data":
        return False, None, None, None

    def text_of(name):
        el = root.find(name)
        return None if el is None else (el.text or "")

    vals = [(v.get("unit"), v.text or "") for t in root.findall("temperature") for v in t.findall("value")]
    return True, text_of("city"), text_of("measured_at_ts"), vals


def parse_time(text):
    if text is None or not TIME_SHAPE.fullmatch(text):
        return None
    d, t = text.split("T")
    y, mo, da = (int(x) for x in d.split("-"))
    h, mi, s = (int(x) for x in t.split(":"))
    try:
        return datetime(y, mo, da, h, mi, s, tzinfo=timezone.utc)
    except ValueError:
        return None


def parse_number(text):
    if text is None or not NUMBER.fullmatch(text):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


def route(piece: str) -> dict:
    ok, city, time_text, vals = extract(piece)
    ts = parse_time(time_text)
    if not ok:
        error = "malformed_xml"
    elif city is None:
        error = "missing_city"
    elif ts is None:
        error = "bad_timestamp"
    elif any(parse_number(text) is None for _, text in vals):
        error = "bad_number"
    else:
        error = None
    out = {"error": error, "city": None, "measured_at_ts": None, "celsius": None, "fahrenheit": None}
    if error is None:
        def last(unit):
            found = [parse_number(text) for u, text in vals if u == unit]
            return found[-1] if found else None

        out.update(city=city, measured_at_ts=ts, celsius=last("celsius"), fahrenheit=last("fahrenheit"))
    return out


def normalize(name: str) -> str:
    low = name.lower()
    return low[:1].upper() + low[1:]


def round2(x):
    if x is None:
        return None
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def fill(c, f):
    if c is None and f is None:
        return None, None
    if c is None:
        return round2((f - 32) / 1.8), f
    if f is None:
        return c, round2(c * 1.8 + 32)
    return c, f


def facts(files, lookup: dict) -> list[dict]:
    """files: iterable of (source_file, modified_at, content)."""
    rows = []
    for path, modified_at, content in files:
        if not path.endswith(".xml"):
            continue
        for pos, piece in enumerate(frame(content)):
            r = route(piece)
            if r["error"] is not None:
                continue
            city = normalize(r["city"])
            c, f = fill(r["celsius"], r["fahrenheit"])
            rows.append({
                "date": r["measured_at_ts"].strftime("%Y-%m-%d"), "country": lookup.get(city), "city": city,
                "celsius": c, "fahrenheit": f, "measured_at_ts": r["measured_at_ts"],
                "source_file": path, "position": pos, "modified_at": modified_at,
            })
    return rows


def decode_line(line: str):
    """(error, city, country, population_M, time_text, updated_at_ts)."""
    try:
        doc = json.loads(line, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "malformed_json", None, None, None, None, None
    if not isinstance(doc, dict):
        return "malformed_json", None, None, None, None, None

    def text(name):
        v = doc.get(name)
        return v if isinstance(v, str) else None

    pop = doc.get("population_M")
    pop = float(pop) if isinstance(pop, (int, float)) and not isinstance(pop, bool) else None
    city, country, time_text = text("city"), text("country"), text("updated_at_ts")
    if city is None or country is None or pop is None or time_text is None:
        return "missing_field", city, country, pop, time_text, None
    ts = parse_time(time_text)
    if ts is None:
        return "bad_timestamp", city, country, pop, time_text, None
    return None, city, country, pop, time_text, ts


def batch_of(ts: datetime, interval: int = 20) -> int:
    micros = (ts - datetime(1970, 1, 1, tzinfo=timezone.utc)) // __import__("datetime").timedelta(microseconds=1)
    return micros // (interval * 1_000_000)


def arrival_history(rows: list[dict], key="city", time_col="measured_at_ts") -> list[dict]:
    """Sequential arrival-order type-2 rule; ``rows`` must already be in arrival order."""
    open_version: dict = {}
    out = []
    for row in rows:
        version = dict(row, active_from=row[time_col], active_to=None)
        k = row[key]
        current = open_version.get(k)
        if current is None or row[time_col] >= current[time_col]:
            if current is not None:
                current["active_to"] = row[time_col]
            open_version[k] = version
        else:
            version["active_to"] = current[time_col]
        out.append(version)
    for v in out:
        v["active_flag"] = v["active_to"] is None
    return out
