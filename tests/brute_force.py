"""Plain-Python statements of the ingest rules, row by row, for small table folders.

They read the same Parquet files through DuckDB and apply each rule with the
standard ``json`` module, independently of the Spark plans under test.
"""

from __future__ import annotations

import datetime as dt
import json
import re

from helpers import duck

WIRE_KEYS = [
    "commodityCode",
    "countryCode",
    "weeklyExports",
    "accumulatedExports",
    "outstandingSales",
    "grossNewSales",
    "currentMYNetSales",
    "currentMYTotalCommitment",
    "nextMYOutstandingSales",
    "nextMYNetSales",
    "weekEndingDate",
    "unitId",
]
_TS = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$")


def parse_ts(text):
    if text is None:
        return None
    if not isinstance(text, str) or not _TS.match(text):
        raise ValueError(text)
    return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S")


def valid_ts(text) -> bool:
    try:
        parse_ts(text)
        return True
    except ValueError:
        return False


def classify(body: str) -> tuple[str, int | None]:
    try:
        arr = json.loads(body)
    except ValueError:
        return "malformed_json", None
    if not isinstance(arr, list) or any(not isinstance(o, dict) for o in arr):
        return "malformed_json", None
    if any(k not in WIRE_KEYS for o in arr for k in o):
        return "undeclared_key", len(arr)
    if any(o.get("weekEndingDate") is not None and not valid_ts(o["weekEndingDate"]) for o in arr):
        return "bad_timestamp", len(arr)
    for o in arr:
        for k, v in o.items():
            if k == "weekEndingDate" or v is None:
                continue
            if isinstance(v, bool) or not isinstance(v, (int, float)):
                return "bad_number", len(arr)
    if not arr:
        return "empty", 0
    return "ok", len(arr)


def payloads(folder):
    return duck(folder).execute(
        "select commodity_code, market_year, fetched_at, body from slice_payloads"
    ).fetchall()


def validation(folder):
    return [(c, m, f, *classify(b)) for c, m, f, b in payloads(folder)]


def latest_payloads(folder):
    best = {}
    for c, m, f, b in payloads(folder):
        if (c, m) not in best or f > best[(c, m)][0]:
            best[(c, m)] = (f, b)
    return best


def records(body, market_year, release=None):
    out = []
    for o in json.loads(body):
        row = []
        for k in WIRE_KEYS:
            v = o.get(k)
            if k == "weekEndingDate":
                row.append(parse_ts(v))
            else:
                row.append(None if v is None else int(v))
        out.append((row, market_year, release))
    return out


def payload_records(folder):
    rows = []
    for (c, m), (f, b) in latest_payloads(folder).items():
        if classify(b)[0] == "ok":
            for row, my, _ in records(b, m):
                rows.append((*row, my))
    return rows


def diff(folder):
    con = duck(folder)
    cur = {}
    for c, m, rel in con.execute(
        "select commodity_code, market_year, release_time_stamp from release_dates"
        " where commodity_code is not null and market_year is not null"
    ).fetchall():
        r = parse_ts(rel)
        prev = cur.get((c, m))
        cur[(c, m)] = r if prev is None else (prev if r is None else max(prev, r))
    led = {}
    for c, m, rel in con.execute(
        "select commodity_code, market_year, release_time_stamp from release_ledger"
    ).fetchall():
        led[(c, m)] = rel
    keys = set(cur) | set(led)
    return {k: (cur.get(k), led.get(k), k in cur, k in led) for k in keys}


def work_list(folder):
    return {k: v for k, v in diff(folder).items() if v[0] is not None and v[0] != v[1]}


def outcomes(folder):
    latest = latest_payloads(folder)
    out = {}
    for k in work_list(folder):
        if k not in latest:
            out[k] = ("missing", None, None)
            continue
        status, n = classify(latest[k][1])
        if status == "ok":
            out[k] = ("replaced", n, None)
        elif status == "empty":
            out[k] = ("cleared", 0, None)
        else:
            out[k] = ("quarantined", None, status)
    return out


def refreshed_store(folder):
    oc = outcomes(folder)
    work = work_list(folder)
    latest = latest_payloads(folder)
    touched = {k for k, v in oc.items() if v[0] in ("replaced", "cleared")}
    rows = []
    for r in duck(folder).execute(
        "select commodity_code, country_code, weekly_exports, accumulated_exports, outstanding_sales,"
        " gross_new_sales, current_my_net_sales, current_my_total_commitment,"
        " next_my_outstanding_sales, next_my_net_sales, week_ending_date, unit_id,"
        " data_release_date, market_year from export_weeks"
    ).fetchall():
        if (r[0], r[13]) not in touched:
            rows.append(tuple(r))
    for k, v in oc.items():
        if v[0] == "replaced":
            for row, my, _ in records(latest[k][1], k[1]):
                rows.append((*row, work[k][0], my))
    return rows


def next_ledger(folder):
    oc = outcomes(folder)
    out = []
    for k, (cur, prev, _, _) in diff(folder).items():
        ok = cur is not None and oc.get(k, ("",))[0] not in ("quarantined", "missing")
        out.append((*k, cur if ok else prev))
    return out


def payload_upsert_store(folder):
    """Store rows after applying each slice's newest valid (ok or empty) payload."""
    newest = {}
    for c, m, f, b in payloads(folder):
        status, _ = classify(b)
        if status in ("ok", "empty") and ((c, m) not in newest or f > newest[(c, m)][0]):
            newest[(c, m)] = (f, b, status)
    rows = []
    for r in duck(folder).execute(
        "select commodity_code, country_code, weekly_exports, accumulated_exports, outstanding_sales,"
        " gross_new_sales, current_my_net_sales, current_my_total_commitment,"
        " next_my_outstanding_sales, next_my_net_sales, week_ending_date, unit_id,"
        " data_release_date, market_year from export_weeks"
    ).fetchall():
        if (r[0], r[13]) not in newest:
            rows.append(tuple(r))
    for k, (f, b, status) in newest.items():
        if status == "ok":
            for row, my, _ in records(b, k[1]):
                rows.append((*row, f, my))
    return rows
