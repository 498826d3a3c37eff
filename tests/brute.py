"""Plain-Python restatements of job rules, used as independent references in tests."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$")
OPEN = dt.date(9999, 12, 31)
ATTRS = ["first_name", "last_name", "email", "phone", "number_of_orders"]
HISTORY_COLUMNS = ["customer_id", *ATTRS, "updated_at", "effective_start_date", "effective_end_date", "is_active"]


def utc_naive(v):
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v


def read_rows(path: str) -> list[dict]:
    rows = pq.read_table(path).to_pylist()
    return [{k: utc_naive(v) for k, v in r.items()} for r in rows]


def instant(text):
    if text is None or not ISO.match(text):
        return None
    return utc_naive(dt.datetime.fromisoformat(text.replace("Z", "+00:00")))


def digits(gid):
    tail = (gid or "").rsplit("/", 1)[-1]
    return int(tail) if tail.isdigit() else None


def whole(text):
    if text is None or not re.match(r"^[+-]?[0-9]+$", text.strip()):
        return None
    value = int(text.strip())
    return value if -2 ** 31 <= value < 2 ** 31 else None


def page_edges(page: dict, entity: str):
    """Edges of a valid page (status 200, JSON, edges an array), else None."""
    if page["http_status"] != 200 or page["body"] is None:
        return None
    try:
        doc = json.loads(page["body"])
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    conn = (doc.get("data") or {}).get(entity) if isinstance(doc.get("data"), dict) else None
    edges = conn.get("edges") if isinstance(conn, dict) else None
    return edges if isinstance(edges, list) else None


def customer_change(node: dict) -> dict | None:
    cid, u = digits(node.get("id")), instant(node.get("updatedAt"))
    if cid is None or u is None:
        return None
    return {"customer_id": cid, "first_name": node.get("firstName"), "last_name": node.get("lastName"),
            "email": node.get("email"), "phone": node.get("phone"),
            "number_of_orders": whole(node.get("numberOfOrders")), "updated_at": u}


def apply_change(hist: list[dict], change: dict, eff: dt.date) -> None:
    """Apply one change to the history in place, under the type-2 rules."""
    cid = change["customer_id"]
    mine = [h for h in hist if h["customer_id"] == cid]
    if mine and change["updated_at"] <= max(h["updated_at"] for h in mine):
        return
    active = [h for h in mine if h["is_active"]]
    if active:
        cur = max(active, key=lambda h: (h["effective_start_date"], h["updated_at"]))
        if all(cur[a] == change[a] for a in ATTRS):
            return
    for h in active:
        h["effective_end_date"], h["is_active"] = eff, False
    hist.append({**change, "effective_start_date": eff, "effective_end_date": OPEN, "is_active": True})


def batch_history(folder: str, start_empty: bool = False) -> list[dict]:
    """All landed changes reduced per (customer, effective date), applied in date order."""
    hist = [] if start_empty else read_rows(f"{folder}/customer_versions.parquet")
    best = {}
    for page in read_rows(f"{folder}/customer_pages.parquet"):
        for i, e in enumerate(page_edges(page, "customers") or []):
            c = customer_change(((e or {}).get("node")) or {})
            if c is None:
                continue
            key = (c["customer_id"], c["updated_at"].date() + dt.timedelta(days=1))
            rank = (c["updated_at"], page["landed_at"], page["page_id"], i)
            if key not in best or rank > best[key][0]:
                best[key] = (rank, c)
    by_customer_date = sorted(best.items(), key=lambda kv: (kv[0][1], kv[0][0]))
    for (cid, eff), (_, c) in by_customer_date:
        apply_change(hist, c, eff)
    return hist
