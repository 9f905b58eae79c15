"""Catalog decoding checked against a brute-force decoder written with the json module."""

import datetime as dt
import decimal
import json
import os

import pyarrow.parquet as pq
import pytest

from marketlake import schemas
from marketlake.plans import ingest_jobs
from tests.oracle import norm, assert_same, rows_of_spark

FLAGS_TRUE = {"tradeable", "tradeable_on_ge"}
RENAMED = {"description": "examine", "buy_limit": "limit"}
ATTRIBUTES = [(n, t.simpleString()) for n, t in schemas.ITEM_ATTRIBUTES]
DECODED_ORDER = (["name", "description"] + [n for n, t in ATTRIBUTES if t == "boolean"]
                 + [n for n, t in ATTRIBUTES if t != "boolean" and n not in ("name", "description")])
TRUE_TEXT, FALSE_TEXT = {"t", "true", "y", "yes", "1"}, {"f", "false", "n", "no", "0"}


def _int(value, bits=32):
    if isinstance(value, bool):
        return int(value)
    if isinstance(value, int):
        return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None
    if isinstance(value, str) and value.strip().lstrip("-").isdigit():
        return _int(int(value.strip()), bits)
    return None


def _attribute(entry, name, kind):
    key = RENAMED.get(name, name)
    if kind == "boolean" and key not in entry:
        return name in FLAGS_TRUE
    value = entry.get(key)
    if value is None:
        return None
    if kind == "boolean":
        if isinstance(value, bool):
            return value
        if isinstance(value, str):
            text = value.strip().lower()
            return True if text in TRUE_TEXT else False if text in FALSE_TEXT else None
        return None
    if kind == "int":
        return _int(value)
    if kind.startswith("decimal"):
        try:
            d = decimal.Decimal(str(value)).quantize(decimal.Decimal("0.001"), rounding=decimal.ROUND_HALF_UP)
        except decimal.InvalidOperation:
            return None
        return d if abs(d) < 10 ** 7 else None
    if kind == "date":
        try:
            return dt.date.fromisoformat(value) if isinstance(value, str) and len(value) == 10 else None
        except ValueError:
            return None
    return value if isinstance(value, str) else json.dumps(value)


def _entries(body):
    """(item_id, entry) pairs of a usable body, later entries winning; None when the shape is unusable."""
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if isinstance(doc, dict) and doc and all(isinstance(v, dict) for v in doc.values()):
        pairs = [(int(k) if k.isdigit() else None, v) for k, v in doc.items()]
    elif isinstance(doc, list) and all(isinstance(v, dict) for v in doc):
        pairs = []
        for v in doc:
            raw = v.get("id")
            pairs.append((raw if isinstance(raw, int) and not isinstance(raw, bool)
                          else int(raw) if isinstance(raw, str) and raw.isdigit() else None, v))
    elif isinstance(doc, dict) and not doc:
        return []
    else:
        return None
    kept = {}
    for item_id, entry in pairs:
        if item_id:
            kept.pop(item_id, None)
            kept[item_id] = entry
    return list(kept.items())


def _payloads(root):
    return pq.read_table(os.path.join(root, "catalog_payloads.parquet")).to_pylist()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_catalog(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    want = []
    for row in _payloads(root):
        for item_id, entry in _entries(row["body"]) or []:
            values = {n: _attribute(entry, n, k) for n, k in ATTRIBUTES}
            want.append((row["arrival"], row["source"], item_id, *[values[n] for n in DECODED_ORDER]))
    got = rows_of_spark(ingest_jobs.decode_catalog(spark, root))
    assert want
    assert_same(got, [tuple(float(v) if isinstance(v, decimal.Decimal) else v for v in r) for r in want])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalog_ids(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    by_day = {}
    for row in _payloads(root):
        day = row["received_at"].astimezone(dt.timezone.utc).date()
        by_day.setdefault(day, []).append(row)
    want = []
    for day, rows in by_day.items():
        primaries = sorted((r for r in rows if r["source"] == "primary"), key=lambda r: r["arrival"])
        chosen = None
        if primaries and _entries(primaries[-1]["body"]):
            chosen = primaries[-1]
        else:
            fallbacks = [r for r in sorted(rows, key=lambda r: r["arrival"])
                         if r["source"] == "fallback" and _entries(r["body"])]
            chosen = fallbacks[-1] if fallbacks else None
        if chosen:
            ids = {i for i, _ in _entries(chosen["body"])}
            want += [(day, i, chosen["source"], len(ids)) for i in ids]
    assert_same(rows_of_spark(ingest_jobs.catalog_ids(spark, root)), want)


def _newest_entries(root):
    for row in sorted(_payloads(root), key=lambda r: -r["arrival"]):
        entries = _entries(row["body"])
        if entries is not None:
            return row, {i: {n: _attribute(e, n, k) for n, k in ATTRIBUTES} for i, e in entries
                         if e.get("name") is not None}
    return None, {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_items_changes_and_refresh(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    _, incoming = _newest_entries(root)
    catalog = {r["item_id"]: r for r in pq.read_table(os.path.join(root, "item_catalog.parquet")).to_pylist()}
    names = [n for n, _ in ATTRIBUTES]
    want = [(i, "added" if i not in catalog else "updated",
             i not in catalog or any(catalog[i][n] != v for n, v in attrs.items())) for i, attrs in incoming.items()]
    assert_same(rows_of_spark(ingest_jobs.merge_items_changes(spark, root)), want)
    newest_fetch = max(r["received_at"] for r in _payloads(root)).astimezone(dt.timezone.utc)
    now = newest_fetch.replace(minute=0, second=0, microsecond=0, tzinfo=None) + dt.timedelta(hours=1)
    merged = []
    for i in set(catalog) | set(incoming):
        old = catalog.get(i)
        attrs = incoming.get(i) or {n: old[n] for n in names}
        created = old["created_at"] if old else now
        updated = now if i in incoming else old["updated_at"]
        merged.append((i, *[attrs[n] for n in names], created, updated))
    assert_same(rows_of_spark(ingest_jobs.catalog_refresh(spark, root)),
                [tuple(norm(v) for v in r) for r in merged])
