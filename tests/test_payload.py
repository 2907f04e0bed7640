"""The Spark payload parser against a plain-Python reading of the same rules."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq
import pytest

from shelfline.operators.pos_events import parse_events
from shelfline.session import configure
from tests.conftest import data_dirs

KEYS = ("transaction_id", "store_id", "sku", "qty", "price", "event_ts")
INT_TEXT = re.compile(r"^[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*$")
DEC_TEXT = re.compile(r"^[ \t\n\r\f\v]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
                      r"[ \t\n\r\f\v]*$")
ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?"
                 r"(Z|[+-]\d{2}:\d{2})?$")


def _reject(_):
    raise ValueError("non-finite constant")


def _iso(text: str):
    m = ISO.match(text)
    if not m:
        return None
    day, hh, mm, ss, frac, tz = m.groups()
    micros = int((frac or "0")[:6].ljust(6, "0"))
    t = dt.datetime.fromisoformat(f"{day}T{hh}:{mm}:{ss or '00'}").replace(microsecond=micros)
    if tz and tz != "Z":
        sign = 1 if tz[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(tz[1:3]), minutes=int(tz[4:6]))
    return t


def reference_parse(payload: bytes | None):
    """(accepted, fields) by the payload rules, with Python's own JSON reader."""
    if payload is None:
        return False, None
    try:
        doc = json.loads(payload.decode("utf-8"), parse_constant=_reject)
    except (UnicodeDecodeError, ValueError):
        return False, None
    if not isinstance(doc, dict) or any(k not in doc for k in KEYS):
        return False, None
    out = {}
    for k in ("transaction_id", "store_id", "sku"):
        if not isinstance(doc[k], str):
            return False, None
        out[k] = doc[k]
    q = doc["qty"]
    if isinstance(q, bool):
        out["qty"] = int(q)
    elif isinstance(q, int):
        out["qty"] = q
    elif isinstance(q, float):
        out["qty"] = int(q)
    elif isinstance(q, str) and INT_TEXT.match(q):
        out["qty"] = int(q.strip())
    else:
        return False, None
    if not -(2**63) <= out["qty"] < 2**63:
        return False, None
    p = doc["price"]
    if isinstance(p, bool):
        price = float(p)
    elif isinstance(p, (int, float)):
        price = float(p)
    elif isinstance(p, str) and DEC_TEXT.match(p):
        price = float(p.strip())
    else:
        return False, None
    if not math.isfinite(price):
        return False, None
    out["price"] = price
    ts = doc["event_ts"]
    if ts is None:
        out["event_ts"] = None
    elif isinstance(ts, str) and _iso(ts) is not None:
        out["event_ts"] = _iso(ts)
    else:
        return False, None
    return True, out


def compare(spark, messages):
    configure(spark)
    rows = parse_events(messages).select(
        "msg_id", "value", "accepted", *KEYS).orderBy("msg_id").collect()
    for r in rows:
        ok, fields = reference_parse(None if r["value"] is None else bytes(r["value"]))
        assert r["accepted"] == ok, (r["msg_id"], r["value"], r)
        if ok:
            got = {k: r[k] for k in KEYS}
            assert got["price"] == pytest.approx(fields["price"], rel=1e-12)
            got["price"] = fields["price"]
            assert got == fields, (r["msg_id"], r["value"])
        else:
            assert all(r[k] is None for k in KEYS)
    return rows


@pytest.mark.parametrize("data_dir", data_dirs("sf0.001", "sf0.01", "odd"))
def test_every_message_matches_reference(spark, data_dir):
    messages = spark.read.parquet(f"{data_dir}/pos_messages.parquet")
    rows = compare(spark, messages)
    assert len(rows) == pq.read_metadata(f"{data_dir}/pos_messages.parquet").num_rows


# Made-up payloads for the test, one rule each.
BASE = {"transaction_id": "T1", "store_id": "S001", "sku": "SKU000001", "qty": 2,
        "price": 3.5, "event_ts": "2024-06-01T10:00:00.123456"}


def _with(**changes):
    d = dict(BASE)
    for k, v in changes.items():
        if v is KeyError:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d).encode()


CASES = [
    _with(),
    _with(qty="3"), _with(qty=3.9), _with(qty=-3.9), _with(qty=True), _with(qty=False),
    _with(qty="3.9"), _with(qty=None), _with(qty=" 7 "), _with(qty="+4"), _with(qty="1e3"),
    _with(price="abc"), _with(price=None), _with(price="12.50"), _with(price=" 1e2 "),
    _with(price="12.5d"), _with(price="NaN"), _with(price="Infinity"), _with(price=True),
    _with(price=7),
    _with(event_ts=None), _with(event_ts="yesterday"), _with(event_ts="2024-06-01"),
    _with(event_ts="2024-06-01 10:00:00"), _with(event_ts="2024-06-01T10:00:00Z"),
    _with(event_ts="2024-06-01T10:00:00+02:00"), _with(event_ts=17),
    _with(transaction_id=None), _with(sku=12), _with(store_id=["S1"]),
    _with(note="x" * 5000), _with(qty=KeyError), _with(event_ts=KeyError),
    b'{"transaction_id": "T1", "store_id": "S1", "sku": "A", "qty": 1, "qty": 5, '
    b'"price": 1.0, "event_ts": null}',
    b'{"transaction_id": "T1", "store_id": "S1", "sku": "A", "qty": 1, "price": NaN, '
    b'"event_ts": null}',
    _with() + b" trailing", _with() + b"}", _with() + b"]", _with() + b"  \n",
    b"[" + _with() + b"]", _with()[:40], b"\xff\xfe" + _with(), _with().replace(b'"', b"'"),
    b"", b"null", b"42", b'"text"',
]


def test_handmade_messages(spark):
    rows = [(i, c, dt.datetime(2024, 6, 1, 10, 0, i)) for i, c in enumerate(CASES)]
    rows.append((len(CASES), None, dt.datetime(2024, 6, 1, 10, 1)))
    df = spark.createDataFrame(rows, "msg_id bigint, value binary, arrival_ts timestamp")
    out = compare(spark, df)
    accepted = {r["msg_id"] for r in out if r["accepted"]}
    assert 0 in accepted and 1 in accepted and 6 not in accepted
