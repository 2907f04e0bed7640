"""Validation and coercion of point-of-sale JSON payloads, as column expressions.

A payload is accepted only when it is valid UTF-8 and exactly one JSON object
(double quotes, no bare NaN/Infinity, nothing but whitespace after it, a
repeated key taking its last value) holding the keys transaction_id,
store_id, sku, qty, price and event_ts (extra keys are ignored):

* the three ids are non-NULL JSON strings, kept unchanged;
* qty is a number truncated toward zero, true/false (1/0), or a string holding
  an optionally signed integer with optional surrounding spaces;
* price is a finite number, true/false (1.0/0.0), or a string holding a finite
  decimal number;
* event_ts is JSON null or ISO 8601 text (date, 'T' or space, time, optional
  fraction, optional Z or offset), read as UTC.

Everything runs JVM-side on Spark's variant type. Jackson-based parsing
accepts text after the first value, so the payload is parsed twice, wrapped as
``[payload]`` and as ``{"v": payload}``: any trailing character other than
whitespace breaks one of the two wrappers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

REQUIRED_KEYS = ("transaction_id", "store_id", "sku", "qty", "price", "event_ts")
ID_KEYS = ("transaction_id", "store_id", "sku")

_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_ISO_TIMESTAMP = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?$"
)


def _q(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


_NUMERIC_SQL = "({k} IN ('TINYINT','SMALLINT','INT','BIGINT','FLOAT','DOUBLE') OR startswith({k}, 'DECIMAL'))"


def parse_payload(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``accepted``, ``reason`` and the six parsed fields to ``df``.

    ``value`` names the raw payload column (binary). Parsed fields are NULL on
    rejected rows. Requires the session setting from
    :func:`shelfline.session.configure`.

    The work is staged over several projections, each referring to the previous
    one's columns, so every JSON parse and field lookup is computed once per row
    and each generated method stays small. Each stage is one SQL expression list.
    """
    base = [f"`{c}`" for c in df.columns]
    keep = ", ".join(base)
    text = f"CAST(`{value}` AS STRING)"
    s1 = df.selectExpr(
        *base,
        f"is_valid_utf8({text}) AS _utf8",
        f"try_parse_json(concat('[', {text}, ']')) AS _arr",
        f"try_parse_json(concat('{{\"v\":', {text}, '}}')) IS NOT NULL AS _obj",
    )
    s2 = s1.selectExpr(
        *base, "_utf8",
        "_arr IS NOT NULL AND _obj AND try_variant_get(_arr, '$[1]') IS NULL AS _single",
        "try_variant_get(_arr, '$[0]') AS _doc",
    )
    s3 = s2.selectExpr(
        *base, "_utf8", "_single",
        "startswith(schema_of_variant(_doc), 'OBJECT') AS _is_obj",
        *[f"try_variant_get(_doc, '$.{k}') AS _f_{k}" for k in REQUIRED_KEYS],
    )
    s4 = s3.selectExpr(
        *base, "_utf8", "_single", "_is_obj",
        *[f"_f_{k}" for k in REQUIRED_KEYS],
        *[f"schema_of_variant(_f_{k}) AS _k_{k}" for k in REQUIRED_KEYS],
        *[f"try_variant_get(_f_{k}, '$', 'string') AS _s_{k}" for k in ("qty", "price", "event_ts")],
    )
    qty = (
        f"CASE WHEN {_NUMERIC_SQL.format(k='_k_qty')} OR _k_qty = 'BOOLEAN' "
        f"THEN try_variant_get(_f_qty, '$', 'bigint') "
        f"WHEN _k_qty = 'STRING' AND _s_qty RLIKE {_q(_INTEGER_TEXT)} "
        f"THEN try_cast(trim(_s_qty) AS BIGINT) END"
    )
    price = (
        f"CASE WHEN {_NUMERIC_SQL.format(k='_k_price')} OR _k_price = 'BOOLEAN' "
        f"THEN try_variant_get(_f_price, '$', 'double') "
        f"WHEN _k_price = 'STRING' AND _s_price RLIKE {_q(_DECIMAL_TEXT)} "
        f"THEN try_cast(trim(_s_price) AS DOUBLE) END"
    )
    event_ts = (
        f"CASE WHEN _k_event_ts = 'STRING' AND _s_event_ts RLIKE {_q(_ISO_TIMESTAMP)} "
        f"THEN try_cast(_s_event_ts AS TIMESTAMP) END"
    )
    s5 = s4.selectExpr(
        *base, "_utf8", "_single", "_is_obj",
        *[f"_f_{k} IS NULL AS _m_{k}" for k in REQUIRED_KEYS],
        *[f"CASE WHEN _k_{k} = 'STRING' THEN try_variant_get(_f_{k}, '$', 'string') END AS {k}"
          for k in ID_KEYS],
        f"{qty} AS qty", f"{price} AS _price", f"{event_ts} AS event_ts",
        "_k_event_ts = 'VOID' AS _ts_null",
    )
    s6 = s5.selectExpr(
        *base, "_utf8", "_single", "_is_obj", *[f"_m_{k}" for k in REQUIRED_KEYS],
        *ID_KEYS, "qty",
        "CASE WHEN NOT isnan(_price) AND abs(_price) != double('inf') THEN _price END AS price",
        "event_ts", "_ts_null",
    )
    checks = [
        (f"`{value}` IS NULL", "empty payload"),
        ("NOT _utf8", "invalid utf-8"),
        ("NOT _single", "not a single json value"),
        ("NOT coalesce(_is_obj, false)", "not a json object"),
        *[(f"_m_{k}", f"missing key {k}") for k in REQUIRED_KEYS],
        *[(f"{k} IS NULL", f"{k} is not a string") for k in ID_KEYS],
        ("qty IS NULL", "qty is not an integer"),
        ("price IS NULL", "price is not a finite number"),
        ("event_ts IS NULL AND NOT _ts_null", "event_ts is not an ISO 8601 timestamp"),
    ]
    reason = "CASE " + " ".join(f"WHEN {c} THEN {_q(r)}" for c, r in checks) + " END"
    s7 = s6.selectExpr("*", f"{reason} AS reason")
    fields = ", ".join(f"CASE WHEN reason IS NULL THEN {k} END AS {k}"
                       for k in (*ID_KEYS, "qty", "price", "event_ts"))
    # Emit the result through a generator: the optimizer does not push filters on
    # generator output below the generator, so a later filter on ``accepted``
    # cannot re-inline (and re-evaluate) the whole parse into one huge predicate.
    return s7.selectExpr(
        f"inline(array(struct({keep}, reason IS NULL AS accepted, reason, {fields})))"
    )
