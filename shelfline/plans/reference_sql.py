"""Reference SQL (DuckDB dialect) for the batch jobs in :mod:`shelfline.plans.batch`
and :mod:`shelfline.plans.stored`.

Each constant states, over views named after the raw tables (``raw_sales``,
``raw_inventory``, ``raw_product_master``, ``pos_messages``), what the job of
the same name returns. The test suite runs them in DuckDB and compares the
results with the Spark jobs. Timestamps are compared as UTC wall-clock values.
"""

from __future__ import annotations


def _key(*parts: str) -> str:
    """The surrogate-key encoding of :mod:`shelfline.functions.keys`, in DuckDB SQL."""
    enc = " || ".join(f"coalesce(CAST(length({p}) AS VARCHAR) || ':' || ({p}), '~')" for p in parts)
    return f"md5({enc})"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _utc(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS TIMESTAMP)"


_TS_KEY = "'%Y-%m-%d %H:%M:%S.%f'"

# The whole lineage from the raw tables to the marts, as CTEs.
STAR_CTES = f"""
WITH
clean_sales AS (
  SELECT transaction_id, store_id, upper({_trim('sku')}) AS sku, qty AS quantity,
         unit_price, discount AS discount_amount, {_utc('sold_at')} AS sold_at
  FROM raw_sales WHERE transaction_id IS NOT NULL AND sku IS NOT NULL
),
stg_sales AS (
  SELECT transaction_id, store_id, sku, quantity, unit_price, discount_amount, sold_at FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY sold_at DESC NULLS LAST,
      store_id ASC NULLS LAST, sku ASC NULLS LAST, quantity ASC NULLS LAST,
      unit_price ASC NULLS LAST, discount_amount ASC NULLS LAST) AS rn
    FROM clean_sales) WHERE rn = 1
),
sales_enriched AS (
  SELECT transaction_id, store_id, sku, sold_at, quantity, unit_price, discount_amount,
         CAST(CAST(quantity AS DECIMAL(12,0)) * unit_price AS DECIMAL(38,9)) AS gross_amount,
         CAST(CAST(quantity AS DECIMAL(12,0)) * unit_price - discount_amount AS DECIMAL(38,9))
           AS net_amount
  FROM stg_sales
),
clean_inventory AS (
  SELECT store_id, upper({_trim('sku')}) AS sku, units_on_hand, units_in_transit, snapshot_date
  FROM raw_inventory WHERE store_id IS NOT NULL AND sku IS NOT NULL
),
stg_inventory AS (
  SELECT store_id, sku, units_on_hand, units_in_transit, snapshot_date FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, sku, snapshot_date
      ORDER BY units_on_hand ASC NULLS LAST, units_in_transit ASC NULLS LAST) AS rn
    FROM clean_inventory) WHERE rn = 1
),
clean_product AS (
  SELECT upper({_trim('sku')}) AS sku, {_trim('product_name')} AS product_name,
         {_trim('brand')} AS brand, lower({_trim('category')}) AS category, pack_size, file_date
  FROM raw_product_master WHERE sku IS NOT NULL
),
product_files AS (
  SELECT sku, product_name, brand, category, pack_size, file_date FROM (
    SELECT *, row_number() OVER (PARTITION BY sku, file_date ORDER BY product_name ASC NULLS LAST,
      brand ASC NULLS LAST, category ASC NULLS LAST, pack_size ASC NULLS LAST) AS rn
    FROM clean_product) WHERE rn = 1
),
stg_product AS (
  SELECT sku, product_name, brand, category, pack_size FROM product_files
  WHERE file_date = (SELECT max(file_date) FROM raw_product_master)
),
product_changes AS (
  SELECT *, CAST(file_date AS TIMESTAMP) AS run_ts,
    (lag(file_date) OVER w IS NULL
     OR product_name IS DISTINCT FROM lag(product_name) OVER w
     OR brand IS DISTINCT FROM lag(brand) OVER w
     OR category IS DISTINCT FROM lag(category) OVER w
     OR pack_size IS DISTINCT FROM lag(pack_size) OVER w) AS opens
  FROM product_files WINDOW w AS (PARTITION BY sku ORDER BY file_date)
),
product_history AS (
  SELECT sku, product_name, brand, category, pack_size, run_ts AS valid_from,
         lead(run_ts) OVER (PARTITION BY sku ORDER BY run_ts) AS valid_to
  FROM product_changes WHERE opens
),
dim_product AS (
  SELECT {_key('sku', f"strftime(valid_from, {_TS_KEY})")} AS product_key, sku, product_name,
         brand, category, pack_size, valid_from, valid_to, valid_to IS NULL AS is_current
  FROM product_history
),
store_ids AS (
  SELECT store_id FROM stg_sales UNION SELECT store_id FROM stg_inventory
),
dim_store AS (SELECT {_key('store_id')} AS store_key, store_id FROM store_ids),
dim_date AS (
  SELECT {_key("strftime(d, '%Y-%m-%d')")} AS date_key, CAST(d AS DATE) AS date,
         year(d) AS year, quarter(d) AS quarter, month(d) AS month, day(d) AS day_of_month,
         dayofweek(d) + 1 AS day_of_week, dayname(d) AS day_name, monthname(d) AS month_name,
         dayofweek(d) IN (0, 6) AS is_weekend
  FROM generate_series(DATE '2024-01-01', DATE '2027-12-31', INTERVAL 1 DAY) AS t(d)
),
msg AS (
  SELECT msg_id, value, {_utc('arrival_ts')} AS arrival_ts,
         CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS txt
  FROM pos_messages
),
msg_json AS (
  SELECT msg_id, txt FROM msg
  WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
),
msg_pairs AS (
  SELECT m.msg_id, e.key, e.value AS jv, e.type AS jt, e.id
  FROM msg_json m, json_each(m.txt) e
),
msg_nan AS (
  SELECT DISTINCT msg_id FROM msg_pairs
  WHERE jt = 'DOUBLE' AND CAST(jv AS VARCHAR) IN ('NaN', '-NaN', 'Infinity', '-Infinity')
),
msg_last AS (
  SELECT msg_id, key, arg_max(jv, id) AS jv, arg_max(jt, id) AS jt FROM msg_pairs
  WHERE key IN ('transaction_id', 'store_id', 'sku', 'qty', 'price', 'event_ts')
  GROUP BY msg_id, key
),
msg_wide AS (
  SELECT msg_id,
    count(*) AS n_keys,
    max(CASE WHEN key = 'transaction_id' AND jt = 'VARCHAR' THEN jv ->> '$' END) AS transaction_id,
    max(CASE WHEN key = 'store_id' AND jt = 'VARCHAR' THEN jv ->> '$' END) AS store_id,
    max(CASE WHEN key = 'sku' AND jt = 'VARCHAR' THEN jv ->> '$' END) AS sku,
    max(CASE WHEN key = 'qty' THEN jt END) AS qty_t,
    max(CASE WHEN key = 'qty' THEN jv ->> '$' END) AS qty_s,
    max(CASE WHEN key = 'price' THEN jt END) AS price_t,
    max(CASE WHEN key = 'price' THEN jv ->> '$' END) AS price_s,
    max(CASE WHEN key = 'event_ts' THEN jt END) AS ts_t,
    max(CASE WHEN key = 'event_ts' THEN jv ->> '$' END) AS ts_s
  FROM msg_last GROUP BY msg_id
),
msg_typed AS (
  SELECT msg_id, n_keys, transaction_id, store_id, sku, ts_t,
    CASE WHEN qty_t IN ('BIGINT', 'UBIGINT') THEN try_cast(qty_s AS BIGINT)
         WHEN qty_t = 'DOUBLE' THEN try_cast(trunc(CAST(qty_s AS DOUBLE)) AS BIGINT)
         WHEN qty_t = 'BOOLEAN' THEN CASE WHEN qty_s = 'true' THEN 1 ELSE 0 END
         WHEN qty_t = 'VARCHAR' AND regexp_full_match(qty_s, '\\s*[+-]?[0-9]+\\s*')
           THEN try_cast(trim(qty_s) AS BIGINT) END AS qty,
    CASE WHEN price_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(price_s AS DOUBLE)
         WHEN price_t = 'BOOLEAN' THEN CASE WHEN price_s = 'true' THEN 1.0 ELSE 0.0 END
         WHEN price_t = 'VARCHAR'
           AND regexp_full_match(price_s, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
           THEN try_cast(trim(price_s) AS DOUBLE) END AS price,
    CASE WHEN ts_t = 'VARCHAR' AND regexp_full_match(ts_s,
           '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]{{1,9}})?)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?')
         THEN CASE WHEN regexp_matches(ts_s, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$')
                   THEN CAST(timezone('UTC', try_cast(ts_s AS TIMESTAMPTZ)) AS TIMESTAMP)
                   ELSE try_cast(ts_s AS TIMESTAMP) END END AS event_ts
  FROM msg_wide
),
parsed AS (
  SELECT m.msg_id, m.value, m.arrival_ts,
    (t.msg_id IS NOT NULL AND n.msg_id IS NULL AND t.n_keys = 6
     AND t.transaction_id IS NOT NULL AND t.store_id IS NOT NULL AND t.sku IS NOT NULL
     AND t.qty IS NOT NULL AND t.price IS NOT NULL AND NOT isnan(t.price) AND NOT isinf(t.price)
     AND (t.ts_t = 'NULL' OR t.event_ts IS NOT NULL)) AS accepted,
    t.transaction_id, t.store_id, t.sku, t.qty, t.price, t.event_ts
  FROM msg m LEFT JOIN msg_typed t USING (msg_id) LEFT JOIN msg_nan n USING (msg_id)
),
parse_pos_events AS (
  SELECT msg_id, coalesce(accepted, false) AS accepted,
    CASE WHEN accepted THEN transaction_id END AS transaction_id,
    CASE WHEN accepted THEN store_id END AS store_id,
    CASE WHEN accepted THEN sku END AS sku,
    CASE WHEN accepted THEN qty END AS qty,
    CASE WHEN accepted THEN price END AS price,
    CASE WHEN accepted THEN event_ts END AS event_ts
  FROM parsed
),
windowed AS (
  SELECT p.*, m.arrival_ts,
    make_timestamp(CAST(floor(epoch_us(m.arrival_ts) / 60000000) AS BIGINT) * 60000000)
      AS window_start
  FROM parse_pos_events p JOIN msg m USING (msg_id) WHERE p.accepted
),
stream_events AS (
  SELECT msg_id, arrival_ts, window_start, transaction_id, store_id, sku, qty, price, event_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id, window_start ORDER BY msg_id)
          AS rn FROM windowed) WHERE rn = 1
),
clean_stream_pos AS (
  SELECT transaction_id, store_id, upper({_trim('sku')}) AS sku, qty AS quantity,
         CAST(price AS DECIMAL(24,9)) AS unit_price, event_ts AS sold_at
  FROM stream_events WHERE transaction_id IS NOT NULL AND sku IS NOT NULL
),
stg_stream_pos AS (
  SELECT transaction_id, store_id, sku, quantity, unit_price, sold_at FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY sold_at DESC NULLS LAST,
      store_id ASC NULLS LAST, sku ASC NULLS LAST, quantity ASC NULLS LAST,
      unit_price ASC NULLS LAST) AS rn
    FROM clean_stream_pos) WHERE rn = 1
),
stream_enriched AS (
  SELECT transaction_id, store_id, sku, sold_at, quantity, unit_price,
         CAST(0 AS DECIMAL(24,9)) AS discount_amount,
         CAST(CAST(quantity AS DECIMAL(12,0)) * unit_price AS DECIMAL(38,9)) AS gross_amount,
         CAST(CAST(quantity AS DECIMAL(12,0)) * unit_price AS DECIMAL(38,9)) AS net_amount
  FROM stg_stream_pos
),
tagged AS (
  SELECT *, 'batch' AS source_type FROM sales_enriched
  UNION ALL SELECT *, 'stream' AS source_type FROM stream_enriched
),
reconciled AS (
  SELECT *, 'batch' AS source_type FROM sales_enriched
  UNION ALL SELECT *, 'stream' AS source_type FROM stream_enriched
  WHERE transaction_id NOT IN (SELECT transaction_id FROM sales_enriched)
),
current_product AS (SELECT sku, product_key FROM dim_product WHERE is_current),
fct_sales AS (
  SELECT {_key('e.transaction_id', 'e.sku')} AS sales_key, p.product_key, s.store_key, d.date_key,
         e.sold_at, e.quantity, e.gross_amount, CAST(e.discount_amount AS DECIMAL(38,9))
         AS discount_amount, e.net_amount
  FROM sales_enriched e LEFT JOIN current_product p ON e.sku = p.sku
  LEFT JOIN dim_store s ON e.store_id = s.store_id
  LEFT JOIN dim_date d ON CAST(e.sold_at AS DATE) = d.date
),
fct_inventory AS (
  SELECT {_key('i.sku', 'i.store_id', "strftime(i.snapshot_date, '%Y-%m-%d')")} AS inventory_key,
         p.product_key, s.store_key, d.date_key, i.units_on_hand, i.units_in_transit
  FROM stg_inventory i LEFT JOIN current_product p ON i.sku = p.sku
  LEFT JOIN dim_store s ON i.store_id = s.store_id
  LEFT JOIN dim_date d ON i.snapshot_date = d.date
),
fct_sales_unified AS (
  SELECT {_key('e.transaction_id', 'e.sku', 'e.source_type')} AS sales_key, p.product_key,
         s.store_key, d.date_key, e.source_type, e.sold_at, e.quantity, e.gross_amount,
         CAST(e.discount_amount AS DECIMAL(38,9)) AS discount_amount, e.net_amount
  FROM tagged e LEFT JOIN current_product p ON e.sku = p.sku
  LEFT JOIN dim_store s ON e.store_id = s.store_id
  LEFT JOIN dim_date d ON CAST(e.sold_at AS DATE) = d.date
),
fct_sales_unified_reconciled AS (
  SELECT {_key('e.transaction_id', 'e.sku', 'e.source_type')} AS sales_key, p.product_key,
         s.store_key, d.date_key, e.source_type, e.sold_at, e.quantity, e.gross_amount,
         CAST(e.discount_amount AS DECIMAL(38,9)) AS discount_amount, e.net_amount
  FROM reconciled e LEFT JOIN current_product p ON e.sku = p.sku
  LEFT JOIN dim_store s ON e.store_id = s.store_id
  LEFT JOIN dim_date d ON CAST(e.sold_at AS DATE) = d.date
),
by_category AS (
  SELECT p.category, CAST(sum(f.net_amount) AS DOUBLE) AS net_amount
  FROM fct_sales_unified f LEFT JOIN dim_product p USING (product_key) GROUP BY p.category
)
"""

_ENRICHED_COLS = ("transaction_id, store_id, sku, sold_at, quantity, unit_price, discount_amount, "
                  "gross_amount, net_amount")

CLEAN_SALES = STAR_CTES + "SELECT * FROM clean_sales"
CLEAN_INVENTORY = STAR_CTES + "SELECT * FROM clean_inventory"
CLEAN_PRODUCT = STAR_CTES + "SELECT * FROM clean_product"
CLEAN_STREAM_POS = STAR_CTES + "SELECT * FROM clean_stream_pos"
STG_SALES = STAR_CTES + "SELECT * FROM stg_sales"
STG_INVENTORY = STAR_CTES + "SELECT * FROM stg_inventory"
STG_PRODUCT = STAR_CTES + "SELECT * FROM stg_product"
STG_STREAM_POS = STAR_CTES + "SELECT * FROM stg_stream_pos"
INT_SALES_ENRICHED = STAR_CTES + "SELECT * FROM sales_enriched"
INT_STREAM_ENRICHED = STAR_CTES + "SELECT * FROM stream_enriched"
PARSE_POS_EVENTS = STAR_CTES + "SELECT * FROM parse_pos_events"
TUMBLING_WINDOW = STAR_CTES + (
    "SELECT msg_id, window_start, window_start + INTERVAL 60 SECOND AS window_end FROM windowed")
POS_STREAM_INGEST = STAR_CTES + (
    "SELECT transaction_id, store_id, sku, qty, price, event_ts FROM stream_events")
LIVE_REVENUE_BY_STORE = STAR_CTES + """
SELECT store_id, count(*) AS events, sum(qty) AS units,
       CAST(sum(CAST(qty AS DECIMAL(12,0)) * CAST(price AS DECIMAL(24,9))) AS DOUBLE) AS revenue
FROM stream_events GROUP BY store_id"""
SURROGATE_KEY = STAR_CTES + f"""
SELECT transaction_id, sku, {_key('transaction_id', 'sku')} AS sales_key
FROM (SELECT DISTINCT transaction_id, sku FROM clean_sales)"""
STORE_ID_UNION = STAR_CTES + "SELECT * FROM store_ids"
DIM_STORE = STAR_CTES + "SELECT * FROM dim_store"
DIM_PRODUCT = STAR_CTES + "SELECT * FROM dim_product"
DIM_DATE = STAR_CTES + "SELECT * FROM dim_date"
PRODUCT_HISTORY_REPLAY = STAR_CTES + "SELECT * FROM product_history"
TAGGED_UNION = STAR_CTES + "SELECT * FROM tagged"
RECONCILE_BATCH_WINS = STAR_CTES + "SELECT * FROM reconciled"
LOOKUP_CURRENT_PRODUCT = STAR_CTES + """
SELECT e.transaction_id, e.sku, p.product_key FROM sales_enriched e
LEFT JOIN current_product p ON e.sku = p.sku"""
LOOKUP_STORE = STAR_CTES + """
SELECT e.transaction_id, e.store_id, s.store_key FROM sales_enriched e
LEFT JOIN dim_store s ON e.store_id = s.store_id"""
LOOKUP_DATE = STAR_CTES + """
SELECT e.transaction_id, CAST(e.sold_at AS DATE) AS sale_date, d.date_key FROM sales_enriched e
LEFT JOIN dim_date d ON CAST(e.sold_at AS DATE) = d.date"""
FCT_SALES = STAR_CTES + "SELECT * FROM fct_sales"
FCT_INVENTORY = STAR_CTES + "SELECT * FROM fct_inventory"
FCT_SALES_UNIFIED = STAR_CTES + "SELECT * FROM fct_sales_unified"
FCT_SALES_UNIFIED_RECONCILED = STAR_CTES + "SELECT * FROM fct_sales_unified_reconciled"

SALES_SUMMARY = STAR_CTES + """
SELECT CAST(sum(net_amount) AS DOUBLE) AS total_revenue, CAST(sum(quantity) AS DOUBLE) AS units_sold,
       CAST(avg(net_amount) AS DOUBLE) AS avg_order_value
FROM fct_sales_unified"""
REVENUE_TREND = STAR_CTES + """
SELECT strftime(d.date, '%Y-%m-%d') AS date, CAST(sum(f.net_amount) AS DOUBLE) AS net_amount
FROM fct_sales_unified f LEFT JOIN dim_date d USING (date_key)
GROUP BY 1 ORDER BY 1 ASC NULLS FIRST"""
REVENUE_BY_CATEGORY = STAR_CTES + """
SELECT * FROM by_category ORDER BY net_amount DESC NULLS LAST, category ASC NULLS LAST"""
REVENUE_BY_STORE = STAR_CTES + """
SELECT s.store_id, CAST(sum(f.net_amount) AS DOUBLE) AS net_amount
FROM fct_sales_unified f LEFT JOIN dim_store s USING (store_key)
GROUP BY s.store_id ORDER BY net_amount DESC NULLS LAST, store_id ASC NULLS LAST"""
SOURCE_SPLIT = STAR_CTES + """
SELECT source_type, CAST(sum(net_amount) AS DOUBLE) AS net_amount, count(*) AS row_count
FROM fct_sales_unified GROUP BY source_type"""
CATEGORY_SHARE = STAR_CTES + """
SELECT category, net_amount,
  CASE WHEN sum(net_amount) OVER () <> 0 AND net_amount IS NOT NULL
       THEN net_amount / sum(net_amount) OVER () END AS share
FROM by_category ORDER BY net_amount DESC NULLS LAST, category ASC NULLS LAST"""
TOP_PRODUCTS = STAR_CTES + """
SELECT p.product_name, p.sku, p.brand, CAST(sum(f.quantity) AS DOUBLE) AS quantity,
       CAST(sum(f.net_amount) AS DOUBLE) AS net_amount
FROM fct_sales_unified f LEFT JOIN dim_product p USING (product_key)
GROUP BY p.product_name, p.sku, p.brand
ORDER BY net_amount DESC NULLS LAST, product_name ASC NULLS LAST, sku ASC NULLS LAST,
         brand ASC NULLS LAST
LIMIT 10"""
INVENTORY_RISK = STAR_CTES + """
SELECT s.store_id, p.product_name, p.sku, p.category,
       CAST(f.units_on_hand AS DOUBLE) AS units_on_hand,
       CAST(f.units_in_transit AS DOUBLE) AS units_in_transit
FROM fct_inventory f LEFT JOIN dim_store s USING (store_key)
LEFT JOIN dim_product p USING (product_key)
ORDER BY units_on_hand ASC NULLS FIRST, store_id ASC NULLS LAST, product_name ASC NULLS LAST,
         sku ASC NULLS LAST, category ASC NULLS LAST, units_in_transit ASC NULLS LAST
LIMIT 20"""
STOCKOUT_FLAG = STAR_CTES + """
SELECT store_id, sku, snapshot_date, units_on_hand, units_on_hand < 20 AS at_risk
FROM stg_inventory"""
STOCKOUT_RISK_LATEST = STAR_CTES + """
SELECT store_id, sku, snapshot_date, units_on_hand, units_in_transit, units_on_hand < 20 AS at_risk
FROM (SELECT *, row_number() OVER (PARTITION BY store_id, sku ORDER BY snapshot_date DESC) AS rn
      FROM stg_inventory WHERE snapshot_date IS NOT NULL) WHERE rn = 1"""
DAILY_REVENUE_BY_SOURCE = STAR_CTES + """
SELECT strftime(d.date, '%Y-%m-%d') AS date, f.source_type,
       CAST(sum(f.net_amount) AS DOUBLE) AS net_amount, count(*) AS row_count
FROM fct_sales_unified f LEFT JOIN dim_date d USING (date_key)
GROUP BY 1, 2 ORDER BY 1 ASC NULLS FIRST, 2 ASC NULLS LAST"""
STREAM_BATCH_OVERLAP = STAR_CTES + """
SELECT count(*) AS overlap_transactions,
       coalesce(CAST(sum(net_amount) AS DOUBLE), 0.0) AS double_counted_net
FROM stream_enriched WHERE transaction_id IN (SELECT transaction_id FROM stg_sales)"""

CHECK_UNIQUE = STAR_CTES + """
SELECT * FROM (
  SELECT 'fct_sales' AS model, 'sales_key' AS column, sales_key AS value, count(*) AS occurrences
  FROM fct_sales WHERE sales_key IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'fct_inventory', 'inventory_key', inventory_key, count(*)
  FROM fct_inventory WHERE inventory_key IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'dim_product', 'product_key', product_key, count(*)
  FROM dim_product WHERE product_key IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'dim_store', 'store_key', store_key, count(*)
  FROM dim_store WHERE store_key IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'dim_date', 'date_key', date_key, count(*)
  FROM dim_date WHERE date_key IS NOT NULL GROUP BY 3
  UNION ALL SELECT 'dim_date', 'date', strftime(date, '%Y-%m-%d'), count(*)
  FROM dim_date WHERE date IS NOT NULL GROUP BY 3
) WHERE occurrences > 1"""
_NOT_NULL = [
    ("dim_store", "store_key"), ("dim_store", "store_id"),
    ("dim_date", "date_key"), ("dim_date", "date"),
    ("dim_product", "product_key"), ("dim_product", "sku"),
    ("fct_sales", "sales_key"), ("fct_sales", "product_key"), ("fct_sales", "store_key"),
    ("fct_sales", "date_key"), ("fct_sales", "net_amount"),
    ("fct_inventory", "inventory_key"), ("fct_inventory", "product_key"),
    ("fct_inventory", "store_key"), ("fct_inventory", "date_key"),
    ("fct_inventory", "units_on_hand"),
]
CHECK_NOT_NULL = STAR_CTES + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, '{c}' AS column, count(*) FILTER (WHERE {c} IS NULL) AS null_rows "
    f"FROM {m}" for m, c in _NOT_NULL)
_RELATIONSHIPS = [
    ("fct_sales", "product_key", "dim_product"), ("fct_sales", "store_key", "dim_store"),
    ("fct_sales", "date_key", "dim_date"), ("fct_inventory", "product_key", "dim_product"),
    ("fct_inventory", "store_key", "dim_store"), ("fct_inventory", "date_key", "dim_date"),
]
CHECK_RELATIONSHIPS = STAR_CTES + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, '{c}' AS column, '{p}.{c}' AS parent, count(*) AS failures "
    f"FROM {m} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {c} FROM {p} WHERE {c} IS NOT NULL)"
    for m, c, p in _RELATIONSHIPS)
CHECK_ACCEPTED_VALUES = STAR_CTES + """
SELECT category, count(*) AS rows FROM dim_product
WHERE category IS NOT NULL AND category NOT IN ('oral_care', 'home_care', 'personal_care')
GROUP BY category"""
CHECK_NET_AMOUNT = STAR_CTES + "SELECT sales_key, net_amount FROM fct_sales WHERE net_amount < 0"

_UNIQUE = [("fct_sales", "sales_key"), ("fct_inventory", "inventory_key"),
           ("dim_product", "product_key"), ("dim_store", "store_key"), ("dim_date", "date_key"),
           ("dim_date", "date")]
QUALITY_REPORT = STAR_CTES + "SELECT *, failures = 0 AS passed FROM (\n" + "\nUNION ALL\n".join(
    [f"SELECT '{m}' AS model, '{c}' AS column, 'unique' AS check, count(*) AS failures FROM "
     f"(SELECT {c} FROM {m} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"
     for m, c in _UNIQUE]
    + [f"SELECT '{m}', '{c}', 'not_null', count(*) FILTER (WHERE {c} IS NULL) FROM {m}"
       for m, c in _NOT_NULL]
    + [f"SELECT '{m}', '{c}', 'relationships', count(*) FROM {m} WHERE {c} IS NOT NULL AND "
       f"{c} NOT IN (SELECT {c} FROM {p} WHERE {c} IS NOT NULL)" for m, c, p in _RELATIONSHIPS]
    + ["SELECT 'dim_product', 'category', 'accepted_values', count(DISTINCT category) FROM "
       "dim_product WHERE category NOT IN ('oral_care', 'home_care', 'personal_care')",
       "SELECT 'fct_sales', 'net_amount', 'net_amount_non_negative', count(*) FROM fct_sales "
       "WHERE net_amount < 0"]) + "\n)"

APPROX_TOP_SKUS = STAR_CTES + """
SELECT sku, CAST(sum(quantity) AS BIGINT) AS est_units FROM stg_sales
WHERE quantity IS NOT NULL GROUP BY sku
HAVING sum(quantity) >= 0.01 * (SELECT sum(quantity) FROM stg_sales WHERE quantity IS NOT NULL)"""

_RAW_SALES_COLS = (f"transaction_id, store_id, sku, qty, unit_price, discount, "
                   f"{_utc('sold_at')} AS sold_at")
LANDING_CSV_SCAN = f"SELECT {_RAW_SALES_COLS} FROM raw_sales"
LANDING_PARTITION_WRITE = f"SELECT {_RAW_SALES_COLS}, file_date FROM raw_sales"
RAW_PARTITION_LOAD = LANDING_PARTITION_WRITE
LANDING_ARRIVAL_INGEST = LANDING_PARTITION_WRITE
RAW_FULL_REFRESH_LOAD = (f"SELECT {_RAW_SALES_COLS} FROM raw_sales "
                         f"WHERE file_date = (SELECT max(file_date) FROM raw_sales)")

POS_DEAD_LETTERS = STAR_CTES + """
SELECT m.msg_id, m.value,
  CASE
    WHEN m.value IS NULL THEN 'empty payload'
    WHEN m.txt IS NULL THEN 'invalid utf-8'
    WHEN NOT json_valid(m.txt) OR n.msg_id IS NOT NULL THEN 'not a single json value'
    WHEN json_type(m.txt) <> 'OBJECT' THEN 'not a json object'
    WHEN t.msg_id IS NULL OR NOT EXISTS (SELECT 1 FROM msg_last l WHERE l.msg_id = m.msg_id
                                         AND l.key = 'transaction_id') THEN 'missing key transaction_id'
    WHEN NOT EXISTS (SELECT 1 FROM msg_last l WHERE l.msg_id = m.msg_id AND l.key = 'store_id')
      THEN 'missing key store_id'
    WHEN NOT EXISTS (SELECT 1 FROM msg_last l WHERE l.msg_id = m.msg_id AND l.key = 'sku')
      THEN 'missing key sku'
    WHEN NOT EXISTS (SELECT 1 FROM msg_last l WHERE l.msg_id = m.msg_id AND l.key = 'qty')
      THEN 'missing key qty'
    WHEN NOT EXISTS (SELECT 1 FROM msg_last l WHERE l.msg_id = m.msg_id AND l.key = 'price')
      THEN 'missing key price'
    WHEN NOT EXISTS (SELECT 1 FROM msg_last l WHERE l.msg_id = m.msg_id AND l.key = 'event_ts')
      THEN 'missing key event_ts'
    WHEN t.transaction_id IS NULL THEN 'transaction_id is not a string'
    WHEN t.store_id IS NULL THEN 'store_id is not a string'
    WHEN t.sku IS NULL THEN 'sku is not a string'
    WHEN t.qty IS NULL THEN 'qty is not an integer'
    WHEN t.price IS NULL OR isnan(t.price) OR isinf(t.price) THEN 'price is not a finite number'
    ELSE 'event_ts is not an ISO 8601 timestamp'
  END AS reason
FROM msg m
LEFT JOIN msg_typed t USING (msg_id)
LEFT JOIN msg_nan n USING (msg_id)
JOIN parsed p USING (msg_id)
WHERE NOT coalesce(p.accepted, false)"""

_DAY_FACT = STAR_CTES + f"""
, day_clean AS (
  SELECT file_date, transaction_id, store_id, upper({_trim('sku')}) AS sku, qty AS quantity,
         unit_price, discount AS discount_amount, {_utc('sold_at')} AS sold_at
  FROM raw_sales WHERE transaction_id IS NOT NULL AND sku IS NOT NULL
),
day_staged AS (
  SELECT * EXCLUDE rn FROM (
    SELECT *, row_number() OVER (PARTITION BY file_date, transaction_id ORDER BY
      sold_at DESC NULLS LAST, store_id ASC NULLS LAST, sku ASC NULLS LAST,
      quantity ASC NULLS LAST, unit_price ASC NULLS LAST, discount_amount ASC NULLS LAST) AS rn
    FROM day_clean) WHERE rn = 1
),
day_marks AS (
  SELECT file_date, max(day_max) OVER (ORDER BY file_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM (SELECT file_date, max(sold_at) AS day_max FROM day_staged GROUP BY file_date)
),
day_loaded AS (
  SELECT s.* FROM day_staged s JOIN day_marks m USING (file_date)
  WHERE m.mark IS NULL OR s.sold_at > m.mark
),
day_fact AS (
  SELECT l.file_date, {_key('l.transaction_id', 'l.sku')} AS sales_key, p.product_key,
         CASE WHEN l.store_id IS NOT NULL THEN {_key('l.store_id')} END AS store_key,
         d.date_key, l.sold_at, l.quantity,
         CAST(CAST(l.quantity AS DECIMAL(12,0)) * l.unit_price AS DECIMAL(38,9)) AS gross_amount,
         CAST(l.discount_amount AS DECIMAL(38,9)) AS discount_amount,
         CAST(CAST(l.quantity AS DECIMAL(12,0)) * l.unit_price - l.discount_amount
              AS DECIMAL(38,9)) AS net_amount
  FROM day_loaded l
  LEFT JOIN dim_product p ON l.sku = p.sku
    AND p.valid_from <= CAST(l.file_date AS TIMESTAMP)
    AND (p.valid_to IS NULL OR p.valid_to > CAST(l.file_date AS TIMESTAMP))
  LEFT JOIN dim_date d ON CAST(l.sold_at AS DATE) = d.date
)"""

FCT_SALES_INCREMENTAL_REPLAY = _DAY_FACT + """
SELECT sales_key, product_key, store_key, date_key, sold_at, quantity, gross_amount,
       discount_amount, net_amount
FROM (SELECT *, row_number() OVER (PARTITION BY sales_key ORDER BY file_date DESC) AS rn
      FROM day_fact) WHERE rn = 1"""

FCT_SALES_DAILY_LOADS = _DAY_FACT + """
SELECT sales_key, file_date AS loaded_on,
       lead(file_date) OVER (PARTITION BY sales_key ORDER BY file_date) AS replaced_on,
       product_key, store_key, date_key, sold_at, quantity, gross_amount, discount_amount,
       net_amount
FROM day_fact"""

BASKET_PAIRS = STAR_CTES + """
, held AS (SELECT DISTINCT transaction_id, sku FROM clean_sales WHERE sku <> ''),
holding AS (SELECT sku, count(*) AS n FROM held GROUP BY sku)
SELECT sku_a, sku_b, baskets, a.n AS baskets_a, b.n AS baskets_b,
       CAST(baskets AS DOUBLE) * (SELECT count(DISTINCT transaction_id) FROM held)
         / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM (SELECT x.sku AS sku_a, y.sku AS sku_b, count(*) AS baskets
      FROM held x JOIN held y ON x.transaction_id = y.transaction_id AND x.sku < y.sku
      GROUP BY ALL)
JOIN holding a ON a.sku = sku_a JOIN holding b ON b.sku = sku_b"""

WAREHOUSE_BUILD = STAR_CTES + """
SELECT 'product_snapshot' AS table_name, count(*) AS row_count FROM product_history
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_store', count(*) FROM dim_store
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'fct_sales', count(*) FROM fct_sales
UNION ALL SELECT 'fct_inventory', count(*) FROM fct_inventory
UNION ALL SELECT 'fct_sales_unified', count(*) FROM fct_sales_unified"""

STOCK_VARIANCE = STAR_CTES + f""",
received AS (
  SELECT * FROM (
    SELECT *, upper({_trim('sku')}) AS code, row_number() OVER (
      PARTITION BY shipment_id, upper({_trim('sku')})
      ORDER BY file_date DESC, store_id ASC NULLS LAST, units_received ASC NULLS LAST,
               received_date ASC NULLS LAST) AS rn
    FROM raw_shipments WHERE shipment_id IS NOT NULL AND sku IS NOT NULL) WHERE rn = 1
),
counts AS (
  SELECT *, lag(snapshot_date) OVER pair AS previous_date, lag(units_on_hand) OVER pair AS previous_units
  FROM stg_inventory WHERE snapshot_date IS NOT NULL AND units_on_hand IS NOT NULL
  WINDOW pair AS (PARTITION BY store_id, sku ORDER BY snapshot_date)
),
goods AS (
  SELECT c.store_id, c.sku, c.snapshot_date, sum(r.units_received) AS units
  FROM counts c JOIN received r ON r.store_id = c.store_id AND r.code = c.sku
    AND r.received_date > c.previous_date AND r.received_date <= c.snapshot_date
  GROUP BY ALL
),
sold AS (
  SELECT c.store_id, c.sku, c.snapshot_date, sum(s.quantity) AS units
  FROM counts c JOIN reconciled s ON s.store_id = c.store_id AND s.sku = c.sku
    AND CAST(s.sold_at AS DATE) > c.previous_date AND CAST(s.sold_at AS DATE) <= c.snapshot_date
  GROUP BY ALL
)
SELECT store_id, sku, snapshot_date, previous_date, previous_units,
       coalesce(goods.units, 0) AS units_received, coalesce(sold.units, 0) AS units_sold,
       previous_units + coalesce(goods.units, 0) - coalesce(sold.units, 0) AS expected_units,
       units_on_hand,
       units_on_hand - previous_units - coalesce(goods.units, 0) + coalesce(sold.units, 0) AS variance
FROM counts LEFT JOIN goods USING (store_id, sku, snapshot_date)
  LEFT JOIN sold USING (store_id, sku, snapshot_date)
WHERE previous_date IS NOT NULL"""

SALES_BY_PRODUCT_VERSION = STAR_CTES + """,
credited AS (
  SELECT s.sku, p.valid_from, s.quantity, s.net_amount
  FROM reconciled s LEFT JOIN dim_product p ON p.sku = s.sku AND s.sold_at >= p.valid_from
    AND (p.valid_to IS NULL OR s.sold_at < p.valid_to)
)
SELECT p.sku, p.valid_from, p.valid_to, p.product_name, p.brand, p.category, p.pack_size,
       count(c.sku) AS sales, sum(c.quantity) AS units_sold,
       CAST(sum(c.net_amount) AS DOUBLE) AS net_amount
FROM dim_product p LEFT JOIN credited c ON c.sku = p.sku AND c.valid_from = p.valid_from
GROUP BY ALL
UNION ALL
SELECT sku, NULL, NULL, NULL, NULL, NULL, NULL, count(*), sum(quantity), CAST(sum(net_amount) AS DOUBLE)
FROM credited WHERE valid_from IS NULL GROUP BY sku"""

STOCKOUT_SPELLS = STAR_CTES + """,
counts AS (
  SELECT *, max(CASE WHEN units_on_hand >= 20 THEN snapshot_date END) OVER before AS last_fine,
         lead(snapshot_date) OVER in_order AS next_count
  FROM stg_inventory WHERE snapshot_date IS NOT NULL AND units_on_hand IS NOT NULL
  WINDOW in_order AS (PARTITION BY store_id, sku ORDER BY snapshot_date),
         before AS (PARTITION BY store_id, sku ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING)
)
SELECT store_id, sku, min(snapshot_date), max(snapshot_date), arg_max_null(next_count, snapshot_date),
       count(*), count(*) FILTER (units_on_hand <= 0), min(units_on_hand)
FROM counts WHERE units_on_hand < 20 GROUP BY store_id, sku, last_fine"""

# Rebuilds the staged sales after every file.
DAILY_REVENUE_REVISIONS = f"""
WITH files AS (SELECT DISTINCT file_date FROM raw_sales),
known AS (
  SELECT f.file_date, CAST({_utc('sold_at')} AS DATE) AS sale_date, qty,
         CAST(CAST(qty AS DECIMAL(12,0)) * unit_price - discount AS DECIMAL(38,9)) AS net,
         row_number() OVER (PARTITION BY f.file_date, transaction_id ORDER BY sold_at DESC NULLS LAST,
           store_id ASC NULLS LAST, upper({_trim('sku')}) ASC NULLS LAST, qty ASC NULLS LAST,
           unit_price ASC NULLS LAST, discount ASC NULLS LAST) AS place
  FROM files f JOIN raw_sales r ON r.file_date <= f.file_date
  WHERE transaction_id IS NOT NULL AND sku IS NOT NULL
),
figures AS (
  SELECT sale_date, file_date, count(*) AS sales, coalesce(sum(qty), 0) AS units, coalesce(sum(net), 0) AS net
  FROM known WHERE place = 1 GROUP BY ALL
),
grid AS (
  SELECT d.sale_date, f.file_date, coalesce(sales, 0) AS sales, coalesce(units, 0) AS units, coalesce(net, 0) AS net
  FROM (SELECT DISTINCT sale_date FROM figures) d CROSS JOIN files f
  LEFT JOIN figures g ON g.sale_date IS NOT DISTINCT FROM d.sale_date AND g.file_date = f.file_date
),
steps AS (
  SELECT *, lag(sales, 1, 0) OVER w AS s, lag(units, 1, 0) OVER w AS u, coalesce(lag(net) OVER w, 0) AS n
  FROM grid WINDOW w AS (PARTITION BY sale_date ORDER BY file_date)
)
SELECT sale_date, file_date, sales, units, net, net - n FROM steps WHERE sales <> s OR units <> u OR net <> n"""

# Job name -> reference SQL.
BY_JOB = {
    "stockout_spells": STOCKOUT_SPELLS,
    "daily_revenue_revisions": DAILY_REVENUE_REVISIONS,
    "stock_variance": STOCK_VARIANCE,
    "sales_by_product_version": SALES_BY_PRODUCT_VERSION,
    "clean_sales": CLEAN_SALES,
    "clean_inventory": CLEAN_INVENTORY,
    "clean_product": CLEAN_PRODUCT,
    "clean_stream_pos": CLEAN_STREAM_POS,
    "stg_sales": STG_SALES,
    "stg_inventory": STG_INVENTORY,
    "stg_product": STG_PRODUCT,
    "stg_stream_pos": STG_STREAM_POS,
    "int_sales_enriched": INT_SALES_ENRICHED,
    "int_stream_enriched": INT_STREAM_ENRICHED,
    "parse_pos_events": PARSE_POS_EVENTS,
    "tumbling_window": TUMBLING_WINDOW,
    "pos_stream_ingest": POS_STREAM_INGEST,
    "pos_dead_letters": POS_DEAD_LETTERS,
    "live_revenue_by_store": LIVE_REVENUE_BY_STORE,
    "surrogate_key": SURROGATE_KEY,
    "store_id_union": STORE_ID_UNION,
    "dim_store": DIM_STORE,
    "dim_product": DIM_PRODUCT,
    "product_history_replay": PRODUCT_HISTORY_REPLAY,
    "tagged_union": TAGGED_UNION,
    "reconcile_batch_wins": RECONCILE_BATCH_WINS,
    "lookup_current_product": LOOKUP_CURRENT_PRODUCT,
    "lookup_store": LOOKUP_STORE,
    "lookup_date": LOOKUP_DATE,
    "fct_sales": FCT_SALES,
    "fct_inventory": FCT_INVENTORY,
    "fct_sales_unified": FCT_SALES_UNIFIED,
    "fct_sales_unified_reconciled": FCT_SALES_UNIFIED_RECONCILED,
    "sales_summary": SALES_SUMMARY,
    "revenue_trend": REVENUE_TREND,
    "revenue_by_category": REVENUE_BY_CATEGORY,
    "revenue_by_store": REVENUE_BY_STORE,
    "source_split": SOURCE_SPLIT,
    "category_share": CATEGORY_SHARE,
    "top_products": TOP_PRODUCTS,
    "inventory_risk": INVENTORY_RISK,
    "stockout_flag": STOCKOUT_FLAG,
    "stockout_risk_latest": STOCKOUT_RISK_LATEST,
    "daily_revenue_by_source": DAILY_REVENUE_BY_SOURCE,
    "stream_batch_overlap": STREAM_BATCH_OVERLAP,
    "check_unique": CHECK_UNIQUE,
    "check_not_null": CHECK_NOT_NULL,
    "check_relationships": CHECK_RELATIONSHIPS,
    "check_accepted_values": CHECK_ACCEPTED_VALUES,
    "check_net_amount": CHECK_NET_AMOUNT,
    "quality_report": QUALITY_REPORT,
    "approx_top_skus": APPROX_TOP_SKUS,
    "landing_csv_scan": LANDING_CSV_SCAN,
    "landing_partition_write": LANDING_PARTITION_WRITE,
    "raw_partition_load": RAW_PARTITION_LOAD,
    "landing_arrival_ingest": LANDING_ARRIVAL_INGEST,
    "raw_full_refresh_load": RAW_FULL_REFRESH_LOAD,
    "warehouse_build": WAREHOUSE_BUILD,
    "fct_sales_incremental_replay": FCT_SALES_INCREMENTAL_REPLAY,
    "fct_sales_daily_loads": FCT_SALES_DAILY_LOADS,
    "basket_pairs": BASKET_PAIRS,
}
