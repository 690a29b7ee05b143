"""Reference SQL (DuckDB dialect) stating what each report returns.

Each constant is a complete query over the stored tables registered as views
under their own names (raw_orders, raw_customers, ...).  The test suite runs
them in DuckDB and compares their rows with the Spark reports, so the cleaning
rules are restated here independently of the Spark expressions.
"""

from __future__ import annotations

_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_NUMERAL = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)"
_ISO = (
    "([0-9]{4}-[0-9]{2}-[0-9]{2})"
    "([ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?)?"
)
# Word starts for title case: after white space or ASCII punctuation except the apostrophe.
_WORD = r"[^\s!-&(-/:-@\[-`{-~]*[\s!-&(-/:-@\[-`{-~]?"


def _strip(x: str) -> str:
    return f"trim(CAST({x} AS VARCHAR), {_WS})"


def _whole(x: str) -> str:
    t = _strip(x)
    return (
        f"CASE WHEN regexp_full_match({t}, '{_NUMERAL}') "
        f"THEN TRY_CAST(round(TRY_CAST({t} AS DECIMAL(38,18))) AS BIGINT) END"
    )


def _money(x: str, p: int, s: int) -> str:
    t = _strip(x)
    return (
        f"CASE WHEN regexp_full_match({t}, '{_NUMERAL}') "
        f"THEN TRY_CAST(round(TRY_CAST({t} AS DECIMAL(38,18)), {s}) AS DECIMAL({p},{s})) END"
    )


def _timestamp(x: str) -> str:
    t = _strip(x)
    return (
        f"CASE WHEN regexp_full_match({t}, '{_ISO}') THEN TRY_CAST("
        f"regexp_extract({t}, '^{_ISO}$', 1) || ' ' || "
        f"coalesce(nullif(regexp_extract({t}, '^{_ISO}$', 3), ''), '00:00:00') || "
        f"left(regexp_extract({t}, '^{_ISO}$', 4), 7) AS TIMESTAMP) END"
    )


def _title(x: str) -> str:
    return (
        f"CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform("
        f"regexp_extract_all({x}, '{_WORD}'), lambda w: upper(w[1]) || lower(w[2:])), '') END"
    )


def _trim(x: str) -> str:
    return f"trim({x}, ' ')"


STG_CUSTOMERS_CTE = f"""stg_customers AS (
  SELECT CAST(customer_id AS BIGINT) AS customer_id,
         {_title(_trim('first_name'))} AS first_name,
         {_title(_trim('last_name'))} AS last_name,
         lower({_trim('email')}) AS email,
         nullif({_trim('city')}, '') AS city,
         nullif({_trim('state')}, '') AS state,
         nullif({_trim('country')}, '') AS country,
         {_timestamp('created_at')} AS created_at
  FROM raw_customers)"""

STG_PRODUCTS_CTE = f"""stg_products AS (
  SELECT CAST(product_id AS BIGINT) AS product_id,
         {_title('product_name')} AS product_name,
         {_title('category')} AS category,
         {_title('brand')} AS brand,
         {_money('unit_price', 10, 2)} AS unit_price,
         {_timestamp('created_at')} AS created_at
  FROM raw_products)"""

STG_ORDERS_CTE = f"""stg_orders AS (
  SELECT CAST(order_id AS BIGINT) AS order_id,
         CAST(customer_id AS BIGINT) AS customer_id,
         CAST(product_id AS BIGINT) AS product_id,
         CAST(date_id AS BIGINT) AS date_id,
         {_whole('quantity')} AS quantity,
         {_money('unit_price', 10, 2)} AS unit_price,
         {_money('total_amount', 12, 2)} AS total_amount,
         coalesce(order_status, 'COMPLETED') AS order_status,
         {_timestamp('created_at')} AS created_at
  FROM raw_orders)"""

DIM_DATE_CTE = """dim_date AS (
  SELECT CAST(date_id AS BIGINT) AS date_id, CAST(calendar_date AS DATE) AS calendar_date,
         CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
         CAST(day AS INTEGER) AS day, CAST(day_of_week AS VARCHAR) AS day_of_week,
         CAST(is_weekend AS BOOLEAN) AS is_weekend
  FROM raw_date_dim)"""

DIM_CUSTOMERS_CTE = "dim_customers AS (SELECT * FROM stg_customers)"
DIM_PRODUCTS_CTE = """dim_products AS (
  SELECT product_id, product_name, category, brand,
         CAST(coalesce(unit_price, 0) AS DECIMAL(10,2)) AS unit_price, created_at
  FROM stg_products)"""
FACT_ORDERS_CTE = "fact_orders AS (SELECT * FROM stg_orders)"

_SALES = "coalesce(total_amount, coalesce(quantity, 0) * coalesce(unit_price, 0))"

ORDERS_CTES = f"WITH {STG_ORDERS_CTE},\n{FACT_ORDERS_CTE}"
STAR_CTES = (
    f"WITH {STG_CUSTOMERS_CTE},\n{STG_PRODUCTS_CTE},\n{STG_ORDERS_CTE},\n{DIM_DATE_CTE},\n"
    f"{DIM_CUSTOMERS_CTE},\n{DIM_PRODUCTS_CTE},\n{FACT_ORDERS_CTE}"
)

STAGED_CUSTOMERS_SQL = f"WITH {STG_CUSTOMERS_CTE} SELECT * FROM stg_customers"
STAGED_PRODUCTS_SQL = f"WITH {STG_PRODUCTS_CTE} SELECT * FROM stg_products"
STAGED_ORDERS_SQL = f"WITH {STG_ORDERS_CTE} SELECT * FROM stg_orders"
CUSTOMER_DIMENSION_SQL = STAGED_CUSTOMERS_SQL
PRODUCT_DIMENSION_SQL = f"{STAR_CTES} SELECT * FROM dim_products"
CALENDAR_DIMENSION_SQL = f"WITH {DIM_DATE_CTE} SELECT * FROM dim_date"
ORDER_FACT_SQL = f"{ORDERS_CTES} SELECT * FROM fact_orders"

SALES_BY_CUSTOMER_SQL = f"""{ORDERS_CTES},
{DIM_DATE_CTE},
days AS (SELECT date_id, min(calendar_date) AS lo, max(calendar_date) AS hi
         FROM dim_date GROUP BY date_id)
SELECT o.customer_id,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders,
       CAST(sum(coalesce(o.quantity, 0)) AS BIGINT) AS total_qty,
       CAST(sum({_SALES.replace('total_amount', 'o.total_amount')}) AS DECIMAL(38,2)) AS total_sales,
       min(d.lo) AS first_order_date, max(d.hi) AS last_order_date
FROM fact_orders o LEFT JOIN days d ON d.date_id = o.date_id
GROUP BY 1"""

STAGED_EMAIL_NOT_NULL_SQL = f"WITH {STG_CUSTOMERS_CTE} SELECT * FROM stg_customers WHERE email IS NULL"

REPEATED_ORDER_IDS_SQL = f"""WITH {STG_ORDERS_CTE}
SELECT order_id, CAST(count(*) AS BIGINT) AS n FROM stg_orders
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1"""

NEGATIVE_QUANTITY_SQL = f"{ORDERS_CTES} SELECT * FROM fact_orders WHERE quantity < 0"

MISSING_TOTAL_RATE_SQL = f"""{ORDERS_CTES}
SELECT CAST(count(*) FILTER (WHERE total_amount IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_rate
FROM fact_orders"""


def _profile(model: str, columns: list[str]) -> str:
    parts = [
        f"SELECT '{model}' AS model, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_rate "
        f"FROM {model}"
        for c in columns
    ]
    return "\nUNION ALL ".join(parts)


NULL_RATE_PROFILE_SQL = f"""WITH {STG_CUSTOMERS_CTE},\n{STG_PRODUCTS_CTE},\n{STG_ORDERS_CTE},\n{DIM_DATE_CTE}
{_profile('stg_customers', ['customer_id', 'first_name', 'last_name', 'email', 'city', 'state', 'country', 'created_at'])}
UNION ALL {_profile('stg_products', ['product_id', 'product_name', 'category', 'brand', 'unit_price', 'created_at'])}
UNION ALL {_profile('stg_orders', ['order_id', 'customer_id', 'product_id', 'date_id', 'quantity', 'unit_price', 'total_amount', 'order_status', 'created_at'])}
UNION ALL {_profile('dim_date', ['date_id', 'calendar_date', 'year', 'month', 'day', 'day_of_week', 'is_weekend'])}"""

SHARED_EMAILS_SQL = f"""WITH {STG_CUSTOMERS_CTE},
pairs AS (SELECT DISTINCT email, customer_id FROM stg_customers
          WHERE email IS NOT NULL AND customer_id IS NOT NULL)
SELECT email, list_sort(list(customer_id)) AS customer_ids, CAST(count(*) AS BIGINT) AS n
FROM pairs GROUP BY email HAVING count(*) >= 2"""


def _tests(model: str, column: str, tests: list[str]) -> str:
    out = []
    if "not_null" in tests:
        out.append(
            f"SELECT '{model}' AS model, '{column}' AS column_name, 'not_null' AS test, "
            f"CAST(count(*) FILTER (WHERE {column} IS NULL) AS BIGINT) AS failures FROM {model}"
        )
    if "unique" in tests:
        out.append(
            f"SELECT '{model}', '{column}', 'unique', CAST(count(*) AS BIGINT) FROM "
            f"(SELECT {column} FROM {model} WHERE {column} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"
        )
    return "\nUNION ALL ".join(out)


COLUMN_TEST_RESULTS_SQL = f"""{STAR_CTES}
{_tests('stg_customers', 'customer_id', ['not_null', 'unique'])}
UNION ALL {_tests('stg_customers', 'email', ['not_null'])}
UNION ALL {_tests('stg_products', 'product_id', ['not_null', 'unique'])}
UNION ALL {_tests('stg_orders', 'order_id', ['not_null', 'unique'])}
UNION ALL {_tests('dim_customers', 'customer_id', ['not_null', 'unique'])}
UNION ALL {_tests('dim_products', 'product_id', ['not_null', 'unique'])}
UNION ALL {_tests('dim_date', 'date_id', ['not_null', 'unique'])}
UNION ALL {_tests('fact_orders', 'order_id', ['not_null', 'unique'])}"""

QUANTITY_QUARTILES_SQL = f"""{ORDERS_CTES}
SELECT quantile_cont(CAST(quantity AS DOUBLE), 0.25) AS q1,
       quantile_cont(CAST(quantity AS DOUBLE), 0.75) AS q3
FROM fact_orders"""

ORDER_TOTAL_OUTLIERS_SQL = f"""{ORDERS_CTES},
q AS (SELECT quantile_cont(CAST(total_amount AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(total_amount AS DOUBLE), 0.75) AS q3 FROM fact_orders)
SELECT order_id, total_amount, q1, q3 FROM fact_orders, q
WHERE total_amount NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)"""

PRODUCT_TOTAL_STATS_SQL = f"""{ORDERS_CTES}
SELECT product_id, avg(CAST(total_amount AS DOUBLE)) AS mean_amt,
       stddev_samp(CAST(total_amount AS DOUBLE)) AS std_amt
FROM fact_orders GROUP BY product_id"""

_FK_BODY = """fk AS (
  SELECT 'missing_customer' AS issue, f.order_id FROM fact_orders f
  WHERE NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = f.customer_id)
  UNION ALL
  SELECT 'missing_product' AS issue, f.order_id FROM fact_orders f
  WHERE NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_id = f.product_id))"""

KEY_BREAKS_SQL = f"{STAR_CTES},\n{_FK_BODY}\nSELECT * FROM fk"

REQUIRED_VALUE_VIOLATIONS_SQL = f"""{STAR_CTES}
SELECT 'dim_customers' AS table_name, 'not_null:first_name' AS constraint_name, customer_id AS row_key FROM dim_customers WHERE first_name IS NULL
UNION ALL SELECT 'dim_customers', 'not_null:last_name', customer_id FROM dim_customers WHERE last_name IS NULL
UNION ALL SELECT 'dim_customers', 'not_null:email', customer_id FROM dim_customers WHERE email IS NULL
UNION ALL SELECT 'dim_products', 'not_null:product_name', product_id FROM dim_products WHERE product_name IS NULL
UNION ALL SELECT 'dim_products', 'not_null:unit_price', product_id FROM dim_products WHERE unit_price IS NULL
UNION ALL SELECT 'dim_date', 'not_null:calendar_date', date_id FROM dim_date WHERE calendar_date IS NULL
UNION ALL SELECT 'fact_orders', 'not_null:customer_id', order_id FROM fact_orders WHERE customer_id IS NULL
UNION ALL SELECT 'fact_orders', 'not_null:product_id', order_id FROM fact_orders WHERE product_id IS NULL
UNION ALL SELECT 'fact_orders', 'not_null:date_id', order_id FROM fact_orders WHERE date_id IS NULL
UNION ALL SELECT 'fact_orders', 'not_null:quantity', order_id FROM fact_orders WHERE quantity IS NULL
UNION ALL SELECT 'fact_orders', 'not_null:unit_price', order_id FROM fact_orders WHERE unit_price IS NULL
UNION ALL SELECT 'fact_orders', 'not_null:total_amount', order_id FROM fact_orders WHERE total_amount IS NULL"""


def _repeats(table: str, column: str, constraint: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{constraint}' AS constraint_name, "
        f"CAST({column} AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS n "
        f"FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1"
    )


REPEATED_KEY_VIOLATIONS_SQL = f"""{STAR_CTES}
{_repeats('dim_customers', 'customer_id', 'primary_key')}
UNION ALL {_repeats('dim_customers', 'email', 'unique_email')}
UNION ALL {_repeats('dim_products', 'product_id', 'primary_key')}
UNION ALL {_repeats('dim_date', 'date_id', 'primary_key')}
UNION ALL {_repeats('fact_orders', 'order_id', 'primary_key')}"""

ROW_CHECK_VIOLATIONS_SQL = f"""{ORDERS_CTES}
SELECT order_id, 'quantity_positive' AS constraint_name FROM fact_orders WHERE quantity <= 0
UNION ALL SELECT order_id, 'price_non_negative' FROM fact_orders WHERE unit_price < 0
UNION ALL SELECT order_id, 'total_matches' FROM fact_orders WHERE total_amount <> quantity * unit_price"""

FOREIGN_KEY_VIOLATIONS_SQL = f"""{STAR_CTES}
SELECT order_id, 'fk_customer' AS constraint_name, customer_id AS key_value FROM fact_orders f
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = f.customer_id)
UNION ALL SELECT order_id, 'fk_product', product_id FROM fact_orders f
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_id = f.product_id)
UNION ALL SELECT order_id, 'fk_date', date_id FROM fact_orders f
WHERE date_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_id = f.date_id)"""

CALENDAR_PROBLEMS_SQL = f"""WITH {DIM_DATE_CTE},
complete AS (
  SELECT CAST(d AS DATE) AS calendar_date, year(d) AS year, month(d) AS month, day(d) AS day,
         dayname(d) AS day_of_week, dayofweek(d) IN (0, 6) AS is_weekend
  FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d))
SELECT DISTINCT calendar_date, problem FROM (
  SELECT c.calendar_date, 'missing' AS problem FROM complete c
  WHERE NOT EXISTS (SELECT 1 FROM dim_date l WHERE l.calendar_date = c.calendar_date)
  UNION ALL
  SELECT calendar_date, 'repeated' FROM dim_date GROUP BY calendar_date HAVING count(*) > 1
  UNION ALL
  SELECT l.calendar_date, 'mismatch' FROM dim_date l JOIN complete c ON c.calendar_date = l.calendar_date
  WHERE l.year IS DISTINCT FROM c.year OR l.month IS DISTINCT FROM c.month OR l.day IS DISTINCT FROM c.day
     OR l.day_of_week IS DISTINCT FROM c.day_of_week OR l.is_weekend IS DISTINCT FROM c.is_weekend
  UNION ALL
  SELECT calendar_date, 'out_of_range' FROM dim_date
  WHERE calendar_date < DATE '2023-01-01' OR calendar_date > DATE '2025-12-31')"""

SOURCE_FRESHNESS_SQL = """WITH newest AS (
  SELECT 'raw_orders' AS source_table, max(ingested_at) AS newest FROM raw_orders
  UNION ALL SELECT 'click_messages', max(received_at) FROM click_messages
  UNION ALL SELECT 'support_tickets', max(synced_at) FROM support_tickets),
aged AS (
  SELECT source_table, CAST(newest AS TIMESTAMP) AS newest,
         CAST(floor((epoch_us(TIMESTAMP '2025-10-01 00:00:00') - epoch_us(newest)) / 1000000) AS BIGINT)
           AS age_seconds
  FROM newest)
SELECT source_table, newest, age_seconds,
       CASE WHEN newest IS NULL OR age_seconds > 259200 THEN 'error'
            WHEN age_seconds > 86400 THEN 'warn' ELSE 'pass' END AS status
FROM aged"""

_CLICKS_CTE = """parsed AS (
  SELECT message_id, CAST(received_at AS TIMESTAMP) AS received_at,
         CASE WHEN json_valid(payload) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT'
              THEN payload END AS payload
  FROM click_messages),
clicks AS (
  SELECT message_id, received_at,
         json_extract_string(payload, '$.event_id') AS event_id,
         CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.user_id')), '-?[0-9]+')
              THEN TRY_CAST(trim(json_extract_string(payload, '$.user_id')) AS BIGINT) END AS user_id,
         json_extract_string(payload, '$.anonymous_id') AS anonymous_id,
         TRY_CAST(trim(json_extract_string(payload, '$.ts')) AS TIMESTAMPTZ) AS ts,
         json_extract_string(payload, '$.event_type') AS event_type,
         json_extract_string(payload, '$.page') AS page,
         CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.product_id')), '-?[0-9]+')
              THEN TRY_CAST(trim(json_extract_string(payload, '$.product_id')) AS BIGINT) END AS product_id,
         CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.order_id')), '-?[0-9]+')
              THEN TRY_CAST(trim(json_extract_string(payload, '$.order_id')) AS BIGINT) END AS order_id,
         json_extract_string(payload, '$.device') AS device
  FROM parsed WHERE payload IS NOT NULL),
deduped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, message_id) AS rn
    FROM clicks WHERE event_id IS NOT NULL) WHERE rn = 1
  UNION ALL SELECT * FROM clicks WHERE event_id IS NULL)"""

LANDED_CLICKS_SQL = f"WITH {_CLICKS_CTE} SELECT * FROM clicks"
DEDUPED_CLICKS_SQL = f"WITH {_CLICKS_CTE} SELECT * FROM deduped"

VISITOR_SESSIONS_SQL = f"""WITH {_CLICKS_CTE},
ev AS (
  SELECT user_id, CASE WHEN user_id IS NULL THEN anonymous_id END AS anonymous_id, ts
  FROM deduped WHERE ts IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS starts
  FROM ev WINDOW w AS (PARTITION BY user_id, anonymous_id ORDER BY ts)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id, anonymous_id ORDER BY ts
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM marked)
SELECT user_id, anonymous_id, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end,
       CAST(count(*) AS BIGINT) AS events
FROM numbered GROUP BY user_id, anonymous_id, sid"""

BUILD_TEST_RESULTS_SQL = COLUMN_TEST_RESULTS_SQL
STAGED_ORDERS_VIEW_SQL = STAGED_ORDERS_SQL
PARSED_MEASURES_SQL = f"""SELECT order_id, source_file, {_whole('quantity')} AS quantity,
       {_money('unit_price', 10, 2)} AS unit_price, {_money('total_amount', 12, 2)} AS total_amount
FROM raw_orders"""

PARSED_CREATED_AT_SQL = f"""SELECT order_id, source_file, created_at AS created_at_text,
       {_timestamp('created_at')} AS created_at
FROM raw_orders"""

NORMALIZED_NAMES_SQL = f"""SELECT customer_id, {_title(_trim('first_name'))} AS first_name,
       {_title(_trim('last_name'))} AS last_name, lower({_trim('email')}) AS email
FROM raw_customers"""

LATEST_ORDER_VERSIONS_SQL = """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, source_file DESC) AS rn
  FROM raw_orders) WHERE rn = 1"""

LATEST_TICKET_VERSIONS_SQL = """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC, synced_at DESC, status DESC) AS rn
  FROM support_tickets) WHERE rn = 1"""
