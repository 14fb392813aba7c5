"""Reference SQL, in DuckDB's dialect, for the lake flow's tables and the reports built on them.

Each constant states one table's result over views named after the raw tables (``shop_orders``,
``reader_accounts``, ``articles``). Tests run them in DuckDB and compare with the Spark jobs.
Sums of doubles are compared with a relative tolerance, since their rounding depends on order.
"""

GATED_ORDERS_SQL = """
SELECT * FROM (SELECT DISTINCT order_id, customer_id, product_id, amount, quantity, order_date,
                               status, channel FROM shop_orders) o
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND amount IS NOT NULL
"""

GATED_CUSTOMERS_SQL = """
SELECT * FROM (SELECT DISTINCT id, name, email, segment, created_at FROM reader_accounts
               WHERE active) c
WHERE id IS NOT NULL AND email IS NOT NULL
"""

# The lake fact rows without audit columns, as a CTE named facts.
FACTS_CTE = f"""
facts AS (
  SELECT o.customer_id, o.order_id, o.product_id, o.amount, o.quantity, o.order_date, o.status,
         lower(trim(o.channel)) AS channel,
         CASE WHEN o.amount < 50 THEN 'klein' WHEN o.amount < 200 THEN 'mittel'
              WHEN o.amount < 1000 THEN 'groß' ELSE 'enterprise' END AS amount_category,
         CAST(year(o.order_date) AS INT) AS order_year,
         CAST(month(o.order_date) AS INT) AS order_month,
         CAST(day(o.order_date) AS INT) AS order_day,
         CAST(weekofyear(o.order_date) AS INT) AS order_week,
         c.segment AS customer_segment, c.name AS customer_name
  FROM ({GATED_ORDERS_SQL}) o LEFT JOIN ({GATED_CUSTOMERS_SQL}) c ON o.customer_id = c.id
  WHERE o.amount > 0 AND NOT isnan(o.amount))
"""

LAKE_FACT_ORDERS_SQL = f"WITH {FACTS_CTE} SELECT * FROM facts"

ORDERS_QUALITY_GATE_SQL = GATED_ORDERS_SQL

DAILY_REVENUE_BY_SEGMENT_SQL = f"""
WITH {FACTS_CTE}
SELECT order_year, order_month, order_day, order_week, channel, customer_segment, amount_category,
       sum(amount) AS total_revenue, count(order_id) AS order_count, avg(amount) AS avg_order_value,
       count(DISTINCT customer_id) AS unique_customers,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold
FROM facts GROUP BY ALL
"""

LAKE_DIM_CUSTOMERS_SQL = f"""
SELECT *, CASE WHEN days_since_registration < 90 THEN 'neu'
               WHEN days_since_registration < 365 THEN 'aktiv' ELSE 'bestandskunde' END AS customer_tier
FROM (SELECT id, name, email, segment, created_at,
             coalesce(regexp_extract(email, '@(.+)$', 1), '') AS email_domain,
             CAST(DATE '2024-01-15' - CAST(created_at AS DATE) AS INT) AS days_since_registration
      FROM ({GATED_CUSTOMERS_SQL}) g) d
"""

GATED_ARTICLES_SQL = """
SELECT * FROM (SELECT DISTINCT article_id, title, category, published_at, views, author_id
               FROM articles) a
WHERE article_id IS NOT NULL
"""

ARTICLE_PERFORMANCE_SQL = f"""
SELECT *,
  CAST(sum(views) OVER (PARTITION BY category
       ORDER BY published_at ASC NULLS FIRST, article_id ASC NULLS FIRST, views ASC NULLS FIRST,
                title ASC NULLS FIRST, author_id ASC NULLS FIRST
       ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS views_7d_rolling,
  CAST(dense_rank() OVER (PARTITION BY category, CAST(published_at AS DATE)
       ORDER BY views DESC NULLS LAST) AS INT) AS rank_in_category
FROM ({GATED_ARTICLES_SQL}) a
"""

ARTICLE_VIEWS_ROLLING_DAYS_SQL = f"""
WITH a AS ({GATED_ARTICLES_SQL}),
d AS (SELECT category, CAST(published_at AS DATE) AS day, sum(views) AS s FROM a GROUP BY ALL)
SELECT a.*, (SELECT CAST(sum(d.s) AS BIGINT) FROM d
             WHERE d.category IS NOT DISTINCT FROM a.category
               AND ((CAST(a.published_at AS DATE) IS NULL AND d.day IS NULL)
                    OR (d.day BETWEEN CAST(a.published_at AS DATE) - 6 AND CAST(a.published_at AS DATE))))
       AS views_7d
FROM a
"""

MONTHLY_REVENUE_BY_CHANNEL_SQL = f"""
WITH {FACTS_CTE}
SELECT order_year, order_month, channel, sum(amount) AS revenue, count(*) AS order_rows,
       count(DISTINCT customer_id) AS customers
FROM facts GROUP BY ALL
"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""
WITH {FACTS_CTE}
SELECT customer_id, count(DISTINCT order_id) AS distinct_orders, count(*) AS order_rows,
       sum(amount) AS revenue, avg(amount) AS avg_amount, min(order_date) AS first_order_at,
       max(order_date) AS last_order_at, count(DISTINCT channel) AS channels
FROM facts GROUP BY ALL
"""

TOP_CUSTOMERS_BY_SEGMENT_SQL = f"""
WITH {FACTS_CTE},
r AS (SELECT customer_segment, customer_id,
             CAST(sum(CAST(amount AS DECIMAL(38, 6))) AS DOUBLE) AS revenue FROM facts GROUP BY ALL)
SELECT customer_segment, rank_no, customer_id, revenue FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY customer_segment
                 ORDER BY revenue DESC, customer_id ASC) AS INT) AS rank_no FROM r) t
WHERE rank_no <= 10
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {FACTS_CTE},
m AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month
      FROM facts WHERE order_date IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY ALL),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY ALL)
SELECT c.cohort_month,
       CAST((year(m.month) * 12 + month(m.month)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INT) AS month_offset,
       count(*) AS customers, any_value(s.cohort_size) AS cohort_size
FROM m JOIN c USING (customer_id) JOIN s USING (cohort_month)
GROUP BY 1, 2
"""

BAND_CHANNEL_MATRIX_SQL = f"""
WITH {FACTS_CTE}
SELECT channel, count(*) FILTER (WHERE amount_category = 'klein') AS klein,
       count(*) FILTER (WHERE amount_category = 'mittel') AS mittel,
       count(*) FILTER (WHERE amount_category = 'groß') AS gross,
       count(*) FILTER (WHERE amount_category = 'enterprise') AS enterprise,
       count(*) AS total_rows
FROM facts GROUP BY ALL
"""

PRODUCT_REVENUE_RANKING_SQL = f"""
WITH {FACTS_CTE},
p AS (SELECT product_id, CAST(sum(CAST(amount AS DECIMAL(38, 6))) AS DOUBLE) AS revenue,
             CAST(sum(quantity) AS BIGINT) AS units,
             count(*) AS order_rows FROM facts GROUP BY ALL)
SELECT *, CAST(dense_rank() OVER (ORDER BY revenue DESC) AS INT) AS revenue_rank FROM p
"""

AUTHOR_PERFORMANCE_SQL = """
WITH a AS (SELECT author_id, article_id, max(views) AS views FROM articles
           WHERE article_id IS NOT NULL AND author_id IS NOT NULL GROUP BY ALL)
SELECT author_id, count(*) AS articles, CAST(sum(views) AS BIGINT) AS total_views,
       arg_min(article_id, (-CAST(views AS BIGINT), article_id)) FILTER (WHERE views IS NOT NULL)
         AS top_article_id
FROM a GROUP BY ALL
"""

CUSTOMER_TIER_DISTRIBUTION_SQL = f"""
SELECT customer_tier, lower(trim(segment)) AS segment, count(*) AS dim_rows,
       count(DISTINCT id) AS customers, count(*) FILTER (WHERE created_at IS NULL) AS no_registration
FROM ({LAKE_DIM_CUSTOMERS_SQL}) d GROUP BY ALL
"""

CHANNEL_VALUE_PROFILE_SQL = """
SELECT channel AS raw_channel, lower(trim(channel)) AS normalized, count(*) AS order_rows,
       count(*) / (SELECT count(*) FROM shop_orders) AS share
FROM shop_orders GROUP BY ALL
"""

REVENUE_RECONCILIATION_SQL = f"""
WITH {FACTS_CTE},
f AS (SELECT order_year, order_month, order_day, sum(amount) AS fact_revenue, count(*) AS fact_rows
      FROM facts GROUP BY ALL)
SELECT order_year, order_month, order_day, fact_revenue, fact_revenue AS agg_revenue, fact_rows,
       fact_rows AS agg_order_count, true AS matches
FROM f
"""

ORPHAN_ORDERS_SQL = f"""
SELECT customer_id, count(*) AS order_rows, sum(amount) FILTER (WHERE NOT isnan(amount)) AS amount_total
FROM ({GATED_ORDERS_SQL}) o
WHERE customer_id NOT IN (SELECT id FROM reader_accounts)
GROUP BY ALL
"""

CUSTOMER_KEY_CHECK_SQL = """
WITH d AS (SELECT id, name, email, segment, created_at, active, updated_at, count(*) AS copies
           FROM reader_accounts GROUP BY ALL)
SELECT id, CAST(sum(copies) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       CAST(coalesce(sum(copies) FILTER (WHERE active), 0) AS BIGINT) AS active_rows,
       min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at
FROM d GROUP BY id HAVING count(*) >= 2
"""

BATCH_HEALTH_SQL = """
WITH f AS (SELECT order_id, min(batch_date) AS first_batch FROM shop_orders
           WHERE order_id IS NOT NULL GROUP BY ALL)
SELECT batch_date, count(*) AS batch_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders s2
                                         WHERE s2.batch_date = s.batch_date)) AS duplicate_rows,
       count(*) FILTER (WHERE batch_date - CAST(order_date AS DATE) >= 1) AS late_rows,
       CAST(max(batch_date - CAST(order_date AS DATE)) AS INT) AS max_lateness_days,
       count(*) FILTER (WHERE order_date IS NULL) AS no_date_rows,
       count(*) FILTER (WHERE batch_date > f.first_batch) AS redelivered_rows
FROM shop_orders s LEFT JOIN f USING (order_id)
GROUP BY batch_date
"""

TOP_ARTICLES_PER_CATEGORY_DAY_SQL = f"""
SELECT category, pub_date, rank_in_day, article_id, title, views FROM (
  SELECT *, CAST(published_at AS DATE) AS pub_date,
         CAST(dense_rank() OVER (PARTITION BY category, CAST(published_at AS DATE)
                                 ORDER BY views DESC) AS INT) AS rank_in_day
  FROM ({GATED_ARTICLES_SQL}) a WHERE views IS NOT NULL AND published_at IS NOT NULL) t
WHERE rank_in_day <= 3
"""

QUALITY_REPORT_SQL = """
WITH inputs AS (
  SELECT 'orders' AS table_name, rows_in, distinct_rows, n1, n2, n3, rows_out FROM (
    SELECT (SELECT count(*) FROM shop_orders) AS rows_in, count(*) AS distinct_rows,
           count(*) FILTER (WHERE order_id IS NULL) AS n1,
           count(*) FILTER (WHERE order_id IS NOT NULL AND customer_id IS NULL) AS n2,
           count(*) FILTER (WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND amount IS NULL) AS n3,
           count(*) FILTER (WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND amount IS NOT NULL) AS rows_out
    FROM (SELECT DISTINCT order_id, customer_id, product_id, amount, quantity, order_date, status, channel
          FROM shop_orders)))
SELECT table_name, 'rows_in' AS check_name, rows_in AS row_count FROM inputs
UNION ALL SELECT table_name, 'duplicates', rows_in - distinct_rows FROM inputs
UNION ALL SELECT table_name, 'null_order_id', n1 FROM inputs
UNION ALL SELECT table_name, 'null_customer_id', n2 FROM inputs
UNION ALL SELECT table_name, 'null_amount', n3 FROM inputs
UNION ALL SELECT table_name, 'rows_out', rows_out FROM inputs
UNION ALL
SELECT 'customers', 'rows_in', count(*) FROM reader_accounts WHERE active
UNION ALL
SELECT 'customers', 'duplicates', (SELECT count(*) FROM reader_accounts WHERE active)
       - (SELECT count(*) FROM (SELECT DISTINCT id, name, email, segment, created_at FROM reader_accounts WHERE active))
UNION ALL
SELECT 'customers', 'null_id', count(*) FROM (SELECT DISTINCT id, name, email, segment, created_at
                                               FROM reader_accounts WHERE active) WHERE id IS NULL
UNION ALL
SELECT 'customers', 'null_email', count(*) FROM (SELECT DISTINCT id, name, email, segment, created_at
                                                  FROM reader_accounts WHERE active) WHERE id IS NOT NULL AND email IS NULL
UNION ALL
SELECT 'customers', 'rows_out', count(*) FROM (SELECT DISTINCT id, name, email, segment, created_at
                                                FROM reader_accounts WHERE active) WHERE id IS NOT NULL AND email IS NOT NULL
UNION ALL SELECT 'articles', 'rows_in', count(*) FROM articles
UNION ALL SELECT 'articles', 'duplicates', (SELECT count(*) FROM articles) - (SELECT count(*) FROM (SELECT DISTINCT * FROM articles))
UNION ALL SELECT 'articles', 'null_article_id', count(*) FROM (SELECT DISTINCT * FROM articles) WHERE article_id IS NULL
UNION ALL SELECT 'articles', 'rows_out', count(*) FROM (SELECT DISTINCT * FROM articles) WHERE article_id IS NOT NULL
"""

ORDER_LATEST_VERSION_SQL = """
WITH d AS (SELECT DISTINCT * FROM shop_orders WHERE order_id IS NOT NULL),
v AS (SELECT order_id, count(*) AS versions FROM d GROUP BY ALL),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY batch_date DESC,
        status ASC NULLS FIRST, channel ASC NULLS FIRST, customer_id ASC NULLS FIRST,
        product_id ASC NULLS FIRST, amount ASC NULLS FIRST, quantity ASC NULLS FIRST,
        order_date ASC NULLS FIRST) AS rn FROM d) WHERE rn = 1)
SELECT order_id, customer_id, product_id, amount, quantity, order_date, status, channel,
       batch_date, versions
FROM l JOIN v USING (order_id)
"""

CURRENT_CUSTOMERS_CTE = """
cur AS (SELECT id, name, email, segment, created_at, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
            email ASC NULLS FIRST, segment ASC NULLS FIRST, name ASC NULLS FIRST,
            created_at ASC NULLS FIRST, active ASC NULLS FIRST) AS rn
  FROM reader_accounts) WHERE rn = 1 AND active)
"""

CUSTOMER_DIM_UPSERT_SQL = f"WITH {CURRENT_CUSTOMERS_CTE} SELECT * FROM cur"

CANCELLATION_RATES_SQL = f"""
WITH l AS ({ORDER_LATEST_VERSION_SQL}),
n AS (SELECT date_trunc('month', order_date)::DATE AS month, lower(trim(channel)) AS channel,
             lower(trim(status)) AS status FROM l WHERE order_date IS NOT NULL)
SELECT month, channel, count(*) AS orders, count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE status = 'refunded') AS refunded,
       (count(*) FILTER (WHERE status = 'cancelled') + count(*) FILTER (WHERE status = 'refunded'))
         / count(*) AS cancel_share
FROM n GROUP BY ALL
"""

EMAIL_DOMAIN_DISTRIBUTION_SQL = f"""
WITH {CURRENT_CUSTOMERS_CTE}
SELECT lower(trim(regexp_extract(email, '@(.+)$', 1))) AS domain,
       count(DISTINCT id) AS customers,
       count(DISTINCT id) FILTER (WHERE lower(trim(segment)) = 'premium') AS premium
FROM cur GROUP BY ALL
"""

INACTIVE_CUSTOMERS_SQL = f"""
WITH {CURRENT_CUSTOMERS_CTE}, {FACTS_CTE},
s AS (SELECT customer_id AS id, max(order_date) AS last_order_at, count(*) AS orders_before,
             count(*) FILTER (WHERE order_date >= TIMESTAMP '2025-01-01' - INTERVAL 90 DAY) AS recent
      FROM facts WHERE order_date < TIMESTAMP '2025-01-01' GROUP BY ALL)
SELECT DISTINCT cur.id, s.last_order_at, coalesce(s.orders_before, 0) AS orders_before
FROM cur LEFT JOIN s USING (id) WHERE coalesce(s.recent, 0) = 0
"""

BASIC_CUSTOMER_DIM_SQL = """
SELECT * FROM (SELECT DISTINCT id, name, email, created_at FROM reader_accounts WHERE active) c
WHERE (id IS NOT NULL)::INT + (name IS NOT NULL)::INT + (email IS NOT NULL)::INT
      + (created_at IS NOT NULL)::INT >= 2
"""

AMOUNT_OUTLIERS_SQL = f"""
WITH {FACTS_CTE},
m AS (SELECT customer_id, median(amount) AS m FROM facts GROUP BY ALL HAVING count(*) >= 5),
d AS (SELECT f.customer_id, median(abs(f.amount - m.m)) AS d FROM facts f JOIN m USING (customer_id)
      GROUP BY ALL)
SELECT f.customer_id, f.order_id, f.amount, m.m AS median_amount, d.d AS mad,
       abs(f.amount - m.m) / (1.4826 * d.d) AS score
FROM facts f JOIN m USING (customer_id) JOIN d USING (customer_id)
WHERE d.d > 0 AND abs(f.amount - m.m) > 5 * 1.4826 * d.d
"""

API_REQUEST_OUTCOMES_SQL = """
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id
             ORDER BY attempt DESC, requested_at DESC, response_id DESC) AS rn FROM api_responses)
           WHERE rn = 1)
SELECT a.request_id, min(a.endpoint) AS endpoint, min(a.request_params) AS request_params,
       CAST(count(*) AS INT) AS attempts, min(a.requested_at) AS first_requested_at,
       max(a.requested_at) AS last_requested_at, any_value(l.status_code) AS final_status,
       coalesce(any_value(l.status_code BETWEEN 200 AND 299 AND json_valid(l.body)), false) AS ok
FROM api_responses a JOIN l USING (request_id)
GROUP BY a.request_id
"""

API_BAD_BODIES_SQL = """
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id
             ORDER BY attempt DESC, requested_at DESC, response_id DESC) AS rn FROM api_responses)
           WHERE rn = 1 AND status_code = 200),
c AS (SELECT *, CASE WHEN body IS NULL OR NOT json_valid(body) THEN 'unparseable'
                     WHEN json_type(body) = 'OBJECT' AND json_exists(body, '$.data')
                          AND json_type(body, '$.data') = 'NULL' THEN 'data_null'
                     WHEN json_type(body) NOT IN ('OBJECT', 'ARRAY') THEN 'not_records' END AS reason
      FROM l)
SELECT response_id, request_id, endpoint, reason, body FROM c WHERE reason IS NOT NULL
"""

ACTIVE_CUSTOMERS_SQL = "SELECT id, name, email, created_at FROM reader_accounts WHERE active"

INCREMENTAL_CUSTOMER_EXTRACT_SQL = """
SELECT id, name, email, segment, created_at FROM reader_accounts
WHERE active AND updated_at >= TIMESTAMP '2024-01-15 00:00:00'
"""

# Facts of every raw batch, each batch gated on its own, stamped with its date.
BATCH_FACTS_CTE = f"""
bfacts AS (
  SELECT o.customer_id, o.order_id, o.product_id, o.amount, o.quantity, o.order_date, o.status,
         lower(trim(o.channel)) AS channel,
         CASE WHEN o.amount < 50 THEN 'klein' WHEN o.amount < 200 THEN 'mittel'
              WHEN o.amount < 1000 THEN 'groß' ELSE 'enterprise' END AS amount_category,
         CAST(year(o.order_date) AS INT) AS order_year, CAST(month(o.order_date) AS INT) AS order_month,
         CAST(day(o.order_date) AS INT) AS order_day, CAST(weekofyear(o.order_date) AS INT) AS order_week,
         c.segment AS customer_segment, c.name AS customer_name,
         strftime(o.batch_date, '%Y-%m-%d') AS etl_run_date
  FROM (SELECT DISTINCT order_id, customer_id, product_id, amount, quantity, order_date, status,
                        channel, batch_date FROM shop_orders) o
  LEFT JOIN ({GATED_CUSTOMERS_SQL}) c ON o.customer_id = c.id
  WHERE o.order_id IS NOT NULL AND o.customer_id IS NOT NULL AND o.amount IS NOT NULL
    AND o.amount > 0 AND NOT isnan(o.amount))
"""

FACT_ORDERS_IDEMPOTENT_APPEND_SQL = f"WITH {BATCH_FACTS_CTE} SELECT * FROM bfacts"

REVENUE_INCREMENTAL_REFRESH_SQL = f"""
WITH {BATCH_FACTS_CTE}
SELECT order_year, order_month, order_day, order_week, channel, customer_segment, amount_category,
       sum(amount) AS total_revenue, count(order_id) AS order_count, avg(amount) AS avg_order_value,
       count(DISTINCT customer_id) AS unique_customers, CAST(sum(quantity) AS BIGINT) AS total_units_sold
FROM bfacts GROUP BY ALL
"""

LAKE_BACKFILL_SQL = f"""
WITH {BATCH_FACTS_CTE},
d AS (SELECT DISTINCT batch_date FROM shop_orders)
SELECT d.batch_date AS run_date, count(f.order_id) AS fact_rows, sum(f.amount) AS revenue
FROM d LEFT JOIN bfacts f ON f.etl_run_date = strftime(d.batch_date, '%Y-%m-%d')
GROUP BY d.batch_date
"""

# Row counts of the four lake tables for run date 2024-01-15.
LAKE_TRANSFORM_RUN_SQL = f"""
WITH {BATCH_FACTS_CTE}, day AS (SELECT * FROM bfacts WHERE etl_run_date = '2024-01-15')
SELECT 'fact_orders' AS tabelle, (SELECT count(*) FROM day) AS zeilen
UNION ALL SELECT 'dim_customers', (SELECT count(*) FROM ({GATED_CUSTOMERS_SQL}))
UNION ALL SELECT 'agg_daily_revenue', (SELECT count(*) FROM (SELECT DISTINCT order_year, order_month,
          order_day, order_week, channel, customer_segment, amount_category FROM day))
UNION ALL SELECT 'agg_article_performance', (SELECT count(*) FROM ({GATED_ARTICLES_SQL}))
"""

PUBLISH_TO_WAREHOUSE_SQL = f"""
SELECT tabelle AS table_name,
       CASE WHEN tabelle LIKE '%dim\\_%' ESCAPE '\\' OR tabelle LIKE '%agg\\_%' ESCAPE '\\'
            THEN 'replace' ELSE 'append' END AS load_mode, zeilen AS rows_after
FROM ({LAKE_TRANSFORM_RUN_SQL})
"""

STREAM_FACT_ORDERS_SQL = LAKE_FACT_ORDERS_SQL

STREAM_DAILY_REVENUE_SQL = f"""
WITH {FACTS_CTE}
SELECT CAST(order_date AS DATE) AS order_day_date, channel, amount_category, sum(amount) AS revenue,
       count(*) AS order_rows, count(DISTINCT customer_id) AS customers
FROM facts GROUP BY ALL
"""

STREAM_ORDER_FIRST_SEEN_SQL = """
SELECT order_id, customer_id, product_id, amount, quantity, order_date, status, channel, batch_date
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY batch_date ASC,
        status ASC NULLS FIRST, channel ASC NULLS FIRST, customer_id ASC NULLS FIRST,
        product_id ASC NULLS FIRST, amount ASC NULLS FIRST, quantity ASC NULLS FIRST,
        order_date ASC NULLS FIRST) AS rn
      FROM shop_orders WHERE order_id IS NOT NULL)
WHERE rn = 1
"""

STREAM_ORDER_UPSERT_SQL = ORDER_LATEST_VERSION_SQL

STREAM_CUSTOMER_CHANGES_SQL = CUSTOMER_DIM_UPSERT_SQL

STREAM_ARTICLE_VIEWS_SQL = """
SELECT article_id, max(views) AS views, count(*) AS deliveries FROM articles
WHERE article_id IS NOT NULL GROUP BY ALL
"""

CUSTOMER_HISTORY_SQL = """
WITH v AS (SELECT id, name, email, segment, created_at, active, updated_at AS valid_from FROM (
  SELECT *, row_number() OVER (PARTITION BY id, updated_at ORDER BY email NULLS FIRST, segment NULLS FIRST,
         name NULLS FIRST, created_at NULLS FIRST, active NULLS FIRST) AS rn
  FROM reader_accounts WHERE updated_at IS NOT NULL) WHERE rn = 1)
SELECT *, lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY id ORDER BY valid_from)
"""

REVENUE_BY_SEGMENT_AT_ORDER_SQL = f"""
WITH h AS ({CUSTOMER_HISTORY_SQL}),
f AS (SELECT id, min(valid_from) AS first_from FROM h GROUP BY id),
o AS (SELECT * FROM ({GATED_ORDERS_SQL}) WHERE amount > 0 AND NOT isnan(amount) AND order_date IS NOT NULL)
SELECT date_trunc('month', o.order_date)::DATE AS month, lower(trim(h.segment)) AS segment,
       sum(o.amount) AS revenue, count(*) AS order_rows, count(DISTINCT o.customer_id) AS customers
FROM o LEFT JOIN f ON f.id = o.customer_id
       LEFT JOIN h ON h.id = o.customer_id AND h.valid_from <= greatest(o.order_date, f.first_from)
                  AND (h.valid_to IS NULL OR h.valid_to > greatest(o.order_date, f.first_from))
GROUP BY ALL
"""

# Builds the orders as of the end of every day anew.
REVENUE_RESTATEMENT_SQL = """
WITH days AS (SELECT DISTINCT CAST(order_date AS DATE) AS order_day FROM shop_orders WHERE order_date IS NOT NULL),
ends AS (SELECT order_day, order_day AS as_of, 'first' AS report FROM days
         UNION ALL SELECT NULL, (SELECT max(batch_date) FROM shop_orders), 'final'),
winners AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, batch_date ORDER BY status NULLS FIRST,
         channel NULLS FIRST, customer_id NULLS FIRST, product_id NULLS FIRST, amount NULLS FIRST, quantity NULLS FIRST,
         order_date NULLS FIRST) AS rn FROM shop_orders WHERE order_id IS NOT NULL) WHERE rn = 1),
states AS (SELECT e.order_day AS reported, e.report, w.* FROM ends e JOIN winners w ON w.batch_date <= e.as_of
           QUALIFY row_number() OVER (PARTITION BY e.report, e.order_day, w.order_id ORDER BY w.batch_date DESC) = 1),
counted AS (SELECT CAST(order_date AS DATE) AS order_day, report, amount FROM states
            WHERE order_date IS NOT NULL AND amount > 0 AND NOT isnan(amount)
              AND coalesce(lower(trim(status)), '') NOT IN ('cancelled', 'refunded')
              AND (report = 'final' OR CAST(order_date AS DATE) = reported))
SELECT order_day, count(*) FILTER (report = 'first') AS first_orders,
       coalesce(sum(amount) FILTER (report = 'first'), 0) AS first_revenue,
       count(*) FILTER (report = 'final') AS final_orders,
       coalesce(sum(amount) FILTER (report = 'final'), 0) AS final_revenue
FROM counted GROUP BY order_day
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {FACTS_CTE},
b AS (SELECT DISTINCT customer_id, product_id FROM facts WHERE product_id IS NOT NULL),
p AS (SELECT x.product_id, y.product_id AS also_bought_id, count(*) AS customers_both
      FROM b x JOIN b y USING (customer_id) WHERE x.product_id <> y.product_id GROUP BY ALL)
SELECT p.product_id, CAST(row_number() OVER (PARTITION BY p.product_id ORDER BY customers_both DESC, also_bought_id) AS INT) AS rank_no,
       also_bought_id, customers_both, c.customers
FROM p JOIN (SELECT product_id, count(*) AS customers FROM b GROUP BY ALL) c USING (product_id)
QUALIFY rank_no <= 5
"""

READER_ERASURE_SQL = f"""
WITH {FACTS_CTE}, gone AS (SELECT DISTINCT lower(trim(id)) AS id FROM reader_accounts WHERE NOT active)
SELECT CASE WHEN g.id IS NULL THEN f.customer_id END AS customer_id, f.* EXCLUDE (customer_id, customer_name),
       CASE WHEN g.id IS NULL THEN f.customer_name END AS customer_name
FROM facts f LEFT JOIN gone g ON lower(trim(f.customer_id)) = g.id
"""

MONTHLY_FACT_ARCHIVE_SQL = f"""
WITH {FACTS_CTE}
SELECT CASE WHEN order_date IS NULL THEN 'fact_orders_undated' ELSE strftime(order_date, 'fact_orders_%Y_%m') END AS table_name,
       count(*) AS rows_archived, sum(amount) AS revenue, true AS rerun_refused
FROM facts GROUP BY ALL
"""

CORRECTED_BATCH_FACTS_SQL = f"""
WITH {BATCH_FACTS_CTE}
SELECT * FROM bfacts WHERE coalesce(lower(trim(status)), '') <> 'cancelled'
"""

# The state of each order after every batch that holds it, as a CTE named winners.
ORDER_STATES_CTE = """
winners AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, batch_date ORDER BY status NULLS FIRST,
         channel NULLS FIRST, customer_id NULLS FIRST, product_id NULLS FIRST, amount NULLS FIRST, quantity NULLS FIRST,
         order_date NULLS FIRST) AS rn FROM shop_orders WHERE order_id IS NOT NULL) WHERE rn = 1)
"""

ACTIVE_CUSTOMERS_28_DAYS_SQL = f"""
WITH {FACTS_CTE},
o AS (SELECT DISTINCT customer_id, channel, CAST(order_date AS DATE) AS d FROM facts WHERE order_date IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM o)
SELECT day, false AS all_channels, channel, count(DISTINCT customer_id) AS active_customers
FROM days JOIN o ON d BETWEEN day - 27 AND day GROUP BY ALL
UNION ALL
SELECT day, true, NULL, count(DISTINCT customer_id) FROM days JOIN o ON d BETWEEN day - 27 AND day GROUP BY ALL
"""

HEADLINE_TRENDS_SQL = r"""
WITH a AS (SELECT DISTINCT article_id, title, CAST(date_trunc('month', published_at) AS DATE) AS month FROM articles
           WHERE article_id IS NOT NULL AND title IS NOT NULL AND published_at IS NOT NULL),
t AS (SELECT month, count(DISTINCT article_id) AS total FROM a GROUP BY ALL),
w AS (SELECT month, word, count(DISTINCT article_id) AS n FROM
        (SELECT article_id, month, lower(unnest(regexp_extract_all(title, '[\p{L}\p{M}\p{N}]+'))) AS word FROM a) GROUP BY ALL),
r AS (SELECT w.month, w.word, w.n AS articles, coalesce(p.n, 0) AS articles_before, t.total, b.total AS total_before
      FROM w JOIN t USING (month) JOIN t b ON b.month = w.month - INTERVAL 1 MONTH
      LEFT JOIN w p ON p.month = b.month AND p.word = w.word)
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY articles * total_before - articles_before * total DESC, word) AS INT) AS rank_no,
       word, articles, articles_before, articles / total - articles_before / total_before AS rise
FROM r WHERE articles * total_before > articles_before * total QUALIFY rank_no <= 10
"""

PURCHASE_TRAINING_SET_SQL = f"""
WITH {ORDER_STATES_CTE},
m AS (SELECT CAST(unnest(generate_series(DATE '2024-02-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month),
known AS (SELECT * FROM (SELECT m.month, w.* FROM m JOIN winners w ON w.batch_date < m.month
                         QUALIFY row_number() OVER (PARTITION BY m.month, order_id ORDER BY batch_date DESC) = 1)
          WHERE amount > 0 AND NOT isnan(amount) AND order_date < month AND customer_id IS NOT NULL),
latest AS (SELECT * FROM winners QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_date DESC) = 1),
bought AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM latest
           WHERE amount > 0 AND NOT isnan(amount))
SELECT month, customer_id, count(*) AS orders_before, CAST(month - max(CAST(order_date AS DATE)) AS INT) AS days_since_last,
       count(*) FILTER (order_date >= month - 90) AS orders_90d,
       coalesce(sum(amount) FILTER (order_date >= month - 90), 0.0) AS revenue_90d,
       count(*) FILTER (lower(trim(status)) IN ('cancelled', 'refunded')) AS cancelled_before,
       (customer_id, month) IN (SELECT (customer_id, month) FROM bought) AS ordered
FROM known GROUP BY month, customer_id
"""

STAR_SCHEMA_SQL = f"""
WITH c AS (SELECT customer_id, row_number() OVER (ORDER BY min(batch_date), customer_id) AS customer_key
           FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id),
p AS (SELECT product_id, row_number() OVER (ORDER BY min(batch_date), product_id) AS product_key
      FROM shop_orders WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT order_id, customer_key, coalesce(product_key, 0) AS product_key,
       CAST(coalesce(strftime(order_date, '%Y%m%d'), '0') AS INT) AS date_key, order_date, amount, quantity, status, channel
FROM ({GATED_ORDERS_SQL}) o JOIN c USING (customer_id) LEFT JOIN p USING (product_id) WHERE amount > 0 AND NOT isnan(amount)
"""

STREAM_STATUS_CHANGES_SQL = f"""
WITH {ORDER_STATES_CTE},
s AS (SELECT order_id, batch_date, lag(lower(trim(status))) OVER o AS old_status, lower(trim(status)) AS new_status, amount,
             CAST(batch_date - lag(batch_date) OVER o AS INT) AS days_since, row_number() OVER o AS n
      FROM winners WINDOW o AS (PARTITION BY order_id ORDER BY batch_date))
SELECT order_id, batch_date, old_status, new_status, amount, days_since FROM s
WHERE n > 1 AND old_status IS DISTINCT FROM new_status
"""
