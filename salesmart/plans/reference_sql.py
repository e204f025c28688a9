"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each text runs over the raw tables registered as views under their own names and returns what the
query of the same name returns; the test suite compares the two. The shared prefix rebuilds the clean
staging tables, dimensions and sales fact the same way the Spark jobs define them.
"""

from __future__ import annotations

from ..sources.tables import SCHEMAS


def _latest(table: str, key: str, order: list[str]) -> str:
    """Latest row per key: the given ordering, then the whole row compared in column order (NULL lowest)."""
    whole = ", ".join(f"{c} DESC NULLS LAST" for c in SCHEMAS[table].fieldNames())
    return (f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {', '.join(order)}, {whole}) AS _rn "
            f"FROM {table} WHERE {key} IS NOT NULL) WHERE _rn = 1")


def _key(expr: str) -> str:
    """The 60-bit surrogate key of a natural key (same value as the Spark jobs)."""
    return f"('0x' || substr(md5(CAST({expr} AS VARCHAR)), 1, 15))::BIGINT"


def _date_key(expr: str) -> str:
    return f"CAST(year({expr}) * 10000 + month({expr}) * 100 + day({expr}) AS INTEGER)"


WAREHOUSE_CTES = f"""
WITH
latest_customers AS ({_latest("customer_snapshots", "customer_id", ["updated_at DESC NULLS FIRST", "etl_loaded_at DESC NULLS LAST"])}),
clean_customers AS (
  SELECT customer_id, customer_name, lower(trim(customer_name)) AS customer_name_normalized, segment, city, state, region,
         email, lower(trim(email)) AS email_normalized, updated_at AS source_updated_at FROM latest_customers),
latest_suppliers AS ({_latest("supplier_snapshots", "supplier_id", ["updated_at DESC NULLS LAST", "etl_loaded_at DESC NULLS LAST"])}),
clean_suppliers AS (
  SELECT supplier_id, supplier_name, lower(trim(supplier_name)) AS supplier_name_normalized, country, contact_email,
         lower(trim(contact_email)) AS contact_email_normalized, rating, lead_time_days, active,
         updated_at AS source_updated_at FROM latest_suppliers),
latest_products AS ({_latest("product_snapshots", "product_id", ["updated_at DESC NULLS FIRST", "etl_loaded_at DESC NULLS LAST"])}),
clean_products AS (
  SELECT product_id, product_name, lower(trim(product_name)) AS product_name_normalized, category, sub_category,
         unit_cost, unit_price, supplier_id, stock_quantity, updated_at AS source_updated_at FROM latest_products),
dedup_orders AS (
  SELECT order_id, customer_id, order_date, ship_date, current_status, ship_mode, country, city, state, postal_code,
         region, updated_at AS source_updated_at
  FROM ({_latest("order_snapshots", "order_id", ["updated_at DESC NULLS FIRST", "etl_loaded_at DESC NULLS LAST"])})),
clean_orders AS (
  SELECT * FROM dedup_orders WHERE NOT (order_date IS NOT NULL AND ship_date IS NOT NULL AND ship_date < order_date)),
clean_order_lines AS (
  SELECT row_id, order_id, product_id, quantity, discount, sales, unit_price, cost, profit, updated_at AS source_updated_at
  FROM ({_latest("order_line_snapshots", "row_id", ["updated_at DESC NULLS LAST", "etl_loaded_at DESC NULLS LAST"])})),
clean_status_history AS (
  SELECT id, order_id, status, status_date, updated_by, created_at AS source_updated_at
  FROM ({_latest("status_history", "id", ["created_at DESC NULLS LAST", "etl_loaded_at DESC NULLS LAST"])})),
dim_customer AS (
  SELECT {_key("customer_id")} AS customer_key, customer_id, customer_name, segment, city, state, region, email,
         TIMESTAMP '2025-01-01 00:00:00' AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to, TRUE AS is_current,
         md5(concat_ws('|', customer_name, segment, city, state, region, email)) AS customer_hash
  FROM clean_customers),
dim_supplier AS (
  SELECT {_key("supplier_id")} AS supplier_key, supplier_id, supplier_name, country, contact_email, rating,
         lead_time_days, active, TIMESTAMP '2025-01-01 00:00:00' AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to,
         TRUE AS is_current,
         md5(concat_ws('|', supplier_name, country, contact_email, CAST(rating AS VARCHAR), CAST(lead_time_days AS VARCHAR),
                       CASE WHEN active THEN 't' WHEN NOT active THEN 'f' END)) AS supplier_hash
  FROM clean_suppliers),
dim_product AS (
  SELECT {_key("product_id")} AS product_key, product_id, product_name, category, sub_category, unit_cost, unit_price,
         supplier_id, TIMESTAMP '2025-01-01 00:00:00' AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to, TRUE AS is_current,
         md5(concat_ws('|', product_name, category, sub_category, CAST(unit_cost AS VARCHAR), CAST(unit_price AS VARCHAR),
                       supplier_id)) AS product_hash
  FROM clean_products),
dim_date AS (
  SELECT {_date_key("d")} AS date_key, d AS full_date, CAST(day(d) AS INTEGER) AS day_of_month,
         CAST(month(d) AS INTEGER) AS month_number, strftime(d, '%b') AS month_name, CAST(quarter(d) AS INTEGER) AS quarter_number,
         CAST(year(d) AS INTEGER) AS year_number, isodow(d) IN (6, 7) AS is_weekend
  FROM (SELECT DISTINCT d FROM (
          SELECT DATE '2025-01-01' AS d UNION ALL SELECT order_date FROM clean_orders UNION ALL SELECT ship_date FROM clean_orders
          UNION ALL SELECT CAST(status_date AS DATE) FROM clean_status_history) WHERE d IS NOT NULL)),
dim_geography AS (
  SELECT {_key("geography_hash")} AS geography_key, country, region, state, city, postal_code, geography_hash
  FROM (SELECT *, row_number() OVER (PARTITION BY geography_hash ORDER BY country NULLS FIRST, region NULLS FIRST,
                                     state NULLS FIRST, city NULLS FIRST, postal_code NULLS FIRST) AS _rn
        FROM (SELECT DISTINCT country, region, state, city, postal_code,
                     md5(concat_ws('|', country, region, state, city, postal_code)) AS geography_hash FROM clean_orders))
  WHERE _rn = 1),
dim_ship_mode AS (
  SELECT {_key("ship_mode")} AS ship_mode_key, ship_mode AS ship_mode_code
  FROM (SELECT DISTINCT ship_mode FROM clean_orders WHERE ship_mode IS NOT NULL)),
dim_order_status AS (
  SELECT {_key("c")} AS status_key, c AS status_code
  FROM (SELECT current_status AS c FROM clean_orders UNION SELECT status FROM clean_status_history) WHERE c IS NOT NULL),
fact_sales AS (
  SELECT l.order_id, l.row_id, {_date_key("o.order_date")} AS order_date_key, {_date_key("o.ship_date")} AS ship_date_key,
         c.customer_key, p.product_key, s.supplier_key,
         {_key("md5(concat_ws('|', o.country, o.region, o.state, o.city, o.postal_code))")} AS geography_key,
         CASE WHEN o.current_status IS NOT NULL THEN {_key("o.current_status")} END AS status_key,
         CASE WHEN o.ship_mode IS NOT NULL THEN {_key("o.ship_mode")} END AS ship_mode_key,
         l.quantity, l.discount AS discount_rate, l.sales AS sales_amount, l.unit_price AS unit_price_amount,
         l.cost AS cost_amount, l.profit AS profit_amount
  FROM clean_order_lines l JOIN clean_orders o ON l.order_id = o.order_id
  LEFT JOIN dim_customer c ON o.customer_id = c.customer_id
  LEFT JOIN dim_product p ON l.product_id = p.product_id
  LEFT JOIN dim_supplier s ON p.supplier_id = s.supplier_id)
"""


def _q(body: str) -> str:
    return WAREHOUSE_CTES + body


CLEAN_CUSTOMERS_SQL = _q("SELECT * FROM clean_customers")
CLEAN_SUPPLIERS_SQL = _q("SELECT * FROM clean_suppliers")
CLEAN_PRODUCTS_SQL = _q("SELECT * FROM clean_products")
CLEAN_ORDERS_SQL = _q("SELECT * FROM clean_orders")
CLEAN_ORDER_LINES_SQL = _q("SELECT * FROM clean_order_lines")
CLEAN_STATUS_HISTORY_SQL = _q("SELECT * FROM clean_status_history")
REJECT_BAD_DATES_SQL = _q("""SELECT order_id, order_date, ship_date, CAST(order_date - ship_date AS INTEGER) AS days_early
FROM dedup_orders WHERE order_date IS NOT NULL AND ship_date IS NOT NULL AND ship_date < order_date""")
DUP_CUSTOMERS_SQL = _q("""SELECT customer_name_normalized, coalesce(email_normalized, '') AS email_key, count(*) AS customer_count
FROM clean_customers GROUP BY 1, 2 HAVING count(*) > 1""")
DUP_PRODUCTS_SQL = _q("""SELECT product_name_normalized, coalesce(supplier_id, '') AS supplier_key, count(*) AS product_count
FROM clean_products GROUP BY 1, 2 HAVING count(*) > 1""")
DIM_CUSTOMER_SQL = _q("SELECT * FROM dim_customer")
DIM_SUPPLIER_SQL = _q("SELECT * FROM dim_supplier")
DIM_PRODUCT_SQL = _q("SELECT * FROM dim_product")
DIM_DATE_SQL = _q("SELECT * FROM dim_date")
DIM_SHIP_MODE_SQL = _q("SELECT * FROM dim_ship_mode")
DIM_ORDER_STATUS_SQL = _q("SELECT * FROM dim_order_status")
FACT_SALES_SQL = _q("SELECT * FROM fact_sales")
KPIS_SQL = _q("""SELECT count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_key) AS total_customers,
  CAST(coalesce(sum(sales_amount), 0) AS DOUBLE) AS revenue, CAST(coalesce(sum(profit_amount), 0) AS DOUBLE) AS profit,
  CAST(coalesce(avg(sales_amount), 0) AS DOUBLE) AS avg_line_amount,
  CASE WHEN coalesce(sum(sales_amount), 0) > 0
       THEN round(CAST(coalesce(sum(profit_amount), 0) AS DOUBLE) / CAST(sum(sales_amount) AS DOUBLE) * 100, 1) ELSE 0 END AS margin_pct
FROM fact_sales""")
SEGMENT_PERFORMANCE_SQL = _q("""SELECT c.segment, count(DISTINCT f.customer_key) AS customers, count(DISTINCT f.order_id) AS orders,
  CAST(sum(f.sales_amount) AS DOUBLE) AS revenue, CAST(sum(f.profit_amount) AS DOUBLE) AS profit
FROM fact_sales f JOIN dim_customer c ON f.customer_key = c.customer_key WHERE c.segment IS NOT NULL GROUP BY c.segment""")
CATEGORY_PERFORMANCE_SQL = _q("""SELECT p.category, count(DISTINCT f.order_id) AS orders, CAST(sum(f.sales_amount) AS DOUBLE) AS revenue,
  CAST(sum(f.quantity) AS BIGINT) AS quantity, CAST(sum(f.profit_amount) AS DOUBLE) AS profit,
  CASE WHEN sum(f.sales_amount) > 0 THEN round(CAST(sum(f.profit_amount) AS DOUBLE) / CAST(sum(f.sales_amount) AS DOUBLE) * 100, 1) ELSE 0 END AS margin_pct
FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key WHERE p.category IS NOT NULL GROUP BY p.category""")
DAILY_SALES_SQL = _q("""SELECT d.full_date, CAST(sum(f.sales_amount) AS DOUBLE) AS revenue, count(DISTINCT f.order_id) AS orders,
  count(DISTINCT f.customer_key) AS customers, CAST(sum(f.profit_amount) AS DOUBLE) AS profit
FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key GROUP BY d.full_date""")
MONTHLY_TREND_SQL = _q("""SELECT d.year_number, d.month_number, d.month_name || ' ' || CAST(d.year_number AS VARCHAR) AS month_label,
  CAST(sum(f.sales_amount) AS DOUBLE) AS revenue, count(DISTINCT f.order_id) AS orders, CAST(sum(f.profit_amount) AS DOUBLE) AS profit
FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key GROUP BY 1, 2, 3 ORDER BY 1, 2""")
SHIP_MODE_PERFORMANCE_SQL = _q("""SELECT m.ship_mode_code, count(DISTINCT f.order_id) AS orders, CAST(sum(f.sales_amount) AS DOUBLE) AS revenue,
  CAST(avg(f.sales_amount) AS DOUBLE) AS avg_line_amount
FROM fact_sales f JOIN dim_ship_mode m ON f.ship_mode_key = m.ship_mode_key GROUP BY 1""")
TOP_PRODUCTS_SQL = _q("""SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_name ASC NULLS LAST, category ASC NULLS LAST) AS INTEGER) AS rank,
  product_name, category, revenue, profit, quantity FROM (
  SELECT p.product_name, p.category, CAST(sum(f.sales_amount) AS DOUBLE) AS revenue, CAST(sum(f.profit_amount) AS DOUBLE) AS profit,
         CAST(sum(f.quantity) AS BIGINT) AS quantity
  FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key GROUP BY 1, 2)
ORDER BY rank LIMIT 10""")
TOP_CUSTOMERS_SQL = _q("""SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_name ASC NULLS LAST, segment ASC NULLS LAST) AS INTEGER) AS rank,
  customer_name, segment, revenue, orders FROM (
  SELECT c.customer_name, c.segment, CAST(sum(f.sales_amount) AS DOUBLE) AS revenue, count(DISTINCT f.order_id) AS orders
  FROM fact_sales f JOIN dim_customer c ON f.customer_key = c.customer_key GROUP BY 1, 2)
ORDER BY rank LIMIT 10""")
REGION_PERFORMANCE_SQL = _q("""SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, region) AS INTEGER) AS rank, region, revenue, orders, profit FROM (
  SELECT g.region, CAST(sum(f.sales_amount) AS DOUBLE) AS revenue, count(DISTINCT f.order_id) AS orders, CAST(sum(f.profit_amount) AS DOUBLE) AS profit
  FROM fact_sales f JOIN dim_geography g ON f.geography_key = g.geography_key WHERE g.region IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 10""")
INTEGRITY_CHECKS_SQL = _q("""SELECT * FROM (VALUES
  ('null_customer_keys', (SELECT count(*) FROM fact_sales WHERE customer_key IS NULL)),
  ('null_product_keys', (SELECT count(*) FROM fact_sales WHERE product_key IS NULL)),
  ('invalid_discounts', (SELECT count(*) FROM fact_sales WHERE discount_rate < 0 OR discount_rate > 1)),
  ('negative_amounts', (SELECT count(*) FROM fact_sales WHERE sales_amount < 0 OR cost_amount < 0))) AS t(check_name, violations)""")
VALIDATE_ORDER_LINES_SQL = _q("""SELECT row_id, order_id, rule FROM (
  SELECT row_id, order_id, 'QUANTITY' AS rule FROM clean_order_lines WHERE quantity IS NULL OR quantity <= 0
  UNION ALL SELECT row_id, order_id, 'DISCOUNT' FROM clean_order_lines WHERE discount < 0 OR discount > 1
  UNION ALL SELECT row_id, order_id, 'UNIT_PRICE' FROM clean_order_lines WHERE unit_price < 0
  UNION ALL SELECT row_id, order_id, 'COST' FROM clean_order_lines WHERE cost < 0
  UNION ALL SELECT row_id, order_id, 'SALES' FROM clean_order_lines WHERE sales < 0
  UNION ALL SELECT row_id, order_id, 'SALES_MISMATCH' FROM clean_order_lines
    WHERE sales IS NOT NULL AND unit_price IS NOT NULL AND quantity > 0
      AND abs(sales - quantity * unit_price * (1 - coalesce(discount, 0))) > 0.05
  UNION ALL SELECT row_id, order_id, 'PROFIT_MISMATCH' FROM clean_order_lines
    WHERE profit IS NOT NULL AND sales IS NOT NULL AND cost IS NOT NULL AND quantity > 0
      AND abs(profit - (sales - cost * quantity)) > 0.05)""")
VALIDATE_ORDERS_SQL = _q("""SELECT order_id, rule FROM (
  SELECT order_id, 'CUSTOMER_MISSING' AS rule FROM dedup_orders WHERE customer_id IS NULL OR trim(customer_id) = ''
  UNION ALL SELECT order_id, 'ORDER_DATE_MISSING' FROM dedup_orders WHERE order_date IS NULL
  UNION ALL SELECT order_id, 'SHIP_BEFORE_ORDER' FROM dedup_orders WHERE ship_date < order_date
  UNION ALL SELECT order_id, 'NO_LINES' FROM dedup_orders o WHERE NOT EXISTS (SELECT 1 FROM clean_order_lines l WHERE l.order_id = o.order_id)
  UNION ALL SELECT order_id, 'STATUS_INVALID' FROM dedup_orders
    WHERE current_status IS NOT NULL AND current_status NOT IN ('Draft', 'Submitted', 'Approved', 'Shipped', 'Closed'))""")
REFERENTIAL_ORPHANS_SQL = _q("""SELECT * FROM (
  SELECT 'order_customer' AS relation, order_id AS child_id, customer_id AS missing_parent_id FROM dedup_orders o
    WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_customers c WHERE c.customer_id = o.customer_id)
  UNION ALL SELECT 'line_order', CAST(row_id AS VARCHAR), order_id FROM clean_order_lines l
    WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dedup_orders o WHERE o.order_id = l.order_id)
  UNION ALL SELECT 'line_product', CAST(row_id AS VARCHAR), product_id FROM clean_order_lines l
    WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_products p WHERE p.product_id = l.product_id)
  UNION ALL SELECT 'product_supplier', product_id, supplier_id FROM clean_products p
    WHERE supplier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_suppliers s WHERE s.supplier_id = p.supplier_id)
  UNION ALL SELECT 'history_order', CAST(id AS VARCHAR), order_id FROM clean_status_history h
    WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dedup_orders o WHERE o.order_id = h.order_id))""")
RFM_BASE_SQL = _q("""SELECT c.customer_id, c.customer_name, c.email, count(DISTINCT f.order_id) AS frequency,
  CAST(sum(f.sales_amount) AS DOUBLE) AS monetary, CAST(avg(f.sales_amount) AS DOUBLE) AS avg_order_value,
  min(d.full_date) AS first_order_date, max(d.full_date) AS last_order_date,
  CAST(DATE '2025-01-01' - max(d.full_date) AS INTEGER) AS recency_days,
  CAST(max(d.full_date) - min(d.full_date) AS INTEGER) AS customer_lifetime_days
FROM fact_sales f JOIN dim_customer c ON f.customer_key = c.customer_key JOIN dim_date d ON f.order_date_key = d.date_key
WHERE f.sales_amount > 0 GROUP BY 1, 2, 3""")

EMAIL_OK = r"regexp_full_match({c}, '[^\s\p{{Z}}@]+@[^\s\p{{Z}}@]+\.[^\s\p{{Z}}@]+')"
ORDERS_SQL_BASE = "SELECT d.full_date, f.* FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key"

DIM_GEOGRAPHY_SQL = _q("SELECT * FROM dim_geography")
FACT_STATUS_TRANSITION_SQL = _q(f"""SELECT h.order_id, h.status, h.status_date,
  CASE WHEN h.status IS NOT NULL THEN {_key("h.status")} END AS status_key,
  {_date_key("CAST(h.status_date AS DATE)")} AS status_date_key, c.customer_key, 1 AS transition_count, h.updated_by
FROM (SELECT order_id, status, status_date, max(updated_by) AS updated_by FROM clean_status_history
      WHERE order_id IS NOT NULL GROUP BY order_id, status, status_date) h
LEFT JOIN clean_orders o ON h.order_id = o.order_id LEFT JOIN dim_customer c ON o.customer_id = c.customer_id""")
FACT_INVENTORY_SNAPSHOT_SQL = _q(f"""SELECT 20250101 AS snapshot_date_key, p.product_id, {_key("p.product_id")} AS product_key,
  s.supplier_key, p.stock_quantity AS quantity_on_hand,
  CAST(coalesce(p.stock_quantity, 0) * coalesce(p.unit_cost, 0) AS DECIMAL(18,4)) AS stock_value
FROM clean_products p LEFT JOIN dim_supplier s ON p.supplier_id = s.supplier_id""")
STOCK_ALERTS_SQL = _q(f"""SELECT CAST(row_number() OVER (ORDER BY stock_quantity, product_name NULLS LAST, product_id NULLS LAST) AS INTEGER) AS rank,
  product_id, product_name, category, stock_quantity AS quantity_on_hand
FROM clean_products WHERE stock_quantity IS NOT NULL AND stock_quantity < 10 ORDER BY rank LIMIT 10""")
LOWEST_STOCK_SQL = _q(f"""SELECT CAST(row_number() OVER (ORDER BY p.stock_quantity, p.product_name NULLS LAST, p.product_id NULLS LAST) AS INTEGER) AS rank,
  p.product_id, p.product_name, p.category, s.supplier_name, p.stock_quantity AS quantity_on_hand,
  CASE WHEN p.stock_quantity < 10 THEN 'danger' WHEN p.stock_quantity < 50 THEN 'warning' ELSE 'success' END AS badge
FROM clean_products p LEFT JOIN clean_suppliers s ON p.supplier_id = s.supplier_id
WHERE p.stock_quantity IS NOT NULL ORDER BY rank LIMIT 20""")
STATUS_SUMMARY_SQL = _q("""SELECT status AS status_code, count(*) AS transitions, count(DISTINCT order_id) AS orders
FROM (SELECT DISTINCT order_id, status, status_date FROM clean_status_history WHERE order_id IS NOT NULL)
WHERE status IS NOT NULL GROUP BY status""")
RECENT_ORDERS_SQL = _q("""SELECT CAST(row_number() OVER (ORDER BY order_date DESC, order_id DESC) AS INTEGER) AS rank, * FROM (
  SELECT f.order_id, d.full_date AS order_date, c.customer_name, g.region, s.status_code, m.ship_mode_code,
         CAST(sum(f.sales_amount) AS DOUBLE) AS total
  FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key JOIN dim_customer c ON f.customer_key = c.customer_key
  JOIN dim_geography g ON f.geography_key = g.geography_key JOIN dim_order_status s ON f.status_key = s.status_key
  JOIN dim_ship_mode m ON f.ship_mode_key = m.ship_mode_key GROUP BY 1, 2, 3, 4, 5, 6)
ORDER BY rank LIMIT 50""")
MONTH_OVER_MONTH_SQL = _q(f"""SELECT anchor_date,
  CAST(coalesce(sum(sales_amount) FILTER (WHERE cur), 0) AS DOUBLE) AS cur_revenue,
  CAST(coalesce(sum(sales_amount) FILTER (WHERE prev), 0) AS DOUBLE) AS prev_revenue,
  count(DISTINCT order_id) FILTER (WHERE cur) AS cur_orders, count(DISTINCT order_id) FILTER (WHERE prev) AS prev_orders,
  count(DISTINCT customer_key) FILTER (WHERE cur) AS cur_customers, count(DISTINCT customer_key) FILTER (WHERE prev) AS prev_customers,
  CAST(coalesce(avg(sales_amount) FILTER (WHERE cur), 0) AS DOUBLE) AS cur_avg_line,
  CAST(coalesce(avg(sales_amount) FILTER (WHERE prev), 0) AS DOUBLE) AS prev_avg_line,
  CASE WHEN prev_revenue <> 0 THEN round((cur_revenue - prev_revenue) / abs(prev_revenue) * 100, 1) END AS revenue_change_pct,
  CASE WHEN prev_orders <> 0 THEN round((cur_orders - prev_orders) / abs(prev_orders) * 100, 1) END AS orders_change_pct,
  CASE WHEN prev_customers <> 0 THEN round((cur_customers - prev_customers) / abs(prev_customers) * 100, 1) END AS customers_change_pct,
  CASE WHEN prev_avg_line <> 0 THEN round((cur_avg_line - prev_avg_line) / abs(prev_avg_line) * 100, 1) END AS avg_line_change_pct
FROM (SELECT l.*, a.anchor_date,
             l.full_date BETWEEN date_trunc('month', a.anchor_date) AND a.anchor_date AS cur,
             l.full_date >= date_trunc('month', a.anchor_date) - INTERVAL 1 MONTH AND l.full_date < date_trunc('month', a.anchor_date) AS prev
      FROM ({ORDERS_SQL_BASE}) l, (SELECT max(d.full_date) AS anchor_date FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key) a)
GROUP BY anchor_date""")
REGION_LAST_30_DAYS_SQL = _q(f"""SELECT CAST(row_number() OVER (ORDER BY orders DESC, region NULLS LAST) AS INTEGER) AS rank, * FROM (
  SELECT g.region, count(DISTINCT l.order_id) AS orders, CAST(sum(l.sales_amount) AS DOUBLE) AS revenue
  FROM ({ORDERS_SQL_BASE}) l LEFT JOIN dim_geography g ON l.geography_key = g.geography_key
  WHERE l.full_date >= (SELECT max(full_date) FROM ({ORDERS_SQL_BASE})) - INTERVAL 30 DAY GROUP BY 1)
ORDER BY rank LIMIT 10""")
PERIOD_SUMMARY_SQL = _q(f"""SELECT count(*) AS active_days, coalesce(sum(revenue), 0) AS revenue, CAST(coalesce(sum(orders), 0) AS BIGINT) AS orders,
  CASE WHEN count(*) > 0 THEN coalesce(sum(revenue), 0) / count(*) ELSE 0 END AS revenue_per_day,
  CASE WHEN coalesce(sum(revenue), 0) > 0 THEN round(sum(profit) / sum(revenue) * 100, 1) ELSE 0 END AS margin_pct
FROM ({DAILY_SALES_SQL.replace(WAREHOUSE_CTES, "")}) WHERE full_date >= (SELECT max(full_date) FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key) - INTERVAL 30 DAY""")
VALIDATE_PRODUCTS_SQL = _q("""SELECT product_id, rule FROM (
  SELECT product_id, 'NAME_MISSING' AS rule FROM latest_products WHERE product_name IS NULL OR trim(product_name) = ''
  UNION ALL SELECT product_id, 'COST_NEGATIVE' FROM latest_products WHERE unit_cost < 0
  UNION ALL SELECT product_id, 'PRICE_NEGATIVE' FROM latest_products WHERE unit_price < 0
  UNION ALL SELECT product_id, 'STOCK_NEGATIVE' FROM latest_products WHERE stock_quantity < 0
  UNION ALL SELECT product_id, 'REORDER_NEGATIVE' FROM latest_products WHERE reorder_level < 0 OR reorder_quantity < 0)""")
VALIDATE_SUPPLIERS_SQL = _q(f"""SELECT supplier_id, rule FROM (
  SELECT supplier_id, 'NAME_MISSING' AS rule FROM clean_suppliers WHERE supplier_name IS NULL OR trim(supplier_name) = ''
  UNION ALL SELECT supplier_id, 'EMAIL_INVALID' FROM clean_suppliers WHERE contact_email IS NOT NULL AND NOT {EMAIL_OK.format(c="contact_email")}
  UNION ALL SELECT supplier_id, 'RATING_RANGE' FROM clean_suppliers WHERE rating < 0 OR rating > 5
  UNION ALL SELECT supplier_id, 'LEAD_TIME_NEGATIVE' FROM clean_suppliers WHERE lead_time_days < 0)""")
VALIDATE_CUSTOMERS_SQL = _q(f"""SELECT customer_id, rule FROM (
  SELECT customer_id, 'NAME_MISSING' AS rule FROM clean_customers WHERE customer_name IS NULL OR trim(customer_name) = ''
  UNION ALL SELECT customer_id, 'EMAIL_INVALID' FROM clean_customers WHERE email IS NOT NULL AND NOT {EMAIL_OK.format(c="email")})""")
LINE_CHECK_CONSTRAINTS_SQL = _q("""SELECT row_id, failed FROM (
  SELECT row_id, list_filter([CASE WHEN quantity <= 0 THEN 'quantity' END, CASE WHEN discount < 0 OR discount > 1 THEN 'discount' END,
                              CASE WHEN sales < 0 THEN 'sales' END, CASE WHEN unit_price < 0 THEN 'unit_price' END,
                              CASE WHEN cost < 0 THEN 'cost' END], lambda x: x IS NOT NULL) AS failed
  FROM clean_order_lines) WHERE len(failed) > 0""")
CLOSED_PERIOD_ORDERS_SQL = _q("""SELECT o.order_id, o.order_date, p.period_code FROM dedup_orders o
JOIN fiscal_periods p ON p.status = 'closed' AND o.order_date BETWEEN p.start_date AND p.end_date""")
INVALID_TRANSITIONS_SQL = _q("""SELECT id, order_id, previous_status, status,
  CASE WHEN status IS NULL OR status NOT IN ('Draft', 'Submitted', 'Approved', 'Shipped', 'Closed') THEN 'INVALID_STATUS'
       WHEN rn = 1 AND status <> 'Draft' THEN 'INVALID_TRANSITION'
       WHEN rn > 1 AND (previous_status IS NULL OR status IS DISTINCT FROM CASE previous_status WHEN 'Draft' THEN 'Submitted'
            WHEN 'Submitted' THEN 'Approved' WHEN 'Approved' THEN 'Shipped' WHEN 'Shipped' THEN 'Closed' END) THEN 'INVALID_TRANSITION' END AS rule
FROM (SELECT *, lag(status) OVER w AS previous_status, row_number() OVER w AS rn FROM clean_status_history
      WHERE order_id IS NOT NULL AND status_date IS NOT NULL WINDOW w AS (PARTITION BY order_id ORDER BY status_date, id))
WHERE rule IS NOT NULL""")
DUPLICATE_ENTITIES_SQL = _q("""SELECT entity, entity_id, group_size FROM (
  SELECT 'customer' AS entity, customer_id AS entity_id, count(*) OVER (PARTITION BY lower(customer_name), coalesce(lower(email), '')) AS group_size
  FROM clean_customers WHERE customer_name IS NOT NULL
  UNION ALL SELECT 'product', product_id, count(*) OVER (PARTITION BY lower(product_name), coalesce(supplier_id, ''))
  FROM clean_products WHERE product_name IS NOT NULL
  UNION ALL SELECT 'supplier', supplier_id, count(*) OVER (PARTITION BY lower(supplier_name), coalesce(lower(country), ''))
  FROM clean_suppliers WHERE supplier_name IS NOT NULL) WHERE group_size > 1""")
SYNC_CURRENT_STATUS_SQL = _q("""SELECT o.order_id, CASE WHEN h.order_id IS NOT NULL THEN h.status ELSE o.current_status END AS current_status,
  (CASE WHEN h.order_id IS NOT NULL THEN h.status ELSE o.current_status END) IS DISTINCT FROM o.current_status AS status_changed
FROM dedup_orders o LEFT JOIN (
  SELECT * FROM (SELECT order_id, status, row_number() OVER (PARTITION BY order_id ORDER BY status_date DESC NULLS FIRST, id DESC NULLS FIRST) AS rn
                 FROM clean_status_history WHERE order_id IS NOT NULL) WHERE rn = 1) h ON o.order_id = h.order_id""")
ORDER_LIST_SQL = _q("""SELECT row_number() OVER (ORDER BY o.order_date DESC NULLS LAST, o.order_id DESC) AS position, o.order_id, o.customer_id,
  o.order_date, o.ship_date, o.current_status, o.ship_mode, coalesce(t.n, 0) AS line_count,
  CAST(coalesce(t.s, 0) AS DECIMAL(14,4)) AS total_sales, CAST(coalesce(t.p, 0) AS DECIMAL(14,4)) AS total_profit
FROM dedup_orders o LEFT JOIN (SELECT order_id, count(*) AS n, sum(sales) AS s, sum(profit) AS p FROM clean_order_lines GROUP BY 1) t
  ON o.order_id = t.order_id""")
PRODUCT_CATALOG_SQL = _q("""SELECT p.product_id, p.product_name, p.category, p.sub_category, p.unit_cost, p.unit_price, p.stock_quantity,
  p.supplier_id, s.supplier_name, s.country AS supplier_country, s.rating AS supplier_rating
FROM clean_products p LEFT JOIN clean_suppliers s ON p.supplier_id = s.supplier_id""")
PURGE_REJECTED_ORDERS_SQL = _q(""", rej AS (SELECT order_id FROM dedup_orders WHERE ship_date < order_date)
SELECT 'orders' AS table_name, (SELECT count(*) FROM clean_orders) AS kept_rows, (SELECT count(*) FROM rej) AS removed_rows
UNION ALL SELECT 'order_lines', count(*) FILTER (WHERE r.order_id IS NULL), count(r.order_id) FROM clean_order_lines l LEFT JOIN rej r ON l.order_id = r.order_id
UNION ALL SELECT 'status_history', count(*) FILTER (WHERE r.order_id IS NULL), count(r.order_id) FROM clean_status_history h LEFT JOIN rej r ON h.order_id = r.order_id""")
EDA_ORDERS_BASE_SQL = _q("""SELECT f.row_id, f.order_id, f.sales_amount, f.order_date_key, f.customer_key, f.geography_key, d.full_date,
  d.month_name, d.year_number, d.is_weekend, c.customer_name, g.country, g.region, g.city
FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key JOIN dim_customer c ON f.customer_key = c.customer_key
JOIN dim_geography g ON f.geography_key = g.geography_key""")
EDA_PRODUCTS_SQL = _q("""SELECT p.product_name, p.category, p.sub_category, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
  CAST(sum(f.sales_amount) AS DOUBLE) AS total_sales, CAST(avg(f.unit_price_amount) AS DOUBLE) AS avg_price,
  count(DISTINCT f.customer_key) AS unique_customers, count(*) AS transactions_count
FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key GROUP BY 1, 2, 3""")
EDA_DAILY_SQL = _q("""SELECT d.full_date, d.year_number, d.month_name, d.day_of_month AS day_of_week, d.is_weekend,
  count(DISTINCT f.order_id) AS daily_orders, CAST(sum(f.sales_amount) AS DOUBLE) AS daily_sales,
  count(DISTINCT f.customer_key) AS daily_customers, CAST(avg(f.sales_amount) AS DOUBLE) AS avg_order_value
FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key GROUP BY 1, 2, 3, 4, 5""")
EDA_ORDER_SUMMARY_SQL = _q(f"""SELECT count(*) AS total_records, CAST(sum(sales_amount) AS DOUBLE) AS total_sales,
  CAST(avg(sales_amount) AS DOUBLE) AS avg_order_value, quantile_cont(CAST(sales_amount AS DOUBLE), 0.5) AS median_order_value,
  count(DISTINCT customer_name) AS unique_customers, count(DISTINCT region) AS unique_regions,
  count(*) FILTER (WHERE is_weekend) AS weekend_orders, count(*) FILTER (WHERE NOT is_weekend) AS weekday_orders
FROM ({EDA_ORDERS_BASE_SQL.replace(WAREHOUSE_CTES, "")})""")
SALES_BOXPLOT_SQL = _q(f"""SELECT series, count(*) AS n_values, min(v) AS minimum, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
  quantile_cont(v, 0.75) AS q3, max(v) AS maximum FROM (
  SELECT 'line_amount' AS series, CAST(sales_amount AS DOUBLE) AS v FROM ({EDA_ORDERS_BASE_SQL.replace(WAREHOUSE_CTES, "")}) WHERE sales_amount IS NOT NULL
  UNION ALL SELECT CASE WHEN is_weekend THEN 'weekend_daily_sales' ELSE 'weekday_daily_sales' END, daily_sales
  FROM ({EDA_DAILY_SQL.replace(WAREHOUSE_CTES, "")})) GROUP BY series""")
RFM_SCORES_SQL = _q(f"""SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score,
  CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code, r_score + f_score + m_score AS rfm_total
FROM (SELECT b.customer_id, b.recency_days, b.frequency, b.monetary,
  CAST(CASE WHEN b.recency_days <= e.e1 THEN 5 WHEN b.recency_days <= e.e2 THEN 4 WHEN b.recency_days <= e.e3 THEN 3
            WHEN b.recency_days <= e.e4 THEN 2 ELSE 1 END AS INTEGER) AS r_score,
  CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ceil((rf - 1) * 5.0 / (n - 1))) END AS INTEGER) AS f_score,
  CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ceil((rm - 1) * 5.0 / (n - 1))) END AS INTEGER) AS m_score
  FROM (SELECT *, row_number() OVER (ORDER BY frequency, customer_id) AS rf, row_number() OVER (ORDER BY m_exact, customer_id) AS rm,
               count(*) OVER () AS n
        FROM (SELECT c.customer_id, count(DISTINCT f.order_id) AS frequency, CAST(sum(f.sales_amount) AS DOUBLE) AS monetary,
                     sum(f.sales_amount) AS m_exact, CAST(DATE '2025-01-01' - max(d.full_date) AS INTEGER) AS recency_days
              FROM fact_sales f JOIN dim_customer c ON f.customer_key = c.customer_key JOIN dim_date d ON f.order_date_key = d.date_key
              WHERE f.sales_amount > 0 GROUP BY 1)) b,
       (SELECT quantile_cont(recency_days, 0.2) AS e1, quantile_cont(recency_days, 0.4) AS e2, quantile_cont(recency_days, 0.6) AS e3,
               quantile_cont(recency_days, 0.8) AS e4
        FROM (SELECT CAST(DATE '2025-01-01' - max(d.full_date) AS INTEGER) AS recency_days
              FROM fact_sales f JOIN dim_customer c ON f.customer_key = c.customer_key JOIN dim_date d ON f.order_date_key = d.date_key
              WHERE f.sales_amount > 0 GROUP BY c.customer_id)) e)""")
CUSTOMER_FEATURES_SQL = _q("""SELECT c.customer_id, c.customer_name, count(DISTINCT f.order_id) AS nb_orders, CAST(sum(f.sales_amount) AS DOUBLE) AS revenue,
  CAST(avg(f.sales_amount) AS DOUBLE) AS avg_line, count(DISTINCT p.category) AS nb_categories, count(DISTINCT g.country) AS nb_countries,
  avg(f.quantity) AS avg_quantity, count(*) AS nb_lines, CAST(max(d.full_date) - min(d.full_date) AS INTEGER) AS tenure_days,
  CAST(DATE '2025-01-01' - max(d.full_date) AS INTEGER) AS days_since_last
FROM fact_sales f JOIN dim_customer c ON f.customer_key = c.customer_key LEFT JOIN dim_date d ON f.order_date_key = d.date_key
LEFT JOIN dim_product p ON f.product_key = p.product_key LEFT JOIN dim_geography g ON f.geography_key = g.geography_key
WHERE f.sales_amount > 0 GROUP BY 1, 2""")
TRANSACTION_FEATURES_BASE_SQL = _q("""SELECT f.order_id, f.sales_amount, max(c.customer_id) AS customer_id, max(c.customer_name) AS customer_name,
  max(g.country) AS country, max(g.city) AS city, max(d.full_date) AS order_date, count(*) AS nb_lines,
  CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS total_quantity, coalesce(CAST(avg(f.unit_price_amount) AS DOUBLE), 0) AS avg_unit_price,
  12 AS order_hour
FROM fact_sales f JOIN dim_customer c ON f.customer_key = c.customer_key JOIN dim_geography g ON f.geography_key = g.geography_key
JOIN dim_date d ON f.order_date_key = d.date_key WHERE f.sales_amount > 0 GROUP BY f.order_id, f.sales_amount""")
SALES_HISTOGRAM_SQL = _q(f""", v AS (SELECT sales_amount AS x FROM ({EDA_ORDERS_BASE_SQL.replace(WAREHOUSE_CTES, "")}) WHERE sales_amount IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
b AS (SELECT CASE WHEN r.hi = r.lo THEN 1 ELSE least(CAST(floor((v.x - r.lo) * 50 / (r.hi - r.lo)) AS BIGINT) + 1, 50) END AS bin
      FROM v, r)
SELECT CAST(g.bin AS INTEGER) AS bin, CAST(r.lo AS DOUBLE) + (g.bin - 1) * (CAST(r.hi AS DOUBLE) - CAST(r.lo AS DOUBLE)) / 50 AS lower,
  CAST(r.lo AS DOUBLE) + g.bin * (CAST(r.hi AS DOUBLE) - CAST(r.lo AS DOUBLE)) / 50 AS upper, coalesce(c.n, 0) AS count
FROM range(1, 51) g(bin) CROSS JOIN r LEFT JOIN (SELECT bin, count(*) AS n FROM b GROUP BY bin) c ON c.bin = g.bin""")


def _trim(c: str) -> str:
    """Trim white space (Unicode-aware) and turn an empty text into NULL."""
    return f"nullif(regexp_replace({c}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'), '')"


def _num(c: str) -> str:
    """The exact number a text reads as, NULL unless the whole text is a number."""
    return f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST({c} AS DECIMAL(38,12)) END"


def _trunc_int(c: str) -> str:
    return f"TRY_CAST(trunc({_num(c)}) AS INTEGER)"


def _dec(c: str, p: int, sc: int) -> str:
    return f"TRY_CAST(round({_num(c)}, {sc}) AS DECIMAL({p},{sc}))"


def _trimmed(table: str, keep: tuple[str, ...] = ("line_no",)) -> str:
    cols = ", ".join(c if c in keep else f"{_trim(c)} AS {c}" for c in SCHEMAS[table].fieldNames())
    return f"SELECT {cols} FROM {table}"


def _last_line(table: str, key: str, where: str = "") -> str:
    return (f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY line_no DESC) AS _rn "
            f"FROM ({_trimmed(table)}) WHERE {key} IS NOT NULL {where}) WHERE _rn = 1")


IMPORT_SUPPLIER_FEED_SQL = f"""SELECT supplier_id, supplier_name, country, contact_email, contact_phone, {_dec("rating", 4, 2)} AS rating,
  {_trunc_int("lead_time_days")} AS lead_time_days, payment_terms, CASE WHEN active IS NOT NULL THEN lower(active) = 'true' END AS active
FROM ({_last_line("supplier_feed", "supplier_id")})"""
_DMY = "CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{1,4}}') THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END"
IMPORT_TRANSACTION_ORDERS_SQL = f"""SELECT order_id, customer_id, {_DMY.format(c="order_date")} AS order_date, {_DMY.format(c="ship_date")} AS ship_date,
  ship_mode, country, city, state,
  CASE WHEN {_num("postal_code")} IS NOT NULL THEN CAST(CAST(trunc({_num("postal_code")}) AS DECIMAL(38,0)) AS VARCHAR) ELSE postal_code END AS postal_code,
  region
FROM ({_last_line("transaction_feed", "order_id")})"""
IMPORT_TRANSACTION_LINES_SQL = f"""SELECT CAST(TRY_CAST(row_id AS DECIMAL(38,12)) AS BIGINT) AS row_id, order_id, product_id,
  {_trunc_int("quantity")} AS quantity, {_dec("discount", 8, 4)} AS discount, {_dec("sales", 14, 4)} AS sales,
  {_dec("unit_price", 14, 4)} AS unit_price, {_dec("cost", 14, 4)} AS cost, {_dec("profit", 14, 4)} AS profit
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY CAST(TRY_CAST(row_id AS DECIMAL(38,12)) AS BIGINT) ORDER BY line_no DESC) AS _rn
      FROM ({_trimmed("transaction_feed")}) WHERE regexp_full_match(row_id, '[+-]?[0-9]+([.]0*)?')) WHERE _rn = 1)"""
STOCK_FEED_B = f"""SELECT product_id, product_name, category, sub_category, {_trunc_int("stock_quantity")} AS stock_quantity,
  {_trunc_int("reorder_level")} AS reorder_level, {_trunc_int("reorder_quantity")} AS reorder_quantity,
  {_dec("unit_cost", 14, 4)} AS unit_cost, warehouse_location,
  CASE WHEN regexp_full_match(last_restock_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(last_restock_date AS DATE) END AS last_restock_date,
  supplier_id FROM ({_last_line("stock_feed", "product_id")})"""
_FEED_COLS = ["product_name", "category", "sub_category", "unit_cost", "supplier_id", "stock_quantity", "reorder_level",
              "reorder_quantity", "warehouse_location", "last_restock_date"]
OVERLAY_STOCK_FEED_SQL = _q(f""", b AS ({STOCK_FEED_B})
SELECT coalesce(a.product_id, b.product_id) AS product_id, {", ".join(
    f"CASE WHEN b.product_id IS NOT NULL THEN b.{c} ELSE {'NULL' if c == 'last_restock_date' else 'a.' + c} END AS {c}"
    if c != "unit_cost" else f"CASE WHEN b.product_id IS NOT NULL THEN b.unit_cost ELSE a.unit_cost END AS unit_cost, a.unit_price"
    for c in _FEED_COLS)}
FROM latest_products a FULL OUTER JOIN b ON a.product_id = b.product_id""")
PATCH_STOCK_FEED_SQL = _q(f""", b AS ({STOCK_FEED_B})
SELECT a.product_id, {", ".join(
    f"coalesce(b.{c}, {'NULL' if c == 'last_restock_date' else 'a.' + c}) AS {c}" if c != "unit_cost"
    else "coalesce(b.unit_cost, a.unit_cost) AS unit_cost, a.unit_price" for c in _FEED_COLS)},
  CASE WHEN b.product_id IS NOT NULL THEN TIMESTAMP '2025-01-01 00:00:00' ELSE a.updated_at END AS updated_at
FROM latest_products a LEFT JOIN b ON a.product_id = b.product_id""")
_CHOSEN_DOCS = """SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY "order".order_id ORDER BY fetched_at DESC, doc_id DESC) AS _rn
  FROM order_documents WHERE "order".order_id IS NOT NULL) WHERE _rn = 1"""
FLATTEN_DOCUMENT_ORDERS_SQL = f"""SELECT unnest("order") FROM ({_CHOSEN_DOCS})"""
FLATTEN_DOCUMENT_LINES_SQL = f"""SELECT "order".order_id AS order_id, CAST(pos AS INTEGER) AS line_position, unnest(lines[pos])
FROM (SELECT *, unnest(range(1, len(lines) + 1)) AS pos FROM ({_CHOSEN_DOCS}))"""
FLATTEN_DOCUMENT_HISTORY_SQL = f"""SELECT "order".order_id AS order_id, CAST(pos AS INTEGER) AS position,
  {_key("concat_ws('#', \"order\".order_id, CAST(pos AS VARCHAR))")} AS history_id,
  status_history[pos].status AS status, status_history[pos].status_date AS status_date, status_history[pos].updated_by AS updated_by
FROM (SELECT *, unnest(range(1, len(status_history) + 1)) AS pos FROM ({_CHOSEN_DOCS}))"""
CUSTOMER_SCD2_HISTORY_SQL = f"""WITH per_time AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY etl_loaded_at DESC,
      {", ".join(f"{c} DESC NULLS LAST" for c in SCHEMAS["customer_snapshots"].fieldNames())}) AS _rn
    FROM customer_snapshots WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL) WHERE _rn = 1),
hashed AS (SELECT *, md5(concat_ws('|', customer_name, segment, city, state, region, email)) AS customer_hash FROM per_time),
starts AS (SELECT *, lag(customer_hash) OVER (PARTITION BY customer_id ORDER BY updated_at) AS _prev FROM hashed)
SELECT customer_id, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to, lead(updated_at) OVER w IS NULL AS is_current,
  customer_name, segment, city, state, region, email, customer_hash
FROM starts WHERE _prev IS NULL OR _prev <> customer_hash WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)"""
MERGE_ORDER_LINE_BATCHES_SQL = f"""SELECT row_id, order_id, product_id, quantity, discount, sales, unit_price, cost, profit, etl_run_id AS applied_run_id
FROM ({_latest("order_line_snapshots", "row_id", ["etl_run_id DESC NULLS LAST", "updated_at DESC NULLS LAST", "etl_loaded_at DESC NULLS LAST"])})"""
RFM_SEGMENTS_SQL = _q(f"""SELECT customer_id, r_score, f_score, m_score,
  CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
       WHEN f_score >= 4 AND m_score >= 3 THEN 'Clients fidèles'
       WHEN r_score >= 4 AND f_score >= 3 THEN 'Clients potentiels'
       WHEN r_score >= 4 AND f_score <= 2 THEN 'Nouveaux clients'
       WHEN r_score <= 2 AND f_score >= 3 THEN 'Clients à risque'
       WHEN r_score <= 2 AND f_score <= 2 AND m_score <= 2 THEN 'Clients perdus'
       ELSE 'Autres segments' END AS segment
FROM ({RFM_SCORES_SQL.replace(WAREHOUSE_CTES, "")})""")
RFM_SEGMENT_STATS_SQL = _q(f"""SELECT segment, count(*) AS n_customers, count(*) * 100.0 / sum(count(*)) OVER () AS percentage,
  avg(b.recency_days) AS avg_recency, avg(b.frequency) AS avg_frequency, avg(b.monetary) AS avg_monetary, sum(b.monetary) AS total_monetary,
  avg(b.avg_order_value) AS avg_order_value
FROM ({RFM_SEGMENTS_SQL.replace(WAREHOUSE_CTES, "")}) s JOIN ({RFM_BASE_SQL.replace(WAREHOUSE_CTES, "")}) b USING (customer_id)
GROUP BY segment""")
RFM_SCORE_DISTRIBUTION_SQL = _q(f"""SELECT rfm_total, count(*) AS n_customers FROM ({RFM_SCORES_SQL.replace(WAREHOUSE_CTES, "")}) GROUP BY 1""")
EDA_PRODUCT_SUMMARY_SQL = _q(f"""SELECT count(*) AS unique_products, count(DISTINCT category) AS unique_categories,
  CAST(sum(total_quantity) AS BIGINT) AS total_quantity_sold, avg(avg_price) AS avg_product_price,
  (SELECT category FROM ({EDA_PRODUCTS_SQL.replace(WAREHOUSE_CTES, "")}) WHERE category IS NOT NULL GROUP BY category
   ORDER BY sum(total_sales) DESC, category LIMIT 1) AS top_category
FROM ({EDA_PRODUCTS_SQL.replace(WAREHOUSE_CTES, "")})""")
EDA_TEMPORAL_SUMMARY_SQL = _q(f"""SELECT min(full_date) AS first_date, max(full_date) AS last_date, count(*) AS total_days,
  avg(daily_orders) AS avg_daily_orders, avg(daily_sales) AS avg_daily_sales, arg_max(full_date, (daily_sales, -epoch(full_date))) AS best_day,
  CASE WHEN avg(daily_sales) FILTER (WHERE NOT is_weekend) <> 0
       THEN avg(daily_sales) FILTER (WHERE is_weekend) / avg(daily_sales) FILTER (WHERE NOT is_weekend) END AS weekend_vs_weekday_ratio
FROM ({EDA_DAILY_SQL.replace(WAREHOUSE_CTES, "")})""")
EDA_CALENDAR_AVERAGES_SQL = _q(f"""SELECT 'month' AS dimension, month_name AS value, avg(daily_sales) AS avg_daily_sales
FROM ({EDA_DAILY_SQL.replace(WAREHOUSE_CTES, "")}) GROUP BY 2
UNION ALL SELECT 'day_of_month', CAST(day_of_week AS VARCHAR), avg(daily_sales) FROM ({EDA_DAILY_SQL.replace(WAREHOUSE_CTES, "")}) GROUP BY 2""")
_SPEND = f"""SELECT customer_name, CAST(round(sum(sales_amount), 2) AS DOUBLE) AS total_spent, CAST(round(avg(sales_amount), 2) AS DOUBLE) AS avg_order,
  CAST(count(sales_amount) AS DOUBLE) AS order_count, count(*) FILTER (WHERE is_weekend) / count(*) AS weekend_ratio
FROM ({EDA_ORDERS_BASE_SQL.replace(WAREHOUSE_CTES, "")}) WHERE customer_name IS NOT NULL GROUP BY 1"""
_VARS = ["total_spent", "avg_order", "order_count", "weekend_ratio"]
EDA_CUSTOMER_CORRELATION_SQL = _q(", sp AS (" + _SPEND + ")\n" + "\nUNION ALL ".join(
    f"""SELECT '{a}' AS row_var, '{b}' AS col_var, CASE WHEN count(*) >= 2 AND stddev_pop({a}) > 0 AND stddev_pop({b}) > 0
        THEN {'1.0' if a == b else f'corr({a}, {b})'} END AS correlation FROM sp""" for a in _VARS for b in _VARS))
_FEATURES = ["nb_orders", "revenue", "avg_line", "nb_categories", "nb_countries", "avg_quantity", "nb_lines", "tenure_days", "days_since_last"]
SCALED_CUSTOMER_FEATURES_SQL = _q(", cf AS (" + CUSTOMER_FEATURES_SQL.replace(WAREHOUSE_CTES, "") + "),\nfences AS (SELECT " + ", ".join(
    f"quantile_cont({f}, 0.25) AS q1_{f}, quantile_cont({f}, 0.75) AS q3_{f}" for f in _FEATURES) + " FROM cf),\nclipped AS (SELECT cf.customer_id, " + ", ".join(
    f"CASE WHEN {f} IS NOT NULL THEN greatest(q1_{f} - 1.5 * (q3_{f} - q1_{f}), least(q3_{f} + 1.5 * (q3_{f} - q1_{f}), CAST({f} AS DOUBLE))) END AS {f}"
    for f in _FEATURES)
    + " FROM cf, fences),\nmoments AS (SELECT " + ", ".join(f"avg({f}) AS m_{f}, stddev_pop({f}) AS s_{f}" for f in _FEATURES)
    + " FROM clipped)\nSELECT customer_id, " + ", ".join(
    f"CASE WHEN {f} IS NULL THEN NULL WHEN s_{f} = 0 THEN 0.0 ELSE ({f} - m_{f}) / s_{f} END AS z_{f}" for f in _FEATURES)
    + " FROM clipped, moments")
_TX = ["total_amount", "nb_lines", "total_quantity", "avg_unit_price", "order_hour", "amount_per_line", "quantity_per_line",
       "weekday", "day_of_month", "month"]
TRANSACTION_FEATURES_SQL = _q(", base AS (" + TRANSACTION_FEATURES_BASE_SQL.replace(WAREHOUSE_CTES, "") + """),
raw AS (SELECT order_id, sales_amount, CAST(sales_amount AS DOUBLE) AS total_amount, CAST(nb_lines AS DOUBLE) AS nb_lines,
  CAST(total_quantity AS DOUBLE) AS total_quantity, avg_unit_price, CAST(order_hour AS DOUBLE) AS order_hour,
  CAST(sales_amount AS DOUBLE) / nb_lines AS amount_per_line, total_quantity / nb_lines AS quantity_per_line,
  CAST(isodow(order_date) - 1 AS DOUBLE) AS weekday, CAST(day(order_date) AS DOUBLE) AS day_of_month, CAST(month(order_date) AS DOUBLE) AS month
  FROM base),
p AS (SELECT """ + ", ".join(f"quantile_cont({f}, 0.01) AS lo_{f}, quantile_cont({f}, 0.99) AS hi_{f}" for f in _TX) + """ FROM raw),
c AS (SELECT order_id, sales_amount, """ + ", ".join(f"CASE WHEN {f} IS NOT NULL THEN greatest(lo_{f}, least(hi_{f}, {f})) END AS {f}" for f in _TX) + """ FROM raw, p),
m AS (SELECT """ + ", ".join(f"avg({f}) AS m_{f}" for f in _TX) + """ FROM c),
filled AS (SELECT order_id, sales_amount, """ + ", ".join(f"coalesce({f}, m_{f}) AS {f}" for f in _TX) + """ FROM c, m),
s AS (SELECT """ + ", ".join(f"avg({f}) AS a_{f}, stddev_pop({f}) AS s_{f}" for f in _TX) + """ FROM filled)
SELECT order_id, sales_amount, """ + ", ".join(f"CASE WHEN s_{f} = 0 OR s_{f} IS NULL THEN 0.0 ELSE ({f} - a_{f}) / s_{f} END AS z_{f}" for f in _TX)
    + " FROM filled, s")
AUDIT_SEARCH_SQL = """SELECT row_number() OVER (ORDER BY created_at DESC, audit_id DESC) AS position, count(*) OVER () AS total, audit_id,
  entity_type, entity_id, action, actor_username, source_service, created_at FROM audit_trail"""


def _quoted(expr: str) -> str:
    return f"""CASE WHEN {expr} IS NULL THEN '' ELSE '"' || replace({expr}, '"', '""') || '"' END"""


EXPORT_AUDIT_CSV_SQL = "SELECT audit_id, " + " || ',' || ".join(
    _quoted("strftime(created_at, '%Y-%m-%d %H:%M:%S.%f')" if c == "created_at" else f"CAST({c} AS VARCHAR)")
    for c in ["audit_id", "created_at", "entity_type", "entity_id", "action", "actor_user_id", "actor_username", "request_id",
              "source_service", "before_state", "after_state"]) + " AS csv_line FROM audit_trail"
SUPPLIER_PRODUCTS_SQL = _q("""SELECT s.supplier_id, s.supplier_name, CAST(len(coalesce(p.products, [])) AS INTEGER) AS product_count,
  coalesce(p.products, []) AS products
FROM clean_suppliers s LEFT JOIN (
  SELECT supplier_id, list({'product_id': product_id, 'product_name': product_name} ORDER BY product_name NULLS LAST, product_id) AS products
  FROM clean_products WHERE supplier_id IS NOT NULL GROUP BY supplier_id) p ON s.supplier_id = p.supplier_id""")
RESOLVE_PRODUCT_NAMES_SQL = _q(f"""SELECT f.line_no, f.product_name,
  CASE WHEN coalesce(c.n, 0) = 1 THEN 'RESOLVED' WHEN coalesce(c.n, 0) = 0 THEN 'NOT_FOUND' ELSE 'AMBIGUOUS' END AS status,
  CASE WHEN c.n = 1 THEN c.id END AS resolved_id, coalesce(c.n, 0) AS match_count
FROM (SELECT line_no, {_trim("product_name")} AS product_name FROM stock_feed) f
LEFT JOIN (SELECT lower(product_name) AS k, count(*) AS n, min(product_id) AS id FROM clean_products WHERE product_name IS NOT NULL GROUP BY 1) c
  ON lower(f.product_name) = c.k
WHERE f.product_name IS NOT NULL""")
ASSIGN_CUSTOMER_IDS_SQL = """WITH m AS (SELECT coalesce(max(CAST(regexp_extract(customer_id, '^[A-Z]{2}-([0-9]+)$', 1) AS DECIMAL(38,0)))
              FILTER (WHERE regexp_full_match(customer_id, '[A-Z]{2}-[0-9]+')), 0) AS m FROM customer_snapshots WHERE customer_id IS NOT NULL),
n AS (SELECT DISTINCT * FROM customer_snapshots WHERE customer_id IS NULL),
r AS (SELECT *, row_number() OVER (ORDER BY created_at NULLS LAST, updated_at NULLS LAST, customer_name NULLS LAST, email NULLS LAST,
        customer_id NULLS LAST, segment NULLS LAST, city NULLS LAST, state NULLS LAST, region NULLS LAST, country NULLS LAST,
        postal_code NULLS LAST, etl_loaded_at NULLS LAST, etl_run_id NULLS LAST) AS i FROM n)
SELECT 'CU-' || lpad(CAST(CAST(m.m + r.i AS DECIMAL(38,0)) AS VARCHAR), CAST(greatest(5, length(CAST(CAST(m.m + r.i AS DECIMAL(38,0)) AS VARCHAR))) AS INTEGER), '0')
  AS new_customer_id, customer_name, email, created_at, updated_at FROM r, m"""
SEED_ACCOUNTING_PERIODS_SQL = """SELECT * FROM fiscal_periods WHERE period_code NOT IN ('202412', '202501')
UNION ALL SELECT '202412', DATE '2024-12-01', DATE '2024-12-31', 'closed', TIMESTAMP '2025-01-01 00:00:00'
UNION ALL SELECT '202501', DATE '2025-01-01', DATE '2025-01-31', 'open', NULL"""
CUSTOMER_CHANGE_AUDIT_SQL = f"""WITH
b AS (SELECT customer_id, customer_name, segment, city, state, region, email FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS FIRST, etl_loaded_at DESC NULLS LAST,
    {", ".join(f"{c} DESC NULLS LAST" for c in SCHEMAS["customer_snapshots"].fieldNames())}) AS _rn
  FROM customer_snapshots WHERE customer_id IS NOT NULL AND etl_loaded_at < TIMESTAMP '2024-07-01 00:00:00') WHERE _rn = 1),
a AS (SELECT customer_id, customer_name, segment, city, state, region, email FROM ({_latest("customer_snapshots", "customer_id", ["updated_at DESC NULLS FIRST", "etl_loaded_at DESC NULLS LAST"])}))
SELECT 'customer' AS entity_type, coalesce(a.customer_id, b.customer_id) AS entity_id,
  CASE WHEN b.customer_id IS NULL THEN 'create' WHEN a.customer_id IS NULL THEN 'delete' ELSE 'update' END AS action,
  CASE WHEN b.customer_id IS NOT NULL THEN to_json({{'customer_name': b.customer_name, 'segment': b.segment, 'city': b.city, 'state': b.state,
       'region': b.region, 'email': b.email}}) END AS before_state,
  CASE WHEN a.customer_id IS NOT NULL THEN to_json({{'customer_name': a.customer_name, 'segment': a.segment, 'city': a.city, 'state': a.state,
       'region': a.region, 'email': a.email}}) END AS after_state
FROM b FULL OUTER JOIN a ON a.customer_id = b.customer_id
WHERE b.customer_id IS NULL OR a.customer_id IS NULL OR a.customer_name IS DISTINCT FROM b.customer_name OR a.segment IS DISTINCT FROM b.segment
   OR a.city IS DISTINCT FROM b.city OR a.state IS DISTINCT FROM b.state OR a.region IS DISTINCT FROM b.region OR a.email IS DISTINCT FROM b.email"""


ORDER_CYCLE_TIMES_SQL = _q("""SELECT order_id,
  min(status_date) FILTER (WHERE status = 'Draft') AS draft_at, min(status_date) FILTER (WHERE status = 'Submitted') AS submitted_at,
  min(status_date) FILTER (WHERE status = 'Approved') AS approved_at, min(status_date) FILTER (WHERE status = 'Shipped') AS shipped_at,
  min(status_date) FILTER (WHERE status = 'Closed') AS closed_at,
  CASE WHEN epoch(shipped_at) - epoch(draft_at) >= 0 THEN CAST(floor(epoch(shipped_at)) - floor(epoch(draft_at)) AS DOUBLE) / 3600 END AS hours_to_ship,
  CASE WHEN epoch(closed_at) - epoch(draft_at) >= 0 THEN CAST(floor(epoch(closed_at)) - floor(epoch(draft_at)) AS DOUBLE) / 3600 END AS hours_to_close
FROM clean_status_history WHERE order_id IS NOT NULL AND status_date IS NOT NULL GROUP BY order_id""")


WAREHOUSE_VOLUMES_SQL = _q(""", fact_transition AS (SELECT DISTINCT order_id, status, status_date FROM clean_status_history WHERE order_id IS NOT NULL)
SELECT * FROM (VALUES ('dim_date', (SELECT count(*) FROM dim_date)), ('dim_customer', (SELECT count(*) FROM dim_customer)),
  ('dim_product', (SELECT count(*) FROM dim_product)), ('dim_supplier', (SELECT count(*) FROM dim_supplier)),
  ('dim_geography', (SELECT count(*) FROM dim_geography)), ('fact_sales_order_line', (SELECT count(*) FROM fact_sales)),
  ('fact_status_transition', (SELECT count(*) FROM fact_transition)),
  ('fact_inventory_snapshot', (SELECT count(*) FROM clean_products))) AS t(table_name, row_count)""")
ORDER_DETAIL_SQL = _q("""SELECT o.order_id, o.customer_id, o.order_date, o.ship_date, o.current_status, o.ship_mode,
  coalesce(l.lines, []) AS lines, coalesce(h.history, []) AS history
FROM dedup_orders o
LEFT JOIN (SELECT order_id, list({'row_id': row_id, 'product_id': product_id, 'quantity': quantity, 'discount': discount, 'sales': sales,
                  'unit_price': unit_price, 'cost': cost, 'profit': profit} ORDER BY row_id) AS lines
           FROM clean_order_lines WHERE order_id IS NOT NULL GROUP BY order_id) l ON o.order_id = l.order_id
LEFT JOIN (SELECT order_id, list({'id': id, 'status': status, 'status_date': status_date, 'updated_by': updated_by}
                  ORDER BY status_date NULLS LAST, id) AS history
           FROM clean_status_history WHERE order_id IS NOT NULL GROUP BY order_id) h ON o.order_id = h.order_id""")
CUSTOMER_LIST_SQL = _q("""SELECT row_number() OVER (ORDER BY customer_name NULLS LAST, customer_id) AS position, customer_id, customer_name,
  segment, city, state, region, email FROM clean_customers""")
SUPPLIER_LIST_SQL = _q("""SELECT row_number() OVER (ORDER BY supplier_name NULLS LAST, supplier_id) AS position, supplier_id, supplier_name,
  country, contact_email, rating, lead_time_days, active FROM clean_suppliers""")
STREAM_LATEST_STATUS_SQL = f"""SELECT order_id, status, status_date, id AS history_id, updated_by FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY status_date DESC NULLS FIRST, id DESC NULLS FIRST, created_at DESC NULLS FIRST,
    {", ".join(f"{c} DESC NULLS LAST" for c in SCHEMAS["status_history"].fieldNames())}) AS _rn
  FROM status_history WHERE order_id IS NOT NULL) WHERE _rn = 1"""

SUPPLIER_PERFORMANCE_SQL = _q("""SELECT s.supplier_id, s.supplier_name, s.country,
  (SELECT count(*) FROM clean_products p WHERE p.supplier_id = s.supplier_id) AS products,
  (SELECT count(*) FROM clean_products p WHERE p.supplier_id = s.supplier_id AND stock_quantity <= 0) AS out_of_stock_products,
  (SELECT count(*) FROM clean_products p WHERE p.supplier_id = s.supplier_id AND stock_quantity < 10) AS low_stock_products,
  count(DISTINCT f.order_id) AS orders, CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS quantity,
  CAST(coalesce(sum(f.sales_amount), 0) AS DOUBLE) AS revenue, CAST(coalesce(sum(f.profit_amount), 0) AS DOUBLE) AS profit,
  CASE WHEN sum(f.sales_amount) > 0 THEN round(CAST(coalesce(sum(f.profit_amount), 0) AS DOUBLE) / CAST(sum(f.sales_amount) AS DOUBLE) * 100, 1) ELSE 0 END AS margin_pct
FROM clean_suppliers s LEFT JOIN dim_product p ON p.supplier_id = s.supplier_id LEFT JOIN fact_sales f ON f.product_key = p.product_key
GROUP BY s.supplier_id, s.supplier_name, s.country""")
SUPPLIER_LEAD_TIME_PERFORMANCE_SQL = _q("""SELECT CAST(row_number() OVER (ORDER BY on_time_rate DESC NULLS LAST, avg_days NULLS LAST, supplier_id) AS INTEGER) AS rank, * FROM (
  SELECT supplier_id, supplier_name, lead_time_days, count(days) AS shipments, avg(days) AS avg_days, CAST(max(days) AS INTEGER) AS max_days,
    CASE WHEN lead_time_days >= 0 THEN count(*) FILTER (days > lead_time_days) END AS late_shipments,
    CASE WHEN lead_time_days >= 0 AND count(days) > 0 THEN count(*) FILTER (days <= lead_time_days) / count(days) END AS on_time_rate
  FROM (SELECT DISTINCT s.supplier_id, s.supplier_name, s.lead_time_days, o.order_id, o.ship_date - o.order_date AS days
        FROM clean_suppliers s LEFT JOIN clean_products p ON p.supplier_id = s.supplier_id
        LEFT JOIN clean_order_lines l ON l.product_id = p.product_id LEFT JOIN clean_orders o ON o.order_id = l.order_id)
  GROUP BY supplier_id, supplier_name, lead_time_days)""")
REPLENISHMENT_PLAN_SQL = _q("""SELECT p.product_id, p.product_name, p.warehouse_location, p.supplier_id, s.supplier_name, s.lead_time_days,
  p.stock_quantity, p.reorder_level, p.reorder_quantity, CAST(p.reorder_quantity * p.unit_cost AS DECIMAL(18,4)) AS order_cost,
  CASE WHEN s.lead_time_days >= 0 THEN DATE '2025-01-01' + s.lead_time_days END AS expected_date,
  CAST(coalesce(u.units, 0) AS BIGINT) AS units_sold, CASE WHEN u.units > 0 THEN p.stock_quantity * 30 / u.units END AS days_of_cover
FROM latest_products p LEFT JOIN clean_suppliers s ON s.supplier_id = p.supplier_id
LEFT JOIN (SELECT l.product_id, sum(l.quantity) AS units FROM clean_order_lines l JOIN clean_orders o ON o.order_id = l.order_id
           WHERE o.order_date >= DATE '2024-12-02' AND o.order_date < DATE '2025-01-01' GROUP BY l.product_id) u ON u.product_id = p.product_id
WHERE p.stock_quantity <= p.reorder_level""")
CUSTOMER_MONTHS = """, bought AS (
  SELECT c.customer_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month, sum(l.sales) AS revenue
  FROM clean_order_lines l JOIN clean_orders o ON o.order_id = l.order_id JOIN clean_customers c ON c.customer_id = o.customer_id
  WHERE o.order_date IS NOT NULL GROUP BY ALL)
"""
MONTHLY_CUSTOMER_RETENTION_SQL = _q(CUSTOMER_MONTHS + """SELECT month, customers, CASE WHEN month < latest THEN retained END AS retained_customers,
  CASE WHEN month < latest THEN retained / customers END AS retention_rate
FROM (SELECT a.month, count(*) AS customers, count(b.month) AS retained, (SELECT max(month) FROM bought) AS latest
      FROM bought a LEFT JOIN bought b ON b.customer_id = a.customer_id AND b.month = a.month + INTERVAL 1 MONTH GROUP BY a.month)""")
CUSTOMER_COHORTS_SQL = _q(CUSTOMER_MONTHS + """, joined AS (SELECT customer_id, min(month) AS cohort_month FROM bought GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM joined GROUP BY cohort_month),
frame AS (SELECT *, CAST(unnest(generate_series(cohort_month, (SELECT max(month) FROM bought), INTERVAL 1 MONTH)) AS DATE) AS sales_month FROM sizes)
SELECT f.cohort_month, f.sales_month, CAST(datediff('month', f.cohort_month, f.sales_month) AS INTEGER) AS months_since, f.cohort_customers,
  count(b.customer_id) AS active_customers, count(b.customer_id) / f.cohort_customers AS active_share, CAST(coalesce(sum(b.revenue), 0) AS DOUBLE) AS revenue
FROM frame f LEFT JOIN (SELECT * FROM bought JOIN joined USING (customer_id)) b ON b.cohort_month = f.cohort_month AND b.month = f.sales_month
GROUP BY f.cohort_month, f.sales_month, f.cohort_customers""")


SOLD = """, sold AS (
  SELECT l.order_id, l.row_id, l.product_id, p.product_id IS NOT NULL AS product_found, p.category, c.customer_id, c.segment, o.region, o.order_date,
         l.quantity, l.sales, l.profit
  FROM clean_order_lines l JOIN clean_orders o USING (order_id) LEFT JOIN clean_products p ON p.product_id = l.product_id
  LEFT JOIN clean_customers c ON c.customer_id = o.customer_id)"""


def _detail(kind: str, records: str) -> str:
    """Records of one kind with their sales so far."""
    return _q(SOLD + f""", records AS ({records}),
sales AS (SELECT {kind}_id, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(sales) AS DOUBLE) AS revenue,
  min(order_date) AS first_order_date, max(order_date) AS last_order_date FROM sold GROUP BY {kind}_id)
SELECT r.*, coalesce(orders, 0) AS orders, coalesce(quantity, 0) AS quantity, coalesce(revenue, 0) AS revenue, first_order_date, last_order_date
FROM records r LEFT JOIN sales USING ({kind}_id)""")


CUSTOMER_DETAIL_SQL = _detail("customer", "SELECT * FROM clean_customers")
PRODUCT_DETAIL_SQL = _detail("product", PRODUCT_CATALOG_SQL.removeprefix(WAREHOUSE_CTES))


def _cube_level(kept: tuple[str, ...]) -> str:
    kinds = {"year": "INTEGER", "quarter": "INTEGER"}
    columns = ", ".join(c if c in kept else f"CAST(NULL AS {kinds.get(c, 'VARCHAR')}) AS {c}" for c in ("year", "quarter", "region", "segment", "category"))
    return f"""SELECT '{",".join(kept)}' AS level, {columns}, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
  CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity, CAST(coalesce(sum(sales), 0) AS DOUBLE) AS revenue, CAST(coalesce(sum(profit), 0) AS DOUBLE) AS profit
FROM dated""" + (f" GROUP BY {', '.join(kept)}" if kept else "")


REVENUE_BRIDGE_SQL = _q(SOLD + """, products AS (
  SELECT product_id, category, count(*) FILTER (year(order_date) = 2024) AS now, count(*) FILTER (year(order_date) = 2023) AS before,
    CAST(coalesce(sum(sales) FILTER (year(order_date) = 2024), 0) AS DOUBLE) AS r1, CAST(coalesce(sum(sales) FILTER (year(order_date) = 2023), 0) AS DOUBLE) AS r0,
    CAST(coalesce(sum(quantity) FILTER (year(order_date) = 2024), 0) AS DOUBLE) AS q1, CAST(coalesce(sum(quantity) FILTER (year(order_date) = 2023), 0) AS DOUBLE) AS q0
  FROM sold WHERE product_found AND year(order_date) IN (2023, 2024) GROUP BY product_id, category),
kinds AS (SELECT *, CASE WHEN before = 0 THEN 'new' WHEN now = 0 THEN 'lost' WHEN q1 > 0 AND q0 > 0 THEN 'both' ELSE 'other' END AS kind FROM products)
SELECT category, sum(r0) AS previous_revenue, coalesce(sum((r1 / q1 - r0 / q0) * q1) FILTER (kind = 'both'), 0) AS price_effect,
  coalesce(sum((q1 - q0) * r0 / q0) FILTER (kind = 'both'), 0) AS volume_effect, coalesce(sum(r1 - r0) FILTER (kind = 'new'), 0) AS new_products,
  coalesce(sum(r1 - r0) FILTER (kind = 'lost'), 0) AS lost_products, coalesce(sum(r1 - r0) FILTER (kind = 'other'), 0) AS other_effect, sum(r1) AS current_revenue
FROM kinds GROUP BY category""")
SALES_CUBE_SQL = _q(SOLD + """, dated AS (
  SELECT *, CAST(year(order_date) AS INTEGER) AS year, CAST(quarter(order_date) AS INTEGER) AS quarter FROM sold)
""" + " UNION ALL ".join(
    _cube_level(time + region + segment + category) for time in (("year", "quarter"), ("year",), ()) for region in (("region",), ())
    for segment in (("segment",), ()) for category in (("category",), ())))
PRODUCT_AFFINITY_SQL = _q(SOLD + """, baskets AS (SELECT DISTINCT order_id, product_id FROM sold WHERE product_found),
totals AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id), size AS (SELECT count(DISTINCT order_id) AS n FROM baskets),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders
          FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, pair_orders, a.orders AS orders_a, b.orders AS orders_b, pair_orders / n AS support, pair_orders / a.orders AS confidence_ab,
  pair_orders / b.orders AS confidence_ba, CAST(pair_orders AS DOUBLE) * n / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pairs JOIN totals a ON a.product_id = product_a JOIN totals b ON b.product_id = product_b, size""")


LANDED = ("order_snapshots", "order_line_snapshots", "status_history", "customer_snapshots", "product_snapshots", "supplier_snapshots")


def _state(table: str, cutoff: str = "9999-12-31") -> str:
    """A table of the warehouse as it was when only the rows loaded before a time had landed."""
    landed = ", ".join(f"{t} AS (SELECT * FROM {t} WHERE etl_loaded_at < TIMESTAMP '{cutoff}')" for t in LANDED)
    return f"(WITH {landed}, {WAREHOUSE_CTES.strip().removeprefix('WITH')} SELECT * FROM {table})"


def _part(name: str, table: str, columns: str) -> str:
    """Orders with a row of one part that only one of the two states has."""
    old, new = (f"(SELECT {columns}, count(*) AS times FROM {_state(table, *cutoff)} WHERE order_id IS NOT NULL GROUP BY ALL)" for cutoff in (("2024-07-01",), ()))
    return f"SELECT DISTINCT order_id, '{name}' AS part FROM (({old} EXCEPT {new}) UNION ALL ({new} EXCEPT {old}))"


CHANGED_ORDERS_SQL = f"""WITH parts AS (
  {_part("header", "clean_orders", "* EXCLUDE (source_updated_at)")} UNION ALL
  {_part("lines", "clean_order_lines", "* EXCLUDE (source_updated_at)")} UNION ALL
  {_part("history", "clean_status_history", "* EXCLUDE (source_updated_at)")}),
old AS (SELECT order_id FROM {_state("clean_orders", "2024-07-01")}), new AS (SELECT order_id FROM {_state("clean_orders")})
SELECT p.order_id, CASE WHEN any_value(o.order_id) IS NULL AND any_value(n.order_id) IS NOT NULL THEN 'new'
    WHEN any_value(o.order_id) IS NOT NULL AND any_value(n.order_id) IS NULL THEN 'removed' ELSE 'changed' END AS change,
  bool_or(part = 'header') AS header_changed, bool_or(part = 'lines') AS lines_changed, bool_or(part = 'history') AS history_changed
FROM parts p LEFT JOIN old o ON o.order_id = p.order_id LEFT JOIN new n ON n.order_id = p.order_id GROUP BY p.order_id"""


def _sales_lines(*cutoff: str) -> str:
    return f"""(SELECT l.order_id, l.row_id, c.customer_id, p.product_id,
    md5(concat_ws('|', o.country, o.region, o.state, o.city, o.postal_code)) AS geography_hash, o.order_date, o.ship_date, o.current_status, o.ship_mode,
    l.quantity, l.discount AS discount_rate, l.sales AS sales_amount, l.unit_price AS unit_price_amount, l.cost AS cost_amount, l.profit AS profit_amount
  FROM {_state("clean_order_lines", *cutoff)} l JOIN {_state("clean_orders", *cutoff)} o ON o.order_id = l.order_id
  LEFT JOIN {_state("clean_customers", *cutoff)} c ON c.customer_id = o.customer_id LEFT JOIN {_state("clean_products", *cutoff)} p ON p.product_id = l.product_id)"""


INCREMENTAL_SALES_LOAD_SQL = f"""WITH old AS {_sales_lines("2024-07-01")}, new AS {_sales_lines()}
SELECT n.*, CASE WHEN o.row_id IS NULL THEN 'insert' WHEN o = n THEN 'unchanged' ELSE 'update' END AS action
FROM new n LEFT JOIN old o ON o.order_id = n.order_id AND o.row_id = n.row_id
UNION ALL SELECT o.*, 'keep' FROM old o ANTI JOIN new n ON o.order_id = n.order_id AND o.row_id = n.row_id"""


ROLLING_ACTIVITY_SQL = _q("""SELECT d.full_date, w.window_days, count(DISTINCT f.customer_key) AS customers, count(DISTINCT f.order_id) AS orders,
  CAST(coalesce(sum(f.sales_amount), 0) AS DOUBLE) AS revenue
FROM (SELECT CAST(unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY)) AS DATE) AS full_date
      FROM fact_sales JOIN dim_date ON order_date_key = date_key) d
CROSS JOIN (VALUES (30), (60), (90)) w(window_days)
LEFT JOIN (SELECT full_date, f.* FROM fact_sales f JOIN dim_date ON order_date_key = date_key) f
  ON f.full_date BETWEEN d.full_date - w.window_days AND d.full_date GROUP BY ALL""")
SEGMENT_SALES_HISTORY_SQL = _q(f""", history AS ({CUSTOMER_SCD2_HISTORY_SQL})
SELECT CAST(year(o.order_date) AS INTEGER) AS year,
  CASE WHEN o.order_date IS NOT NULL THEN coalesce(
    (SELECT max_by(struct_pack(s := h.segment), h.valid_from) FROM history h WHERE h.customer_id = c.customer_id AND h.valid_from < o.order_date + INTERVAL 1 DAY),
    (SELECT min_by(struct_pack(s := h.segment), h.valid_from) FROM history h WHERE h.customer_id = c.customer_id)).s END AS segment_then,
  c.segment AS segment_now, count(DISTINCT c.customer_id) AS customers, count(DISTINCT f.order_id) AS orders,
  CAST(coalesce(sum(f.sales_amount), 0) AS DOUBLE) AS revenue, CAST(coalesce(sum(f.profit_amount), 0) AS DOUBLE) AS profit
FROM fact_sales f JOIN dim_customer c ON c.customer_key = f.customer_key JOIN clean_orders o ON o.order_id = f.order_id GROUP BY ALL""")
LOAD_RECONCILIATION_SQL = _q(f""", landed AS (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY updated_at DESC NULLS LAST, etl_loaded_at DESC NULLS LAST,
    {", ".join(f"{c} DESC NULLS LAST" for c in SCHEMAS["order_line_snapshots"].fieldNames())}) AS place FROM order_line_snapshots)
SELECT l.etl_run_id, CASE WHEN l.row_id IS NULL THEN 'no_id' WHEN place > 1 THEN 'superseded' WHEN o.ship_date < o.order_date THEN 'rejected_order'
    WHEN o.order_id IS NULL THEN 'unknown_order' ELSE 'loaded' END AS outcome,
  count(*) AS line_count, CAST(coalesce(sum(sales), 0) AS DOUBLE) AS sales_amount
FROM landed l LEFT JOIN dedup_orders o ON o.order_id = l.order_id GROUP BY ALL""")


ACCESS = """WITH users AS (SELECT * FROM access_records WHERE record_type = 'user' AND user_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY record_id DESC) = 1),
roles AS (SELECT * FROM access_records WHERE record_type = 'role' AND role_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY role_id ORDER BY record_id DESC) = 1),
rights AS (SELECT * FROM access_records WHERE record_type = 'permission' AND permission_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY permission_id ORDER BY record_id DESC) = 1),
granted AS (SELECT r.role_id, r.role_code, p.permission_code FROM access_records l JOIN roles r ON r.role_id = l.role_id JOIN rights p ON p.permission_id = l.permission_id
            WHERE l.record_type = 'role_permission')
"""
ROLE_PERMISSIONS_SQL = ACCESS + """SELECT r.role_id, r.role_code, r.role_name, coalesce(list_sort(list(DISTINCT g.permission_code) FILTER (g.permission_code IS NOT NULL)), []) AS permissions
FROM roles r LEFT JOIN granted g ON g.role_id = r.role_id GROUP BY ALL"""
ACCESS_REVIEW_SQL = ACCESS + """, held AS (
  SELECT u.user_id, g.permission_code, coalesce(list_sort(list(DISTINCT g.role_code) FILTER (g.role_code IS NOT NULL)), []) AS roles
  FROM access_records l JOIN users u ON u.user_id = l.user_id JOIN granted g ON g.role_id = l.role_id
  WHERE l.record_type = 'user_role' AND (g.permission_code IN ('orders.transition', 'users.manage')
    OR regexp_full_match(g.permission_code, '(order|product|customer|supplier)s[.](create|update|delete)')) GROUP BY ALL),
used AS (SELECT actor_user_id AS user_id, code AS permission_code, count(*) AS uses, max(created_at) AS last_used FROM (
    SELECT *, CASE WHEN entity_type = 'user' THEN 'users.manage' WHEN entity_type = 'order' AND action = 'status_change' THEN 'orders.transition'
      WHEN entity_type IN ('order', 'product', 'customer', 'supplier') AND action IN ('create', 'update', 'delete') THEN entity_type || 's.' || action END AS code
    FROM audit_trail) WHERE actor_user_id IS NOT NULL AND code IS NOT NULL GROUP BY ALL)
SELECT user_id, permission_code, u.username, u.is_active, coalesce(roles, []) AS roles, coalesce(uses, 0) AS uses, last_used,
  CASE WHEN roles IS NULL THEN 'not granted' WHEN uses IS NULL THEN 'unused' ELSE 'in use' END AS finding
FROM held FULL JOIN used USING (user_id, permission_code) LEFT JOIN users u USING (user_id)"""


def _last_lines(feed: str, key: str) -> str:
    """The last line of each key, trimmed, with empty values as NULL."""
    values = ", ".join(f"nullif(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '') AS {c}" for c in SCHEMAS[feed].fieldNames() if c != "line_no")
    return f"(SELECT * FROM (SELECT line_no, {values} FROM {feed}) WHERE {key} IS NOT NULL QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY line_no DESC) = 1)"


def _number(c: str, kind: str) -> str:
    digits = f"CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN {c} END"
    return f"TRY_CAST(trunc(TRY_CAST({digits} AS DECIMAL(38, 10))) AS INTEGER)" if kind == "INTEGER" else f"TRY_CAST({digits} AS {kind})"


IMPORT_CUSTOMER_FEED_SQL = f"""SELECT customer_id, customer_name, segment, city, state, region, gender, {_number("age", "INTEGER")} AS age, email,
  CASE WHEN regexp_full_match(registration_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(registration_date AS DATE) END AS registration_date,
  {_number("total_sales", "DECIMAL(14, 2)")} AS total_sales, {_number("total_profit", "DECIMAL(14, 2)")} AS total_profit,
  {_number("total_orders", "INTEGER")} AS total_orders, {_number("average_order_value", "DECIMAL(14, 2)")} AS average_order_value,
  customer_segment_score, customer_name IS NOT NULL AS accepted FROM {_last_lines("customer_feed", "customer_id")}"""
IMPORT_PRODUCT_FEED_SQL = f"""SELECT *, product_name IS NOT NULL AND coalesce(unit_cost >= 0, TRUE) AND coalesce(unit_price >= 0, TRUE) AND coalesce(stock_quantity >= 0, TRUE) AS accepted
FROM (SELECT product_id, product_name, category, sub_category, {_number("unit_cost", "DECIMAL(14, 4)")} AS unit_cost, {_number("stock_quantity", "INTEGER")} AS stock_quantity,
  supplier_id, {_number("unit_price", "DECIMAL(14, 4)")} AS unit_price, {_number("total_units_sold", "INTEGER")} AS total_units_sold,
  {_number("margin_percentage", "DECIMAL(8, 4)")} AS margin_percentage FROM {_last_lines("product_feed", "product_id")})"""
IMPORT_STATUS_FEED_SQL = r"""WITH lines AS (
  SELECT line_no, nullif(trim(order_id), '') AS order_id, nullif(trim(status), '') AS status, nullif(trim(updated_by), '') AS updated_by,
    CASE WHEN regexp_full_match(trim(status_date), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN TRY_CAST(trim(status_date) AS TIMESTAMP) END AS status_date
  FROM order_status_feed),
steps AS (SELECT order_id, status, status_date, arg_max(struct_pack(v := updated_by), line_no).v AS updated_by, min(line_no) AS first_line FROM lines
  WHERE status IS NOT NULL AND status_date IS NOT NULL AND order_id IN (SELECT trim(order_id) FROM transaction_feed WHERE trim(order_id) <> '') GROUP BY ALL)
SELECT order_id, status, status_date, updated_by, row_number() OVER (PARTITION BY order_id ORDER BY status_date DESC, first_line DESC) = 1 AS is_current FROM steps"""


REFERENCE_SQL: dict[str, str] = {
    "role_permissions": ROLE_PERMISSIONS_SQL, "access_review": ACCESS_REVIEW_SQL, "import_customer_feed": IMPORT_CUSTOMER_FEED_SQL,
    "import_product_feed": IMPORT_PRODUCT_FEED_SQL, "import_status_feed": IMPORT_STATUS_FEED_SQL,
    "rolling_activity": ROLLING_ACTIVITY_SQL, "segment_sales_history": SEGMENT_SALES_HISTORY_SQL,
    "load_reconciliation": LOAD_RECONCILIATION_SQL,
    "changed_orders": CHANGED_ORDERS_SQL, "incremental_sales_load": INCREMENTAL_SALES_LOAD_SQL,
    "sales_cube": SALES_CUBE_SQL, "product_affinity": PRODUCT_AFFINITY_SQL,
    "supplier_performance": SUPPLIER_PERFORMANCE_SQL, "supplier_lead_time_performance": SUPPLIER_LEAD_TIME_PERFORMANCE_SQL,
    "replenishment_plan": REPLENISHMENT_PLAN_SQL, "monthly_customer_retention": MONTHLY_CUSTOMER_RETENTION_SQL,
    "customer_cohorts": CUSTOMER_COHORTS_SQL, "revenue_bridge": REVENUE_BRIDGE_SQL,
    "clean_customers": CLEAN_CUSTOMERS_SQL, "clean_suppliers": CLEAN_SUPPLIERS_SQL, "clean_products": CLEAN_PRODUCTS_SQL,
    "clean_orders": CLEAN_ORDERS_SQL, "clean_order_lines": CLEAN_ORDER_LINES_SQL,
    "clean_status_history": CLEAN_STATUS_HISTORY_SQL, "reject_bad_dates": REJECT_BAD_DATES_SQL,
    "dup_customers": DUP_CUSTOMERS_SQL, "dup_products": DUP_PRODUCTS_SQL, "dim_customer": DIM_CUSTOMER_SQL,
    "dim_supplier": DIM_SUPPLIER_SQL, "dim_product": DIM_PRODUCT_SQL, "dim_date": DIM_DATE_SQL,
    "dim_ship_mode": DIM_SHIP_MODE_SQL, "dim_order_status": DIM_ORDER_STATUS_SQL, "fact_sales": FACT_SALES_SQL,
    "kpis": KPIS_SQL, "segment_performance": SEGMENT_PERFORMANCE_SQL, "category_performance": CATEGORY_PERFORMANCE_SQL,
    "daily_sales": DAILY_SALES_SQL, "monthly_trend": MONTHLY_TREND_SQL, "ship_mode_performance": SHIP_MODE_PERFORMANCE_SQL,
    "top_products": TOP_PRODUCTS_SQL, "top_customers": TOP_CUSTOMERS_SQL, "region_performance": REGION_PERFORMANCE_SQL,
    "integrity_checks": INTEGRITY_CHECKS_SQL, "validate_order_lines": VALIDATE_ORDER_LINES_SQL,
    "validate_orders": VALIDATE_ORDERS_SQL, "referential_orphans": REFERENTIAL_ORPHANS_SQL, "rfm_base": RFM_BASE_SQL,
    "dim_geography": DIM_GEOGRAPHY_SQL, "fact_status_transition": FACT_STATUS_TRANSITION_SQL,
    "fact_inventory_snapshot": FACT_INVENTORY_SNAPSHOT_SQL, "stock_alerts": STOCK_ALERTS_SQL, "lowest_stock": LOWEST_STOCK_SQL,
    "status_summary": STATUS_SUMMARY_SQL, "recent_orders": RECENT_ORDERS_SQL, "month_over_month": MONTH_OVER_MONTH_SQL,
    "region_last_30_days": REGION_LAST_30_DAYS_SQL, "period_summary": PERIOD_SUMMARY_SQL,
    "validate_products": VALIDATE_PRODUCTS_SQL, "validate_suppliers": VALIDATE_SUPPLIERS_SQL,
    "validate_customers": VALIDATE_CUSTOMERS_SQL, "line_check_constraints": LINE_CHECK_CONSTRAINTS_SQL,
    "closed_period_orders": CLOSED_PERIOD_ORDERS_SQL, "invalid_transitions": INVALID_TRANSITIONS_SQL,
    "duplicate_entities": DUPLICATE_ENTITIES_SQL, "sync_current_status": SYNC_CURRENT_STATUS_SQL, "order_list": ORDER_LIST_SQL,
    "product_catalog": PRODUCT_CATALOG_SQL, "purge_rejected_orders": PURGE_REJECTED_ORDERS_SQL,
    "eda_orders_base": EDA_ORDERS_BASE_SQL, "eda_products": EDA_PRODUCTS_SQL, "eda_daily": EDA_DAILY_SQL,
    "eda_order_summary": EDA_ORDER_SUMMARY_SQL, "sales_boxplot": SALES_BOXPLOT_SQL, "rfm_scores": RFM_SCORES_SQL,
    "customer_features": CUSTOMER_FEATURES_SQL, "transaction_features_base": TRANSACTION_FEATURES_BASE_SQL,
    "sales_histogram": SALES_HISTOGRAM_SQL, "import_supplier_feed": IMPORT_SUPPLIER_FEED_SQL,
    "import_transaction_orders": IMPORT_TRANSACTION_ORDERS_SQL, "import_transaction_lines": IMPORT_TRANSACTION_LINES_SQL,
    "overlay_stock_feed": OVERLAY_STOCK_FEED_SQL, "patch_stock_feed": PATCH_STOCK_FEED_SQL,
    "flatten_document_orders": FLATTEN_DOCUMENT_ORDERS_SQL, "flatten_document_lines": FLATTEN_DOCUMENT_LINES_SQL,
    "flatten_document_history": FLATTEN_DOCUMENT_HISTORY_SQL, "customer_scd2_history": CUSTOMER_SCD2_HISTORY_SQL,
    "merge_order_line_batches": MERGE_ORDER_LINE_BATCHES_SQL, "rfm_segments": RFM_SEGMENTS_SQL,
    "rfm_segment_stats": RFM_SEGMENT_STATS_SQL, "rfm_score_distribution": RFM_SCORE_DISTRIBUTION_SQL,
    "eda_product_summary": EDA_PRODUCT_SUMMARY_SQL, "eda_temporal_summary": EDA_TEMPORAL_SUMMARY_SQL,
    "eda_calendar_averages": EDA_CALENDAR_AVERAGES_SQL, "eda_customer_correlation": EDA_CUSTOMER_CORRELATION_SQL,
    "scaled_customer_features": SCALED_CUSTOMER_FEATURES_SQL, "transaction_features": TRANSACTION_FEATURES_SQL,
    "audit_search": AUDIT_SEARCH_SQL, "export_audit_csv": EXPORT_AUDIT_CSV_SQL, "supplier_products": SUPPLIER_PRODUCTS_SQL,
    "resolve_product_names": RESOLVE_PRODUCT_NAMES_SQL, "assign_customer_ids": ASSIGN_CUSTOMER_IDS_SQL,
    "seed_accounting_periods": SEED_ACCOUNTING_PERIODS_SQL, "customer_change_audit": CUSTOMER_CHANGE_AUDIT_SQL,
    "order_cycle_times": ORDER_CYCLE_TIMES_SQL, "warehouse_volumes": WAREHOUSE_VOLUMES_SQL, "order_detail": ORDER_DETAIL_SQL,
    "customer_list": CUSTOMER_LIST_SQL, "customer_detail": CUSTOMER_DETAIL_SQL, "supplier_list": SUPPLIER_LIST_SQL,
    "product_detail": PRODUCT_DETAIL_SQL, "stream_order_line_upsert": CLEAN_ORDER_LINES_SQL,
    "stream_latest_status": STREAM_LATEST_STATUS_SQL,
}
