"""DuckDB SQL equivalents of the merchandising queries."""

from shelfspark.queries.cleaning_sql import CLEAN_TRANSACTIONS
from shelfspark.queries.lines_sql import product_features_sql
from shelfspark.queries.products_sql import IS_USABLE

# POS lines enriched with the sale date, month and the product's stored cluster.
SALES = """
    SELECT pos_lines.*, cluster, CAST(transaction_datetime AS DATE) AS day,
        CAST(date_trunc('month', transaction_datetime) AS DATE) AS month_start
    FROM pos_lines LEFT JOIN prior_segments USING (product_code)
"""

SEGMENT_MONTHLY_REVENUE = f"""
    SELECT month_start, cluster, CAST(sum(quantity) AS BIGINT) AS units,
        CAST(sum(line_total) AS BIGINT) AS revenue, count(DISTINCT transaction_uid) AS n_receipts,
        count(DISTINCT product_code) AS n_products,
        revenue / nullif(sum(revenue) OVER (PARTITION BY month_start), 0) AS revenue_share
    FROM ({SALES}) GROUP BY month_start, cluster
"""

DELISTING_SHORTLIST = f"""
    WITH sales AS ({SALES}),
    slowest AS (
        SELECT cluster FROM prior_segments GROUP BY segment_group, cluster
        QUALIFY row_number() OVER (
            PARTITION BY segment_group ORDER BY avg(total_quantity_sold), cluster) = 1),
    reviewed AS (
        SELECT product_code, stored.product_name, segment_group, stored.cluster,
            CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
            CAST(coalesce(sum(line_total), 0) AS BIGINT) AS revenue, max(day) AS last_sale,
            date_diff('day', max(day), (SELECT max(day) FROM sales)) AS recency_days
        FROM prior_segments stored LEFT JOIN sales USING (product_code)
        WHERE stored.cluster IN (SELECT cluster FROM slowest)
        GROUP BY product_code, stored.product_name, segment_group, stored.cluster)
    SELECT * FROM reviewed WHERE last_sale IS NULL OR recency_days >= 90
"""

DAILY_DEMAND_STATS = f"""
    WITH sales AS ({SALES}),
    grid AS (
        SELECT product_code, cluster, unnest((SELECT list(DISTINCT day) FROM sales)) AS day
        FROM (SELECT DISTINCT product_code, cluster FROM sales)),
    demand AS (
        SELECT product_code, grid.cluster, day, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
        FROM grid LEFT JOIN sales USING (product_code, day) GROUP BY ALL)
    SELECT product_code, cluster, avg(units) AS mean_units, stddev_pop(units) AS std_units,
        quantile_cont(units, 0.95) AS p95_units, max(units) AS max_units,
        count(*) FILTER (units = 0) AS zero_days
    FROM demand GROUP BY ALL
"""

PROMOTION_RESPONSE = f"""
    SELECT product_code, cluster, count(*) FILTER (promoted) AS promo_days,
        count(*) FILTER (NOT promoted) AS plain_days, avg(units) FILTER (promoted) AS promo_units,
        avg(units) FILTER (NOT promoted) AS plain_units,
        promo_units / nullif(plain_units, 0) AS uplift
    FROM (
        SELECT product_code, cluster, sum(quantity) AS units,
            count(*) FILTER (line_discount > 0) > count(*) / 2 AS promoted
        FROM ({SALES}) GROUP BY product_code, cluster, day)
    GROUP BY product_code, cluster HAVING promo_days > 0 AND plain_days > 0
"""

PRODUCT_SEASONALITY = f"""
    WITH sales AS ({SALES}),
    grid AS (
        SELECT product_code, unnest((SELECT list(DISTINCT month_start) FROM sales)) AS month_start
        FROM (SELECT DISTINCT product_code FROM sales))
    SELECT product_code, month_start, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
        CAST(coalesce(sum(line_total), 0) AS BIGINT) AS revenue,
        CAST(coalesce(sum(quantity) FILTER (isodow(day) > 5), 0) AS BIGINT) AS weekend_units,
        count(DISTINCT day) AS active_days,
        units / nullif(avg(units) OVER (PARTITION BY product_code), 0) AS seasonal_index
    FROM grid LEFT JOIN sales USING (product_code, month_start) GROUP BY product_code, month_start
"""

BUNDLE_CANDIDATES = f"""
    WITH usable AS (SELECT * FROM prior_segments WHERE segment_group = 'general' AND {IS_USABLE}),
    roles AS (
        SELECT cluster,
            row_number() OVER (ORDER BY avg(average_price) DESC, cluster) = 1 AS is_premium,
            avg(transaction_count) > (SELECT avg(transaction_count) FROM usable) AS is_fast
        FROM usable GROUP BY cluster),
    held AS (
        SELECT *, count(*) OVER (PARTITION BY product_code) AS receipts
        FROM (SELECT DISTINCT transaction_uid, product_code, cluster FROM ({SALES}))
        JOIN roles USING (cluster))
    SELECT premium.product_code AS premium_code,
        CAST(row_number() OVER (PARTITION BY premium.product_code
                                ORDER BY count(*) DESC, fast.product_code) AS INT) AS rank,
        fast.product_code AS fast_code, count(*) AS n_receipts,
        count(*) / premium.receipts AS confidence,
        confidence / (fast.receipts / (SELECT count(DISTINCT transaction_uid) FROM pos_lines))
            AS lift
    FROM held premium JOIN held fast USING (transaction_uid)
    WHERE premium.is_premium AND fast.is_fast AND NOT fast.is_premium
    GROUP BY premium.product_code, fast.product_code, premium.receipts, fast.receipts
    QUALIFY rank <= 3
"""

SHELF_PRICE_HISTORY = f"""
    WITH sales AS ({SALES}),
    days AS (
        SELECT product_code, day, unit_price AS shelf_price FROM sales
        GROUP BY product_code, day, unit_price
        QUALIFY row_number() OVER (
            PARTITION BY product_code, day ORDER BY count(*) DESC, unit_price DESC) = 1),
    starts AS (
        SELECT product_code, day AS valid_from, shelf_price FROM days
        QUALIFY shelf_price IS DISTINCT FROM lag(shelf_price) OVER (
            PARTITION BY product_code ORDER BY day)),
    periods AS (
        SELECT *, shelf_price / nullif(lag(shelf_price) OVER in_order, 0) AS price_ratio,
            coalesce(lead(valid_from) OVER in_order - 1, (SELECT max(day) FROM sales)) AS valid_to
        FROM starts WINDOW in_order AS (PARTITION BY product_code ORDER BY valid_from)),
    totals AS (
        SELECT product_code, valid_from, valid_to, cluster, shelf_price, price_ratio,
            CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(line_total) AS BIGINT) AS revenue
        FROM periods JOIN sales USING (product_code)
        WHERE day BETWEEN valid_from AND valid_to GROUP BY ALL)
    SELECT *, units / (SELECT count(*) FROM (SELECT DISTINCT day FROM sales)
                       WHERE day BETWEEN valid_from AND valid_to) AS units_per_day
    FROM totals
"""

EXPORTED_SALES_PROFILES = f"""
    SELECT cluster, count(*) AS n_products, avg(total_quantity_sold) AS avg_quantity_sold,
        avg(total_revenue) AS avg_revenue, avg(average_price) AS avg_price,
        avg(transaction_count) AS avg_transaction_count,
        avg(average_quantity_per_transaction) AS avg_qty_per_txn,
        avg(revenue_per_transaction) AS avg_revenue_per_txn, sum(total_revenue) AS total_revenue,
        sum(total_revenue) / nullif(sum(sum(total_revenue)) OVER (), 0) AS revenue_share,
        avg(discount_frequency) AS avg_discount_frequency, avg(average_discount) AS avg_discount,
        avg(sales_frequency_per_day) AS avg_sales_frequency, avg(recency_days) AS avg_recency_days,
        avg(weekend_ratio) AS avg_weekend_ratio
    FROM ({product_features_sql(CLEAN_TRANSACTIONS, money="DOUBLE")})
    LEFT JOIN (SELECT product_code, cluster FROM prior_segments) USING (product_code)
    GROUP BY cluster
"""
