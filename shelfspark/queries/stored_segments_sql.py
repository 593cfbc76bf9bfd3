"""DuckDB SQL equivalents of the stored segmentation queries."""

from shelfspark.queries.cleaning_sql import trim_sql
from shelfspark.queries.products_sql import IS_USABLE, feature_values_sql, z_scores_sql


def _mean_sql(feature: str) -> str:
    return f"avg({feature}) FILTER (NOT isnan(CAST({feature} AS DOUBLE)))"


CLUSTER_SIZES = (
    "SELECT cluster, count(*) AS n_products FROM prior_segments GROUP BY cluster"
)

CLUSTER_PROFILES = f"""
    SELECT cluster, count(*) AS n_products,
        {_mean_sql("total_quantity_sold")} AS avg_quantity_sold,
        {_mean_sql("total_revenue")} AS avg_revenue,
        {_mean_sql("average_price")} AS avg_price,
        {_mean_sql("transaction_count")} AS avg_transaction_count,
        {_mean_sql("average_quantity_per_transaction")} AS avg_qty_per_txn,
        {_mean_sql("revenue_per_transaction")} AS avg_revenue_per_txn,
        CAST(sum(total_revenue) AS BIGINT) AS total_revenue,
        sum(total_revenue) / nullif(sum(sum(total_revenue)) OVER (), 0) AS revenue_share,
        min(segment_group) AS segment_group,
        CAST(row_number() OVER (ORDER BY sum(total_revenue) DESC, cluster) AS INT) AS revenue_rank
    FROM prior_segments GROUP BY cluster
"""

SEGMENT_CATEGORY_MIX = f"""
    WITH listed AS (
        SELECT product_code, report_month, upper({trim_sql("division")}) AS division,
            upper({trim_sql("category")}) AS category
        FROM monthly_reports),
    shelves AS (
        SELECT * FROM listed WHERE division <> '' AND category <> ''
        QUALIFY row_number() OVER (
            PARTITION BY product_code ORDER BY report_month DESC, division, category) = 1)
    SELECT cluster, division, category, count(*) AS n_products,
        CAST(sum(total_revenue) AS BIGINT) AS total_revenue,
        sum(total_revenue) / nullif(sum(sum(total_revenue)) OVER (PARTITION BY cluster), 0)
            AS share_of_cluster
    FROM prior_segments LEFT JOIN shelves USING (product_code) GROUP BY cluster, division, category
"""

# One row per usable product and feature, with its z-score and that of its cluster's centroid.
_LABELLED_Z_SCORES = f"""
    SELECT scores.*, cluster, product_name, avg(z) OVER (PARTITION BY cluster, feature) AS centre
    FROM ({z_scores_sql("prior_segments", "segment_group, feature")}) scores
    JOIN prior_segments USING (product_code)
"""

CLUSTER_CENTROIDS = f"""
    SELECT segment_group, cluster, feature, count(*) AS n_products, avg(z) AS centre_scaled,
        exp(avg(ln(1 + value))) - 1 AS centre_original
    FROM ({_LABELLED_Z_SCORES}) GROUP BY ALL
"""

CLUSTER_INERTIA = f"""
    SELECT segment_group, cluster, count(DISTINCT product_code) AS n_products,
        sum(pow(z - centre, 2)) AS inertia,
        sum(inertia) OVER (PARTITION BY segment_group) AS group_inertia
    FROM ({_LABELLED_Z_SCORES}) GROUP BY segment_group, cluster
"""

SEGMENT_EXEMPLARS = f"""
    SELECT segment_group, cluster,
        CAST(row_number() OVER (
            PARTITION BY cluster ORDER BY round(distance, 9), product_code) AS INT) AS rank,
        product_code, product_name, distance
    FROM (
        SELECT segment_group, cluster, product_code, product_name,
            sqrt(sum(pow(z - centre, 2))) AS distance
        FROM ({_LABELLED_Z_SCORES}) GROUP BY ALL)
    QUALIFY rank <= 5
"""


def nearest_stored_centres_sql(products_table: str) -> str:
    """Build SQL that finds each usable product's nearest stored ``cluster`` and ``distance``."""
    return f"""
        SELECT product_code, cluster,
            sqrt(sum(pow(if(std = 0, 0, (ln(1 + value) - mean) / std) - centre, 2))) AS distance
        FROM ({feature_values_sql(products_table, IS_USABLE)})
        JOIN (SELECT DISTINCT segment_group, cluster, feature, mean, std, centre FROM ({_LABELLED_Z_SCORES}))
            USING (segment_group, feature)
        GROUP BY product_code, cluster
        QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY distance, cluster) = 1
    """


ASSIGNED_SEGMENTS = f"""
    SELECT product_code, if(is_excise, 'excise', 'general') AS segment_group, cluster, distance,
        product_code NOT IN (SELECT product_code FROM prior_segments) AS is_new
    FROM product_stats LEFT JOIN ({nearest_stored_centres_sql("product_stats")}) USING (product_code)
    WHERE {IS_USABLE}
"""

MISPLACED_PRODUCTS = f"""
    WITH nearest AS ({nearest_stored_centres_sql("prior_segments")}),
    own AS (
        SELECT product_code, product_name, segment_group, cluster,
            sqrt(sum(pow(z - centre, 2))) AS distance
        FROM ({_LABELLED_Z_SCORES}) GROUP BY ALL)
    SELECT own.*, nearest.cluster AS nearest_cluster, nearest.distance AS nearest_distance
    FROM own JOIN nearest USING (product_code)
    WHERE nearest.cluster <> own.cluster AND nearest.distance < own.distance
"""

SEGMENT_MIGRATION = f"""
    SELECT was.cluster AS from_cluster, nearest.cluster AS to_cluster,
        CASE WHEN was.cluster IS NULL THEN 'new' WHEN nearest.cluster IS NULL THEN 'gone'
             WHEN was.cluster = nearest.cluster THEN 'stayed' ELSE 'moved' END AS movement,
        count(*) AS n_products,
        CAST(coalesce(sum(was.total_revenue), 0) AS BIGINT) AS revenue_before,
        CAST(coalesce(sum(now.total_revenue), 0) AS BIGINT) AS revenue_now
    FROM prior_segments was
    FULL JOIN product_stats now USING (product_code)
    LEFT JOIN ({nearest_stored_centres_sql("product_stats")}) nearest USING (product_code)
    WHERE coalesce(was.cluster, nearest.cluster) IS NOT NULL GROUP BY ALL
"""
