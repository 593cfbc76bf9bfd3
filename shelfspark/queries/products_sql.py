"""DuckDB SQL equivalents of the product table queries."""

from shelfspark.schemas import FEATURES

IS_USABLE = " AND ".join(
    f"isfinite(CAST({name} AS DOUBLE)) AND {name} >= 0" for name in FEATURES
)


def feature_values_sql(table: str, condition: str = "true") -> str:
    """Build SQL that unpivots products into ``feature``/``value`` rows with their segment group."""
    values = ", ".join(f"CAST({name} AS DOUBLE)" for name in FEATURES)
    return f"""
        SELECT product_code, if(is_excise, 'excise', 'general') AS segment_group,
            unnest({list(FEATURES)}) AS feature, unnest([{values}]) AS value
        FROM {table} WHERE {condition}
    """


def z_scores_sql(table: str, partition_by: str = "feature") -> str:
    """Extend ``feature_values_sql`` with ``mean``, ``std`` and ``z``, for usable products only."""
    return f"""
        SELECT *, avg(ln(1 + value)) OVER peers AS mean,
            if(min(value) OVER peers = max(value) OVER peers, 0,
               stddev_pop(ln(1 + value)) OVER peers) AS std,
            if(std = 0, 0, (ln(1 + value) - mean) / std) AS z
        FROM ({feature_values_sql(table, IS_USABLE)}) WINDOW peers AS (PARTITION BY {partition_by})
    """


TOP_BY_QUANTITY = """
    SELECT CAST(row_number() OVER (
            ORDER BY total_quantity_sold DESC, total_revenue DESC, product_code) AS INT) AS rank,
        product_code, product_name, total_quantity_sold
    FROM product_stats ORDER BY rank LIMIT 15
"""

TOP_BY_REVENUE = """
    SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, product_code) AS INT) AS rank,
        product_code, product_name, total_quantity_sold, total_revenue, transaction_count
    FROM product_stats ORDER BY rank LIMIT 15
"""

REVENUE_CONCENTRATION = """
    SELECT product_code, row_number() OVER so_far AS rank, total_revenue,
        CAST(sum(total_revenue) OVER so_far AS BIGINT) AS cumulative_revenue,
        rank / count(*) OVER () AS product_share,
        cumulative_revenue / nullif(sum(total_revenue) OVER (), 0) AS revenue_share
    FROM product_stats WINDOW so_far AS (ORDER BY total_revenue DESC, product_code)
"""

LOG_HISTOGRAMS = f"""
    WITH positive AS (
        SELECT * FROM ({feature_values_sql("product_stats")})
        WHERE value > 0 AND feature IN ('total_quantity_sold', 'total_revenue')),
    bins AS (
        SELECT feature, CAST(bin AS INT) AS bin, low = high OR bin = 50 AS is_last,
            low * pow(high / low, (bin - 1) / 50) AS lower_edge,
            low * pow(high / low, bin / 50) AS upper_edge
        FROM (
            SELECT feature, min(value) AS low, max(value) AS high,
                unnest(generate_series(1, if(min(value) = max(value), 1, 50))) AS bin
            FROM positive GROUP BY feature))
    SELECT bins.feature, bin, lower_edge, upper_edge, count(value) AS n_products
    FROM bins LEFT JOIN positive ON bins.feature = positive.feature
        AND value >= lower_edge * (1 - 1e-12) AND (is_last OR value < upper_edge * (1 - 1e-12))
    GROUP BY ALL
"""

FEATURE_CORRELATION = f"""
    WITH cells AS ({feature_values_sql("product_stats")}),
    pairs AS (
        SELECT a.feature AS feature_a, b.feature AS feature_b,
            if(isfinite(a.value) AND isfinite(b.value), a.value, NULL) AS x,
            if(isfinite(a.value) AND isfinite(b.value), b.value, NULL) AS y
        FROM cells a JOIN cells b USING (product_code))
    SELECT feature_a, feature_b, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r,
        count(x) AS n_products
    FROM pairs GROUP BY ALL
"""

_Z_SCORES_WITH_IQR_BOUNDS = f"""
    SELECT *, quantile_cont(z, 0.25) OVER peers AS q1, quantile_cont(z, 0.5) OVER peers AS median,
        quantile_cont(z, 0.75) OVER peers AS q3,
        CASE WHEN z < q1 - 1.5 * (q3 - q1) THEN 'low'
             WHEN z > q3 + 1.5 * (q3 - q1) THEN 'high' END AS side
    FROM ({z_scores_sql("product_stats")}) WINDOW peers AS (PARTITION BY feature)
"""

FEATURE_BOX_STATS = f"""
    SELECT feature, q1, median, q3,
        least(q1, min(z) FILTER (side IS NULL)) AS whisker_low,
        greatest(q3, max(z) FILTER (side IS NULL)) AS whisker_high,
        count(side) AS n_outliers
    FROM ({_Z_SCORES_WITH_IQR_BOUNDS}) GROUP BY feature, q1, median, q3
"""

FEATURE_OUTLIERS = f"""
    SELECT product_code, feature, value AS raw_value, z AS z_score, side
    FROM ({_Z_SCORES_WITH_IQR_BOUNDS}) WHERE side IS NOT NULL
"""

FEATURE_VALIDITY = f"""
    SELECT feature, count(*) - count(value) AS n_null, count(*) FILTER (isnan(value)) AS n_nan,
        count(*) FILTER (isinf(value)) AS n_infinite,
        count(*) FILTER (isfinite(value) AND value < 0) AS n_negative,
        count(*) FILTER (isfinite(value) AND value >= 0) AS n_valid,
        n_valid = count(*) AS passed
    FROM ({feature_values_sql("product_stats")}) GROUP BY feature
"""

SCALED_FEATURES = f"""
    SELECT product_code,
        {", ".join(f"max(z) FILTER (feature = '{name}') AS z_{name}" for name in FEATURES)}
    FROM ({z_scores_sql("product_stats")}) GROUP BY product_code
"""

SCALER_STATISTICS = f"""
    SELECT population, transform, feature, count(*) AS n_products, avg(y) AS mean,
        if(min(y) = max(y), 0, stddev_pop(y)) AS std
    FROM (
        SELECT *, unnest(['log1p', 'none']) AS transform, unnest([ln(1 + value), value]) AS y
        FROM (
            SELECT *, unnest(['all', segment_group]) AS population
            FROM ({feature_values_sql("product_stats", IS_USABLE)})))
    GROUP BY population, transform, feature
"""
