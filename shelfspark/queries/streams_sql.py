"""DuckDB SQL for the final results of the streaming queries that have no batch equivalent."""

from shelfspark.queries.lines_sql import PRODUCT_FEATURES
from shelfspark.queries.merchandising_sql import SALES
from shelfspark.queries.stored_segments_sql import nearest_stored_centres_sql

DAILY_SEGMENT_SALES = f"""
    SELECT day AS sale_date, station, cluster, count(*) AS n_lines,
        CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(line_total) AS BIGINT) AS revenue,
        CAST(coalesce(sum(line_discount), 0) AS BIGINT) AS discount
    FROM ({SALES}) GROUP BY ALL
"""

CURRENT_SEGMENTS = f"""
    WITH sold_products AS ({PRODUCT_FEATURES})
    SELECT product_code, if(sold_products.is_excise, 'excise', 'general') AS segment_group,
        nearest.cluster, distance, stored.cluster AS prior_cluster,
        coalesce(nearest.cluster <> stored.cluster, false) AS has_moved
    FROM sold_products
    LEFT JOIN ({nearest_stored_centres_sql("sold_products")}) nearest USING (product_code)
    LEFT JOIN prior_segments stored USING (product_code)
"""
