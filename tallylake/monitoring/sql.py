"""DuckDB SQL reference implementations of the monitors, used in tests to verify the Spark queries."""

from tallylake.feeds import BRONZE_FEEDS
from tallylake.plans.sql import (
    ITEM_KEY,
    PURCHASE_KEY,
    QUARTER_DAYS,
    SILVER,
    counted,
    current_extra_info,
    current_items,
    current_purchases,
    gold,
    known_before,
    sales,
)

ARRIVALS = " UNION ALL ".join(
    f"SELECT '{feed.name}' AS feed, transaction_datetime, transaction_date FROM {feed.name}"
    for feed in BRONZE_FEEDS
)

ROWS_PER_LAYER = f"""
SELECT 'purchase' AS table_name, 'bronze' AS layer, count(*) AS row_count FROM purchase
UNION ALL SELECT 'product_item', 'bronze', count(*) FROM product_item
UNION ALL SELECT 'purchase_extra_info', 'bronze', count(*) FROM purchase_extra_info
UNION ALL SELECT 'purchase_clean', 'silver', count(*) FROM ({SILVER})
UNION ALL SELECT 'daily_gmv', 'gold', count(*) FROM ({gold()})
"""

VOLUME_VS_WEEKDAY_AVERAGE = f"""
WITH daily AS (SELECT feed, transaction_date AS day, count(*) AS n FROM ({ARRIVALS}) GROUP BY ALL)
SELECT *, (row_count < baseline / 2) IS TRUE AS alert
FROM (
    SELECT feeds.feed, date, coalesce((SELECT n FROM daily WHERE feed = feeds.feed AND day = date), 0) AS row_count,
           (SELECT avg(n) FROM daily WHERE feed = feeds.feed AND day < date AND isodow(day) = isodow(date)) AS baseline
    FROM (VALUES ('purchase'), ('product_item'), ('purchase_extra_info')) feeds(feed), {QUARTER_DAYS}
)
"""

JOIN_COVERAGE = f"""
SELECT order_date, count(*) AS purchases, count(*) - count(i.prod_item_id) AS without_item,
       count(*) - count(e.purchase_id) AS without_extra_info,
       without_item * 10 > purchases OR without_extra_info * 10 > purchases AS alert
FROM {current_purchases()}
LEFT JOIN {current_items()} i USING ({ITEM_KEY})
LEFT JOIN {current_extra_info()} e USING ({PURCHASE_KEY})
GROUP BY order_date
"""

HOT_KEYS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {name} AS id_value, count(*) AS estimated_rows
    FROM purchase WHERE {name} IS NOT NULL
    GROUP BY ALL HAVING count(*) / (SELECT count(*) FROM purchase) >= 0.0025
    """ for name in ("purchase_id", "buyer_id", "producer_id"))

_PURCHASES_AT_DEADLINE = current_purchases(
    f"purchase WHERE {known_before('date + INTERVAL 33 HOUR')}"
)

FRESHNESS = f"""
SELECT *, CASE WHEN purchases_at_deadline > 0 THEN 'on_time' WHEN purchases_now > 0 THEN 'late' ELSE 'missing' END
          AS freshness
FROM (
    SELECT date,
           (SELECT count(*) FROM {_PURCHASES_AT_DEADLINE} WHERE {counted()} AND release_date = date) AS purchases_at_deadline,
           (SELECT count(*) FROM {current_purchases()} WHERE {counted()} AND release_date = date) AS purchases_now
    FROM {QUARTER_DAYS}
)
"""

DELIVERY_GAPS = f"""
SELECT *, date_sub('minute', gap_start, gap_end) AS gap_minutes
FROM (
    SELECT feed, lag(transaction_datetime) OVER (PARTITION BY feed ORDER BY transaction_datetime) AS gap_start,
           transaction_datetime AS gap_end
    FROM ({ARRIVALS})
)
WHERE gap_end > gap_start + INTERVAL 60 MINUTE
"""

LAG_HISTOGRAM = """
SELECT *, sum(row_count) OVER (ORDER BY lag_days) / sum(row_count) OVER () AS cumulative_share
FROM (
    SELECT (transaction_datetime::DATE - greatest(order_date, release_date))::INTEGER AS lag_days, count(*) AS row_count
    FROM purchase
    WHERE lag_days IS NOT NULL
    GROUP BY ALL
)
"""

GMV_VS_MOVING_AVERAGES = f"""
WITH gold AS ({gold()})
SELECT *, (abs(gmv - mean_7) > abs(mean_7) / 2 + 0.001 OR abs(gmv - mean_30) > abs(mean_30) / 2 + 0.001) IS TRUE
          AS alert
FROM (
    SELECT g.*, avg(past.gmv) FILTER (past.date >= g.date - 7) AS mean_7, avg(past.gmv) AS mean_30
    FROM gold g
    LEFT JOIN gold past
      ON past.subsidiary IS NOT DISTINCT FROM g.subsidiary AND past.date BETWEEN g.date - 30 AND g.date - 1
    GROUP BY ALL
)
"""

BIGGEST_MOVERS = f"""
WITH daily AS (
    SELECT release_date AS date, producer_id, round(sum(purchase_total_value), 2) AS amount
    FROM {current_purchases()} WHERE {counted()} GROUP BY ALL
), paired AS (
    SELECT coalesce(a.date, b.date + 7) AS date, coalesce(a.producer_id, b.producer_id) AS producer_id,
           coalesce(a.amount, 0) AS gmv, coalesce(b.amount, 0) AS previous_gmv
    FROM daily a FULL JOIN daily b ON a.date = b.date + 7 AND a.producer_id IS NOT DISTINCT FROM b.producer_id
)
SELECT date,
       row_number() OVER (PARTITION BY date ORDER BY round(abs(gmv - previous_gmv) * 100) DESC, producer_id)::INTEGER
       AS driver_rank, producer_id, gmv, previous_gmv
FROM paired
WHERE date BETWEEN DATE '2026-01-08' AND DATE '2026-03-31' AND gmv <> previous_gmv
QUALIFY driver_rank <= 5
"""

SALES_BY_AGE = f"""
SELECT date, age_days, subsidiary, purchases, gmv
FROM (SELECT date AS released, unnest([1, 3, 7, 15, 30]) AS age_days FROM {QUARTER_DAYS}),
     LATERAL (SELECT released + age_days + INTERVAL 9 HOUR AS run_time),
     LATERAL ({sales(known_before("run_time"))})
WHERE date = released
"""

GOLD_ON_MARCH_FIRST = gold(
    known_before("TIMESTAMP '2026-03-01 09:00:00'"), end="2026-02-28"
)

STALE_FIGURES = f"""
WITH published AS ({GOLD_ON_MARCH_FIRST}), recomputed AS ({gold()} WHERE date IN (SELECT date FROM published))
SELECT coalesce(p.date, r.date) AS date, coalesce(p.subsidiary, r.subsidiary) AS subsidiary,
       CASE WHEN p.date IS NULL THEN 'added' WHEN r.date IS NULL THEN 'removed'
            WHEN (p.gmv IS NULL) <> (r.gmv IS NULL) OR abs(p.gmv - r.gmv) > 0.005 THEN 'changed' END AS difference,
       p.gmv AS published_gmv, r.gmv AS current_gmv
FROM published p FULL JOIN recomputed r ON p.date = r.date AND p.subsidiary IS NOT DISTINCT FROM r.subsidiary
WHERE difference IS NOT NULL
"""
