"""Reference DuckDB queries for the job outputs. Tests compare the Spark results against these."""

from tallylake.feeds import BRONZE_FEEDS
from tallylake.plans.sql import (
    KEYED_SILVER,
    PURCHASE_KEY,
    QUARTER_DAYS,
    STATUS_LIST,
    counted,
    current_purchases,
    gold,
    known_before,
    sales,
    silver,
)
from tallylake.sources.sql import ACCEPTED_LINES

COMPACTED_PURCHASES = "SELECT *, count(*) AS copies FROM purchase GROUP BY ALL"


def build_landed_cte(file_filter: str = "true") -> str:
    """Build the `all_<feed>` CTEs, which union each feed with its lines from landed files matching `file_filter`."""
    feed_ctes = (f"""all_{feed.name} AS (
            SELECT * FROM {feed.name} UNION ALL SELECT {", ".join(feed.columns)} FROM landed WHERE feed = '{feed.name}'
        )""" for feed in BRONZE_FEEDS)
    line_filter = f"file_id IN (SELECT file_id FROM landed_file WHERE {file_filter})"
    return f"WITH landed AS (SELECT * FROM ({ACCEPTED_LINES}) WHERE {line_filter}), {', '.join(feed_ctes)}"


SILVER_WITH_LANDED_FILES = f"{build_landed_cte()} {silver(prefix='all_')}"

_VALIDATION_TEMPLATE = f"""(
    SELECT *, nullif(concat_ws(',',
        CASE WHEN buyer_id IS NULL THEN 'null_buyer' END,
        CASE WHEN producer_id IS NULL THEN 'null_producer' END,
        CASE WHEN purchase_total_value IS NULL THEN 'null_total' END,
        CASE WHEN purchase_status IS NULL OR purchase_status NOT IN {STATUS_LIST} THEN 'bad_status' END,
        CASE WHEN item_quantity <= 0 THEN 'bad_quantity' END,
        CASE WHEN abs(purchase_total_value - item_quantity * purchase_value) > 0.005 THEN 'bad_total' END
    ), '') AS failed_rules
    FROM ({{}})
)"""
_SILVER_WITH_FAILED_RULES = _VALIDATION_TEMPLATE.format(KEYED_SILVER)

_DESTINATIONS = f"""
SELECT {PURCHASE_KEY}, buyer_id, producer_id, purchase_status, purchase_total_value, item_quantity, purchase_value,
       subsidiary, failed_rules, if(failed_rules IS NULL, 'valid', 'quarantine') AS destination
"""
PURCHASE_DESTINATIONS = f"{_DESTINATIONS} FROM {_SILVER_WITH_FAILED_RULES}"

DESTINATIONS_AFTER_LANDING = f"""
SELECT now.*, earlier.destination AS initial_destination
FROM ({_DESTINATIONS} FROM {_VALIDATION_TEMPLATE.format(SILVER_WITH_LANDED_FILES)}) now
LEFT JOIN ({PURCHASE_DESTINATIONS}) earlier
       ON now.purchase_id IS NOT DISTINCT FROM earlier.purchase_id
      AND now.purchase_partition IS NOT DISTINCT FROM earlier.purchase_partition
"""

SALES_WITH_LANDED_FILES = f"""
SELECT release_date AS date, subsidiary, count(*) AS purchases, sum(purchase_total_value) AS gmv,
       sum(item_quantity)::BIGINT AS units
FROM ({SILVER_WITH_LANDED_FILES}) WHERE {counted("2026-04-24")} GROUP BY ALL
"""

GOLD_REPAIRED_FROM_LANDED_FILES = f"""
{build_landed_cte()},
published AS ({gold(end="2026-04-14")}),
touched AS (
    SELECT release_date AS date, count(*) AS purchases
    FROM (SELECT {PURCHASE_KEY}, release_date FROM {current_purchases()}
          UNION SELECT {PURCHASE_KEY}, release_date FROM {current_purchases("all_purchase")}) p
    WHERE EXISTS (
        SELECT 1 FROM landed l
        WHERE l.purchase_id IS NOT DISTINCT FROM p.purchase_id
          AND l.purchase_partition IS NOT DISTINCT FROM p.purchase_partition
          AND (feed = 'purchase' OR l.purchase_id IS NOT NULL AND l.purchase_partition IS NOT NULL)
    )
    GROUP BY ALL
)
SELECT release_date AS date, subsidiary, sum(purchase_total_value) AS gmv, purchases AS touched_purchases
FROM ({silver(prefix="all_")}) JOIN touched ON release_date = touched.date
WHERE {counted("2026-04-14")} AND release_date IN (SELECT date FROM published)
GROUP BY ALL
UNION ALL SELECT *, 0 FROM published ANTI JOIN touched USING (date)
"""

DAILY_GMV_CHANGES = f"""
WITH figures AS (
    SELECT * FROM (SELECT DATE '2026-01-01' + n::INTEGER AS seen_on FROM range(104) days(n)),
         LATERAL ({sales(known_before("seen_on + 1"), "2026-04-14")})
    WHERE date <= seen_on
)
SELECT seen_on + later AS booked_on, date, subsidiary, sum(sign * purchases)::BIGINT AS purchases_change,
       round(sum(sign * coalesce(gmv, 0)::DECIMAL(30, 6)), 2)::DOUBLE AS gmv_change
FROM figures, (VALUES (0, 1), (1, -1)) sides(later, sign)
WHERE seen_on + later <= DATE '2026-04-14'
GROUP BY ALL HAVING purchases_change <> 0 OR gmv_change <> 0
"""

VALIDATED_GOLD = f"""
SELECT release_date AS date, subsidiary,
       coalesce(sum(purchase_total_value) FILTER (failed_rules IS NULL), 0) AS gmv,
       coalesce(sum(purchase_total_value) FILTER (failed_rules IS NOT NULL), 0) AS held_value,
       count(failed_rules) AS held_purchases
FROM {_SILVER_WITH_FAILED_RULES}
WHERE {counted()}
GROUP BY ALL
"""

GOLD_AS_FIRST_PUBLISHED = f"""
SELECT date, subsidiary, gmv, published_on
FROM (SELECT date + 1 AS published_on FROM {QUARTER_DAYS}),
     LATERAL ({sales(known_before("published_on + INTERVAL 9 HOUR"))})
WHERE date < published_on
QUALIFY published_on = min(published_on) OVER (PARTITION BY date)
"""

MONTH_TO_DATE = f"""
SELECT *, sum(gmv) OVER (PARTITION BY subsidiary, date_trunc('month', date) ORDER BY date) AS month_to_date,
       row_number() OVER (ORDER BY date, subsidiary) AS row_no
FROM ({gold()})
"""

GOLD_OF_LAST_DAY = f"{gold()} WHERE date = DATE '2026-03-31'"

COUNTED_AMOUNTS = f"SELECT release_date, subsidiary, purchase_total_value FROM ({KEYED_SILVER}) WHERE {counted()}"
