"""Reference implementations of the quality checks in DuckDB SQL. Tests compare the Spark queries against these."""

from tallylake.feeds import BRONZE_FEEDS, COST
from tallylake.plans.sql import (
    ITEM_KEY,
    KEYED_SILVER,
    LATEST_FIRST_ORDER,
    PURCHASE_KEY,
    PURCHASE_ORDER,
    STATUS_LIST,
    current_purchases,
)

MISSING_FIELDS_BY_DAY = """
SELECT transaction_date, count(*) AS row_count, count(*) - count(buyer_id) AS null_buyer,
       count(*) - count(producer_id) AS null_producer, count(*) - count(purchase_total_value) AS null_total,
       count(*) FILTER (buyer_id IS NULL OR producer_id IS NULL OR purchase_total_value IS NULL) AS failing_rows
FROM purchase
GROUP BY ALL
"""

DOMAIN_VIOLATIONS = f"""
SELECT column_name, bad_value, count(*) AS row_count, min(arrival) AS first_seen, max(arrival) AS last_seen
FROM (
    SELECT 'purchase_status', purchase_status, transaction_datetime FROM purchase
    WHERE purchase_status IS NULL OR purchase_status NOT IN {STATUS_LIST}
    UNION ALL
    SELECT 'item_quantity', item_quantity::VARCHAR, transaction_datetime FROM product_item WHERE item_quantity <= 0
    UNION ALL
    SELECT 'subsidiary', subsidiary, transaction_datetime FROM purchase_extra_info
    WHERE subsidiary IS NULL OR subsidiary NOT IN ('nacional', 'internacional')
) offenders(column_name, bad_value, arrival)
GROUP BY ALL
"""

TOTAL_MISMATCHES = f"""
SELECT {PURCHASE_KEY}, purchase_total_value, item_quantity, purchase_value,
       item_quantity * purchase_value AS expected_total
FROM ({KEYED_SILVER})
WHERE abs(purchase_total_value - expected_total) > 0.005
"""

DANGLING_KEYS = f"""
SELECT * FROM (
    SELECT 'purchase_without_item', {PURCHASE_KEY} FROM {current_purchases()} ANTI JOIN product_item USING ({ITEM_KEY})
    UNION
    SELECT 'purchase_without_extra_info', {PURCHASE_KEY}
    FROM purchase ANTI JOIN purchase_extra_info USING ({PURCHASE_KEY})
    UNION
    SELECT 'item_without_purchase', {ITEM_KEY} FROM product_item ANTI JOIN {current_purchases()} USING ({ITEM_KEY})
    UNION
    SELECT 'extra_info_without_purchase', {PURCHASE_KEY}
    FROM purchase_extra_info ANTI JOIN purchase USING ({PURCHASE_KEY})
) problems(problem, record_id, record_partition)
"""

LIFECYCLE_VIOLATIONS = f"""
SELECT {PURCHASE_KEY},
       count(*) FILTER (purchase_status = 'INICIADA') = 0 AS no_start,
       count(*) FILTER (purchase_status = 'REEMBOLSADA') > 0 AND count(*) FILTER (purchase_status = 'APROVADA') = 0
           AS refund_without_approval,
       count(release_date) FILTER (purchase_status IN ('INICIADA', 'CANCELADA')) > 0 AS release_while_unpaid
FROM purchase
GROUP BY ALL
HAVING no_start OR refund_without_approval OR release_while_unpaid
"""

INCONSISTENT_DATES = f"""
SELECT {PURCHASE_KEY}, order_date, release_date, transaction_datetime, transaction_date,
       (purchase_partition <> year(order_date) * 100 + month(order_date)) IS TRUE AS wrong_partition,
       (transaction_date <> transaction_datetime::DATE) IS TRUE AS wrong_arrival_date,
       (release_date < order_date OR release_date > order_date + 5) IS TRUE AS odd_release_lag
FROM purchase
WHERE wrong_partition OR wrong_arrival_date OR odd_release_lag
"""

PRODUCER_MISMATCHES = f"""
SELECT *, if(expected_producer_id IS NULL, 'unknown_product', 'wrong_producer') AS problem
FROM (
    SELECT {PURCHASE_KEY}, product_id, s.producer_id, min(r.producer_id) AS expected_producer_id
    FROM ({KEYED_SILVER}) s LEFT JOIN producer_range r ON product_id BETWEEN first_product_id AND last_product_id
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)
WHERE (producer_id = expected_producer_id) IS NOT TRUE
"""

CONFLICTING_VERSIONS = " UNION ALL ".join(f"""(
    SELECT '{feed.name}' AS feed, {feed.key[0]} AS record_id, {feed.key[1]} AS record_partition, transaction_datetime,
           count(*) AS distinct_versions,
           rank() OVER (PARTITION BY {", ".join(feed.key)} ORDER BY transaction_datetime DESC) = 1 AS is_newest
    FROM (SELECT DISTINCT * FROM {feed.name})
    GROUP BY {", ".join(feed.key)}, transaction_datetime
    QUALIFY distinct_versions > 1
    )""" for feed in BRONZE_FEEDS)

FEED_PROFILE = " UNION ALL ".join(f"""
    SELECT '{feed.name}' AS feed, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_rows, count(DISTINCT {name}) AS distinct_values,
           (SELECT coalesce(max(n), 0) FROM (SELECT count({name}) AS n FROM {feed.name} GROUP BY {name}))
               AS top_value_rows
    FROM {feed.name}
    """ for feed in (*BRONZE_FEEDS, COST) for name in feed.columns)

SCENARIO_SHARES = f"""
WITH labelled AS (
    SELECT CASE WHEN count(*) > count(DISTINCT purchase) THEN 'duplicate'
                WHEN max(purchase_total_value) - min(purchase_total_value) > 0.005 THEN 'correction'
                WHEN (min(transaction_datetime) FILTER (purchase_status = 'INICIADA'))::DATE
                     > greatest(max(order_date), max(release_date)) THEN 'late'
                ELSE 'none' END AS label
    FROM purchase
    GROUP BY {PURCHASE_KEY}
), counts AS (
    SELECT scenario, count(label) AS purchases, if(scenario = 'none', 0, purchases) AS affected
    FROM (VALUES ('duplicate'), ('correction'), ('late'), ('none')) scenarios(scenario)
    LEFT JOIN labelled ON label = scenario
    GROUP BY scenario
)
SELECT scenario, purchases, affected / greatest(sum(affected) OVER (), 1) AS share_of_affected,
       sum(affected) OVER () / greatest(sum(purchases) OVER (), 1) AS affected_share
FROM counts
"""

_PAYMENTS = "purchase WHERE purchase_status IN ('APROVADA', 'REEMBOLSADA') AND release_date IS NOT NULL"

ROLLED_BACK_PURCHASES = f"""
SELECT c.purchase_id, c.purchase_partition, c.transaction_datetime AS rolled_back_at, p.purchase_status AS paid_status,
       p.release_date, p.purchase_total_value AS lost_value, p.transaction_datetime AS paid_at
FROM {current_purchases()} c
JOIN {current_purchases(_PAYMENTS)} p
  ON c.purchase_id IS NOT DISTINCT FROM p.purchase_id AND c.purchase_partition IS NOT DISTINCT FROM p.purchase_partition
WHERE c.purchase_status = 'INICIADA' AND c.release_date IS NULL
"""

ROW_OUTCOMES = f"""
SELECT purchase_partition, outcome, count(*) AS row_count, sum(purchase_total_value) AS total_value
FROM (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY purchase_id, {", ".join(PURCHASE_ORDER)}) > 1 THEN 'repeat'
                   WHEN rank() OVER (PARTITION BY {PURCHASE_KEY} ORDER BY {LATEST_FIRST_ORDER}) > 1 THEN 'superseded'
                   WHEN release_date IS NULL THEN 'not_released'
                   WHEN purchase_status IS NULL THEN 'null_status'
                   WHEN purchase_status = 'CANCELADA' THEN 'cancelled'
                   WHEN release_date NOT BETWEEN DATE '2026-01-01' AND DATE '2026-03-31' THEN 'out_of_range'
                   ELSE 'counted' END AS outcome
    FROM purchase
)
GROUP BY ALL
"""

_CLIPPING_PASSES = ", ".join(f"""kept_{pass_index + 1} AS (
        SELECT * FROM kept_{pass_index}
        WINDOW producer AS (PARTITION BY producer_id)
        QUALIFY (abs(total - avg(total) OVER producer) > 3 * stddev_samp(total) OVER producer + 0.005) IS NOT TRUE
    )""" for pass_index in range(5))

PRODUCER_TOTAL_LIMITS = f"""
WITH kept_0 AS (
    SELECT producer_id, purchase_total_value AS total, count(*) OVER (PARTITION BY producer_id) AS purchases
    FROM {current_purchases()}
    WHERE producer_id IS NOT NULL AND total IS NOT NULL
), {_CLIPPING_PASSES}
SELECT producer_id, purchases, purchases - count(*) AS outliers, min(total) AS lowest_kept,
       max(total) AS highest_kept, avg(total) AS mean_kept
FROM kept_5
GROUP BY producer_id, purchases
"""
