"""Reference DuckDB SQL for the business reports, used by the tests to verify the Spark queries."""

from tallylake.plans.sql import (
    LIFECYCLE_ORDER,
    ITEM_KEY,
    KEYED_SILVER,
    PURCHASE_KEY,
    PURCHASE_ORDER,
    STATUS_LIST,
    counted,
    current_purchases,
)

GMV_BY_RULE_VARIANT = f"""
SELECT release_date AS date,
       coalesce(sum(purchase_total_value) FILTER (variant = 'default'), 0) AS gmv_default,
       coalesce(sum(purchase_total_value) FILTER (variant = 'no refunds'), 0) AS gmv_no_refunds,
       coalesce(sum(purchase_total_value) FILTER (variant = 'lifecycle'), 0) AS gmv_lifecycle,
       coalesce(sum(purchase_total_value) FILTER (variant = 'unique ids'), 0) AS gmv_unique_ids
FROM (
    SELECT 'default' AS variant, * FROM {current_purchases()}
    UNION ALL SELECT 'no refunds', * FROM {current_purchases()} WHERE purchase_status <> 'REEMBOLSADA'
    UNION ALL SELECT 'lifecycle', * FROM {current_purchases(order=LIFECYCLE_ORDER)}
    UNION ALL SELECT 'unique ids', * FROM {current_purchases(key="purchase_id")}
)
WHERE {counted()}
GROUP BY ALL
"""

NET_REVENUE = f"""
WITH costs AS (
    SELECT {PURCHASE_KEY}, order_transaction_cost_vat_value AS tax, order_transaction_cost_installment_value AS fee
    FROM order_transaction_cost_hist
    QUALIFY row_number() OVER (PARTITION BY {PURCHASE_KEY} ORDER BY transaction_datetime DESC, tax DESC, fee DESC) = 1
), sums AS (
    SELECT release_date AS date, subsidiary, coalesce(sum(purchase_total_value), 0) AS gmv,
           coalesce(sum(purchase_total_value) FILTER (purchase_status = 'REEMBOLSADA'), 0) AS refunded,
           coalesce(sum(tax), 0) AS vat, coalesce(sum(fee), 0) AS installment_cost,
           gmv - refunded - vat - installment_cost AS net
    FROM ({KEYED_SILVER}) LEFT JOIN costs USING ({PURCHASE_KEY})
    WHERE {counted()}
    GROUP BY release_date, subsidiary
)
SELECT date, subsidiary, round(COLUMNS(* EXCLUDE (date, subsidiary)), 2) FROM sums
"""

BEST_SELLING_PRODUCTS = f"""
SELECT release_month, subsidiary,
       row_number() OVER (PARTITION BY release_month, subsidiary ORDER BY gmv DESC, product_id)::INTEGER
       AS product_rank, product_id, purchases, gmv
FROM (
    SELECT strftime(release_date, '%Y%m')::BIGINT AS release_month, subsidiary, product_id, count(*) AS purchases,
           round(coalesce(sum(purchase_total_value), 0), 2) AS gmv
    FROM ({KEYED_SILVER})
    WHERE {counted()} AND product_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY product_rank <= 10
"""

PRODUCER_STATEMENTS = f"""
SELECT producer_id, row_number() OVER ledger AS entry_no, {PURCHASE_KEY}, release_date, purchase_total_value,
       round(sum(coalesce(purchase_total_value, 0)) OVER ledger, 2) AS running_gmv
FROM {current_purchases()}
WHERE {counted()}
WINDOW ledger AS (PARTITION BY producer_id ORDER BY release_date, {PURCHASE_KEY})
"""

COHORT_SALES = f"""
SELECT cohort_month, release_month, count(DISTINCT buyer_id) AS buyers, count(*) AS purchases,
       sum(purchase_total_value) AS gmv
FROM (
    SELECT *, strftime(release_date, '%Y%m')::BIGINT AS release_month,
           min(release_month) OVER (PARTITION BY buyer_id) AS cohort_month
    FROM {current_purchases()}
    WHERE purchase_status <> 'CANCELADA' AND buyer_id IS NOT NULL AND release_date IS NOT NULL
)
GROUP BY ALL
"""

STATUS_FUNNEL = f"""
SELECT order_date, count(*) AS purchases,
       count(*) FILTER (list_has_any(statuses, ['APROVADA', 'REEMBOLSADA'])) AS paid,
       count(*) FILTER (list_contains(statuses, 'CANCELADA')) AS cancelled,
       count(*) FILTER (list_contains(statuses, 'REEMBOLSADA')) AS refunded,
       count(*) FILTER (NOT list_has_any(statuses, ['APROVADA', 'CANCELADA', 'REEMBOLSADA'])) AS undecided,
       paid / purchases AS paid_rate, refunded / nullif(paid, 0) AS refund_rate
FROM (SELECT min(order_date) AS order_date, list(purchase_status) AS statuses FROM purchase GROUP BY {PURCHASE_KEY})
GROUP BY order_date
"""

STATUS_TRANSITIONS = f"""
SELECT from_status, to_status, count(*) AS transitions, median(gap) AS median_minutes, max(gap) AS max_minutes
FROM (
    SELECT if(purchase_status IN {STATUS_LIST}, purchase_status, 'other') AS to_status,
           lag(to_status) OVER history AS from_status,
           epoch(transaction_datetime - lag(transaction_datetime) OVER history) / 60 AS gap
    FROM (SELECT DISTINCT * FROM purchase WHERE transaction_datetime IS NOT NULL)
    WINDOW history AS (PARTITION BY {PURCHASE_KEY} ORDER BY {" NULLS FIRST, ".join(PURCHASE_ORDER)} NULLS FIRST)
)
WHERE from_status IS NOT NULL
GROUP BY ALL
"""

RETRY_GROUPS = f"""
WITH RECURSIVE uses AS (
    SELECT DISTINCT purchase_id, {ITEM_KEY} FROM purchase WHERE purchase_id IS NOT NULL
), reachable(purchase_id, other) AS (
    SELECT purchase_id, purchase_id FROM uses
    UNION
    SELECT r.purchase_id, b.purchase_id
    FROM reachable r JOIN uses a ON a.purchase_id = r.other JOIN uses b USING ({ITEM_KEY})
)
SELECT purchase_id, min(other) AS group_id, count(*) AS group_size,
       count(*) FILTER (
           other IN (SELECT purchase_id FROM purchase WHERE purchase_status IN ('APROVADA', 'REEMBOLSADA'))
       ) AS paid_in_group
FROM reachable
GROUP BY ALL
"""
