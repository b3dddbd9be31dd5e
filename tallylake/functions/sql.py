"""Reference DuckDB SQL for the derived columns. Tests compare the Spark queries against it."""

PREVIOUS_LOCAL_DAY = """
SELECT purchase_id, purchase_partition, transaction_datetime,
       (transaction_datetime AT TIME ZONE 'UTC' AT TIME ZONE 'America/Sao_Paulo')::DATE - 1 AS previous_local_day
FROM purchase
"""

ORDER_MONTH = """
SELECT purchase_id, purchase_partition, order_date, strftime(order_date, '%Y%m')::BIGINT AS order_month FROM purchase
"""

DERIVED_ARRIVAL_DATE = (
    "SELECT * REPLACE (transaction_datetime::DATE AS transaction_date) FROM purchase"
)

RELEASE_DUE = """
SELECT purchase_id, purchase_partition, order_date + 5 AS release_due,
       (release_date - order_date)::INTEGER AS days_to_release
FROM purchase
"""

FIRST_GOLD_RUN = """
SELECT purchase_id, purchase_partition, transaction_datetime, release_date + INTERVAL 33 HOUR AS first_gold_run
FROM purchase
"""

BUSINESS_DATE = """
SELECT purchase_id, purchase_partition, greatest(order_date, release_date) AS business_date FROM purchase
"""

LINE_TOTAL = """
SELECT prod_item_id, prod_item_partition, transaction_datetime, item_quantity * purchase_value AS line_total
FROM product_item
"""
