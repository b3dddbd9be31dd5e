"""Reference DuckDB SQL for silver and gold, used by the tests to validate the Spark queries.

The queries favour obvious correctness over performance. Reference queries in other packages build
on these helpers.
"""

from __future__ import annotations

PURCHASE_KEY = "purchase_id, purchase_partition"
ITEM_KEY = "prod_item_id, prod_item_partition"
STATUS_LIST = "('INICIADA', 'APROVADA', 'CANCELADA', 'REEMBOLSADA')"

# Sort columns for purchase versions. DuckDB sorts nulls last in either direction.
PURCHASE_ORDER = (
    "transaction_datetime",
    "buyer_id",
    "prod_item_id",
    "order_date",
    "release_date",
    "producer_id",
    "purchase_partition",
    "prod_item_partition",
    "purchase_total_value",
    "purchase_status",
    "transaction_date",
)
LATEST_FIRST_ORDER = ", ".join(f"{name} DESC" for name in PURCHASE_ORDER)
LIFECYCLE_ORDER = f"""
CASE WHEN purchase_status = 'REEMBOLSADA' THEN 1 WHEN purchase_status = 'CANCELADA' THEN 2
     WHEN purchase_status = 'APROVADA' THEN 3 WHEN purchase_status = 'INICIADA' THEN 4
     WHEN purchase_status IS NOT NULL THEN 5 ELSE 6 END, {LATEST_FIRST_ORDER}
"""

QUARTER_DAYS = "(SELECT DATE '2026-01-01' + n::INTEGER AS date FROM range(90) days(n))"


def known_before(cutoff: str) -> str:
    """Return a predicate for the rows visible to a job at `cutoff`, an SQL expression."""
    return f"(transaction_datetime IS NULL OR transaction_datetime < {cutoff})"


def counted(end: str = "2026-03-31") -> str:
    """Return a predicate for current purchases that count toward GMV from January 2026 through `end`."""
    return f"purchase_status <> 'CANCELADA' AND release_date BETWEEN DATE '2026-01-01' AND DATE '{end}'"


def current_purchases(
    source: str = "purchase", key: str = PURCHASE_KEY, order: str = LATEST_FIRST_ORDER
) -> str:
    """Return a subquery for the current purchases in `source`, a table with an optional WHERE clause."""
    return _first_per_key(source, key, order)


def current_items(source: str = "product_item") -> str:
    """Return a subquery for the current items."""
    order = "transaction_datetime DESC, product_id DESC, item_quantity DESC, purchase_value DESC, transaction_date DESC"
    return _first_per_key(source, ITEM_KEY, order)


def current_extra_info(source: str = "purchase_extra_info") -> str:
    """Return a subquery for the current extra info."""
    return _first_per_key(
        source,
        PURCHASE_KEY,
        "transaction_datetime DESC, subsidiary DESC, transaction_date DESC",
    )


def silver(
    predicate: str = "true",
    key: str = PURCHASE_KEY,
    order: str = LATEST_FIRST_ORDER,
    prefix: str = "",
) -> str:
    """Return a query for silver with its full key, from the `<prefix><feed>` rows matching `predicate`."""
    return f"""
    SELECT p.purchase_id, p.purchase_partition, buyer_id, producer_id, p.prod_item_id, order_date, release_date,
           purchase_status, purchase_total_value, product_id, item_quantity, purchase_value, subsidiary,
           p.transaction_datetime, p.transaction_date
    FROM {current_purchases(f"{prefix}purchase WHERE {predicate}", key, order)} p
    LEFT JOIN {current_extra_info(f"{prefix}purchase_extra_info WHERE {predicate}")} e USING ({PURCHASE_KEY})
    LEFT JOIN {current_items(f"{prefix}product_item WHERE {predicate}")} i USING ({ITEM_KEY})
    """


def sales(predicate: str = "true", end: str = "2026-03-31") -> str:
    """Return a query for purchase count and GMV per date and subsidiary, from the feed rows matching `predicate`."""
    return f"""
    SELECT release_date AS date, subsidiary, count(*) AS purchases, sum(purchase_total_value) AS gmv
    FROM {current_purchases(f"purchase WHERE {predicate}")}
    LEFT JOIN {current_extra_info(f"purchase_extra_info WHERE {predicate}")} USING ({PURCHASE_KEY})
    WHERE {counted(end)}
    GROUP BY release_date, subsidiary
    """


def gold(predicate: str = "true", end: str = "2026-03-31") -> str:
    """Return a query for gold, from the feed rows matching `predicate`."""
    return f"SELECT date, subsidiary, gmv FROM ({sales(predicate, end)})"


def _first_per_key(source: str, key: str, order: str) -> str:
    return f"(SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1)"


DAILY_GMV = f"{gold()} ORDER BY date, subsidiary"
DAILY_SALES = f"{sales()} ORDER BY date, subsidiary"
DATES_WITH_SALES = f"SELECT DISTINCT date FROM ({gold()}) ORDER BY date"

KEYED_SILVER = silver()
SILVER = f"SELECT * EXCLUDE (purchase_partition) FROM ({KEYED_SILVER})"
SILVER_WITH_UNIQUE_IDS = silver(key="purchase_id")
SILVER_BY_LIFECYCLE = silver(order=LIFECYCLE_ORDER)
SILVER_AS_OF = silver(known_before("TIMESTAMP '2026-03-16 09:00:00'"))

CURRENT_PURCHASES = f"SELECT * FROM {current_purchases()}"
CURRENT_ITEMS = f"SELECT * FROM {current_items()}"
CURRENT_EXTRA_INFO = f"SELECT * FROM {current_extra_info()}"

RELEASED_PURCHASES = f"{CURRENT_PURCHASES} WHERE release_date IS NOT NULL"
PURCHASES_WITH_COUNTED_STATUS = (
    f"{CURRENT_PURCHASES} WHERE purchase_status <> 'CANCELADA'"
)
PURCHASES_IN_QUARTER = f"{CURRENT_PURCHASES} WHERE release_date IN {QUARTER_DAYS}"

PURCHASES_WITH_ITEM = f"""
SELECT {ITEM_KEY}, p.* EXCLUDE ({ITEM_KEY}), product_id, item_quantity, purchase_value
FROM {current_purchases()} p LEFT JOIN {current_items()} USING ({ITEM_KEY})
"""

PURCHASES_WITH_SUBSIDIARY = f"""
SELECT {PURCHASE_KEY}, p.* EXCLUDE ({PURCHASE_KEY}), subsidiary
FROM {current_purchases()} p LEFT JOIN {current_extra_info()} USING ({PURCHASE_KEY})
"""

GOLD_INPUT = f"""
SELECT {PURCHASE_KEY}, release_date AS date, subsidiary, purchase_status, purchase_total_value FROM ({KEYED_SILVER})
"""

LATEST_EVENT_PER_USER = f"""
SELECT * FROM {_first_per_key("events", "user_id", "ts DESC, event_id DESC, event_type DESC, value DESC, props DESC")}
"""

RANKED_VERSIONS = f"""
SELECT *, row_number() OVER (PARTITION BY {PURCHASE_KEY} ORDER BY {LATEST_FIRST_ORDER}) AS version_rank,
       count(*) OVER (PARTITION BY {PURCHASE_KEY}) AS version_count
FROM purchase
"""

PURCHASE_HISTORY = f"""
WITH moments AS (
    SELECT *, struct_pack(buyer_id, prod_item_id, order_date, release_date, producer_id, prod_item_partition,
                          purchase_total_value, purchase_status) AS state
    FROM {current_purchases("purchase WHERE transaction_datetime IS NOT NULL", f"{PURCHASE_KEY}, transaction_datetime")}
), openings AS (
    SELECT * FROM moments
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY {PURCHASE_KEY} ORDER BY transaction_datetime)
)
SELECT * EXCLUDE (state, transaction_datetime, transaction_date), row_number() OVER timeline AS version_no,
       transaction_datetime AS valid_from, lead(transaction_datetime) OVER timeline AS valid_to
FROM openings
WINDOW timeline AS (PARTITION BY {PURCHASE_KEY} ORDER BY transaction_datetime)
"""

ENRICHED_PURCHASE_EVENTS = """
SELECT p.purchase_id, p.purchase_partition, purchase_status, purchase_total_value, p.transaction_datetime,
       product_id, item_quantity, purchase_value, subsidiary
FROM purchase p
LEFT JOIN LATERAL (
    SELECT product_id, item_quantity, purchase_value FROM product_item i
    WHERE i.prod_item_id = p.prod_item_id AND i.prod_item_partition = p.prod_item_partition
      AND i.transaction_datetime <= p.transaction_datetime
    ORDER BY i.transaction_datetime DESC, product_id DESC, item_quantity DESC, purchase_value DESC LIMIT 1
) ON true
LEFT JOIN LATERAL (
    SELECT subsidiary FROM purchase_extra_info e
    WHERE e.purchase_id = p.purchase_id AND e.purchase_partition = p.purchase_partition
      AND e.transaction_datetime <= p.transaction_datetime
    ORDER BY e.transaction_datetime DESC, subsidiary DESC LIMIT 1
) ON true
"""

PRODUCT_OWNERS = """
SELECT purchase_id, product_id, min(producer_id) AS producer_id, count(producer_id) AS matching_ranges
FROM purchase_export LEFT JOIN producer_range ON product_id BETWEEN first_product_id AND last_product_id
GROUP BY ALL
"""
