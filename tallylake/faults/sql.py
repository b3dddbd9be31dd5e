"""Reference DuckDB SQL for the fault drill's expected output. Tests compare the drill against it."""

EXPORT_DAILY_SALES = """
SELECT release_date AS date, subsidiary, count(*) AS purchases, sum(item_quantity * purchase_value) AS gmv
FROM purchase_export
WHERE order_date IS NOT NULL AND purchase_status IN ('APROVADA', 'REEMBOLSADA')
  AND release_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
GROUP BY ALL
"""
