"""Stock jobs over a table folder: stockouts in the log of stock levels and the notice before them.

The SQL beside the jobs states the same results day by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import inventory, stock_log
from ..sources.tables import Tables

_DAYS_SQL = """
h AS (SELECT * FROM stock_history WHERE store_id IS NOT NULL AND product_id IS NOT NULL
      AND stock_on_hand IS NOT NULL AND recorded_at IS NOT NULL),
p AS (SELECT store_id, product_id, CAST(MIN(recorded_at) AS DATE) AS first_day FROM h GROUP BY ALL),
d AS (SELECT store_id, product_id, CAST(unnest(generate_series(
        first_day, (SELECT CAST(MAX(recorded_at) AS DATE) FROM h), INTERVAL 1 DAY)) AS DATE) AS day FROM p),
c AS (SELECT d.store_id, d.product_id, d.day,
             arg_max(h.stock_on_hand, (h.recorded_at, h.record_id, h.stock_on_hand)) AS stock
      FROM d JOIN h ON h.store_id = d.store_id AND h.product_id = d.product_id AND CAST(h.recorded_at AS DATE) <= d.day
      GROUP BY ALL)
"""

STOCKOUT_DAYS_BY_PRODUCT_SQL = f"""
WITH {_DAYS_SQL}
SELECT store_id, product_id, COUNT(*) AS days_observed, COUNT(*) FILTER (stock = 0) AS stockout_days
FROM c GROUP BY ALL
"""


def stockout_days_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Days each product sat at zero stock in each store."""
    return stock_log.stockout_days(Tables(spark, root).stock_history)


REORDER_NOTICE_BEFORE_STOCKOUTS_SQL = f"""
WITH {_DAYS_SQL},
u AS (SELECT c.store_id, c.product_id, c.day, c.stock,
             COALESCE(c.stock <> 0 AND 2 * CAST(c.stock AS BIGINT) < SUM(s.units), false) AS called
      FROM c LEFT JOIN fact_sales s ON s.store_id = c.store_id AND s.product_id = c.product_id
                                   AND s.sale_date BETWEEN c.day - INTERVAL 28 DAY AND c.day
      GROUP BY c.store_id, c.product_id, c.day, c.stock),
o AS (SELECT b.store_id, b.product_id, b.day FROM u a JOIN u b
      ON a.store_id = b.store_id AND a.product_id = b.product_id AND b.day = a.day + INTERVAL 1 DAY
      WHERE a.stock <> 0 AND b.stock = 0)
SELECT o.store_id, o.product_id, o.day AS stockout_date,
       date_diff('day', COALESCE(MAX(u.day) FILTER (NOT u.called), CAST(MIN(u.day) - INTERVAL 1 DAY AS DATE)), o.day) - 1
         AS notice_days
FROM o JOIN u ON u.store_id = o.store_id AND u.product_id = o.product_id AND u.day < o.day
GROUP BY o.store_id, o.product_id, o.day
"""


def reorder_notice_before_stockouts(spark: SparkSession, root: str) -> DataFrame:
    """How many days before each stockout the reorder rule called for an order."""
    t = Tables(spark, root)
    return stock_log.reorder_notice(t.stock_history, t.fact_sales)


LOST_SALES_FROM_STOCKOUTS_SQL = f"""
WITH {_DAYS_SQL},
s AS (SELECT store_id, product_id, sale_date AS day, SUM(units) AS units FROM fact_sales GROUP BY ALL),
t AS (SELECT c.store_id, c.product_id, COUNT(*) FILTER (stock = 0) AS stockout_days, COUNT(*) FILTER (stock <> 0) AS in_stock,
             coalesce(SUM(units) FILTER (stock = 0), 0) AS sold_out, coalesce(SUM(units) FILTER (stock <> 0), 0) AS sold
      FROM c LEFT JOIN s ON s.store_id = c.store_id AND s.product_id = c.product_id AND s.day = c.day GROUP BY ALL),
l AS (SELECT *, CASE WHEN in_stock > 0 THEN greatest(0, CAST(sold AS DOUBLE) / in_stock * stockout_days - sold_out) END AS lost
      FROM t WHERE stockout_days > 0)
SELECT l.store_id, l.product_id, stockout_days, lost AS lost_units, lost * CAST(product_price AS DOUBLE) AS lost_revenue
FROM l LEFT JOIN dim_products p ON p.product_id = l.product_id
"""


def lost_sales_from_stockouts(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue each store probably lost per product while it was out of stock."""
    t = Tables(spark, root)
    return stock_log.lost_sales(t.stock_history, t.fact_sales, t.dim_products)


PLAN_STOCK_TRANSFERS_SQL = """
WITH i AS (
  SELECT store_id, product_id, stock_on_hand AS stock FROM fact_inventory
  WHERE inventory_id IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL AND stock_on_hand IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY last_updated DESC NULLS LAST, inventory_id DESC) = 1),
v AS (SELECT store_id, product_id, SUM(units) AS u FROM fact_sales
      WHERE sale_date >= (SELECT CAST(MAX(sale_date) - INTERVAL 28 DAY AS DATE) FROM fact_sales) GROUP BY ALL),
d AS (SELECT i.*, greatest(coalesce(u, 0), 0) AS u FROM i LEFT JOIN v USING (store_id, product_id)),
a AS (SELECT product_id, store_id, 2 * stock < u AS needs, CASE WHEN 2 * stock < u THEN u ELSE stock - u END AS n FROM d),
r AS (SELECT *, SUM(n) OVER (PARTITION BY product_id, needs ORDER BY n DESC, store_id) AS upto FROM a WHERE n > 0),
m AS (SELECT t.product_id, f.store_id AS from_store_id, t.store_id AS to_store_id,
             least(f.upto, t.upto) - greatest(f.upto - f.n, t.upto - t.n) AS quantity
      FROM r t JOIN r f ON f.product_id = t.product_id AND t.needs AND NOT f.needs
                       AND f.upto > t.upto - t.n AND t.upto > f.upto - f.n)
SELECT product_id, from_store_id, to_store_id, CAST(quantity AS BIGINT) AS quantity FROM m
UNION ALL
SELECT r.product_id, NULL, store_id, CAST(n - coalesce(moved, 0) AS BIGINT)
FROM r LEFT JOIN (SELECT product_id, to_store_id AS store_id, SUM(quantity) AS moved FROM m GROUP BY ALL) USING (product_id, store_id)
WHERE needs AND n > coalesce(moved, 0)
"""


def plan_stock_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Which store sends how many units of a product to which other, and what is left to order."""
    t = Tables(spark, root)
    return inventory.plan_transfers(t.fact_inventory, t.fact_sales)
