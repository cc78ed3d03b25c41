"""Ready-to-run analytics jobs over a table folder.

Each job takes ``(spark, root)``, reads the star under ``root`` and returns a
lazy DataFrame. The SQL constants beside the jobs state the same results in
plain SQL over tables registered under their own names; the test suite runs
them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import inventory as inv
from ..operators import prices
from ..operators import sales as sl
from ..sources.catalog import register_views
from ..sources.tables import Tables

# --- demand windows and reorders -------------------------------------------

TRAILING_MONTH_UNITS_SQL = """
SELECT product_id, store_id, CAST(SUM(units) AS BIGINT) AS units_sold
FROM fact_sales
WHERE sale_date >= (SELECT CAST(MAX(sale_date) - INTERVAL 1 MONTH AS DATE) FROM fact_sales)
GROUP BY product_id, store_id
"""


def trailing_month_units(spark: SparkSession, root: str) -> DataFrame:
    """Units per product and store in the last calendar month of sales data."""
    return inv.trailing_units(Tables(spark, root).fact_sales)


WEEKLY_SALES_VELOCITY_SQL = """
SELECT store_id, product_id, CAST(SUM(units) AS DOUBLE) / 4.0 AS avg_weekly_sales
FROM fact_sales
WHERE sale_date >= (SELECT CAST(MAX(sale_date) - INTERVAL 28 DAY AS DATE) FROM fact_sales)
GROUP BY store_id, product_id
"""


def weekly_sales_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Average weekly units per store and product over the last four weeks."""
    return inv.weekly_velocity(Tables(spark, root).fact_sales)


REORDER_SUGGESTIONS_SQL = """
WITH v AS (
  SELECT store_id, product_id, SUM(units) AS u
  FROM fact_sales
  WHERE sale_date >= (SELECT CAST(MAX(sale_date) - INTERVAL 28 DAY AS DATE) FROM fact_sales)
  GROUP BY store_id, product_id)
SELECT i.store_id, i.product_id, i.stock_on_hand AS current_stock,
       CAST(trunc(v.u * 4 / 4.0) AS BIGINT) AS suggested_order_qty
FROM fact_inventory i JOIN v ON i.store_id = v.store_id AND i.product_id = v.product_id
WHERE i.stock_on_hand * 4 < v.u * 2
"""


def reorder_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Four weeks of stock for inventory rows holding less than two weeks of demand."""
    t = Tables(spark, root)
    return inv.reorder_suggestions(t.fact_inventory, t.fact_sales)


def inventory_performance(spark: SparkSession, root: str) -> DataFrame:
    """Stock-to-sales ratio per inventory row; registered as the view ``inventory_performance``."""
    t = Tables(spark, root)
    df = inv.inventory_performance(t.fact_inventory, t.dim_products, t.dim_stores, t.fact_sales)
    register_views({"inventory_performance": df})
    return df


STOCKOUT_RISK_SQL = """
WITH a AS (SELECT MAX(sale_date) AS anchor FROM fact_sales),
v AS (
  SELECT store_id, product_id, CAST(SUM(units) AS DOUBLE) / 4.0 AS rate
  FROM fact_sales, a WHERE sale_date >= CAST(anchor - INTERVAL 28 DAY AS DATE)
  GROUP BY store_id, product_id),
r AS (
  SELECT i.store_id, i.product_id, i.stock_on_hand, v.rate AS weekly_rate,
         CASE WHEN v.rate > 0 AND i.stock_on_hand IS NOT NULL THEN 7.0 * i.stock_on_hand / v.rate END AS cover
  FROM fact_inventory i LEFT JOIN v ON i.store_id = v.store_id AND i.product_id = v.product_id)
SELECT store_id, product_id, stock_on_hand, weekly_rate, cover AS days_of_cover,
       CAST(anchor + CAST(floor(cover) AS INTEGER) AS DATE) AS stockout_date,
       CASE WHEN weekly_rate IS NULL OR weekly_rate <= 0 THEN 0.0
            WHEN stock_on_hand IS NULL THEN NULL
            ELSE least(1.0, greatest(0.0, 1 - cover / 28)) END AS risk_score
FROM r, a
"""


def stockout_risk(spark: SparkSession, root: str) -> DataFrame:
    """Days of cover, projected stockout date and risk score per inventory row."""
    t = Tables(spark, root)
    return inv.stockout_risk(t.fact_inventory, t.fact_sales)


EARLIEST_STOCKOUT_SQL = f"""
WITH risk AS ({STOCKOUT_RISK_SQL}),
first AS (
  SELECT stockout_date, store_id, product_id FROM risk
  WHERE stock_on_hand > 0 AND stockout_date IS NOT NULL
  ORDER BY stockout_date, store_id, product_id LIMIT 1)
SELECT (SELECT stockout_date FROM first) AS earliest_date,
       (SELECT store_id FROM first) AS store_id,
       (SELECT product_id FROM first) AS product_id,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM risk WHERE stock_on_hand = 0) AS out_of_stock_rows
"""


def earliest_stockout(spark: SparkSession, root: str) -> DataFrame:
    """The first projected stockout among items in stock, and rows already out."""
    t = Tables(spark, root)
    return inv.earliest_stockout(inv.stockout_risk(t.fact_inventory, t.fact_sales))


INVENTORY_HEALTH_SQL = f"""
WITH risk AS ({STOCKOUT_RISK_SQL}),
c AS (
  SELECT CASE WHEN weekly_rate IS NULL OR weekly_rate <= 0 THEN 'no_demand'
              WHEN stock_on_hand IS NULL THEN 'unknown'
              WHEN days_of_cover < 14 THEN 'red'
              WHEN days_of_cover < 28 THEN 'amber' ELSE 'green' END AS health
  FROM risk)
SELECT health, CAST(COUNT(*) AS BIGINT) AS n_rows,
       COUNT(*) / (SELECT CAST(COUNT(*) AS DOUBLE) FROM c) AS share
FROM c GROUP BY health
"""


def inventory_health(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of inventory rows per health class."""
    t = Tables(spark, root)
    return inv.inventory_health(inv.stockout_risk(t.fact_inventory, t.fact_sales))


# --- revenue and profit -----------------------------------------------------

VALUED_SALES_SQL = """
valued AS (
  SELECT s.sale_id, s.sale_date, s.store_id, s.product_id, s.units,
         p.product_name, p.product_category,
         s.units * p.product_price AS revenue,
         s.units * (p.product_price - p.product_cost) AS profit
  FROM fact_sales s JOIN dim_products p ON s.product_id = p.product_id)
"""

SALES_TURNOVER_SQL = f"""
WITH {VALUED_SALES_SQL}
SELECT product_name, product_category, CAST(SUM(units) AS BIGINT) AS total_units,
       CAST(SUM(revenue) AS DECIMAL(38,2)) AS total_revenue,
       CAST(SUM(profit) AS DECIMAL(38,2)) AS total_profit
FROM valued GROUP BY product_name, product_category
"""


def sales_turnover(spark: SparkSession, root: str) -> DataFrame:
    """All-time units, revenue and profit per product name and category (view ``sales_turnover``)."""
    t = Tables(spark, root)
    df = sl.sales_turnover(t.fact_sales, t.dim_products)
    register_views({"sales_turnover": df})
    return df


HEADLINE_KPIS_SQL = f"""
WITH {VALUED_SALES_SQL}
SELECT CAST(SUM(revenue) AS DECIMAL(38,2)) AS total_revenue,
       CAST(SUM(profit) AS DECIMAL(38,2)) AS total_profit,
       CAST(SUM(profit) AS DOUBLE) / NULLIF(CAST(SUM(revenue) AS DOUBLE), 0) AS margin
FROM valued
"""


def headline_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Total revenue, total profit and net margin over all sales history."""
    t = Tables(spark, root)
    return sl.headline_kpis(t.fact_sales, t.dim_products)


KPIS_YEAR_OVER_YEAR_SQL = f"""
WITH {VALUED_SALES_SQL},
a AS (SELECT MAX(sale_date) AS anchor FROM fact_sales),
y AS (
  SELECT year(sale_date) AS year, SUM(revenue) AS revenue, SUM(profit) AS profit,
         SUM(CASE WHEN month(sale_date) * 100 + day(sale_date) <= month(anchor) * 100 + day(anchor)
                  THEN revenue END) AS span_revenue,
         SUM(CASE WHEN month(sale_date) * 100 + day(sale_date) <= month(anchor) * 100 + day(anchor)
                  THEN profit END) AS span_profit
  FROM valued, a WHERE sale_date IS NOT NULL GROUP BY year(sale_date))
SELECT CAST(y.year AS INTEGER) AS year, CAST(y.revenue AS DECIMAL(38,2)) AS revenue,
       CAST(y.profit AS DECIMAL(38,2)) AS profit,
       CAST(y.profit AS DOUBLE) / NULLIF(CAST(y.revenue AS DOUBLE), 0) AS margin,
       CAST(CASE WHEN y.year = year(a.anchor) THEN p.span_revenue ELSE p.revenue END AS DECIMAL(38,2))
         AS prior_revenue,
       CAST(CASE WHEN y.year = year(a.anchor) THEN p.span_profit ELSE p.profit END AS DECIMAL(38,2))
         AS prior_profit,
       CAST(y.revenue AS DOUBLE) / NULLIF(CAST(CASE WHEN y.year = year(a.anchor) THEN p.span_revenue
                                                 ELSE p.revenue END AS DOUBLE), 0) - 1 AS revenue_growth
FROM y CROSS JOIN a LEFT JOIN y p ON p.year = y.year - 1
"""


def kpis_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, profit and margin per year against the previous year (like-for-like span)."""
    t = Tables(spark, root)
    return sl.kpis_year_over_year(t.fact_sales, t.dim_products)


MONTHLY_REVENUE_YOY_SQL = f"""
WITH {VALUED_SALES_SQL},
m AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, SUM(revenue) AS revenue
      FROM valued WHERE sale_date IS NOT NULL GROUP BY 1)
SELECT m.month, CAST(m.revenue AS DECIMAL(38,2)) AS revenue,
       CAST(p.revenue AS DECIMAL(38,2)) AS revenue_prior_year,
       CAST(m.revenue AS DOUBLE) / NULLIF(CAST(p.revenue AS DOUBLE), 0) - 1 AS growth
FROM m LEFT JOIN m p ON p.month = CAST(m.month - INTERVAL 12 MONTH AS DATE)
"""


def monthly_revenue_yoy(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue with growth over the same month one year earlier."""
    t = Tables(spark, root)
    return sl.monthly_revenue_yoy(t.fact_sales, t.dim_products)


REVENUE_BY_CATEGORY_SQL = f"""
WITH {VALUED_SALES_SQL},
c AS (SELECT product_category, SUM(revenue) AS revenue FROM valued GROUP BY product_category)
SELECT product_category, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(revenue AS DOUBLE) / NULLIF((SELECT CAST(SUM(revenue) AS DOUBLE) FROM c), 0) AS share
FROM c
"""


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and share of total revenue for each product category."""
    t = Tables(spark, root)
    return sl.revenue_by_category(t.fact_sales, t.dim_products)


SALES_BY_LOCATION_SQL = f"""
WITH {VALUED_SALES_SQL},
l AS (SELECT st.store_location, CAST(SUM(v.units) AS BIGINT) AS units,
             CAST(SUM(v.revenue) AS DECIMAL(38,2)) AS revenue, CAST(SUM(v.profit) AS DECIMAL(38,2)) AS profit
      FROM valued v JOIN dim_stores st ON v.store_id = st.store_id GROUP BY st.store_location)
SELECT store_location, units, revenue, profit,
       CAST(RANK() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM l
"""


def sales_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Units, revenue, profit and revenue rank per store location type."""
    t = Tables(spark, root)
    return sl.sales_by_location(t.fact_sales, t.dim_products, t.dim_stores)


STORE_PERFORMANCE_RANKING_SQL = f"""
WITH {VALUED_SALES_SQL},
s AS (SELECT st.store_id, st.store_name, st.store_location, CAST(SUM(v.units) AS BIGINT) AS units,
             CAST(SUM(v.revenue) AS DECIMAL(38,2)) AS revenue, CAST(SUM(v.profit) AS DECIMAL(38,2)) AS profit
      FROM valued v JOIN dim_stores st ON v.store_id = st.store_id
      GROUP BY st.store_id, st.store_name, st.store_location)
SELECT store_id, store_name, store_location, units, revenue, profit,
       CAST(RANK() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM s
"""


def store_performance_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Units, revenue, profit and revenue rank for every store."""
    t = Tables(spark, root)
    return sl.store_performance_ranking(t.fact_sales, t.dim_products, t.dim_stores)


TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH t AS ({SALES_TURNOVER_SQL})
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_revenue DESC NULLS LAST, product_name,
                               product_category NULLS LAST) AS INTEGER) AS revenue_rank,
       product_name, product_category, total_units, total_revenue, total_profit
FROM t
ORDER BY revenue_rank LIMIT 10
"""


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The ten best product name and category groups by all-time revenue."""
    t = Tables(spark, root)
    return sl.top_products(t.fact_sales, t.dim_products, 10)


MONTHLY_UNITS_BY_CALENDAR_SQL = """
SELECT c.year, c.month, MIN(c.month_name) AS month_name, CAST(SUM(s.units) AS BIGINT) AS units,
       CAST(COUNT(*) AS BIGINT) AS sale_rows
FROM fact_sales s JOIN dim_calendar c ON s.sale_date = c.date
GROUP BY c.year, c.month
"""


def monthly_units_by_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Units and sale rows per calendar year and month through the calendar dimension."""
    t = Tables(spark, root)
    return sl.monthly_units_by_calendar(t.fact_sales, t.dim_calendar)


# --- daily series and sketches ----------------------------------------------

DAILY_UNIT_SERIES_SQL = """
SELECT sale_date AS ds, CAST(SUM(units) AS BIGINT) AS y
FROM fact_sales WHERE sale_date IS NOT NULL GROUP BY sale_date
"""


def daily_unit_series(spark: SparkSession, root: str) -> DataFrame:
    """Company-wide units per sale date: the forecast's input series."""
    return sl.daily_series(Tables(spark, root).fact_sales)


DAILY_SERIES_BY_STORE_SQL = """
SELECT store_id, sale_date AS ds, CAST(SUM(units) AS BIGINT) AS y
FROM fact_sales WHERE sale_date IS NOT NULL GROUP BY store_id, sale_date
"""


def daily_series_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Units per store and sale date."""
    return sl.daily_series(Tables(spark, root).fact_sales, ("store_id",))


DAILY_SERIES_BY_CATEGORY_SQL = """
SELECT p.product_category, s.sale_date AS ds, CAST(SUM(s.units) AS BIGINT) AS y
FROM fact_sales s JOIN dim_products p ON s.product_id = p.product_id
WHERE s.sale_date IS NOT NULL GROUP BY p.product_category, s.sale_date
"""


def daily_series_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Units per product category and sale date."""
    t = Tables(spark, root)
    return sl.daily_series_by_category(t.fact_sales, t.dim_products)


def approx_distinct_products_per_store(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct products each store has sold (HyperLogLog++)."""
    return sl.approx_distinct_products(Tables(spark, root).fact_sales)


def approx_daily_units_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of daily units per store."""
    series = sl.daily_series(Tables(spark, root).fact_sales, ("store_id",))
    return sl.approx_daily_quantiles(series)


# --- added measures -------------------------------------------------------------

SALES_BY_WEEKDAY_SQL = f"""
WITH {VALUED_SALES_SQL},
d AS (SELECT c.day_of_week, MIN(c.day_name) AS day_name, CAST(SUM(v.units) AS BIGINT) AS units,
             CAST(SUM(v.revenue) AS DECIMAL(38,2)) AS revenue
      FROM valued v JOIN dim_calendar c ON v.sale_date = c.date GROUP BY c.day_of_week)
SELECT day_of_week, day_name, units, revenue,
       CAST(units AS DOUBLE) / NULLIF((SELECT CAST(SUM(units) AS DOUBLE) FROM d), 0) AS unit_share
FROM d
"""


def sales_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Units, revenue and unit share per weekday, for staffing and promotion timing."""
    t = Tables(spark, root)
    return sl.sales_by_weekday(t.fact_sales, t.dim_products, t.dim_calendar)


STOCK_COVER_BY_STORE_SQL = """
WITH d AS (
  SELECT store_id, CAST(SUM(units) AS DOUBLE) / 4.0 AS weekly_demand FROM fact_sales
  WHERE store_id IS NOT NULL
    AND sale_date >= (SELECT CAST(MAX(sale_date) - INTERVAL 28 DAY AS DATE) FROM fact_sales)
  GROUP BY store_id),
s AS (SELECT store_id, COUNT(*) AS n_items, CAST(SUM(stock_on_hand) AS BIGINT) AS total_stock
      FROM fact_inventory WHERE store_id IS NOT NULL GROUP BY store_id)
SELECT s.store_id, s.n_items, s.total_stock, d.weekly_demand,
       CASE WHEN d.weekly_demand > 0 THEN 7.0 * s.total_stock / d.weekly_demand END AS days_of_cover
FROM s LEFT JOIN d ON s.store_id = d.store_id
"""


def stock_cover_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Per store: stock held, recent weekly demand and days of cover, for store replenishment."""
    t = Tables(spark, root)
    return inv.stock_cover_by_store(t.fact_inventory, t.fact_sales)


DEAD_STOCK_SQL = """
WITH last AS (SELECT store_id, product_id, MAX(sale_date) AS last_sale_date FROM fact_sales
              WHERE sale_date IS NOT NULL GROUP BY store_id, product_id)
SELECT i.store_id, i.product_id, p.product_name, i.stock_on_hand,
       CAST(i.stock_on_hand * p.product_cost AS DECIMAL(38,2)) AS stock_value, l.last_sale_date
FROM fact_inventory i
LEFT JOIN last l ON i.store_id = l.store_id AND i.product_id = l.product_id
LEFT JOIN dim_products p ON i.product_id = p.product_id
WHERE i.stock_on_hand > 0
  AND (l.last_sale_date IS NULL
       OR l.last_sale_date < (SELECT CAST(MAX(sale_date) - INTERVAL 90 DAY AS DATE) FROM fact_sales))
"""


def dead_stock(spark: SparkSession, root: str) -> DataFrame:
    """Stock with no sale of its store and product in the last 90 days, valued at cost."""
    t = Tables(spark, root)
    return inv.dead_stock(t.fact_inventory, t.fact_sales, t.dim_products)


SELL_THROUGH_BY_CATEGORY_SQL = """
WITH s AS (
  SELECT p.product_category, CAST(SUM(f.units) AS BIGINT) AS units_sold
  FROM fact_sales f JOIN dim_products p ON f.product_id = p.product_id
  WHERE f.sale_date >= (SELECT CAST(MAX(sale_date) - INTERVAL 28 DAY AS DATE) FROM fact_sales)
  GROUP BY p.product_category),
k AS (
  SELECT p.product_category, CAST(SUM(i.stock_on_hand) AS BIGINT) AS stock_on_hand
  FROM fact_inventory i JOIN dim_products p ON i.product_id = p.product_id GROUP BY p.product_category),
c AS (SELECT product_category FROM s UNION SELECT product_category FROM k)
SELECT c.product_category, s.units_sold, k.stock_on_hand,
       CASE WHEN coalesce(s.units_sold, 0) + coalesce(k.stock_on_hand, 0) <> 0
            THEN CAST(coalesce(s.units_sold, 0) AS DOUBLE)
                 / (coalesce(s.units_sold, 0) + coalesce(k.stock_on_hand, 0)) END AS sell_through
FROM c LEFT JOIN s ON c.product_category IS NOT DISTINCT FROM s.product_category
       LEFT JOIN k ON c.product_category IS NOT DISTINCT FROM k.product_category
"""


def sell_through_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Per category: units sold in the last four weeks against stock on hand (sell-through rate)."""
    t = Tables(spark, root)
    return inv.sell_through_by_category(t.fact_inventory, t.fact_sales, t.dim_products)


# --- prices of the day, subtotals and cities -----------------------------------

TURNOVER_AT_SALE_PRICES_SQL = """
WITH p AS (
  SELECT product_id, valid_from, arg_max(product_cost, change_id) AS cost, arg_max(product_price, change_id) AS price
  FROM price_changes
  WHERE change_id IS NOT NULL AND product_id IS NOT NULL AND product_cost IS NOT NULL AND product_price IS NOT NULL
    AND valid_from IS NOT NULL
  GROUP BY product_id, valid_from)
SELECT s.product_id, CAST(date_trunc('month', s.sale_date) AS DATE) AS month,
       CAST(coalesce(SUM(s.units), 0) AS BIGINT) AS units,
       CAST(coalesce(SUM(s.units) FILTER (p.price IS NULL), 0) AS BIGINT) AS unpriced_units,
       CAST(coalesce(SUM(s.units * p.price), 0) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(SUM(s.units * (p.price - p.cost)), 0) AS DECIMAL(38,2)) AS profit
FROM fact_sales s ASOF LEFT JOIN p ON s.product_id = p.product_id AND s.sale_date >= p.valid_from
WHERE s.product_id IS NOT NULL AND s.sale_date IS NOT NULL
GROUP BY 1, 2
"""


def turnover_at_sale_prices(spark: SparkSession, root: str) -> DataFrame:
    """Units, revenue and profit per product and month at the cost and price of each sale's day."""
    t = Tables(spark, root)
    return prices.turnover_at_sale_prices(t.fact_sales, t.price_changes)


SALES_SUBTOTALS_SQL = """
WITH v AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, product_category, store_location, units,
         units * product_price AS revenue, units * (product_price - product_cost) AS profit
  FROM fact_sales JOIN dim_products USING (product_id) JOIN dim_stores USING (store_id) WHERE sale_date IS NOT NULL)
SELECT CASE WHEN GROUPING(month, product_category, store_location) = 7 THEN 'total' ELSE concat_ws(',',
         CASE WHEN GROUPING(month) = 0 THEN 'month' END, CASE WHEN GROUPING(product_category) = 0 THEN 'product_category' END,
         CASE WHEN GROUPING(store_location) = 0 THEN 'store_location' END) END AS grouped_by,
       month, product_category, store_location, CAST(SUM(units) AS BIGINT) AS units,
       CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue, CAST(SUM(profit) AS DECIMAL(38,2)) AS profit
FROM v GROUP BY CUBE (month, product_category, store_location)
"""


def sales_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Sales by month, category and location with every subtotal and the grand total."""
    t = Tables(spark, root)
    return sl.sales_subtotals(t.fact_sales, t.dim_products, t.dim_stores)


SALES_BY_CITY_SQL = """
WITH v AS (
  SELECT store_id, SUM(units) AS units, SUM(units * product_price) AS revenue
  FROM fact_sales JOIN dim_products USING (product_id) GROUP BY store_id)
SELECT lower(rtrim(store_city, ' ')) AS city,
       coalesce(list_sort(list(DISTINCT store_city) FILTER (store_city IS NOT NULL)), []) AS spellings,
       COUNT(*) AS n_stores, CAST(SUM(units) AS BIGINT) AS units, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue
FROM dim_stores LEFT JOIN v USING (store_id) GROUP BY 1
"""


def sales_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Stores, units and revenue per city, with differently typed names merged."""
    t = Tables(spark, root)
    return sl.sales_by_city(t.fact_sales, t.dim_products, t.dim_stores)
