"""shelfcast: retail sales and inventory analytics on Spark.

The library turns raw retail extracts (products, stores, stock, sales and
calendar) into a validated star schema and computes what a store chain needs
from it: stock-to-sales ratios, reorder suggestions, stockout risk, revenue and
profit measures, and daily demand forecasts with uncertainty bands, for one
series or for thousands of series in parallel.

Every capability is a plain DataFrame function; Spark plans and distributes
the work. Sub-packages:

- ``functions``  column expressions: strict text parsing, id stamping, joins
- ``sources``    table locations, raw CSV staging, catalog and table writes
- ``operators``  audits, cleaning and loading, analytics, KPIs, forecasting
- ``streaming``  the continuous sales load and running store totals
- ``plans``      ready-to-run jobs that read a table folder and return results
"""

__version__ = "0.1.0"
