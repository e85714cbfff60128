"""End-to-end analyses composed from the operators, one module per domain.

* ``flights``: enriched flight model, two slicer levels, status summaries, KPIs
  and labels, route and hourly delays, profile, the dashboard report job.
* ``retail``: toy-store sales model, totals, monthly/weekly summaries,
  year-over-year KPIs and labels, data checks, store revenue signals, report job.
* ``restaurant``: menu summaries, order-log checks, baskets, popularity,
  top-spend orders, hourly orders, report job.
* ``listings``: one city's checks and price breakdowns, host portfolios,
  review-score profiles, quartiles, price factors, report job.
* ``web_orders``: JSON line-item flattening with quarantine, channel totals,
  product trends, promotion matching and lift.
* ``quotes``: moving averages, golden and death crosses, drawdowns.
* ``streaks``, ``viewing``, ``segments``, ``org_chart``: activity runs, viewing
  metrics, PCA/k-means segments and recommendations, org-chart loading and levels.

DataFrame-level functions take input tables and parameters; ``run_*`` functions
take ``(spark, data_dir)`` and read the Parquet tables they need.
"""
