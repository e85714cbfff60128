"""tallyloom: business analytics on Spark DataFrames.

Reusable table operators (cleaning, profiling, star and interval joins, period
KPIs, streaks, moving-average signals, PCA and k-means segmentation) and the
analyses built from them (flights, toy-store sales, restaurant orders, web
orders and promotions, rental listings, closing prices, user activity).

Every function takes and returns Spark DataFrames; nothing collects fact rows to
the driver. Functions named ``run_*`` take ``(spark, data_dir)`` and read the
Parquet tables they need from ``data_dir``.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
