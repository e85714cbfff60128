"""Run a tallyloom job from the command line.

    python -m tallyloom JOB DATA_DIR [--out OUT_DIR] [--local]

JOB is one of the writing jobs below. Tables are read from DATA_DIR
(``<name>.parquet``); results are written under OUT_DIR, or under a new folder
below ``spark.checkpoint.dir`` when OUT_DIR is not given. ``--local`` runs on
this machine with all cores instead of the cluster settings, using OUT_DIR's
parent as the shared folder.
"""

from __future__ import annotations

import argparse
import os
import sys

from tallyloom.plans import flights, listings, org_chart, restaurant, retail, web_orders
from tallyloom.session import cluster_session, local_session

JOBS = {
    "flights-report": (flights.delay_report, "flight-delay dashboard tables and the KPI row"),
    "toy-store-report": (retail.kpi_report, "toy-store sales model, summaries and KPI row"),
    "restaurant-report": (restaurant.order_report, "restaurant menu, basket and top-order tables"),
    "listings-report": (listings.listings_report, "one city's listing checks and price tables"),
    "web-orders-flatten": (web_orders.flatten_job, "flattened web-order lines and the quarantine"),
    "web-promo-report": (web_orders.promo_report, "flattened lines, tagged orders and each promotion's lift"),
    "org-chart": (org_chart.overhaul, "levels, chains and report counts of all employees, and the quarantine"),
    "toy-sales-quality": (retail.sales_quality_job, "toy-sale checks and quarantined rows"),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tallyloom", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS), help="; ".join(f"{k}: {v[1]}" for k, v in JOBS.items()))
    parser.add_argument("data_dir", help="folder holding the input Parquet tables")
    parser.add_argument("--out", dest="out_dir", default=None, help="output folder (must not exist)")
    parser.add_argument("--local", action="store_true", help="run in local mode on all cores")
    args = parser.parse_args(argv)

    if args.local:
        shared = os.path.dirname(os.path.abspath(args.out_dir)) if args.out_dir else None
        spark = local_session(app_name=f"tallyloom-{args.job}", checkpoint_dir=shared)
    else:
        spark = cluster_session(app_name=f"tallyloom-{args.job}")
    job, _ = JOBS[args.job]
    result = job(spark, args.data_dir, args.out_dir)
    result.show(20, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
