"""Org chart: load an employee-to-manager list, and work out who reports to whom.

The CSV export has a header ``Employee Name,Manager Name``, may start with a
UTF-8 byte-order mark and end lines with CRLF; the root employee has an empty
manager, which reads as null.

Chains of managers are followed by pointer doubling: each round appends the
chain of the next unread manager, so a chain of any depth is complete after as
many joins as its length has binary digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyloom.functions.columns import coalesce_zero
from tallyloom.operators.aggregates import rows
from tallyloom.session import fresh_dir
from tallyloom.sources import read_table
from tallyloom.sources.csv import read_csv

ORG_CHART = T.StructType(
    [
        T.StructField("employee_name", T.StringType()),
        T.StructField("manager_name", T.StringType()),
    ]
)


def load_org_chart(spark: SparkSession, path: str) -> DataFrame:
    """``employee_name, manager_name`` for every row of the export."""
    return read_csv(spark, path, schema=ORG_CHART)


def manager_chains(chart: DataFrame) -> DataFrame:
    """``employee_id`` (unique in ``chart``) and ``chain``, the ids from the head
    down to the employee's manager, for everyone whose chain ends at a head (an
    employee without a manager).

    Employees below an unknown manager or caught in a circle are left out. A
    chain of n managers is complete in the first round that reads more than n,
    and every manager on it has a shorter one. So a round that completes no
    chain leaves only circles, and the work ends there. State is cut with a
    checkpoint in the shared folder after every round.
    """
    nobody = F.array().cast("array<bigint>")
    now = chart.select("employee_id", nobody.alias("chain"), F.col("manager_id").alias("next")).checkpoint()
    complete = None
    while (count := now.filter("next is null").count()) != complete:
        complete = count
        above = now.select(F.col("employee_id").alias("next"), F.col("chain").alias("above"), F.col("next").alias("after"))
        longer = now.filter("next is not null").join(above, "next").select(
            "employee_id", F.concat("chain", F.array("next"), "above").alias("chain"), F.col("after").alias("next")
        )
        now = now.filter("next is null").union(longer).checkpoint()
    return now.filter("next is null").select("employee_id", F.reverse("chain").alias("chain"))


def reporting_lines(chart: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(placed, quarantine)``: employees with their level (1 for a head), chain
    of managers and numbers of direct and of all reports; and the rows of those
    whose managers lead to no head."""
    chains = manager_chains(chart)
    direct = chains.select("chain", F.try_element_at("chain", F.lit(-1)).alias("direct"))
    reports = direct.select(F.explode("chain").alias("employee_id"), "direct").groupBy("employee_id").agg(
        F.count_if(F.col("direct") == F.col("employee_id")).alias("direct_reports"), rows().alias("all_reports")
    )
    placed = chart.join(chains, "employee_id").join(reports, "employee_id", "left").select(
        "employee_id", "employee_name", "manager_id",
        (F.size("chain") + 1).cast("long").alias("level"), "chain",
        *[coalesce_zero(c).cast("long").alias(c) for c in ("direct_reports", "all_reports")],
    )
    return placed, chart.join(chains, "employee_id", "left_anti")


def overhaul(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole org-chart job: writes ``employees`` and, for repair, the
    ``quarantine`` of those who can't be placed under ``out_dir`` (a new folder
    under the shared folder by default); returns the employees read back."""
    out = out_dir or fresh_dir(spark, "org_chart_overhaul")
    placed, quarantine = reporting_lines(read_table(spark, data_dir, "org_chart"))
    quarantine.write.parquet(f"{out}/quarantine")
    placed.write.parquet(f"{out}/employees")
    return spark.read.parquet(f"{out}/employees")


def run_overhaul(spark: SparkSession, data_dir: str) -> DataFrame:
    return overhaul(spark, data_dir)


OVERHAUL_SQL = """
WITH RECURSIVE placed AS (
  SELECT employee_id, employee_name, manager_id, 1::BIGINT AS level, []::BIGINT[] AS chain
  FROM org_chart WHERE manager_id IS NULL
  UNION ALL
  SELECT e.employee_id, e.employee_name, e.manager_id, level + 1, list_append(chain, p.employee_id)
  FROM org_chart e JOIN placed p ON e.manager_id = p.employee_id
), below AS (
  SELECT boss, count(*) AS n FROM (SELECT unnest(chain) AS boss FROM placed) u GROUP BY boss
), directly AS (
  SELECT manager_id AS boss, count(*) AS n FROM placed GROUP BY manager_id
)
SELECT p.*, coalesce(d.n, 0) AS direct_reports, coalesce(b.n, 0) AS all_reports
FROM placed p LEFT JOIN directly d ON d.boss = employee_id LEFT JOIN below b ON b.boss = employee_id
"""
