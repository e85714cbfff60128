"""CSV and Parquet sources."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tallyloom.plans.org_chart import load_org_chart
from tallyloom.sources import  read_table


def _write(text: str, name: str = "data.csv") -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return folder


def test_org_chart_root_has_no_manager(spark):
    # Made-up employee names for the test.
    path = _write("\ufeffEmployee Name,Manager Name\r\nAda Root,\r\nBo Lead,Ada Root\r\nCy Dev,Bo Lead\r\n")
    rows = {r.employee_name: r.manager_name for r in load_org_chart(spark, path).collect()}
    assert rows == {"Ada Root": None, "Bo Lead": "Ada Root", "Cy Dev": "Bo Lead"}


def test_read_table_lower_cases_names(spark, sf_dir):
    df = read_table(spark, sf_dir, "toy_sales")
    assert df.columns == ["sale_id", "date", "store_id", "product_id", "units"]
