"""Shared fixtures: one local Spark session and the sample data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[8]").appName("carteira-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "8g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="carteira-tests-"))
    yield session


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v)) for v in row)


def same_rows(actual, expected, rel=1e-9, abs_tol=1e-6):
    """Multiset equality of row tuples, floats within tolerance, Decimals as floats."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    if len(a) != len(e):
        return False, f"row counts differ: {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        if len(ra) != len(re_):
            return False, f"widths differ: {ra} vs {re_}"
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if not (x is None and y is None):
                        return False, f"{ra} vs {re_}"
                    continue
                if math.isnan(x) and math.isnan(y):
                    continue
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{ra} vs {re_}"
            elif x != y:
                return False, f"{ra} vs {re_}"
    return True, ""
