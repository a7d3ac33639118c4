"""Shared fixtures: one local Spark session and helpers that build small order feeds."""

from __future__ import annotations

import base64
import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import SparkSession

from promokit import build_session
from promokit.sources.tables import TOPIC_SCHEMA

# Collected timestamps are naive datetimes in the process's zone; make that zone UTC.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    scratch = tmp_path_factory.mktemp("spark")
    session = build_session("local[4]", "promokit-tests", **{
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.checkpoint.dir": str(scratch / "checkpoint"),
        "spark.sql.warehouse.dir": str(scratch / "warehouse"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def order_doc(customer="C-1", skus=(), **extra) -> dict:
    """A small order document; names and numbers are made up for the tests."""
    doc = {"order_number": "T-1", "customer": {"customerNumber": customer},
           "products": [{"sku": s, "quantity": 1} for s in skus]}
    doc.update(extra)
    return doc


def b64(text: str | bytes) -> bytes:
    raw = text.encode("utf-8") if isinstance(text, str) else text
    return base64.b64encode(raw)


def ts(day: int, hour: int = 12, minute: int = 0, second: int = 0, micro: int = 0) -> dt.datetime:
    """A naive UTC instant in March 2026."""
    return dt.datetime(2026, 3, day, hour, minute, second, micro)


def topic_rows(spark: SparkSession, rows):
    """Topic records from (partition, offset, time, value bytes or document) tuples."""
    out = []
    for part, off, when, value in rows:
        if isinstance(value, dict):
            value = b64(json.dumps(value))
        out.append(("shop.orders.v1", part, off, when, None, value))
    return spark.createDataFrame(out, TOPIC_SCHEMA)
