"""Shared Spark session and helpers for the test suite."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from atlasweave.schema import GEOM


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("atlasweave-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def ring(*coords):
    """Closed ring from a flat coordinate list."""
    pts = [{"x": float(coords[i]), "y": float(coords[i + 1])} for i in range(0, len(coords), 2)]
    if pts[0] != pts[-1]:
        pts.append(dict(pts[0]))
    return pts


def area(*parts):
    """Area geometry from parts, each a list of rings (coordinate lists)."""
    return {"kind": "area", "parts": [[ring(*r) for r in p] for p in parts]}


def rect(x0, y0, x1, y1):
    return area([[x0, y0, x1, y0, x1, y1, x0, y1]])


def line(*coords):
    pts = [{"x": float(coords[i]), "y": float(coords[i + 1])} for i in range(0, len(coords), 2)]
    return {"kind": "line", "parts": [[pts]]}


def point(x, y):
    return {"kind": "point", "parts": [[[{"x": float(x), "y": float(y)}]]]}


GEOM_DDL = GEOM.simpleString()
