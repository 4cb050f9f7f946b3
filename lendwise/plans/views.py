"""Expose the reports to Spark SQL by name, all computed at one ``as_of``."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ..sources.tables import Library
from .export import DASHBOARD_DATASETS, STORED_REPORTS


def register_views(lib: Library, as_of, prefix: str = "") -> list[str]:
    """Create or replace one temporary view per dashboard dataset and stored report; their names."""
    names = []
    for name, build in DASHBOARD_DATASETS.items():
        build(lib, as_of).createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    for name, build in STORED_REPORTS.items():
        build(lib).createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names


def drop_views(spark: SparkSession, names: list[str]) -> None:
    """Drop the temporary views ``register_views`` created."""
    for n in names:
        spark.catalog.dropTempView(n)
