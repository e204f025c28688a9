"""Dimension and fact loads as queries: the tables a first load into an empty warehouse produces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .warehouse import warehouse


def dim_customer(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Customer dimension: stable surrogate key, attributes, validity columns and change hash."""
    return warehouse(spark, source, as_of).dim_customer


def dim_supplier(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Supplier dimension with stable surrogate keys and a change hash."""
    return warehouse(spark, source, as_of).dim_supplier


def dim_product(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Product dimension with stable surrogate keys and a change hash."""
    return warehouse(spark, source, as_of).dim_product


def dim_order_status(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Every status code seen on orders or in the history, compared exactly."""
    return warehouse(spark, source, as_of).dim_order_status


def dim_ship_mode(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Every ship mode of the clean orders, compared exactly."""
    return warehouse(spark, source, as_of).dim_ship_mode


def dim_date(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Calendar rows for every date the warehouse refers to, plus the run date."""
    return warehouse(spark, source, as_of).dim_date


def dim_geography(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Distinct shipping locations keyed by a hash of the location."""
    return warehouse(spark, source, as_of).dim_geography


def fact_sales(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Order-line sales fact with every dimension key resolved."""
    return warehouse(spark, source, as_of).fact_sales


def fact_status_transition(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Status-transition fact: one row per order, status and status time."""
    return warehouse(spark, source, as_of).fact_status_transition


def fact_inventory_snapshot(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Stock on hand and stock value per product for the run day."""
    return warehouse(spark, source, as_of).fact_inventory_snapshot
