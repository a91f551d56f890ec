"""Parquet account tables, one file or folder per table under a common root."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("markets", "accounts", "fills", "transfers", "funding_payments", "export_files")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table. Column pruning and filters reach the parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def fills(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fills")


def transfers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "transfers")


def funding_payments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "funding_payments")


def accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "accounts")


def markets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "markets")


def export_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_files")
