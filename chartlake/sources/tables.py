"""Readers for the tables a deployment keeps under one root folder.

Each table is Parquet (a file or a folder of files) named after the table.
Column pruning and filters reach the scan, so callers select what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("artists", "playlists", "playlist_responses", "playlist_snapshots",
          "stage_rows", "history_rows", "chart_positions", "listener_playlists")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def history_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "history_rows")


def stage_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stage_rows")


def playlist_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "playlist_snapshots")


def playlist_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "playlist_responses")


def artists(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "artists")


def playlists(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "playlists")


def chart_positions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chart_positions")


def listener_playlists(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listener_playlists")
