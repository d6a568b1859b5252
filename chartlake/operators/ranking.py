"""Top-per-group helpers built on ranking windows.

Filtering ``rank() == 1`` (rather than joining to a grouped maximum) lets
Spark insert a ``WindowGroupLimit`` below the window's exchange, so each
task keeps only its local leaders before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_leaders(df: DataFrame, partition_by: list[str], value: str | Column,
                 ascending: bool = False) -> DataFrame:
    """Rows whose ``value`` is the best in their group; ties are all kept."""
    v = F.col(value) if isinstance(value, str) else value
    order = v.asc_nulls_last() if ascending else v.desc_nulls_last()
    w = Window.partitionBy(*partition_by).orderBy(order)
    return df.withColumn("_rank", F.rank().over(w)).where("_rank = 1").drop("_rank")


def with_dense_rank(df: DataFrame, partition_by: list[str], value: str,
                    name: str = "rnk") -> DataFrame:
    """Add a dense rank of ``value`` within each group, highest first."""
    w = Window.partitionBy(*partition_by).orderBy(F.col(value).desc_nulls_last())
    return df.withColumn(name, F.dense_rank().over(w).cast("int"))


def dense_rank_by_values(df: DataFrame, partition_by: list[str], value: str,
                         name: str = "rnk") -> DataFrame:
    """Dense rank of ``value`` within each group, highest first, without a big window.

    A dense rank depends only on the group's distinct values, so those are
    ranked (a few rows per group) and joined back.  A group with millions of
    rows never lands in one window task; the join side is small enough for
    Spark's size-checked broadcast, and a skewed value is split by adaptive
    execution otherwise.
    """
    values = df.select(*partition_by, value).distinct()
    w = Window.partitionBy(*partition_by).orderBy(F.col(value).desc_nulls_last())
    ranked = values.withColumn(name, F.dense_rank().over(w).cast("int"))
    return df.join(ranked, [*partition_by, value]).select(*df.columns, name)
