"""Intermediate tables in the cluster's shared folder, so that lost executors cost no recomputation."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cohortrank.plans.workspace import shared_root


def _write(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    spark = df.sparkSession
    path = f"{shared_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as Parquet under the shared folder and return the table read back."""
    return _write(df, name)[0]


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """As `stored`, for tables that nothing reads after the `with` block; they are removed at its end."""
    paths = []

    def store(df: DataFrame, name: str) -> DataFrame:
        table, path = _write(df, name)
        paths.append(path)
        return table

    try:
        yield store
    finally:
        for path in paths:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def shards(df: DataFrame, factor: int = 1) -> int:
    """How many groups to deal work into: the session's shuffle partitions times `factor`."""
    return factor * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
