"""Where jobs write their tables.

Jobs write under the shared folder the cluster names in `spark.checkpoint.dir`
(the same folder that reliable checkpoints use), so outputs survive the loss
of an executor. The setting is read from the session; the library never
invents a machine-local folder.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints, as `spark.checkpoint.dir` names it."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_path(spark: SparkSession, job: str, data_dir: str, *parts: str) -> str:
    """A folder for one job's output over one input folder."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return "/".join([shared_root(spark), "cohortrank", job, tag, *parts])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (never a local one).

    A reliable checkpoint computes its input once for the action and once more
    to write the files; persisting first makes the second pass read the cached
    blocks instead of rerunning the whole plan.
    """
    shared_root(df.sparkSession)
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


@contextmanager
def written_once(df: DataFrame) -> Iterator[DataFrame]:
    """`df` as a Parquet table in the shared folder, for steps that read it several times; it is removed after the `with` block.

    Unlike persisted rows, which keep every shuffle partition, it gets files and tasks by its size.
    """
    spark = df.sparkSession
    folder = f"{shared_root(spark)}/cohortrank/passing/{uuid.uuid4().hex}"
    try:
        df.write.parquet(folder)
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
