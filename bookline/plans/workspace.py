"""Where jobs write intermediate and published tables.

Jobs write under the shared folder the cluster names in `spark.checkpoint.dir`
(or the folder set with `SparkContext.setCheckpointDir`), never a machine-local
temporary folder, so written tables survive the loss of an executor. Each run
writes below its own fresh subfolder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is configured."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    folder = configured or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or call SparkContext.setCheckpointDir) "
            "to a folder every executor can reach."
        )
    return folder.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of `job` below the shared folder."""
    return f"{shared_dir(spark)}/bookline/{job}/{uuid.uuid4().hex}"


# So many rows of the feed, about 60 MB, a task can sort in memory.
TASK_ROWS = 1 << 18


def fit_shuffles(spark: SparkSession, rows: int) -> None:
    """Raise the session's `spark.sql.shuffle.partitions` until `rows` rows make at most `TASK_ROWS` a partition.

    A task whose partition does not fit its memory spills it to disk, at each sort again. The number is
    never lowered; adaptive execution merges partitions that turn out small.
    """
    wanted = -(-rows // TASK_ROWS)
    if wanted > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", str(wanted))


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write `df` to `path` (replacing it) and read it back, cutting the lineage there."""
    df.write.mode("overwrite").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


_SHIPPED: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Make the `bookline` package importable by Python workers, once per SparkContext.

    Jobs that run Python on executors need the package there. When it is not installed on
    the cluster, this does what `spark-submit --py-files` would: the executors fetch a zip
    of the package from the machine that runs the job.
    """
    import os
    import shutil
    import tempfile

    import bookline

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(bookline.__file__)))
    archive = os.path.join(tempfile.mkdtemp(prefix="bookline-code-"), "bookline")
    sc.addPyFile(shutil.make_archive(archive, "zip", root, "bookline"))
    _SHIPPED.add(sc.applicationId)
