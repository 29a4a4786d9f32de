"""Where jobs materialise intermediate results and write their outputs.

Intermediate results are cut from their lineage with reliable ``checkpoint()``
into the folder the cluster names in ``spark.checkpoint.dir``; a job only picks
a folder of its own when that setting is absent and Spark runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "retailpulse.output.dir"

#: Intermediate tables of the job that is running, if it drops them at its end.
_stored: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar("stored", default=None)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting it from ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="retailpulse-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the checkpoint folder and return a DataFrame reading it.

    Used before a result is read by several passes (exact rank cuts, model
    training), so that each pass reads the stored rows instead of recomputing
    the joins, and a lost executor recomputes nothing upstream. One write job
    computes the input once; later passes read only the columns they need.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/retailpulse-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    if (stored := _stored.get()) is not None:
        stored.append((spark, path))
    return spark.read.parquet(path)


def drops_intermediates(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For jobs that have written all they compute when they return: remove the tables they materialised."""

    @wraps(job)
    def run(*args, **kwargs) -> DataFrame:
        made: list[tuple[SparkSession, str]] = []
        token = _stored.set(made)
        try:
            return job(*args, **kwargs)
        finally:
            _stored.reset(token)
            for spark, path in made:
                hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
                hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)

    return run


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs called without an explicit location write their tables.

    ``retailpulse.output.dir`` when set; otherwise a folder inside the
    checkpoint folder, which is shared by the cluster.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/retailpulse-output"


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def file_state(spark: SparkSession, uri: str) -> tuple[str, int, int]:
    """A file's address, length and modification time, which change when it is replaced in place."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
    status = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath)
    return uri, status.getLen(), status.getModificationTime()


def has_partitions(spark: SparkSession, path: str) -> bool:
    """Whether a partitioned table holds rows; writing an empty one leaves a folder without a schema."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}/*=*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return found is not None and len(found) > 0


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
