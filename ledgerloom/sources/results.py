"""Result folders: run ids, the shared folder, writing and reading results.

Results go under ``{root}/{run_id}/{name}`` as JSON Lines with named
fields, written by the executors (never assembled on the driver).  A run id
is the UTC start time ``yyyyMMdd'T'HHmmss'Z'`` plus a short random suffix:
no colons, so the folders stay readable by Hadoop glob patterns, and two runs
started in the same second never share a folder.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Session setting naming where results are written; defaults to a folder
# inside the shared checkpoint folder.
RESULTS_DIR_CONF = "ledgerloom.results.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from the session's ``spark.checkpoint.dir``.

    On a local master with no such setting a private folder is made and
    registered as the checkpoint folder (as in tests); on a cluster a missing
    setting is an error, since a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    made = tempfile.mkdtemp(prefix="ledgerloom-")
    sc.setCheckpointDir(made)
    return made


def results_root(spark: SparkSession) -> str:
    """Folder that holds run folders: ``ledgerloom.results.dir`` or ``{shared}/results``."""
    explicit = spark.conf.get(RESULTS_DIR_CONF, None)
    return (explicit or os.path.join(shared_dir(spark), "results")).rstrip("/")


def new_run_id(now: _dt.datetime | None = None) -> str:
    """A fresh UTC run id such as ``20190201T120000Z-1a2b3c``."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%SZ") + "-" + uuid.uuid4().hex[:6]


def result_path(root: str, run_id: str, name: str) -> str:
    return f"{root.rstrip('/')}/{run_id}/{name}"


def write_result(
    df: DataFrame,
    root: str,
    name: str,
    run_id: str,
    format: str = "json",
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` to ``{root}/{run_id}/{name}`` and return that path.

    ``format`` is any Spark writer format (``json``, ``csv``, ``parquet``);
    CSV gets a header line.  ``partition_by`` writes one sub-folder per value,
    for example one timeline per scam status in a single pass.
    """
    path = result_path(root, run_id, name)
    writer = df.write.mode("overwrite").format(format)
    if format == "csv":
        writer = writer.option("header", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_result(spark: SparkSession, path: str, schema: T.StructType | str, format: str = "json") -> DataFrame:
    """Read a written result back with its declared schema."""
    reader = spark.read.schema(schema).format(format)
    if format == "csv":
        reader = reader.option("header", "true")
    return reader.load(path)
