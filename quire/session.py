"""Spark session helpers: building a session, shipping this package to
Python workers, and choosing where jobs write their outputs.

Outputs and lineage cuts go under the shared folder that the cluster names in
``spark.checkpoint.dir``. Only when that setting is absent (a laptop or a test
run) does :func:`work_root` pick a private folder of its own and record it in
the session, so later calls in the same application agree on it.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))
_shipped: set[str] = set()

#: Bytes of rows that a Python worker gets at a time, about.
BATCH_BYTES = 4 << 20
_lock = threading.RLock()


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "quire") -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, no UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> None:
    """Session settings every job relies on, applied idempotently.

    Times are naive UTC in the tables, so the session time zone is pinned.
    Dynamic partition overwrite lets sinks replace only the partitions a run
    writes. The package is shipped to Python workers once per context. Batches
    for Python are bounded in bytes, as texts and pages may be long.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    ship_package(spark)


def ship_package(spark: SparkSession) -> None:
    """Make ``quire`` importable on executors (mapInArrow, pandas UDFs)."""
    sc = spark.sparkContext
    key = sc.applicationId
    with _lock:
        if key in _shipped:
            return
        root = work_root(spark)
        if "://" in root:
            # The archive is code for the workers, built on the driver.
            folder = tempfile.mkdtemp(prefix="quire-pyfiles-")
        else:
            folder = os.path.join(root, "pyfiles", uuid.uuid4().hex)
            os.makedirs(folder, exist_ok=True)
        archive = os.path.join(folder, "quire.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            base = os.path.dirname(_PACKAGE_DIR)
            for root, _dirs, files in os.walk(_PACKAGE_DIR):
                if "__pycache__" in root:
                    continue
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(root, name)
                        zf.write(full, os.path.relpath(full, base))
        sc.addPyFile(archive)
        _shipped.add(key)


def work_root(spark: SparkSession) -> str:
    """The shared folder for outputs and checkpoints of this application.

    Reads ``spark.checkpoint.dir`` from the session. If it is unset, a private
    folder is created once and recorded, so that ``checkpoint()`` also works.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        try:
            conf_dir = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            conf_dir = None
    if not conf_dir:
        conf_dir = spark.sparkContext._jsc.sc().conf().get("spark.quire.workRoot", "")
    if not conf_dir:
        with _lock:
            conf_dir = spark.sparkContext._jsc.sc().conf().get("spark.quire.workRoot", "")
            if not conf_dir:
                if not spark.sparkContext.master.startswith("local"):
                    raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
                conf_dir = tempfile.mkdtemp(prefix="quire-")
                spark.sparkContext._jsc.sc().conf().set("spark.quire.workRoot", conf_dir)
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(os.path.join(_local(conf_dir), "rdd-checkpoints"))
    return _local(conf_dir)


def _local(path: str) -> str:
    if path.startswith("file://"):
        return path[len("file://"):]
    return path[len("file:"):] if path.startswith("file:") else path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, empty output folder for one run of a job."""
    return os.path.join(work_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


#: For tables of short rows, which Parquet packs to a tenth of their size in
#: memory: small parts of files to read, and many groups to shuffle to. Where rows
#: are few, Spark joins groups again.
SMALL_TASKS = {"spark.sql.files.maxPartitionBytes": str(16 << 20),
               "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "2000"}


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """What runs inside has more tasks rather than larger ones as tables grow,
    so that sorts and aggregates stay in memory. Other jobs keep their settings."""
    before = {name: spark.conf.get(name, None) for name in SMALL_TASKS}
    for name, value in SMALL_TASKS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read back, which
    cuts its lineage and fixes its rows for all later uses."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Deal a table to as many tasks as ``spark.quire.parse.tasks`` says before
    a stage that parses its texts. Without that setting, the default, the table
    keeps the partitions of its files. It is for small tables of one file."""
    tasks = df.sparkSession.conf.get("spark.quire.parse.tasks", "")
    return df.repartition(int(tasks)) if tasks and not df.isStreaming else df
