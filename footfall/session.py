"""Session helpers: a tuned SparkSession and the shared folder jobs write to."""

from __future__ import annotations

import atexit
import hashlib
import os
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. AQE re-plans joins from runtime sizes (a
# size-checked broadcast), coalesces small shuffle partitions and splits
# skewed sort-merge join partitions.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Keep the in-memory job history small: visit plans are large.
    "spark.sql.ui.retainedExecutions": "20",
    "spark.ui.retainedJobs": "200",
    "spark.ui.retainedStages": "200",
    "spark.ui.retainedTasks": "10000",
}


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per context.

    Grouped pandas operators pickle their functions by reference to this
    package, so the workers need it too. The package is zipped on the driver
    and handed to ``addPyFile``, which copies it to every executor.
    """
    sc = spark.sparkContext
    if getattr(sc, "_footfall_shipped", False):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="footfall-code-"), "footfall"), "zip",
                                  root_dir=os.path.dirname(package), base_dir=os.path.basename(package))
    sc.addPyFile(archive)
    sc._footfall_shipped = True


def build_session(master: str | None = None, app_name: str = "footfall",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is ``spark.checkpoint.dir``, else the context's checkpoint folder. Only
    a local session without either uses a fixed folder below the machine's
    temporary one, since there every task shares the one disk. Each call
    returns the same folder, so that a re-run finds what an earlier one wrote.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path
    own = spark.sparkContext._jsc.sc().getCheckpointDir()
    if own.isDefined():
        return own.get()
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return os.path.join(tempfile.gettempdir(), "footfall-shared")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared folder, named by the given parts."""
    return os.path.join(shared_dir(spark), "footfall", *parts)


def output_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder a job writes ``name`` to for a given input folder.

    The same job on the same input always writes to the same folder, so a
    re-run replaces its earlier output instead of adding to it. A path with a
    scheme (``s3a://…``) is taken as it is.
    """
    full = source if re.match(r"[A-Za-z][\w+.-]*:", source) else os.path.abspath(source)
    tag = hashlib.sha1(full.encode()).hexdigest()[:12]
    return job_dir(spark, name, tag)


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder below the shared folder."""
    return job_dir(spark, *parts, uuid.uuid4().hex)


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a pattern, sorted."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().toString() for f in found or ())


# Stages of this run that are still there: the thread that wrote each folder, and a function that removes it.
_stages: dict[str, tuple[int, Callable[[], object]]] = {}


def cut_lineage(df: DataFrame, name: str = "stage", compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    Later stages then start from stored files: a lost executor costs a
    re-read, not a re-run of everything before, and a stage read by several
    branches is computed once. Parquet keeps the copy compressed and lets
    each reader load only its columns. The folder is removed at the end of the
    ``temporary_stages`` block around it, else when Python ends.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "stages", name)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    _stages[path] = threading.get_ident(), lambda: files.delete(folder, True)
    return write_and_read(df, path, compression)


def write_and_read(df: DataFrame, path: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet and read it back. Its columns are known, so no job has to find them in the files."""
    df.write.mode("overwrite").parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _own_stages() -> set[str]:
    """Stages of this thread; streams write theirs from others."""
    return {path for path, (thread, _) in list(_stages.items()) if thread == threading.get_ident()}


def remove_stages(paths: set[str]) -> None:
    """Remove stages that no later step reads."""
    for path in paths & _stages.keys():
        with suppress(Py4JError, OSError):  # the session may have ended before its files were removed
            _stages.pop(path)[1]()


def drop_stage(stage: DataFrame) -> None:
    """Remove a stage that a newer one replaces."""
    names = {os.path.basename(os.path.dirname(file)) for file in stage.inputFiles()[:1]}
    remove_stages({path for path in _own_stages() if os.path.basename(path) in names})


@contextmanager
def temporary_stages() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Remove the stages written inside the block when it ends.

    The block's result must not read them any more. It is either written elsewhere, or stored by the function that the
    block is given.
    """
    before, results = _own_stages(), set()

    def keep(result: DataFrame) -> DataFrame:
        known = _own_stages()
        stored = cut_lineage(result, "result")
        results.update(_own_stages() - known)
        return stored

    try:
        yield keep
    finally:
        remove_stages(_own_stages() - before - results)


atexit.register(lambda: remove_stages(set(_stages)))
