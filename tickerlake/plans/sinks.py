"""Writing reports and snapshots, and checking what a previous run finished.

Every run writes into a folder of its own under ``_attempts`` and then moves
the finished result to its place, which succeeds only once.  So readers never
see a part of a result, a crashed run is simply redone, and of two runs at the
same time one result stands.  A directory counts as done only when Spark's
``_SUCCESS`` marker is in it.  Moving a folder takes one step on HDFS and local
disks; object stores copy it file by file.
"""

from __future__ import annotations

import datetime as dt
import uuid
from contextlib import contextmanager
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SUCCESS_MARKER = "_SUCCESS"

# Spark's CSV writer trims fields unless told not to; files keep text exactly.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _fs_path(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (Hadoop-compatible) file system."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-directories of ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (overwriting one that exists)."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()


def create_once(spark: SparkSession, path: str, text: str = "") -> bool:
    """Create a file with its content in one step; False when it exists already."""
    jvm = spark._jvm
    fs, target = _fs_path(spark, path)
    target = fs.makeQualified(target)
    draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_draft-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    try:
        if target.toUri().getScheme() == "file":
            # A local rename replaces its target, a link never does.
            paths = jvm.java.nio.file.Paths
            jvm.java.nio.file.Files.createLink(paths.get(target.toUri()), paths.get(draft.toUri()))
            return True
        return _rename_once(spark, draft, target)
    except Py4JJavaError as error:
        if "AlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    finally:
        fs.delete(draft, False)


def _rename_once(spark: SparkSession, source, target) -> bool:
    """Rename a file or folder in one step; False when the target exists."""
    jvm = spark._jvm
    try:
        if target.toUri().getScheme() == "file":
            paths = jvm.java.nio.file.Paths
            jvm.java.nio.file.Files.move(paths.get(source.toUri()), paths.get(target.toUri()),
                                         spark.sparkContext._gateway.new_array(jvm.java.nio.file.CopyOption, 0))
        else:
            options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
            jvm.org.apache.hadoop.fs.FileContext.getFileContext(
                target.toUri(), spark._jsc.hadoopConfiguration()).rename(source, target, options)
        return True
    except Py4JJavaError as error:
        name = error.java_exception.getClass().getName()
        if "AlreadyExists" in name or "NotEmpty" in name:
            return False
        raise


def publish(spark: SparkSession, source: str, target: str, complete) -> bool:
    """Move a finished folder to its place unless another run was first.

    ``complete(target)`` tells a finished folder from what a crashed run left,
    which is moved aside into the folder of attempts.
    """
    fs, done = _fs_path(spark, source)
    _, place = _fs_path(spark, target)
    done, place = fs.makeQualified(done), fs.makeQualified(place)
    fs.mkdirs(place.getParent())
    while not _rename_once(spark, done, place):
        if complete(target):
            return False
        aside = spark._jvm.org.apache.hadoop.fs.Path(done.getParent(), f"left-{uuid.uuid4().hex}")
        _rename_once(spark, place, aside)
    return True


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def write_reports(report: DataFrame, root: str, as_of: dt.date, sep: str = "\t") -> bool:
    """Write one delimited file with header per (universe, rule) under ``root/as_of=<day>``.

    A rule without hits gets no file, and one with very many gets several.
    Returns False when that day's report is already complete, or another run
    completes it first.
    """
    spark = report.sparkSession
    root = root.rstrip("/")
    target = f"{root}/as_of={as_of.isoformat()}"
    if is_complete(spark, target):
        return False
    with _attempt(spark, root) as attempt:
        (report.drop("as_of").hint("rebalance", "universe", "rule")
         .sortWithinPartitions("universe", "rule", "symbol")
         .write.partitionBy("universe", "rule").options(**KEEP_SPACES)
         .option("header", True).option("sep", sep).csv(f"{attempt}/report"))
        return publish(spark, f"{attempt}/report", target, lambda path: is_complete(spark, path))


@contextmanager
def _attempt(spark: SparkSession, root: str):
    """A new folder for one run's unfinished results; what is left in it goes at the end."""
    folder = f"{root}/_attempts/{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        fs, path = _fs_path(spark, folder)
        fs.delete(path, True)


def write_snapshot(snapshot: DataFrame, root: str, as_of: dt.date,
                   partition_by: tuple[str, ...] = (), fmt: str = "csv") -> list[str]:
    """Write a dated snapshot under ``root/as_of=<day>``, skipping parts that already exist.

    With ``partition_by`` (for example ``universe``) each partition is a
    snapshot of its own: existing ones are left alone and only new ones are
    written, by as many tasks as their size needs, each appearing as a whole.
    Returns the partition values written (``["*"]`` for an unpartitioned
    snapshot), without those that another run completed first.
    """
    spark = snapshot.sparkSession
    root = root.rstrip("/")
    target = f"{root}/as_of={as_of.isoformat()}"
    data = snapshot.drop("as_of") if "as_of" in snapshot.columns else snapshot
    if len(partition_by) > 1:
        raise ValueError("partition by one column")
    if not partition_by:
        if is_complete(spark, target):
            return []
        with _attempt(spark, root) as attempt:
            _save(data.write, f"{attempt}/snapshot", fmt)
            won = publish(spark, f"{attempt}/snapshot", target, lambda path: is_complete(spark, path))
        return ["*"] if won else []
    col = partition_by[0]
    done = {unquote(d.split("=", 1)[1]) for d in list_dirs(spark, target) if d.startswith(f"{col}=")}
    todo = data.filter(~data[col].isin(*done)) if done else data
    with _attempt(spark, root) as attempt:
        _save(todo.hint("rebalance", col).write.partitionBy(col), f"{attempt}/snapshot", fmt)
        # A partition's folder only ever appears whole, so one that exists is complete.
        new = [d for d in list_dirs(spark, f"{attempt}/snapshot")
               if publish(spark, f"{attempt}/snapshot/{d}", f"{target}/{d}", lambda path: True)]
    if new:
        write_marker(spark, f"{target}/{SUCCESS_MARKER}")
    return sorted(unquote(d.split("=", 1)[1]) for d in new)


def read_written(spark: SparkSession, path: str, schema: StructType,
                 partition_by: tuple[str, ...] = (), sep: str = "\t") -> DataFrame:
    """Read delimited files written by :func:`write_reports` or :func:`write_snapshot` back.

    ``schema`` is the schema of the DataFrame that was written (without
    ``as_of``); the ``partition_by`` columns come from the folder names and
    are typed by it too.  The result has the columns in ``schema`` order,
    and no rows when nothing was written.
    """
    data = [f for f in schema.fields if f.name not in partition_by]
    parts = [schema[c] for c in partition_by]
    full = StructType(data + parts)
    if not path_exists(spark, path):
        # Nothing was written (an empty snapshot has no folder): no rows.
        return spark.createDataFrame([], full).select(*schema.fieldNames())
    df = spark.read.schema(full).option("header", True).option("sep", sep).csv(path)
    return df.select(*schema.fieldNames())


def _save(writer, path: str, fmt: str) -> None:
    if fmt == "csv":
        writer.options(**KEEP_SPACES).option("header", True).option("sep", "\t").csv(path)
    else:
        writer.format(fmt).save(path)
