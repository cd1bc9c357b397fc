"""Session helpers: where jobs keep their files, and how tables are loaded.

Jobs that write (tables, checkpoints, published versions) keep their files under
the shared folder the cluster names in ``spark.checkpoint.dir``. A session that
has none (a laptop or a unit test in local mode) gets a fresh temporary folder;
on a cluster the setting is required, because a machine-local folder is not
visible to executors.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def _jvm_path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    jpath = _jvm_path(spark, path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job files, read from ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh temporary
    folder is created and set as the checkpoint dir. On a cluster the setting
    must be supplied.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="riverbed-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", label)
    return f"{checkpoint_root(spark)}/riverbed/{safe}-{uuid.uuid4().hex[:12]}"


def unique_name(label: str) -> str:
    """A catalog-safe unique name, so concurrent jobs in one session never clash."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", label).lower()
    return f"{safe}_{uuid.uuid4().hex[:10]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (driver-side metadata only)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a stored schema, a pointer) through Hadoop FS."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = spark._jvm.java.io.BufferedReader(
            spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def rename_to_new(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename a folder to a name that must be free; False, and nothing moves, if it is taken."""
    hadoop, jdst = spark._jvm.org.apache.hadoop.fs, _jvm_path(spark, dst)
    context = hadoop.FileContext.getFileContext(jdst.toUri(), spark._jsc.hadoopConfiguration()) \
        if jdst.toUri().getScheme() else hadoop.FileContext.getFileContext(spark._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
    try:
        context.rename(_jvm_path(spark, src), jdst, options)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
            return False
        raise
    return True


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created in the same run."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def sql_quote(path: str) -> str:
    """Quote a path for use inside backticks or a string literal in SQL."""
    return path.replace("\\", "\\\\").replace("'", "\\'").replace("`", "``")
