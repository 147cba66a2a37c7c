"""File-system questions about output locations, through Hadoop's FileSystem
API so that they work on any store Spark writes to (local, HDFS, object
stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _resolve(spark, path)
    return bool(fs.exists(p))


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Data files directly under a dataset directory (markers such as
    ``_SUCCESS`` and hidden files excluded)."""
    fs, p = _resolve(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isFile() and not name.startswith(("_", ".")):
            out.append(st.getPath().toString())
    return out


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file (overwriting one of the same name)."""
    fs, p = _resolve(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _resolve(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def delete_tree(spark: SparkSession, path: str) -> None:
    """Remove a folder.  Callers pass only folders they created in the same
    run (staging copies under the work root)."""
    fs, p = _resolve(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def rename(spark: SparkSession, source: str, to: str) -> None:
    """Move a file or folder within one file system; ``to`` must not exist."""
    fs, p = _resolve(spark, source)
    _, q = _resolve(spark, to)
    if fs.exists(q):
        raise FileExistsError(f"'{to}' already exists")
    fs.mkdirs(q.getParent())
    if not fs.rename(p, q):
        raise OSError(f"cannot move '{source}' to '{to}'")


def missing_parents(spark: SparkSession, path: str) -> list[str]:
    """The folders above a path that do not exist."""
    fs, p = _resolve(spark, path)
    out, p = [], p.getParent()
    while p is not None and not fs.exists(p):
        out.append(p.toString())
        p = p.getParent()
    return out


def delete_if_empty(spark: SparkSession, path: str) -> None:
    """Remove a folder that holds nothing.  Callers pass only folders they
    created in the same run."""
    fs, p = _resolve(spark, path)
    if fs.exists(p) and not fs.listStatus(p):
        fs.delete(p, False)
