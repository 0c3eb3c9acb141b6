"""Helpers for folder listings and marker files on any Hadoop-compatible file system."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to an absolute URI."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def make_new_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its URI. Raise `FileExistsError` if the path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")
    make_folder(spark, path)
    return to_absolute_uri(spark, path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a small folder's entry names in code point order, or `[]` if it does not exist."""
    paths = _join_folder_paths(spark, folder).toString().split("\0")
    return sorted(path.rpartition("/")[2] for path in paths if path)


def list_names_df(spark: SparkSession, folder: str) -> DataFrame:
    """Eagerly list a folder's entries in a `name` column, without passing them through Python.

    Unlike Spark's own listings, this includes zero-byte files.
    """
    jvm = spark._jvm
    paths = jvm.java.util.regex.Pattern.compile("\0").split(
        _join_folder_paths(spark, folder)
    )
    string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    path_seq = jvm.scala.Predef.genericWrapArray(paths).toSeq()
    java_df = spark._jsparkSession.createDataset(path_seq, string_encoder).toDF()
    names_df = DataFrame(java_df, spark).select(
        F.substring_index("value", "/", -1).alias("name")
    )
    return names_df.filter("name != ''")


def _join_folder_paths(spark: SparkSession, folder: str):
    """Join a folder's paths in a NUL-delimited JVM buffer to avoid one Py4J call per file."""
    jvm, (file_system, hadoop_path) = spark._jvm, resolve(spark, folder)
    buffer = jvm.scala.collection.mutable.StringBuilder()
    if file_system.exists(hadoop_path):
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            file_system.listStatus(hadoop_path)
        )
        jvm.scala.Predef.genericWrapArray(paths).addString(buffer, "\0")
    return buffer


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file within its file system."""
    file_system, hadoop_path = resolve(spark, source)
    if not file_system.rename(hadoop_path, resolve(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    file_system, hadoop_path = resolve(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = file_system.create(temp_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    file_system, hadoop_path = resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
