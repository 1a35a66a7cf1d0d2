"""Helpers for small metadata files on any file system Spark is configured for: HDFS, object storage or local disk."""

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as ``spark.read`` would resolve it."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a folder's files and subfolders, non-recursively."""
    file_system, hadoop_path = _resolve(spark, folder)
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files in a folder."""
    file_system, hadoop_path = _resolve(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(
    spark: SparkSession, path: str, text: str, temp_file: str
) -> None:
    """Create a file atomically by writing ``temp_file`` and renaming it. Fail if the file already exists."""
    file_system, final_path = _resolve(spark, path)
    _, temp_path = _resolve(spark, temp_file)
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if file_system.exists(final_path) or not file_system.rename(temp_path, final_path):
        raise FileExistsError(f"{path} was written by another run")
