"""Small-file I/O and directory listings on any Hadoop file system the cluster is configured for."""

from urllib.parse import quote

from pyspark.sql import SparkSession

_TEMPORARY_FOLDERS: set[str] = set()


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    entries = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    if not len(entries):
        return []
    # Fetch the entries from the JVM as one string, "{dir/a,dir/b}", to avoid a Py4J call per entry.
    listing = _java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        entries
    )
    return sorted(
        f",{listing[1:-1]}".split(f",{entries[0].getParent().toString()}/")[1:]
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit. The path must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _TEMPORARY_FOLDERS.add(path)


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Immediately delete a directory created by `make_temporary_folder` in this process. Other paths raise KeyError."""
    _TEMPORARY_FOLDERS.remove(path)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def path_segment(name: str) -> str:
    """Percent-encode a name as a single path segment that Spark will not treat as hidden or as a glob."""
    encoded = quote(name, safe="")
    return (
        f"%{ord(encoded[0]):02X}{encoded[1:]}"
        if encoded.startswith((".", "_"))
        else encoded
    )
