"""Path utilities for any file system that Spark can access."""

from collections.abc import Sequence
from itertools import permutations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_SPARK_OUTPUT_PREFIXES = ("part-", "shard=", "_SUCCESS", "_temporary")


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def first_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the first file or directory matching the glob ``pattern``, or ``None``."""
    fs, path = locate(spark, pattern)
    matches = fs.globStatus(path)
    return matches[0].getPath().getName() if matches else None


def list_committed_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of subdirectories of ``path`` that contain a ``_SUCCESS`` marker."""
    fs, parent = locate(spark, path)
    if not fs.exists(parent):
        return []
    subdirs = [status.getPath() for status in fs.listStatus(parent)]
    return sorted(
        subdir.getName() for subdir in subdirs if fs.exists(subdir.suffix("/_SUCCESS"))
    )


def validate_output_paths(
    spark: SparkSession, outputs: Sequence[str], inputs: Sequence[str] = ()
) -> None:
    """Raise ``ValueError`` if overwriting ``outputs`` could delete anything other than previous output.

    Paths must be non-empty strings and must not overlap. Existing outputs may contain only Spark output files.
    """
    if not all([*inputs, *outputs]):
        raise ValueError("a path is missing")
    qualified_paths = [
        locate(spark, path)[1].toString().rstrip("/") + "/"
        for path in (*inputs, *outputs)
    ]
    for parent, child in permutations(qualified_paths, 2):
        if child.startswith(parent):
            raise ValueError(f"paths must not overlap: {child} lies in {parent}")
    for output in outputs:
        fs, output_dir = locate(spark, output)
        for status in fs.listStatus(output_dir) if fs.exists(output_dir) else ():
            if not (name := status.getPath().getName()).startswith(
                _SPARK_OUTPUT_PREFIXES
            ):
                raise ValueError(f"{output} is not an earlier output: it holds {name}")
