"""Small file-system helpers over the Hadoop API, so paths work on any store Spark reads."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs(spark, path)
    if not fs.mkdirs(hpath):
        raise OSError(f"could not create {path}")


def publish_single_file(spark: SparkSession, folder: str, target: str, suffix: str) -> str | None:
    """Move the one data file Spark wrote in ``folder`` to ``target``.

    Writers produce a folder of part files; a report consumer wants one named
    file. The folder is one this library just wrote with a single partition.
    Returns the target path, or None when the folder holds no data file.
    """
    fs, hpath = _fs(spark, folder)
    parts = [s.getPath() for s in fs.listStatus(hpath) if s.getPath().getName().startswith("part-")]
    parts = [p for p in parts if p.getName().endswith(suffix) or suffix == ""]
    if not parts:
        return None
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {folder}, found {len(parts)}")
    _, dest = _fs(spark, target)
    if not fs.rename(parts[0], dest):
        raise OSError(f"could not move {parts[0]} to {target}")
    return target


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same job (never an input path)."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder."""
    fs, hpath = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def data_files(spark: SparkSession, path: str) -> dict[str, int]:
    """Name and size in bytes of each data file in a folder; none if the folder is missing."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return {}
    found = {s.getPath().getName(): s.getLen() for s in fs.listStatus(hpath) if s.isFile()}
    return {name: size for name, size in found.items() if not name.startswith((".", "_"))}


def move_files(spark: SparkSession, source: str, target: str, names: Iterable[str] | None = None) -> None:
    """Move the data files of one folder, or those named, to another on the same file system, which may hold files already.

    A file is never written over: writers give every file a name of its own.
    """
    make_folder(spark, target)
    fs, hpath = _fs(spark, source)
    _, dest = _fs(spark, target)
    held = data_files(spark, source)
    for name in held if names is None else held.keys() & set(names):
        if not fs.rename(hpath.suffix(f"/{name}"), dest.suffix(f"/{name}")):
            raise OSError(f"could not move {source}/{name} to {target}")
