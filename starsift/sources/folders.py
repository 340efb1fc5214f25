"""Directory operations on any file system accessible to Spark.

Publishing assumes a single writer per output and requires atomic renames, which HDFS, local disks
and object stores with a hierarchical namespace provide.
"""

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"
_RUN_FOLDER = f"starsift-{uuid.uuid4().hex}"
_STAGING_PREFIX = "_draft-"

# Paths that this run has published and is allowed to delete.
_REMOVABLE: set[str] = set()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, _HADOOP_PATH_CLASS)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def _list_all_names(spark: SparkSession, path: str) -> list[str]:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def list_visible_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names visible to Spark, or an empty list if `path` is missing."""
    return [
        name for name in _list_all_names(spark, path) if not name.startswith(("_", "."))
    ]


def list_staging_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the unpublished staging paths in a directory, such as those left by a killed run."""
    return [
        f"{path}/{name}"
        for name in _list_all_names(spark, path)
        if name.startswith(_STAGING_PREFIX)
    ]


def require_inputs(spark: SparkSession, paths: Iterable[str]) -> None:
    """Raise `FileNotFoundError` listing every path or glob that matches nothing."""
    missing_paths = []
    for path in paths:
        file_system, hadoop_path = _get_fs_and_path(spark, path)
        if not file_system.globStatus(hadoop_path):
            missing_paths.append(path)
    if missing_paths:
        raise FileNotFoundError(f"input does not exist: {', '.join(missing_paths)}")


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise `FileExistsError` if `path` already exists."""
    if exists(spark, path):
        raise FileExistsError(f"output exists already: {path}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def get_temp_folder(spark: SparkSession, parent: str) -> str:
    """Return this run's temp directory under `parent`, created on first use and deleted on exit."""
    path = f"{parent.rstrip('/')}/{_RUN_FOLDER}"
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def remove_temp_path(spark: SparkSession, parent: str, name: str) -> None:
    """Delete `name` from this run's temp directory without waiting for the run to end."""
    file_system, hadoop_path = _get_fs_and_path(
        spark, f"{get_temp_folder(spark, parent)}/{name}"
    )
    file_system.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, which must not exist."""
    require_path_absent(spark, target)
    file_system, hadoop_path = _get_fs_and_path(spark, source)
    if not file_system.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path and atomically rename it to `path` if the block succeeds.

    Readers never see partial output. An existing `path` raises an error and is never overwritten.
    """
    require_path_absent(spark, path)
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    parent = file_system.makeQualified(hadoop_path).getParent().toString()
    staging_path = f"{parent.rstrip('/')}/{_STAGING_PREFIX}{uuid.uuid4().hex}"
    try:
        yield staging_path
        move(spark, staging_path, path)
    except Exception:
        file_system.delete(_get_fs_and_path(spark, staging_path)[1], True)
        raise


@contextmanager
def publishing_removably(spark: SparkSession, path: str) -> Iterator[str]:
    """Wrap `publishing` and register `path` so `remove_if_owned` can delete it in this run."""
    with publishing(spark, path) as staging_path:
        yield staging_path
    _REMOVABLE.add(path)


def remove_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete `path` if this run created it via `publishing_removably`; return True if deleted."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if path not in _REMOVABLE or not file_system.delete(hadoop_path, True):
        return False
    _REMOVABLE.remove(path)
    return True


def write_json(spark: SparkSession, path: str, record: object) -> None:
    """Atomically write a small value to a new JSON file."""
    with publishing(spark, path) as staging_path:
        file_system, hadoop_path = _get_fs_and_path(spark, staging_path)
        with closing(file_system.create(hadoop_path)) as stream:
            stream.write(json.dumps(record, sort_keys=True).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file written by `write_json`."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def record_or_validate_run_args(
    spark: SparkSession, output: str, **arguments: object
) -> None:
    """Save a resumable run's arguments in its output directory, or validate them on restart.

    This prevents a run with different inputs from reusing the previous run's completed output.
    """
    path = f"{output}/_run.json"
    if not exists(spark, path):
        write_json(spark, path, arguments)
    elif (saved_args := read_json(spark, path)) != json.loads(json.dumps(arguments)):
        raise FileExistsError(
            f"{output} holds a run with other arguments: {saved_args}"
        )
