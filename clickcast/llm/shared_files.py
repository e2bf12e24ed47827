"""Files that tasks write and read in the cluster's shared storage."""

from __future__ import annotations

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

MOST_TASKS = 20_000


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    return fs.FileSystem.from_uri(uri)


def task_file_name(number: int, suffix: str) -> str:
    """A name that no other task, and no other attempt at this one, uses. Readers go by the list of
    names that successful tasks return, so files of failed attempts are never read."""
    task = TaskContext.get()
    return f"part-{task.partitionId():05d}-{task.taskAttemptId()}-{number:04d}{suffix}"


def write_file(folder: str, name: str, data: bytes) -> None:
    store, path = _locate(folder)
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/{name}") as out:
        out.write(data)


def read_file(folder: str, name: str) -> bytes:
    store, path = _locate(folder)
    with store.open_input_stream(f"{path}/{name}") as source:
        return source.read()


def one_task_each(files: DataFrame, name: str) -> DataFrame:
    """Spread a list of files over about as many tasks. The list itself is tiny, so Spark would
    otherwise hand all files to one task."""
    return files.repartition(min(MOST_TASKS, max(1, files.count())), name)
