"""Publishing prepared folders into a table so that a failure changes nothing.

New content is first written in full beside the table's partitions, below the hidden
folder ``_publishing`` that readers skip. A journal then names every folder that will
be moved in, and what it replaces is moved aside, not deleted. The publish counts once
the journal is gone. If a move fails, the folders moved so far are put back at once;
if the job itself is stopped, the next change of the table finds the journal and does
the same, and the run can simply be repeated. Until then the table cannot be read, since
it may hold some new and some old folders, see :func:`require_finished`.

One job at a time may change a table.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

HIDDEN = "_publishing"
JOURNAL = "journal.json"


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created (never a table or input path)."""
    fs, p = file_system(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    fs, p = file_system(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, target_path = file_system(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(file_system(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def new_folder(table: str) -> str:
    """Where one publish prepares its content: on the table's own file system."""
    return f"{table.rstrip('/')}/{HIDDEN}/{uuid.uuid4().hex}"


def publish(spark: SparkSession, folder: str, changes: list[tuple[str | None, str]]) -> None:
    """Move each ``(source, target)`` into place, all or none; a source of None only takes the target away.

    ``folder`` comes from :func:`new_folder`, and is removed after success.
    """
    steps = [[source, target, f"{folder}/replaced/{i}", path_exists(spark, target)] for i, (source, target) in enumerate(changes)]
    _write(spark, f"{folder}/{JOURNAL}", json.dumps(steps))
    try:
        for source, target, aside, existed in steps:
            if existed:
                move(spark, target, aside)
            if source:
                move(spark, source, target)
        fs, journal = file_system(spark, f"{folder}/{JOURNAL}")
        if not fs.delete(journal, False):
            raise OSError(f"could not finish the publish in {folder}")
    except BaseException:
        undo(spark, folder)
        raise
    remove_own_folder(spark, folder)


def undo(spark: SparkSession, folder: str) -> None:
    """Put back what an unfinished publish replaced; its own content is moved aside. May be repeated."""
    journal = f"{folder}/{JOURNAL}"
    for i, (source, target, aside, existed) in reversed(list(enumerate(json.loads(_read(spark, journal))))):
        moved_in = source and not path_exists(spark, source) and path_exists(spark, target)
        if moved_in and (path_exists(spark, aside) or not existed):
            move(spark, target, f"{folder}/undone/{i}-{uuid.uuid4().hex}")
        if path_exists(spark, aside):
            move(spark, aside, target)
    move(spark, journal, f"{folder}/undone.json")


def _unfinished(spark: SparkSession, table: str) -> list[str]:
    root = f"{table.rstrip('/')}/{HIDDEN}"
    return [f"{root}/{name}" for name in subfolders(spark, root) if path_exists(spark, f"{root}/{name}/{JOURNAL}")]


def recover(spark: SparkSession, table: str) -> None:
    """Undo a publish that a stopped job left open. Every change of the table begins with this."""
    for folder in _unfinished(spark, table):
        undo(spark, folder)


def require_finished(spark: SparkSession, table: str) -> None:
    """Raise while a change of the table is being moved into place, or was stopped there."""
    if _unfinished(spark, table):
        raise RuntimeError(
            f"{table} is being changed, or a change of it was stopped: read it again later, or repeat that change (or call recover) to get a whole table"
        )


def _write(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file under another name first, so that it appears whole or not at all."""
    fs, p = file_system(spark, f"{path}.new")
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    move(spark, f"{path}.new", path)


def _read(spark: SparkSession, path: str) -> str:
    fs, p = file_system(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
