"""Path checks, small control files and staged overwrites on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_PARTS_SUFFIX = "-parts"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path, using the session's Hadoop configuration."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def path_without_scheme(spark: SparkSession, path: str) -> str:
    """Return the absolute path without its scheme or host."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def ensure_folder(spark: SparkSession, path: str) -> bool:
    """Create a directory if needed and return whether it already existed."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    existed = fs.exists(hadoop_path)
    if not existed:
        fs.mkdirs(hadoop_path)
    return existed


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under a path, or 0 if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or None if nothing matches."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raises ``FileExistsError`` instead of overwriting an existing file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    _, staging_path = resolve_hadoop_path(
        spark, f"{hadoop_path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(staging_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(staging_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another run")


def _sibling_path(path: str, sibling_dir: str) -> str:
    parent, name = path.rsplit("/", 1)
    return f"{parent}/{sibling_dir}/{name}"


def _list_subfolders(spark: SparkSession, path: str) -> list[str]:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(
        status.getPath().getName() for status in statuses if status.isDirectory()
    )


def _move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. An existing target counts as success, since another process may have moved it."""
    fs, target_path = resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not (
        fs.exists(target_path)
        or fs.rename(resolve_hadoop_path(spark, source)[1], target_path)
        or fs.exists(target_path)
    ):
        raise OSError(f"Could not move {source} to {target}")


def finish_replacing(spark: SparkSession, path: str) -> bool:
    """Commit any fully staged versions of ``path`` and return whether any were pending.

    Readers also call this to recover from an interrupted writer. Every move has a deterministic target, so
    concurrent calls are safe.
    """
    pending_versions = _list_subfolders(spark, _sibling_path(path, "_ready"))
    for version in pending_versions:
        ready_path, backup_path = (
            f"{_sibling_path(path, sibling_dir)}/{version}"
            for sibling_dir in ("_ready", "_replaced")
        )
        in_parts = version.endswith(_PARTS_SUFFIX)
        for subpath in (
            [f"/{name}" for name in _list_subfolders(spark, ready_path)]
            if in_parts
            else [""]
        ):
            if exists(spark, path + subpath) and exists(spark, ready_path + subpath):
                _move(spark, path + subpath, backup_path + subpath)
            _move(spark, ready_path + subpath, path + subpath)
        if in_parts:
            _move(spark, ready_path, f"{backup_path}/_finished")
    return bool(pending_versions)


@contextmanager
def replacing(spark: SparkSession, path: str, in_parts: bool = False) -> Iterator[str]:
    """Yield a staging path whose contents replace ``path`` if the block succeeds.

    With ``in_parts``, only the subdirectories that were written are replaced. Replaced data is never deleted here:
    it stays in the sibling ``_replaced`` directory for rollback until its owner expires it.
    """
    finish_replacing(spark, path)
    staging_path = f"{_sibling_path(path, '_drafts')}-{uuid.uuid4().hex}"
    try:
        yield staging_path
    except BaseException:
        fs, hadoop_path = resolve_hadoop_path(spark, staging_path)
        fs.delete(hadoop_path, True)
        raise
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}{_PARTS_SUFFIX if in_parts else ''}"
    _move(spark, staging_path, f"{_sibling_path(path, '_ready')}/{version}")
    finish_replacing(spark, path)
