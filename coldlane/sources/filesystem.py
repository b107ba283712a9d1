"""File utilities for whichever Hadoop file system Spark is configured to use."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime
from functools import cache
from threading import Lock

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_OWNER_MARKER = "_coldlane"
_REPLACED_FOLDER = "_replaced"
_claim_lock = Lock()
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file_within_size(spark: SparkSession, path: str, max_bytes: int) -> bool:
    """Return whether ``path`` is a single file no larger than ``max_bytes``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return status.isFile() and status.getLen() <= max_bytes


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{directory}/_SUCCESS")


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def parquet_row_count(spark: SparkSession, paths: Iterable[str]) -> int:
    """Sum the row counts in the footer metadata of the Parquet files at the given URIs."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    parquet = spark._jvm.org.apache.parquet.hadoop
    options = spark._jvm.org.apache.parquet.HadoopReadOptions.builder(
        hadoop_conf
    ).build()
    uri_cls = spark._jvm.java.net.URI
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    from_path = parquet.util.HadoopInputFile.fromPath
    open_file = parquet.ParquetFileReader.open
    row_count = 0
    for path in paths:
        with closing(
            open_file(from_path(path_cls(uri_cls(path)), hadoop_conf), options)
        ) as reader:
            row_count += reader.getRecordCount()
    return row_count


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    fs.mkdirs(hadoop_path)


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    _, tmp_path = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(tmp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(tmp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def move(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file or directory. The destination must not exist."""
    fs, dst_path = _resolve_hadoop_path(spark, dst)
    fs.mkdirs(dst_path.getParent())
    if fs.exists(dst_path) or not fs.rename(
        _resolve_hadoop_path(spark, src)[1], dst_path
    ):
        raise OSError(f"could not move {src} to {dst}")


@contextmanager
def draft_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path, which is deleted on exit unless it has been moved."""
    staging_dir = f"{parent}/_draft-{uuid.uuid4().hex}"
    try:
        yield staging_dir
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, staging_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def replacing(spark: SparkSession, root: str, name: str) -> Iterator[str]:
    """Yield a staging path that replaces ``<root>/<name>`` only if the block succeeds."""
    claim_folder(spark, root)
    with draft_folder(spark, root) as staging_dir:
        yield staging_dir
        archive_path(spark, root, name)
        move(spark, staging_dir, f"{root}/{name}")


def archive_path(spark: SparkSession, root: str, name: str) -> None:
    """Move ``<root>/<name>``, if it exists, to ``<root>/_replaced`` for indefinite retention."""
    if exists(spark, f"{root}/{name}"):
        suffix = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        move(
            spark, f"{root}/{name}", f"{root}/{_REPLACED_FOLDER}/{name}/until-{suffix}"
        )


def claim_folder(spark: SparkSession, directory: str) -> None:
    """Add an ownership marker to a new or empty directory so that its tables may be overwritten.

    Raises:
        FileExistsError: If the directory is not empty and has no marker.
    """
    with _claim_lock:
        if exists(spark, f"{directory}/{_OWNER_MARKER}"):
            return
        if list_names(spark, directory):
            raise FileExistsError(
                f"{directory} holds other data; choose a new or empty folder"
            )
        make_folder(spark, f"{directory}/{_OWNER_MARKER}")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory accessible to all executors.

    It is deleted when the enclosing ``scratch_scope`` exits or, if there is none, when Spark exits.
    """
    scratch_dir = f"{_get_checkpoint_root(spark)}/coldlane-{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    if (scope := _scope.get()) is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scope.callback(fs.delete, hadoop_path, True)
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created inside the block when it exits, even on error."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def _get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temp directory only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_root()


@cache
def _get_local_temp_root() -> str:
    return tempfile.mkdtemp(prefix="coldlane-")
