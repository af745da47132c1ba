"""Storage helpers for scratch data (shared folder) and for tables, models and job state (warehouse).

All I/O uses the Hadoop FileSystem API, so paths may be on HDFS, an object store or,
in local mode, the local disk.
"""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the scratch folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="forecourt-"))
    return context.getCheckpointDir()


def get_warehouse_folder(spark: SparkSession) -> str:
    """Return the root for persistent data. Unlike the shared folder, it is never cleared as scratch."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/forecourt"


def new_persistent_path(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> str:
    """Return a unique path under ``parent``, defaulting to the warehouse."""
    return new_scratch_path(spark, purpose, parent or get_warehouse_folder(spark))


def new_scratch_path(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> str:
    """Return a unique path under ``parent``, defaulting to the shared folder."""
    parent = parent or f"{shared_folder(spark)}/forecourt"
    return f"{parent}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def unfinished_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield the folder of an interrupted run for ``purpose``, or a new one. Mark it finished on success."""
    base_path = f"{get_warehouse_folder(spark)}/{purpose}"
    folder = f"{base_path}/run-{len(list_paths(spark, f'{base_path}/run-*/finished-*.json'))}"
    yield folder
    write_json(spark, f"{folder}/finished-{uuid.uuid4().hex}.json", {})


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so the data survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return rows.checkpoint()


def materialise_to_storage(rows: DataFrame, scratch_folders: "OwnFolders") -> DataFrame:
    """Write ``rows`` to Parquet and read them back, deleting earlier copies in ``scratch_folders``.

    Use this instead of ``checkpoint`` for iterative joins. A checkpoint inherits its plan's size
    estimate, and joins multiply estimates, so after a dozen iterations the estimate has millions
    of digits and planning stalls. A file scan uses the actual file size.
    """
    folder = scratch_folders.make(
        f"{shared_folder(rows.sparkSession)}/forecourt/iteration"
    )
    rows.write.parquet(folder)
    scratch_folders.remove_all_but({folder})
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def temporary_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a Parquet copy that is deleted on exit. More compact than ``checkpoint`` for many narrow rows."""
    scratch_folders = OwnFolders(rows.sparkSession)
    try:
        yield materialise_to_storage(rows, scratch_folders)
    finally:
        scratch_folders.remove_all_but(set())


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def write_json(spark: SparkSession, file: str, content: dict) -> None:
    """Create a small JSON file via a temporary file and rename, so readers never see a partial write."""
    fs, path = _get_filesystem_and_path(spark, file)
    temp_path = path.suffix(f".{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(file)


def read_json(spark: SparkSession, file: str) -> dict | None:
    """Read a small JSON file, or return None if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, file)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def load_or_compute_json(
    spark: SparkSession, file: str, compute: Callable[[], dict]
) -> dict:
    """Return the result cached in ``file``, computing and saving it first if it is missing."""
    if read_json(spark, file) is None:
        write_json(spark, file, compute())
    return read_json(spark, file)


class OwnFolders:
    """Allocates and tracks unique folder paths. Only tracked folders can be deleted."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    def make(self, prefix: str) -> str:
        """Allocate a unique, fully qualified path that starts with ``prefix``."""
        fs, path = _get_filesystem_and_path(self._spark, f"{prefix}-{uuid.uuid4().hex}")
        folder = fs.makeQualified(path).toString()
        self._made.add(folder)
        return folder

    def rename(self, folder: str, name: str) -> None:
        """Rename a tracked folder to ``name``, which must not already exist."""
        fs, target = _get_filesystem_and_path(self._spark, name)
        if folder not in self._made:
            raise ValueError(f"{folder} was not made here")
        if fs.exists(target) or not fs.rename(
            _get_filesystem_and_path(self._spark, folder)[1], target
        ):
            raise FileExistsError(name)
        self._made ^= {folder, fs.makeQualified(target).toString()}

    def remove_all_but(self, keep: set[str]) -> None:
        """Delete all tracked folders except those in ``keep``."""
        for folder in self._made - keep:
            fs, path = _get_filesystem_and_path(self._spark, folder)
            fs.delete(path, True)
        self._made &= keep


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
