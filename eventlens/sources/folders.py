"""I/O helpers for folders of data files on any file system that Spark supports."""

import itertools
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from eventlens.session import new_scratch_path

# The default JSON timestamp format would truncate timestamps to milliseconds.
_FORMAT_OPTIONS = {
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
}

# By default, a file stream skips files more than a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"

MaterializeFn = Callable[[DataFrame], DataFrame]


def read_folder(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Recursively read all files under ``path``, which may also be a single file."""
    return spark.read.load(path, file_format, schema, recursiveFileLookup=True)


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the files under ``path`` as they arrive, regardless of modification time.

    ``max_batch_bytes`` splits a backlog by file, ignoring event time. Use it only for queries whose results do not
    depend on input order.
    """
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE)
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.load(path, file_format, schema)


def read_output(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a job's output from ``path``, or return an empty DataFrame if it does not exist yet."""
    return (
        read_folder(spark, path, schema, file_format)
        if exists(spark, path)
        else empty_dataframe(spark, schema)
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    # limit(0) tells the optimizer that the DataFrame is empty.
    return spark.createDataFrame([], schema).limit(0)


def create_table(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. ``compression`` defaults to the session's codec."""
    require_output_absent(df.sparkSession, path)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_segment(
    df: DataFrame, folder: str, segment_name: str, file_format: str = "parquet"
) -> bool:
    """Write ``df`` to the subfolder ``segment_name`` unless it already exists. Return whether it was written.

    The segment is written to a hidden staging path and then renamed, so the append is atomic for readers and
    idempotent when a job retries after a failure.
    """
    spark = df.sparkSession
    target = f"{folder}/{segment_name}"
    if exists(spark, target):
        return False
    staging = staging_path(target)
    df.write.save(staging, file_format, **_FORMAT_OPTIONS.get(file_format, {}))
    move_path(spark, staging, target)
    return True


def append_if_not_empty(df: DataFrame, folder: str, segment_name: str) -> bool:
    """Call ``append_segment`` only if ``df`` has rows, so readers do not have to list a folder per empty batch."""
    return not df.isEmpty() and append_segment(df, folder, segment_name)


def staging_path(target: str) -> str:
    """Return a unique sibling path of ``target``. The leading underscore hides it from Spark's readers."""
    parent, slash, _ = target.rstrip("/").rpartition("/")
    return f"{parent}{slash}_staging-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names in ``folder`` that are visible to Spark's readers. A missing folder gives an empty list."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return [name for name in names if not name.startswith(("_", "."))]


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder under the shared scratch folder and delete it recursively on exit."""
    folder = new_scratch_path(spark, purpose)
    file_system, hadoop_path = _resolve_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


@contextmanager
def scratch_tables(
    spark: SparkSession, purpose: str, compression: str | None = None
) -> Iterator[MaterializeFn]:
    """Yield a function that materializes a DataFrame in the shared scratch folder and reads it back.

    The tables survive executor loss but are deleted on exit, so save any results inside the block.
    """
    table_ids = itertools.count()
    with temporary_folder(spark, purpose) as folder:
        yield lambda df: create_table(df, f"{folder}/{next(table_ids)}", compression)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to the file at ``path``."""
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.create(hadoop_path)) as file:
        file.writeUTF(text)


def read_text_file(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.open(hadoop_path)) as file:
        return file.readUTF()


def move_path(spark: SparkSession, source: str, target: str) -> None:
    file_system, hadoop_path = _resolve_path(spark, source)
    if not file_system.rename(hadoop_path, _resolve_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def require_output_absent(spark: SparkSession, output: str) -> None:
    if exists(spark, output):
        raise FileExistsError(f"The output {output} exists already")


@contextmanager
def replacing(spark: SparkSession, output: str, job: str) -> Iterator[None]:
    """Guard an overwrite of ``output``: raise if the folder contains data but no marker file from ``job``."""
    marker = f"{output}/_written_by_{job}"
    if list_visible_names(spark, output) and not exists(spark, marker):
        raise _unexpected_files_error(output)
    yield
    write_text_file(spark, marker, job)


def replace_snapshot(df: DataFrame, output: str, job: str) -> None:
    """Overwrite the Parquet table at ``output``. Raise if it contains anything but ``job``'s previous snapshot.

    File names are prefixed with the job name. Unlike a marker file, the prefix is not lost if a stream stops mid-write.
    """
    if not all(
        name.startswith(f"{job}-")
        for name in list_visible_names(df.sparkSession, output)
    ):
        raise _unexpected_files_error(output)
    df.write.option("mapreduce.output.basename", job).parquet(output, mode="overwrite")


def _unexpected_files_error(output: str) -> FileExistsError:
    return FileExistsError(
        f"The folder {output} holds files that are not an earlier output of this job"
    )


def require_shared_path(spark: SparkSession, path: str) -> None:
    """On a cluster, reject a path that resolves to node-local storage. Use ``file://`` for a shared mount."""
    is_cluster = not spark.sparkContext.master.startswith("local")
    if (
        is_cluster
        and not urlsplit(path).scheme
        and _resolve_path(spark, path)[1].toUri().getScheme() == "file"
    ):
        raise ValueError(
            f"{path} is local to each machine. Name a folder that all executors can reach."
        )


def require_disjoint_paths(spark: SparkSession, source: str, output: str) -> None:
    """Raise if ``output`` equals, contains or is inside ``source``, since writing to it would corrupt the source."""
    first, second = sorted(
        _resolve_path(spark, path)[1].toString().rstrip("/") + "/"
        for path in (source, output)
    )
    if second.startswith(first):
        raise ValueError(f"The output {output} overlaps the source {source}")


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return file_system, file_system.makeQualified(hadoop_path)
