"""Readers for uploaded event files. Each file is read whole to determine whether it is a single JSON array."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from eventlens.functions.json_text import decode_utf8
from eventlens.sources.folders import MAX_FILE_AGE

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
_READ_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.json"}


def read_event_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.json`` files under ``path`` as rows matching ``schemas.UPLOADS_SCHEMA``.

    ``file_text`` is null if a file is empty or not valid UTF-8.
    """
    files = spark.read.load(path, "binaryFile", _BINARY_FILE_SCHEMA, **_READ_OPTIONS)
    # Spark lists zero-byte files but does not scan them. Normalize "file:///" to "file:/" to match the scanned paths.
    listed_paths = _list_input_files(files).select(
        regexp_replace("value", r"^(\w+):///", "$1:/").alias("path")
    )
    empty_files = listed_paths.subtract(files.select("_metadata.file_path"))
    return _as_uploads(files.unionByName(empty_files, allowMissingColumns=True))


def stream_event_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream each non-empty file once as it arrives, regardless of modification time."""
    return _as_uploads(
        spark.readStream.load(
            path,
            "binaryFile",
            _BINARY_FILE_SCHEMA,
            maxFileAge=MAX_FILE_AGE,
            **_READ_OPTIONS
        )
    )


def _list_input_files(files: DataFrame) -> DataFrame:
    """Return the paths in the scan's file index as a DataFrame, without copying them out of the JVM."""
    spark = files.sparkSession
    paths = spark._jvm.scala.Predef.genericWrapArray(files._jdf.inputFiles()).toVector()
    paths_dataset = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_dataset.toDF(), spark)


def _as_uploads(files: DataFrame) -> DataFrame:
    return files.select(
        col("path").alias("file_path"),
        col("modificationTime").alias("uploaded_at"),
        decode_utf8(col("content")).alias("file_text"),
    )
