"""Read and write the product catalog as JSON array files."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    lead,
    lit,
    pmod,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)

from eventlens import schemas


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalog from a JSON array file or a directory of them, failing on any malformed file."""
    return spark.read.json(
        path,
        schemas.CATALOG_SCHEMA,
        multiLine=True,
        mode="FAILFAST",
        recursiveFileLookup=True,
    )


def write_catalog(
    catalog: DataFrame, path: str, entries_per_file: int = 100_000
) -> None:
    """Write the catalog to the new directory ``path`` as a JSON array, one entry per line.

    JSON array files are not splittable, so a catalog larger than ``entries_per_file`` is written as multiple files.
    """
    num_files = max(math.ceil(catalog.count() / entries_per_file), 1)
    entry_json = to_json(
        struct("product_id", "category"), {"ignoreNullFields": "false"}
    )
    file_window = Window.partitionBy("file").orderBy("entry")
    prefix = when(col("position") == 1, "[\n").otherwise("")
    suffix = when(lead("entry").over(file_window).isNull(), "\n]").otherwise(",")
    (
        catalog.select(
            entry_json.alias("entry"),
            pmod(xxhash64(entry_json), lit(num_files)).alias("file"),
        )
        .withColumns({"position": row_number().over(file_window), "closing": suffix})
        .sortWithinPartitions("file", "position")
        .select("file", concat(prefix, "entry", "closing"))
        .write.partitionBy("file")
        .text(path)
    )
