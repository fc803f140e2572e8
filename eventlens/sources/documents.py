"""Document store backed by a MongoDB collection or a folder of files."""

from dataclasses import dataclass
from typing import Protocol
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from eventlens import schemas
from eventlens.sources import folders


class DocumentStore(Protocol):
    """A collection of documents, keyed by ``document_id`` when present."""

    def read(
        self, spark: SparkSession, schema: str = schemas.DOCUMENTS_SCHEMA
    ) -> DataFrame:
        """Read all documents using the given schema."""

    def append(self, documents: DataFrame, write_id: str) -> None:
        """Insert the documents. ``write_id`` identifies the write across retries."""

    def create(self, documents: DataFrame) -> None:
        """Create the collection from these documents. Fail rather than overwrite an existing one."""


@dataclass(frozen=True)
class FolderStore:
    """Document store backed by JSON Lines or Parquet files. Appends are idempotent."""

    path: str
    file_format: str = "json"

    def read(
        self, spark: SparkSession, schema: str = schemas.DOCUMENTS_SCHEMA
    ) -> DataFrame:
        return folders.read_folder(spark, self.path, schema, self.file_format)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all documents, starting from the earliest."""
        return folders.stream_folder(
            spark, self.path, schemas.DOCUMENTS_SCHEMA, self.file_format
        )

    def append(self, documents: DataFrame, write_id: str) -> None:
        folders.append_segment(documents, self.path, write_id, self.file_format)

    def create(self, documents: DataFrame) -> None:
        folders.require_output_absent(documents.sparkSession, self.path)
        documents.write.save(self.path, self.file_format)


@dataclass(frozen=True)
class MongoStore:
    """Document store using the MongoDB Spark connector. Appends are idempotent only for documents with an ID."""

    uri: str
    database: str
    collection: str

    def options(self) -> dict[str, str]:
        return {
            "connection.uri": self.uri,
            "database": self.database,
            "collection": self.collection,
        }

    def read(
        self, spark: SparkSession, schema: str = schemas.DOCUMENTS_SCHEMA
    ) -> DataFrame:
        mongo_schema = (
            folders.empty_dataframe(spark, schema)
            .withColumnRenamed("document_id", "_id")
            .schema
        )
        documents = spark.read.load(
            format="mongodb", schema=mongo_schema, **self.options()
        )
        return documents.withColumnRenamed("_id", "document_id")

    def append(self, documents: DataFrame, write_id: str) -> None:
        mongo_df = documents.withColumnRenamed("document_id", "_id")
        mongo_df.write.save(format="mongodb", mode="append", **self.options())

    def create(self, documents: DataFrame) -> None:
        if not self.read(documents.sparkSession).isEmpty():
            raise FileExistsError(
                f"The collection {self.database}.{self.collection} is not empty"
            )
        self.append(documents, "all")


def open_store(address: str) -> DocumentStore:
    """Open a store from a ``mongodb://host:port/database.collection`` URI or a JSON Lines folder path."""
    parts = urlsplit(address)
    if not parts.scheme.startswith("mongodb"):
        return FolderStore(address)
    database, _, collection = parts.path.strip("/").partition(".")
    if not database or not collection:
        raise ValueError("Expected mongodb://host:port/database.collection")
    return MongoStore(address, database, collection)
