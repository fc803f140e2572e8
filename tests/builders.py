"""Builders for small synthetic test inputs. Times are seconds after midnight UTC on an arbitrary day."""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventlens import cli
from eventlens.sources.folders import stream_folder
from eventlens.streaming.runner import Runner

BASE_TIME = datetime(2026, 3, 1, tzinfo=timezone.utc)
NAN = float("nan")
INF = float("inf")
MISSING = object()


def timestamp_at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def iso_timestamp_at(seconds: float) -> str:
    return (
        timestamp_at(seconds).isoformat(timespec="milliseconds").replace("+00:00", "Z")
    )


def make_event_payload(seconds: float = 0, **overrides) -> bytes:
    """Build a valid purchase payload, then apply field overrides. Fields set to ``MISSING`` are omitted."""
    defaults = {
        "user_id": "U1",
        "event_type": "purchase",
        "product_id": "P1",
        "timestamp": iso_timestamp_at(seconds),
        "price": 10,
    }
    payload = {
        name: value
        for name, value in {**defaults, **overrides}.items()
        if value is not MISSING
    }
    return json.dumps(payload, separators=(",", ":")).encode()


def make_log_rows(*payloads: bytes | None, first_offset: int = 0) -> list[tuple]:
    """Build log rows for a single partition, with consecutive offsets and timestamps one second apart."""
    return [
        (0, offset, timestamp_at(offset), payload)
        for offset, payload in enumerate(payloads, first_offset)
    ]


def make_lake_row(
    user_id, event_type, product_id, seconds, price=10, category=None
) -> tuple:
    return (
        product_id,
        user_id,
        event_type,
        None if seconds is None else timestamp_at(seconds),
        price,
        category,
    )


def make_tick_row(
    seconds, lag=0.0, p95=0.0, in_rate=0.0, out_rate=0.0, replicas=1, service="shop"
) -> tuple:
    return service, timestamp_at(seconds), lag, p95, in_rate, out_rate, replicas


def sample(
    seconds, value, metric="events_sent_total", pod="pod", service="shop", **labels
) -> tuple:
    return service, pod, metric, list(labels.items()), timestamp_at(seconds), value


def make_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC."""
    return [
        tuple(row.values()) for row in df.select(*columns or "*").toArrow().to_pylist()
    ]


class Inbox:
    """A streaming source directory. Each call to ``add`` writes one Parquet file."""

    def __init__(self, spark: SparkSession, path: Path, schema: str):
        path.mkdir(parents=True)
        self.path = str(path)
        self._schema = schema
        self._files = 0
        self.stream = stream_folder(spark, self.path, schema)

    def add(self, rows) -> "Inbox":
        self._files += 1
        staging_path = Path(self.path, ".incoming")
        pq.write_table(make_arrow_table(self._schema, rows), staging_path)
        staging_path.rename(Path(self.path, f"{self._files}.parquet"))
        return self


def forget_last_commit(runner: Runner) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(runner.checkpoint, "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run(*args, **options) -> int:
    """Run a CLI command, passing keyword arguments as flags, and return its exit code."""
    flags = [
        part
        for name, value in options.items()
        for part in (f"--{name.replace('_', '-')}", str(value))
    ]
    return cli.main([*args, *flags])
