"""Test helpers for building rows, uploads and lakes, and for inspecting stored data."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from towerlake import Lake, Paths, Settings
from towerlake.schemas import FEED_COLUMNS
from towerlake.sources.tables import Table

HEADER = ",".join(FEED_COLUMNS)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
HOUR, DAY = 3_600, 86_400
# Midnight UTC of the three run dates that most tests use.
MAY_1, MAY_2, MAY_3 = (1_714_521_600 + days * DAY for days in range(3))

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
RAW_SCHEMA = pa.schema(
    dict.fromkeys(FEED_COLUMNS, pa.string())
    | {
        "_source_file": pa.string(),
        "_ingested_at": TIMESTAMP_TYPE,
        "_run_date": pa.string(),
    }
)
_MEASUREMENT_FIELDS = {
    "tower_id": pa.int64(),
    "region": pa.string(),
    "unix_timestamp": pa.int64(),
    "signal_strength": pa.float64(),
    "data_volume_mb": pa.float64(),
}
SILVER = pa.schema(
    _MEASUREMENT_FIELDS
    | {
        "is_volume_anomaly": pa.bool_(),
        "event_ts": TIMESTAMP_TYPE,
        "event_date": pa.date32(),
        "event_hour": pa.int32(),
        "_source_file": pa.string(),
        "_ingested_at": TIMESTAMP_TYPE,
    }
)
CORRECTIONS_SCHEMA = pa.schema(
    {"correction_id": pa.int64()}
    | _MEASUREMENT_FIELDS
    | {"received_at": TIMESTAMP_TYPE}
)


def utc_timestamp(seconds: float) -> datetime:
    return EPOCH + timedelta(seconds=seconds)


def file_name(run_date: str) -> str:
    return f"network_metrics_{run_date}.csv"


def make_raw_row(
    tower="1",
    region="Alder",
    time=MAY_1,
    signal="-70",
    volume="10",
    run_date="20240501",
    file=None,
) -> dict:
    raw_values = (
        None if value is None else str(value)
        for value in (tower, region, time, signal, volume)
    )
    lineage = {
        "_source_file": file or file_name(run_date),
        "_ingested_at": utc_timestamp(MAY_3),
        "_run_date": run_date,
    }
    return dict(zip(FEED_COLUMNS, raw_values, strict=True)) | lineage


def make_measurement(
    tower=1,
    region="Alder",
    time=MAY_1,
    signal=-70.0,
    volume=10.0,
    flagged=False,
    file="old.csv",
) -> dict:
    ts = utc_timestamp(time)
    values = (
        tower,
        region,
        time,
        signal,
        volume,
        flagged,
        ts,
        ts.date(),
        ts.hour,
        file,
        utc_timestamp(time + DAY),
    )
    return dict(zip(SILVER.names, values, strict=True))


def correction(
    correction_id,
    tower=1,
    region="Alder",
    time=MAY_1,
    signal=-60.0,
    volume=99.0,
    received=MAY_3,
) -> dict:
    return dict(
        zip(
            CORRECTIONS_SCHEMA.names,
            (
                correction_id,
                tower,
                region,
                time,
                signal,
                volume,
                utc_timestamp(received),
            ),
            strict=True,
        )
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: pa.Schema
) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), schema))


def line(tower=1, region="Alder", time=MAY_1, signal=-70, volume=10) -> str:
    return f"{tower},{region},{time},{signal},{volume}"


def make_valid_lines(count: int, start_time: int = MAY_1) -> list[str]:
    return [line(tower=100 + i, time=start_time + 60 * i) for i in range(count)]


def make_lake(spark: SparkSession, base_dir: Path, **settings) -> Lake:
    return Lake(
        spark, Settings(Paths.under(str(base_dir)), retry_delay_seconds=0, **settings)
    )


def write_upload(
    lake: Lake, run_date: str, lines: Iterable[str], header: str = HEADER
) -> None:
    write_upload_text(
        lake, file_name(run_date), "".join(f"{text}\n" for text in (header, *lines))
    )


def write_upload_text(lake: Lake, name: str, text: str) -> None:
    path = Path(lake.landing.path, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    tuples = (tuple(row.values()) for row in table.to_pylist())
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def collect_lake_contents(lake: Lake) -> dict[str, list[tuple]]:
    """Collect the rows of each layer by table name, excluding load-time metadata columns."""
    tables = (lake.bronze, lake.quarantine, lake.silver, lake.hourly, lake.daily)
    dfs_by_table = {
        table.name: table.read().drop("_ingested_at", "_superseded", "_extra")
        for table in tables
    }
    return {name: collect_sorted_rows(df) for name, df in dfs_by_table.items()}


def list_partition_files(table: Table, partition_value: str = "*") -> set[Path]:
    return set(
        Path(table.path).glob(
            f"{table.partition_by[0]}={partition_value}/*.{table.file_format}"
        )
    )


def count_rows_in_files(table: Table) -> int:
    """Count the rows in the table's data files, ignoring any staged rewrite."""
    return sum(pq.read_metadata(path).num_rows for path in list_partition_files(table))


@contextmanager
def stopping_halfway(table: Table) -> Iterator[None]:
    """Inject and expect a failure mid-overwrite, after the table's old rows are deleted and one new row is written."""
    original_overwrite = Table._overwrite

    def failing_overwrite(
        target: Table, df: DataFrame, partitions: Iterable[str], clustered: bool
    ) -> None:
        original_overwrite(
            target, df.limit(1) if target == table else df, partitions, clustered
        )
        if target == table:
            raise OSError("made to stop halfway")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="halfway"):
        patch.setattr(Table, "_overwrite", failing_overwrite)
        yield
