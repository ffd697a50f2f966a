"""Row-level validation and deduplication for a stream of raw rows. Upload-level checks do not apply here."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, xxhash64
from pyspark.sql.streaming import StreamingQuery

from towerlake.functions.dates import HOUR_SECONDS, event_time_columns
from towerlake.operators.row_rules import (
    validate_rows,
    rejected_rows,
    trim_regions,
    filter_valid_rows,
)
from towerlake.operators.skew import prefilter_rows, top_per_group
from towerlake.schemas import CLEAN_ROWS, MEASUREMENT_KEY, QUARANTINE
from towerlake.sources import files
from towerlake.sources.lake import Lake
from towerlake.sources.scratch import spill, temporary_folder
from towerlake.sources.tables import Table, collect_distinct_dates
from towerlake.streaming.runner import start, get_stream_table


def route_clean(
    raw: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Write each valid row exactly once, cast to the clean schema."""
    return _start_file_sink(_clean_rows(raw, lake), lake, "clean_rows", interval)


def route_rejected(
    raw: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Write each invalid row exactly once, with its raw values, lineage and rejection reasons."""
    return _start_file_sink(
        rejected_rows(validate_rows(raw, lake.settings.thresholds)),
        lake,
        "rejected_rows",
        interval,
    )


def read_routed_rows(lake: Lake) -> tuple[DataFrame, DataFrame]:
    """Return the clean and rejected rows committed so far."""

    def read_committed(name, schema) -> DataFrame:
        # Spark only consults the sink's metadata log, skipping files from failed batches, when reading the root path.
        path = f"{lake.settings.paths.streams}/{name}"
        return lake.spark.read.load(
            [path] if files.exists(lake.spark, path) else [], "parquet", schema
        )

    return read_committed("clean_rows", CLEAN_ROWS), read_committed(
        "rejected_rows", QUARANTINE
    )


def unique_measurements(lake: Lake) -> Table:
    """Return the table that ``deduplicate`` appends to."""
    return get_stream_table(lake, "unique_measurements", CLEAN_ROWS, "event_date")


def deduplicate(
    raw: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate valid rows by key, however late duplicates arrive, keeping the row from the earliest batch."""
    writer = _clean_rows(raw, lake).writeStream.foreachBatch(
        lambda batch_df, _: append_new_keys(lake, batch_df)
    )
    return start(writer, lake, "unique_measurements", interval)


def append_new_keys(lake: Lake, clean_df: DataFrame) -> None:
    """Append one row for each key not yet in the table. The table itself serves as the deduplication state."""
    table = unique_measurements(lake)
    with temporary_folder(lake.spark, "keys") as temp_dir:
        # Including every string column in the grouping keys lets Spark use a hash aggregate instead of a sort.
        deduped_df = spill(
            clean_df.dropDuplicates([*MEASUREMENT_KEY, "_run_date", "_source_file"]),
            f"{temp_dir}/rows",
        )
        new_df = deduped_df.join(
            find_stored_matches(table, deduped_df).hint("merge"),
            list(MEASUREMENT_KEY),
            "left_anti",
        )
        table.append(top_per_group(new_df, MEASUREMENT_KEY, ["_run_date"], 1, "place"))


def find_stored_matches(table: Table, batch_df: DataFrame) -> DataFrame:
    """Return stored rows matching the batch by key. Very large batches fall back to tower and hour, then hour only."""
    epoch_hour = floor(col("unix_timestamp") / HOUR_SECONDS)
    existing_df = table.read(collect_distinct_dates(batch_df, "event_date"))
    return prefilter_rows(
        existing_df,
        batch_df,
        xxhash64(*MEASUREMENT_KEY),
        xxhash64("tower_id", epoch_hour),
        epoch_hour,
    )


def _clean_rows(raw: DataFrame, lake: Lake) -> DataFrame:
    valid_df = trim_regions(
        filter_valid_rows(validate_rows(raw, lake.settings.thresholds))
    )
    return valid_df.withColumns(event_time_columns()).to(CLEAN_ROWS)


def _start_file_sink(
    df: DataFrame, lake: Lake, name: str, interval: str | None
) -> StreamingQuery:
    writer = df.writeStream.format("parquet").partitionBy("_run_date")
    return start(
        writer.option("path", f"{lake.settings.paths.streams}/{name}"),
        lake,
        name,
        interval,
    )
