"""CSV reports for analysts and dashboards, stored as ``<folder>/YYYYMMDD/<gold table>.csv``."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    format_string,
    monotonically_increasing_id,
    row_number,
    substring_index,
)

from towerlake.functions.dates import format_run_date
from towerlake.run_dates import from_event_date, is_run_date, to_event_date
from towerlake.schemas import HOURLY_GRAIN
from towerlake.sources import files
from towerlake.sources.scratch import temporary_folder
from towerlake.sources.tables import LOSSLESS_CSV_OPTIONS, Table


def list_report_dates(spark: SparkSession, folder: str) -> list[str]:
    """Return the event dates that have exported reports."""
    return sorted(
        to_event_date(name) for name in files.names(spark, folder) if is_run_date(name)
    )


def write_reports(gold_table: Table, event_dates: Collection[str], folder: str) -> None:
    """Write one sorted CSV file with a header for each date. Dates with no rows get a header-only file."""
    spark = gold_table.spark
    sort_columns = [name for name in HOURLY_GRAIN if name in gold_table.schema.names]
    # Format explicitly, or Spark would write large totals in scientific notation.
    format_exprs = {
        name: format_string("%.2f", name)
        for name in ("total_data_volume_mb", "avg_signal_strength")
    }
    report_df = gold_table.read(event_dates).withColumns(
        format_exprs | {"day": format_run_date(col("event_date"))}
    )
    with temporary_folder(spark, "_export", parent=folder) as staging:
        (
            report_df.repartition(spark.sparkContext.defaultParallelism, "day")
            .sortWithinPartitions("day", *sort_columns)
            .write.options(**LOSSLESS_CSV_OPTIONS, maxRecordsPerFile=0)
            .partitionBy("day")
            .csv(f"{staging}/days")
        )
        for report_date in map(from_event_date, event_dates):
            report_path = f"{folder}/{report_date}/{gold_table.name}.csv"
            if part_file := files.first_data_file(
                spark, f"{staging}/days/day={report_date}"
            ):
                files.move_path(spark, part_file.path, report_path)
            else:
                files.write_text(
                    spark, report_path, ",".join(gold_table.schema.names) + "\n"
                )


def read_reports(gold_table: Table, folder: str) -> DataFrame:
    """Read a gold table's reports, adding ``report_path`` (starting at the folder name) and ``line_number``."""
    report_dates = map(from_event_date, list_report_dates(gold_table.spark, folder))
    paths = [
        f"{folder}/{report_date}/{gold_table.name}.csv" for report_date in report_dates
    ]
    # Multi-line CSV files are not splittable, so the IDs follow line order within each file.
    reports_df = gold_table.spark.read.load(
        paths, "csv", gold_table.schema, **LOSSLESS_CSV_OPTIONS
    ).select(
        substring_index("_metadata.file_path", "/", -3).alias("report_path"),
        monotonically_increasing_id().alias("line_number"),
        "*",
    )
    file_window = Window.partitionBy("report_path").orderBy("line_number")
    return reports_df.withColumn(
        "line_number", row_number().over(file_window).cast("long")
    )
