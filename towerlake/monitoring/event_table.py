"""Loading the JSON-lines validation logs into a typed table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from towerlake.functions.uploads import is_blank
from towerlake.sources.event_log import EVENT_COLUMNS, parse_lines, read_lines
from towerlake.sources.lake import Lake
from towerlake.sources.scratch import checkpoint


def load_events(lake: Lake) -> tuple[DataFrame, DataFrame]:
    """Rebuild the event table from the logs and return it along with the quarantined lines.

    Identical event lines are deduplicated, with their count in ``copies``. Non-blank lines that are not valid events
    are quarantined with their text and source file. Both outputs are overwritten, so the load is idempotent.
    """
    paths = lake.settings.paths
    lines = checkpoint(
        parse_lines(
            read_lines(lake.spark, lake.log_folder).filter(~is_blank(col("line_text")))
        )
    )
    events = (
        lines.filter("is_event")
        .groupBy("line_text", *EVENT_COLUMNS)
        .agg(count("*").alias("copies"))
    )
    malformed_lines = lines.filter(~col("is_event")).select("log_file", "line_text")
    return _write_and_reload(
        events.drop("line_text"), f"{paths.logs}/events"
    ), _write_and_reload(malformed_lines, f"{paths.quarantine}/log_lines")


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.hint("rebalance").write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)
