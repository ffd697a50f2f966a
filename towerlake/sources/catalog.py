"""Register the lake's layers as Spark catalog tables for SQL users and dashboards."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.types import StructType

from towerlake.sources import files
from towerlake.sources.lake import Lake
from towerlake.sources.tables import Table

_INTERNAL_COLUMNS = {
    "_header",
    "_extra",
    "_run_date",
    "_correction_id",
    "_replayed",
    "_superseded",
}


def register_tables(lake: Lake, database: str) -> list[str]:
    """Create external tables for bronze, silver and gold if they do not exist, and return their names.

    Calling it again preserves all data and syncs partitions written since the last call.
    """
    table_specs = {
        "bronze": (lake.bronze, "Uploads as delivered, one partition per run date"),
        "silver": (
            lake.silver,
            "Checked measurements, one row per tower, region and second",
        ),
        lake.hourly.name: (lake.hourly, "Traffic and signal per region and hour"),
        lake.daily.name: (
            lake.daily,
            "Traffic, signal and anomalies per region and day",
        ),
    }
    lake.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {{location}}",
        location=f"{lake.settings.paths.state}/catalog",
    )
    for table_name, (table, comment) in table_specs.items():
        _register_table(table, _quote_identifier(database, table_name), comment)
    return list(table_specs)


def load_table(df: DataFrame, database: str, table_name: str) -> None:
    """Overwrite the partitions of a registered table that are present in ``df``, leaving the others unchanged."""
    qualified_name = _quote_identifier(database, table_name)
    columns = df.sparkSession.table(qualified_name).columns
    df.select(columns).hint("rebalance", columns[-1]).write.insertInto(
        qualified_name, overwrite=True
    )


def describe_tables(
    spark: SparkSession, database: str, table_names: Iterable[str]
) -> DataFrame:
    """Return one row per table column with its catalog metadata, row count and non-null count."""
    return reduce(
        DataFrame.unionByName,
        (_describe_table(spark, database, name) for name in table_names),
    )


def _register_table(table: Table, qualified_name: str, comment: str) -> None:
    hidden_columns = _INTERNAL_COLUMNS.difference(table.partition_by)
    schema = StructType(
        [field for field in table.schema if field.name not in hidden_columns]
    )
    files.make_folder(table.spark, table.path)
    # insertInto ignores the writer's partitionOverwriteMode, so it must be set as a table option.
    table.spark.sql(
        f"""
        CREATE TABLE IF NOT EXISTS {qualified_name} ({schema.toDDL()})
        USING parquet
        OPTIONS (partitionOverwriteMode 'dynamic')
        PARTITIONED BY ({", ".join(table.partition_by)})
        LOCATION {{location}}
        COMMENT {{comment}}
        """,
        location=table.path,
        comment=comment,
    )
    table.spark.sql(f"REPAIR TABLE {qualified_name} SYNC PARTITIONS")


def _describe_table(spark: SparkSession, database: str, table_name: str) -> DataFrame:
    columns = spark.catalog.listColumns(_quote_identifier(database, table_name))
    column_stats = [
        struct(
            lit(table_name).alias("table_name"),
            lit(column.name).alias("column_name"),
            lit(None if column.isPartition else position)
            .cast("int")
            .alias("column_position"),
            lit(column.dataType).alias("data_type"),
            lit(column.isPartition).alias("is_partition"),
            count("*").alias("row_count"),
            count(column.name).alias("filled_rows"),
        )
        for position, column in enumerate(columns, start=1)
    ]
    stats_df = spark.table(_quote_identifier(database, table_name)).agg(
        array(column_stats).alias("described")
    )
    return stats_df.select(inline("described"))


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
