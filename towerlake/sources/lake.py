"""Table and folder definitions for a deployment's data lake."""

from pyspark.sql import SparkSession

from towerlake import schemas
from towerlake.settings import Settings
from towerlake.sources.journal import Journal
from towerlake.sources.landing import LandingZone
from towerlake.sources.tables import Table

BY_RUN_DATE = ("_run_date",)
BY_EVENT_DATE = ("event_date",)


class Lake:
    """Access to the lake's tables and folders. Construction performs no I/O; only one job may write at a time."""

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        paths = settings.paths
        self.spark = spark
        self.settings = settings
        self.landing = LandingZone(spark, paths.landing, settings.feed)
        self.bronze = Table(spark, paths.bronze, schemas.BRONZE, BY_RUN_DATE)
        self.quarantine = Table(
            spark, f"{paths.quarantine}/rows", schemas.QUARANTINE, BY_RUN_DATE, "csv"
        )
        self.rejected_corrections = Table(
            spark,
            f"{paths.quarantine}/corrections",
            schemas.REJECTED_CORRECTIONS,
            ("delivery",),
        )
        self.notices = Table(
            spark,
            f"{paths.logs}/notices",
            schemas.NOTICES,
            ("notice_id",),
            summary=True,
        )
        self.repairs = Table(
            spark, f"{paths.state}/repairs", schemas.REPAIRS, BY_EVENT_DATE
        )
        self.silver = Table(spark, paths.silver, schemas.SILVER, BY_EVENT_DATE)
        self.hourly = Table(
            spark,
            f"{paths.gold}/region_hourly_metrics",
            schemas.HOURLY,
            BY_EVENT_DATE,
            summary=True,
        )
        self.daily = Table(
            spark,
            f"{paths.gold}/region_daily_summary",
            schemas.DAILY,
            BY_EVENT_DATE,
            summary=True,
        )
        self.daily_history = Table(
            spark,
            f"{paths.gold}/region_daily_history",
            schemas.DAILY_HISTORY,
            BY_EVENT_DATE,
            summary=True,
        )
        self.reports_folder = f"{paths.gold}/reports"
        self.log_folder = f"{paths.logs}/validation"
        self.journal = Journal(spark, f"{paths.state}/journal")
