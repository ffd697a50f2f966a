"""Deployment settings: storage paths, feed format and data quality thresholds."""

from __future__ import annotations

import re
import tomllib
from dataclasses import dataclass, fields

from towerlake.schemas import FEED_COLUMNS


@dataclass(frozen=True)
class Thresholds:
    """Data quality thresholds. All bounds are inclusive."""

    signal_strength_min: float = -120.0
    signal_strength_max: float = -30.0
    data_volume_min: float = 0.0
    max_rejected_fraction: float = 0.10
    anomaly_zscore_threshold: float = 3.0

    def __post_init__(self) -> None:
        if self.signal_strength_min > self.signal_strength_max:
            raise ValueError("signal_strength_min must not exceed signal_strength_max")
        if not 0 <= self.max_rejected_fraction <= 1:
            raise ValueError("max_rejected_fraction must lie between 0 and 1")
        if self.anomaly_zscore_threshold <= 0:
            raise ValueError("anomaly_zscore_threshold must be positive")


@dataclass(frozen=True)
class Feed:
    """The file name pattern (``{date}`` is YYYYMMDD) and required columns for uploads."""

    file_pattern: str = "network_metrics_{date}.csv"
    required_columns: tuple[str, ...] = FEED_COLUMNS

    def __post_init__(self) -> None:
        if self.file_pattern.count("{date}") != 1:
            raise ValueError("file_pattern must contain {date} exactly once")

    def file_name(self, run_date: str) -> str:
        """Return the upload file name for a run date."""
        return self.file_pattern.replace("{date}", run_date)

    @property
    def name_regex(self) -> str:
        """An unanchored file name regex, valid in Python and Spark, whose only capture group is the date."""
        prefix, suffix = self.file_pattern.split("{date}")
        return f"{re.escape(prefix)}([0-9]{{8}}){re.escape(suffix)}"


@dataclass(frozen=True)
class Paths:
    """Lake folders on any Hadoop-compatible file system. ``register`` is the tower master table, in Parquet."""

    landing: str
    bronze: str
    quarantine: str
    silver: str
    gold: str
    logs: str
    state: str
    streams: str
    register: str

    @classmethod
    def under(cls, root: str, **overrides: str) -> Paths:
        """Build the default paths under ``root``, with optional per-folder overrides."""
        return cls(
            **{field.name: f"{root}/{field.name}" for field in fields(cls)} | overrides
        )


@dataclass(frozen=True)
class Settings:
    """Job configuration, excluding the Spark session.

    ``tie_break`` sets the deduplication order for rows of an upload that share a key: columns are compared in
    order and the row with the greatest value is kept.

    ``late_rows_in_gold`` controls whether a daily run publishes late-arriving rows. When false, a date's metrics
    cover only that date's upload, so they do not change once published unless the date is repaired or refreshed.
    When true, every event date in the upload is recomputed from all of silver.
    """

    paths: Paths
    feed: Feed = Feed()
    thresholds: Thresholds = Thresholds()
    tie_break: tuple[str, ...] = (
        "data_volume_mb",
        "signal_strength",
        "is_volume_anomaly",
        "_source_file",
        "_ingested_at",
    )
    late_rows_in_gold: bool = False
    retries: int = 2
    retry_delay_seconds: float = 30.0

    def __post_init__(self) -> None:
        if sorted(self.tie_break) != sorted(Settings.tie_break):
            raise ValueError(
                f"tie_break must be an ordering of {', '.join(Settings.tie_break)}"
            )
        if self.retries < 0 or self.retry_delay_seconds < 0:
            raise ValueError("retries and retry_delay_seconds must not be negative")

    @classmethod
    def from_toml(cls, path: str) -> Settings:
        """Load settings from a TOML file. Only ``paths.root`` is required; unknown keys raise an error."""
        with open(path, "rb") as file:
            config = tomllib.load(file)
        return cls(
            paths=Paths.under(**config.pop("paths")),
            feed=Feed(**_lists_as_tuples(config.pop("feed", {}))),
            thresholds=Thresholds(**config.pop("thresholds", {})),
            **_lists_as_tuples(config),
        )


def _lists_as_tuples(section: dict) -> dict:
    return {
        key: tuple(value) if isinstance(value, list) else value
        for key, value in section.items()
    }
