"""Rejection notices for uploads, used in run error messages and stored in a table for on-call engineers."""

import hashlib
import logging
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from towerlake.schemas import NOTICES
from towerlake.sources.journal import State
from towerlake.sources.lake import Lake

log = logging.getLogger(__name__)

MISNAMED = "misnamed"
_ARROW_SCHEMA = to_arrow_schema(NOTICES)


@dataclass(frozen=True)
class FileRejection:
    """A rejected file. Only the optional fields relevant to its cause are set."""

    file_name: str
    cause: str
    run_date: date | None = None
    missing_columns: str | None = None
    total_rows: int | None = None
    rejected_rows: int | None = None
    threshold: float | None = None

    @property
    def message(self) -> str:
        match self.cause:
            case State.EMPTY:
                return f"{self.file_name} is empty"
            case State.SCHEMA_FAILED:
                return f"{self.file_name} is missing required columns: {self.missing_columns}"
            case State.GATE_FAILED:
                counts = f"{self.rejected_rows} of {self.total_rows} rows rejected"
                return f"{self.file_name} has {counts}, over the limit of {100 * self.threshold:g}%"
        return f"{self.file_name} does not follow the naming convention"


def update_notices(
    lake: Lake,
    rejections: Collection[FileRejection],
    accepted_dates: Iterable[str] = (),
) -> None:
    """Upsert one notice per rejected file, and delete the notices for the run dates in ``accepted_dates``.

    Failures are logged rather than raised so that they do not mask the rejections.
    """
    try:
        notices = [
            asdict(rejection)
            | {
                "message": rejection.message,
                "notice_id": _make_notice_id(rejection.file_name),
            }
            for rejection in rejections
        ]
        resolved_ids = {
            _make_notice_id(lake.settings.feed.file_name(day)) for day in accepted_dates
        }.intersection(lake.notices.partitions())
        if notices or resolved_ids:
            lake.notices.replace(
                lake.spark.createDataFrame(
                    pa.Table.from_pylist(notices, _ARROW_SCHEMA)
                ),
                resolved_ids,
            )
    except Exception:
        log.exception(
            "These notices could not be stored: %s",
            "; ".join(rejection.message for rejection in rejections),
        )


def record_misnamed_files(lake: Lake, hidden_too: bool = False) -> None:
    """Add any missing notices for misnamed files in the landing folder, since no run will ingest them."""
    existing_ids = set(lake.notices.partitions())
    update_notices(
        lake,
        [
            FileRejection(name, MISNAMED)
            for name in lake.landing.misnamed(hidden_too)
            if _make_notice_id(name) not in existing_ids
        ],
    )


def _make_notice_id(file_name: str) -> str:
    return hashlib.sha256(file_name.encode()).hexdigest()[:32]
