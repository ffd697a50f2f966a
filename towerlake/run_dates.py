"""Helpers for run dates, the YYYYMMDD strings that identify uploads and runs."""

import re
from datetime import date, timedelta


def to_date(run_date: str) -> date:
    """Parse a run date. Raises ``ValueError`` unless it is a valid YYYYMMDD date."""
    if not re.fullmatch("[0-9]{8}", run_date):
        raise ValueError(f"a run date is written YYYYMMDD, not {run_date!r}")
    return date.fromisoformat(run_date)


def is_run_date(text: str) -> bool:
    """Return whether ``text`` is a valid YYYYMMDD date."""
    try:
        to_date(text)
    except ValueError:
        return False
    return True


def to_event_date(run_date: str) -> str:
    """Convert a run date to YYYY-MM-DD, the format of silver and gold partition values."""
    return to_date(run_date).isoformat()


def from_event_date(event_date: str) -> str:
    """Convert a YYYY-MM-DD event date to a run date."""
    return event_date.replace("-", "")


def between(first: str, last: str) -> list[str]:
    """Return all run dates from ``first`` to ``last``, inclusive."""
    start, end = to_date(first), to_date(last)
    if end < start:
        raise ValueError(f"the last run date {last} lies before the first, {first}")
    return [
        from_event_date(str(start + timedelta(offset)))
        for offset in range((end - start).days + 1)
    ]
