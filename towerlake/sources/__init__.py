"""I/O for the landing zone, lake tables, reports, logs and scratch storage."""
