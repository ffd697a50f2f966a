"""Data quality diagnostics that identify problems in the feed and who to notify."""
