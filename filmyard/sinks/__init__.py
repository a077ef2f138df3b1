"""Table and export sinks with atomic, idempotent loads."""
