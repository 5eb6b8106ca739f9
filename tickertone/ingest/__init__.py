"""Ingest landed feeds into the warehouse. Every load is idempotent and safe to restart."""

# The job runs every eight hours, and each run covers the period since the previous one.
RUN_HOURS = 8
