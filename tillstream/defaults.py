"""Default job settings; most can be overridden by a keyword argument."""

from datetime import UTC, date, datetime, timedelta

# Default as-of timestamp for snapshot and retention reports.
AS_OF = datetime(2026, 5, 8, 12, tzinfo=UTC)

RAW_RETENTION = timedelta(days=90)
METRIC_RETENTION = timedelta(days=15)

# How long to retain replaced files, so that readers that have already listed them can finish.
READER_GRACE_PERIOD = timedelta(hours=1)

# Number of key hash buckets per live table. Must not change for an existing table.
KEY_BUCKETS = 8

# Session timeout: inactivity longer than this ends a visit.
VISIT_GAP = timedelta(minutes=30)

# Exclusive end dates for model training data.
TRAINING_CUTOFF = date(2026, 4, 1)
FORECAST_START = date(2026, 4, 17)
