"""Fixed run timestamps that make the predefined queries reproducible."""

from datetime import UTC, datetime

RUN_TIME = datetime(2025, 4, 1, 6, tzinfo=UTC)

# Timestamp of the first run in queries that show how storage changes across runs.
EARLIER_RUN_TIME = datetime(2025, 3, 1, 6, tzinfo=UTC)
