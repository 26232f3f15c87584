"""Query entry points, each called as ``query(spark, data_dir)`` on a folder of input tables.

A query that wraps a job runs it in a new folder under ``spark.checkpoint.dir`` and returns the
stored output. Each module has a companion ``<module>_sql`` with the equivalent DuckDB SQL, which
the tests use as the reference implementation.
"""

from datetime import date, datetime, timezone

# Defaults for the queries' date arguments: the reporting date, the train/test split date (the
# first day of the test set), and the action export timestamp.
REF_DATE = date(2026, 6, 10)
TEST_START_DATE = date(2026, 5, 15)
EXPORT_TIME = datetime(2026, 6, 10, 18, tzinfo=timezone.utc)
