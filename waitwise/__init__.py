"""waitwise: queue wait-time analytics on Spark.

Ingests raw poll files, recovered exports, a cleaned archive and live JSON
snapshots of theme-park ride waits; cleans them against an operating
calendar; resolves ride names; deduplicates; loads them incrementally into a
fact table; and computes time-zone-aware profiles, heatmaps, crowd calendars
and live status for every park in one Spark job.

Every public function maps DataFrames to DataFrames, so callers compose them
with ``DataFrame.transform`` and Catalyst plans the whole chain at once.
"""

HOME_PARK_ID = 319
HOME_PARK_NAME = "Mundo Carambola"
HOME_ZONE = "America/Sao_Paulo"
# The cleaning jobs shift UTC stamps by a constant offset instead of zone rules.
FIXED_OFFSET_HOURS = -3

FACT_COLUMNS = [
    "park_id", "park_name", "land", "ride_id", "ride_name",
    "wait_time", "is_open", "timestamp_utc", "timezone",
]
ARCHIVE_COLUMNS = ["id", "name", "is_open", "wait_time", "data_local", "hora_local"]
