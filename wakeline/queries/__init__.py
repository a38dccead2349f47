"""Job entry points. Each takes a Spark session and a data directory and returns its result.

Jobs that write data also take `output`, a directory that must not contain earlier results. If it
is omitted, the job uses a new directory under `spark.checkpoint.dir`.
"""

# Default last month of the calendar, used when a job is not given one.
CURRENT_MONTH = "2026-12"
