"""Expected rows for every job whose output can be specified exactly."""

from functools import cache
from importlib.resources import files

from tests.support.brute_force import ReferenceBuilds, ReferencePages, select_columns
from tests.support.compare import run_reference_query

# Jobs that share their expected output with a differently named SQL query or job.
JOB_ALIASES = {
    "checkpoint_advance": "advanced_checkpoints",
    "stream_archive_merge": "current_archive_rows",
    "stream_fetch_health": "fetch_health",
    "stream_month_progress": "month_progress",
    "stream_page_pairing": "page_pairing",
    "stream_race_entries": "race_entries",
}
TIME_DEPENDENT_COLUMNS = {
    "checkpoint_advance": ["saved_at"],
    "schedule_notices": ["footer"],
    "scheduled_run": ["run_at", "elapsed_min"],
}


@cache
def pages_of(data_dir: str) -> ReferencePages:
    return ReferencePages(data_dir)


@cache
def builds_of(data_dir: str) -> ReferenceBuilds:
    return ReferenceBuilds(pages_of(data_dir))


def get_expected_rows(job: str, data_dir: str) -> list[dict]:
    name = JOB_ALIASES.get(job, job)
    if name == "stream_race_discovery":
        races = pages_of(data_dir).race_worklist
        return [
            select_columns(race, "race_id", "file_month", "jcd", "hd", "rno")
            for race in races
        ]
    if files("wakeline.queries.sql").joinpath(f"{name}.sql").is_file():
        return run_reference_query(data_dir, name)
    return list(
        getattr(
            (
                pages_of(data_dir)
                if hasattr(ReferencePages, name)
                else builds_of(data_dir)
            ),
            name,
        )
    )
