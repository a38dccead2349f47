"""Factories for input table rows, DataFrames and test data directories."""

import json
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import site
from wakeline.operators.pages import with_route
from wakeline.schemas import ENTRY_COLUMNS, INPUT_TABLES

START_TIME = datetime(2026, 3, 1, tzinfo=UTC)
CSV_HEADER = ",".join(ENTRY_COLUMNS)

# Start above the IDs in the sample tables to avoid collisions.
_ids = count(10**9)
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def make_fetch_row(
    url: str,
    html: str | None,
    seconds: float = 0,
    status: int | None = 200,
    **overrides,
) -> dict:
    response = {
        "url": url,
        "html": html,
        "fetched_at": timestamp_at(seconds),
        "http_status": status,
    }
    return (
        {"page_id": next(_ids), "attempt": 1, "collector_id": 900}
        | response
        | overrides
    )


def make_meeting_pages(jcd: str, hd: str, races: int) -> list[dict]:
    """Build fetch rows for a meeting: day index, result list, and each race's card and result."""
    race_numbers = range(1, races + 1)
    result_urls = [site.result_url(jcd, hd, rno) for rno in race_numbers]
    return [
        make_fetch_row(site.index_url(hd), site.render_links(site.list_url(jcd, hd))),
        make_fetch_row(site.list_url(jcd, hd), site.render_links(*result_urls)),
        *(
            make_fetch_row(site.card_url(jcd, hd, rno), site.render_card())
            for rno in race_numbers
        ),
        *(make_fetch_row(url, site.render_result()) for url in result_urls),
    ]


def make_response_row(url: str, body: bytes | None) -> dict:
    return {
        "response_id": next(_ids),
        "url": url,
        "body": body,
        "fetched_at": START_TIME,
    }


def make_archive_row(
    race_id: str | None, waku: str | None, seconds: float = 0, **overrides
) -> dict:
    metadata = {
        "row_id": next(_ids),
        "file_month": "2023-02",
        "saved_at": timestamp_at(seconds),
    }
    return metadata | {"race_id": race_id, "waku": waku} | overrides


def make_csv_line(race_id: str, waku: str, **fields: str) -> str:
    fields |= {"race_id": race_id, "waku": waku}
    return ",".join(fields.get(column, "") for column in ENTRY_COLUMNS)


def make_partial_file_rows(month: str, *lines: str | None) -> list[dict]:
    metadata = {"file_id": next(_ids), "collector_id": 900, "file_month": month}
    return [
        metadata | {"line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, 1)
    ]


def make_checkpoint_json(done_items: list, all_races: list | None = None) -> str:
    race_lists = {"done_items": done_items} | (
        {} if all_races is None else {"all_races": all_races}
    )
    return json.dumps({"saved_at": "2026-03-01T09:00:00"} | race_lists, indent=2)


def save(collector_id: int, month: str, body: str | None, seconds: float = 0) -> dict:
    checkpoint_key = {"collector_id": collector_id, "file_month": month}
    return {
        "save_id": next(_ids),
        "written_at": timestamp_at(seconds),
        "body": body,
    } | checkpoint_key


def run(
    month: str,
    start_seconds: float,
    end_seconds: float | None,
    exit_code: int | None,
    **overrides,
) -> dict:
    timestamps = {
        "started_at": timestamp_at(start_seconds),
        "ended_at": None if end_seconds is None else timestamp_at(end_seconds),
    }
    metadata = {"run_id": next(_ids), "collector_id": 900, "file_month": month}
    return metadata | timestamps | {"exit_code": exit_code} | overrides


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    columns = (column.split() for column in INPUT_TABLES[table].split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    return pa.Table.from_pylist(rows, schema)


def make_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def attempts(spark: SparkSession, *fetch_rows: dict) -> DataFrame:
    return with_route(make_df(spark, "race_pages", list(fetch_rows)))


def write_inputs(
    data_dir: Path, sample_dir: str | None = None, **tables: list[dict]
) -> str:
    """Write all input tables as Parquet, appending the given rows to any from `sample_dir`."""
    data_dir.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        sample_rows = (
            pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()
            if sample_dir
            else []
        )
        arrow_table = make_arrow_table(table, sample_rows + tables.get(table, []))
        pq.write_table(arrow_table, data_dir / f"{table}.parquet")
    return str(data_dir)
