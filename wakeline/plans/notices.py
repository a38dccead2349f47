"""Write scheduler notices to an outbox table for downstream consumers to send."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql.functions import col, current_timestamp, when

from wakeline.functions import times
from wakeline.sources.tables import Table, create_literal_df

log = logging.getLogger(__name__)

# Rough estimates of races per month, reported in all-done notices alongside the actual count.
ESTIMATE_AFTER_WORK = 1_500
ESTIMATE_WHEN_IDLE = 288

_NOTICE_FIELDS_DDL = (
    "notice_no int, kind string, target_month string, remaining_months int, total_months int, "
    "estimated_races bigint, stored_races bigint"
)
NOTICE_SCHEMA = f"{_NOTICE_FIELDS_DDL}, footer string"


class NoticeWriter:
    """Appends sequentially numbered notices to a table."""

    def __init__(self, table: Table):
        self.table = table

    def starting(self, remaining_by_month: Mapping[str, int]) -> None:
        """Write a start notice per month with the count of open months, including that month."""
        self._issue(
            [
                ("start", month, n, None, None, None)
                for month, n in remaining_by_month.items()
            ]
        )

    def all_done(self, total_months: int, stored_races: int, after_work: bool) -> None:
        estimate = total_months * (
            ESTIMATE_AFTER_WORK if after_work else ESTIMATE_WHEN_IDLE
        )
        self._issue([("all_done", None, 0, total_months, estimate, stored_races)])
        log.info("all %d months are collected: %d races", total_months, stored_races)

    def _issue(self, notices: Sequence[tuple]) -> None:
        next_notice_no = self.table.read().count() + 1
        rows = [
            (notice_no, *notice)
            for notice_no, notice in enumerate(notices, next_notice_no)
        ]
        month = col("target_month")
        formatted_cols = {
            "target_month": when(month.isNotNull(), times.format_month_title(month)),
            "footer": times.format_local_minute(current_timestamp()),
        }
        new_notices = create_literal_df(
            self.table.spark, rows, _NOTICE_FIELDS_DDL
        ).withColumns(formatted_cols)
        self.table.append(new_notices.coalesce(1))
