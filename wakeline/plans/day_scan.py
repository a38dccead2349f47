"""Parse daily index and result list pages once, and reuse them for month-level queries."""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wakeline.functions import keys, urls
from wakeline.operators import discovery
from wakeline.operators.pages import filter_by_months, filter_successful_fetches
from wakeline.sources.scratch import materialize


def _collect_distinct_months(df: DataFrame) -> list[str]:
    return sorted(
        month for (month,) in df.select(keys.format_month("hd")).distinct().collect()
    )


def indexed_months(attempts: DataFrame) -> list[str]:
    """Return the months with a successfully fetched daily index, without parsing any pages."""
    return _collect_distinct_months(filter_successful_fetches(attempts, urls.INDEX))


class DayScan:
    """Lazily scan the listing pages for the given months, or for all months by default."""

    def __init__(self, attempts: DataFrame, months: Collection[str] | None = None):
        self._attempts = (
            attempts if months is None else filter_by_months(attempts, months)
        )

    @cached_property
    def listings(self) -> DataFrame:
        return materialize(discovery.parse_listing_pages(self._attempts), "listings")

    @cached_property
    def indexed_months(self) -> list[str]:
        return _collect_distinct_months(self.listings.where(col("kind") == urls.INDEX))

    @cached_property
    def months_with_meetings(self) -> list[str]:
        return _collect_distinct_months(
            discovery.month_meetings(self.listings).where("in_month")
        )

    def worklist(self, months: Collection[str]) -> DataFrame:
        races = discovery.race_worklist(filter_by_months(self.listings, months))
        return races.select("file_month", "race_id", "work_no", "batch_no")
