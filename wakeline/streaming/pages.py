"""Live tables built from incoming fetch attempts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, max_by, struct, when

from wakeline.functions import times, urls
from wakeline.operators import discovery, fetch_log
from wakeline.operators.entries import assemble_entries, read_races
from wakeline.operators.ordering import make_keep_latest_rule
from wakeline.operators.pages import PAGE_VERSION, filter_successful_fetches, with_route
from wakeline.schemas import ENTRY_COLUMNS, INPUT_TABLES
from wakeline.sources.tables import create_literal_df
from wakeline.streaming.live_table import LiveTable

_PAGE_TYPES = ("card", "result")


class RaceEntries(LiveTable):
    """Race entries (six rows per race), inserted on a race's first page and updated by newer ones.

    The parsed card and result are each stored with their source page version, so they are updated
    independently and no page is retained or parsed twice. A partially parsed version never
    replaces a fully parsed one from another batch.
    """

    source = "race_pages"

    def __init__(self, spark: SparkSession, root: str, venues: DataFrame):
        super().__init__(spark, root)
        self.venues = venues
        schema = self._races_in(
            create_literal_df(spark, [], INPUT_TABLES[self.source])
        ).schema
        self.races = self._log("races", schema.toNullable().toDDL(), self._newest)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.races.add(self._races_in(batch_df), batch_id)

    def read(self) -> DataFrame:
        return assemble_entries(self.races.read(), self.venues).select(*ENTRY_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return races whose current card or result could not be fully parsed, with the error."""
        error = coalesce(*(f"{page_type}.error" for page_type in _PAGE_TYPES)).alias(
            "error"
        )
        return self.races.read().select("race_id", error).dropna()

    def _races_in(self, batch_df: DataFrame) -> DataFrame:
        return read_races(with_route(batch_df, self.site))

    @staticmethod
    def _newest(races_df: DataFrame) -> DataFrame:
        def select_preferred_version(page_type: str) -> Column:
            rank = struct(isnull(f"{page_type}.error"), f"{page_type}.version")
            return max_by(page_type, when(col(page_type).isNotNull(), rank)).alias(
                page_type
            )

        return races_df.groupBy("race_id").agg(
            *map(select_preferred_version, _PAGE_TYPES)
        )


class RaceDiscovery(LiveTable):
    """Discovered races. A newer version of an index or result list can add or remove races."""

    source = "race_pages"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        keep_latest = make_keep_latest_rule(["url"], *PAGE_VERSION)
        self.listings = self._log("listings", discovery.LISTING_SCHEMA, keep_latest)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.listings.add(
            discovery.parse_listing_pages(with_route(batch_df, self.site)), batch_id
        )

    def read(self) -> DataFrame:
        races_df = discovery.listed_races(self.listings.read())
        return races_df.select("race_id", "file_month", "jcd", "hd", "rno")


class PagePairing(LiveTable):
    """Tracks which races are missing a card or result, and the delay between the two fetches."""

    source = "race_pages"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.pairing = self._log(
            "pairing",
            "race_id string, status string, card_at timestamp, result_at timestamp, "
            "wait_seconds double",
            self._earliest,
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        def get_fetch_time(kind: str) -> Column:
            return when(col("kind") == kind, col("fetched_at"))

        fetches_df = filter_successful_fetches(
            with_route(batch_df, self.site), urls.CARD, urls.RESULT
        ).select(
            "race_id",
            get_fetch_time(urls.CARD).alias("card_at"),
            get_fetch_time(urls.RESULT).alias("result_at"),
        )
        self.pairing.add(self._earliest(fetches_df), batch_id)

    def read(self) -> DataFrame:
        return self.pairing.read()

    @staticmethod
    def _earliest(fetches_df: DataFrame) -> DataFrame:
        card_at = F.min("card_at")
        result_at = F.min("result_at")
        status = when(result_at.isNull(), "card_only").when(
            card_at.isNull(), "result_only"
        )
        return fetches_df.groupBy("race_id").agg(
            status.otherwise("paired").alias("status"),
            card_at.alias("card_at"),
            result_at.alias("result_at"),
            times.seconds_between(card_at, result_at).alias("wait_seconds"),
        )


class FetchHealth(LiveTable):
    """Attempt, throttling and failure counts per collector and hour.

    Counts are recomputed rather than incremented. The hours affected by a batch are reaggregated
    from a narrow log of attempts, with duplicate or replayed attempts counted once.
    """

    source = "race_pages"
    unread = ("url", "html")
    _HOUR = ["collector_id", "hour_start"]

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        key_ddl = "collector_id bigint, hour_start timestamp"
        counts_ddl = "attempts bigint, ok bigint, not_found bigint, throttled bigint, failed bigint"
        attempt_ddl = f"day date, page_id bigint, {key_ddl}, outcome string"
        self.log = self._log("log", attempt_ddl, resolve=lambda df: df)
        self.health = self._log(
            "health",
            f"{key_ddl}, {counts_ddl}, batch_id bigint",
            make_keep_latest_rule(self._HOUR, "batch_id"),
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        attempts_df = fetch_log.hourly_attempts(batch_df).withColumn(
            "day", times.utc_date("hour_start")
        )
        self.log.add(attempts_df, batch_id)
        days = [day for (day,) in attempts_df.select("day").distinct().collect()]
        hour_keys_df = attempts_df.select(self._HOUR).distinct()
        affected_df = self.log.read(col("day").isin(days)).join(
            hour_keys_df, self._HOUR, "left_semi"
        )
        health_df = fetch_log.hourly_health(affected_df).withColumn(
            "batch_id", lit(batch_id)
        )
        self.health.add(health_df, batch_id)

    def read(self) -> DataFrame:
        return self.health.read().drop("batch_id")
