"""Input tables for a data folder, and derived views shared across jobs."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.urls import DEFAULT_SITE
from wakeline.operators import payouts, repair, typed
from wakeline.operators.pages import with_route
from wakeline.schemas import ENTRY_COLUMNS, INPUT_TABLES
from wakeline.sources.files import Folder
from wakeline.sources.tables import create_literal_df

# Default codes and names of the 24 venues, used when the folder has no venue table.
STANDARD_VENUES = {
    "01": "桐生",
    "02": "戸田",
    "03": "江戸川",
    "04": "平和島",
    "05": "多摩川",
    "06": "浜名湖",
    "07": "蒲郡",
    "08": "常滑",
    "09": "津",
    "10": "三国",
    "11": "びわこ",
    "12": "住之江",
    "13": "尼崎",
    "14": "鳴門",
    "15": "丸亀",
    "16": "児島",
    "17": "宮島",
    "18": "徳山",
    "19": "下関",
    "20": "若松",
    "21": "芦屋",
    "22": "福岡",
    "23": "唐津",
    "24": "大村",
}
# Tables written by previous runs, which do not exist on a fresh installation.
HISTORY_TABLES = ("entry_archive", "checkpoint_saves", "partial_lines")
SITE_CONFIG_KEY = "spark.wakeline.site"


def get_configured_site(spark: SparkSession) -> str:
    """Return the configured scheme and host for page URLs."""
    return spark.conf.get(SITE_CONFIG_KEY, DEFAULT_SITE)


@dataclass(frozen=True)
class Inputs:
    """Reader for `<folder>/<table>.parquet` that always applies an explicit schema.

    A missing table raises an error unless it is listed in `optional`.
    """

    spark: SparkSession
    folder: str
    ignored: tuple[str, ...] = ()
    optional: tuple[str, ...] = ("venues",)

    @property
    def site(self) -> str:
        return get_configured_site(self.spark)

    def without(self, *names: str) -> "Inputs":
        """Return a copy that treats the given tables as empty."""
        return replace(self, ignored=(*self.ignored, *names))

    def with_optional_history(self) -> "Inputs":
        """Return a copy with optional history tables, to build and plan before the first run."""
        return replace(self, optional=(*self.optional, *HISTORY_TABLES))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(self.path(name))

    def _table_or(self, name: str, default_rows=()) -> DataFrame:
        folder = Folder(self.spark, self.folder)
        is_missing = folder.exists() and not folder.exists(f"{name}.parquet")
        if name in self.ignored or (name in self.optional and is_missing):
            return create_literal_df(self.spark, default_rows, INPUT_TABLES[name])
        return self.table(name)

    @cached_property
    def attempts(self) -> DataFrame:
        """All fetch attempts, with the page kind and keys parsed from each URL."""
        return with_route(self.table("race_pages"), self.site)

    @cached_property
    def venues(self) -> DataFrame:
        return self._table_or("venues", STANDARD_VENUES.items())

    @cached_property
    def archive(self) -> DataFrame:
        return self._table_or("entry_archive")

    @cached_property
    def clean_entries(self) -> DataFrame:
        """The latest archive row for each race and lane, with repairs applied."""
        return repair.get_latest_rows(self.archive).select("file_month", *ENTRY_COLUMNS)

    @cached_property
    def typed_entries(self) -> DataFrame:
        return typed.typed_entries(self.clean_entries)

    @cached_property
    def winning_combinations(self) -> DataFrame:
        return payouts.winning_combinations(repair.get_first_lane_rows(self.archive))

    @cached_property
    def saves(self) -> DataFrame:
        return self._table_or("checkpoint_saves")

    @cached_property
    def partial_lines(self) -> DataFrame:
        return self._table_or("partial_lines")

    @cached_property
    def runs(self) -> DataFrame:
        return self._table_or("collector_runs")
