"""Build year files from a range of newly built months or from archived months."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wakeline.inputs import Inputs
from wakeline.operators import repair
from wakeline.operators.calendar import month_name, month_range
from wakeline.operators.summaries import file_year
from wakeline.plans.day_scan import DayScan
from wakeline.plans.month_build import build_months, months_with_cached_list
from wakeline.plans.store import Store
from wakeline.sources.csv_files import CsvFiles, count_races_and_rows
from wakeline.sources.tables import create_literal_df

COMPLETE = "complete"
INCOMPLETE = "incomplete"
SKIPPED = "skipped"


@dataclass(frozen=True)
class RangeReport:
    """Result of building a month range. An incomplete range is normal; only failures raise."""

    statuses: dict[str, str]
    year_written: bool

    @property
    def complete(self) -> bool:
        return all(status == COMPLETE for status in self.statuses.values())


def select_months(
    year: int,
    month: int | None = None,
    start_month: int | None = None,
    end_month: int | None = None,
) -> list[str]:
    """Return a single month of the year if given, otherwise an inclusive range of its months."""
    if month is not None:
        return [month_name(year, month)]
    if start_month is None or end_month is None:
        raise ValueError("give a month, or both the start month and the end month")
    if start_month > end_month:
        raise ValueError("the start month lies after the end month")
    return month_range(month_name(year, start_month), month_name(year, end_month))


def build_year(
    inputs: Inputs,
    store: Store,
    year: int,
    month: int | None = None,
    start_month: int | None = None,
    end_month: int | None = None,
    **options,
) -> RangeReport:
    """Build the selected months of a year, forwarding `options` to `build_ranges`."""
    months = select_months(year, month, start_month, end_month)
    return build_ranges(inputs, store, [months], **options)[0]


def build_ranges(
    inputs: Inputs,
    store: Store,
    ranges: Sequence[Sequence[str]],
    scan: DayScan | None = None,
    **options,
) -> list[RangeReport]:
    """Build month ranges, each in a different year, forwarding `options` to `build_months`.

    A range stops at the first month with no meetings. A multi-month range is also written as a
    year file if every month is complete and at least one has rows.
    """
    requested = [month for months in ranges for month in months]
    cached = (
        months_with_cached_list(inputs, store, requested)
        if options.get("resume")
        else set()
    )
    scan = scan or DayScan(inputs.attempts, set(requested) - cached)
    to_build = []
    for months in ranges:
        for month in months:
            to_build.append(month)
            if month not in cached and month not in scan.months_with_meetings:
                break
    results = {
        r.file_month: r
        for r in build_months(inputs, store, to_build, scan=scan, **options)
    }
    statuses = {
        month: COMPLETE if r.complete else INCOMPLETE for month, r in results.items()
    }

    reports, to_export = [], []
    for months in ranges:
        is_complete_range = len(months) > 1 and all(
            statuses.get(month) == COMPLETE for month in months
        )
        should_export = is_complete_range and any(
            results[month].rows for month in months
        )
        reports.append(
            RangeReport({m: statuses.get(m, SKIPPED) for m in months}, should_export)
        )
        to_export += months if should_export else []
    if to_export:
        store.export(store.progress(to_export), store.year_files)
    return reports


def export_archive_years(
    archive: DataFrame, files: CsvFiles, years: Sequence[int]
) -> DataFrame:
    """Export each year with all twelve months archived, and report coverage for every year.

    Rows are deduplicated within each month, so a race filed in two months appears twice.
    """
    stored_months = repair.filter_valid_rows(archive).select("file_month").distinct()
    present_months = {month for (month,) in stored_months.collect()}
    missing_by_year = {
        str(year): [
            f"{m:02d}"
            for m in range(1, 13)
            if month_name(year, m) not in present_months
        ]
        for year in years
    }
    complete_years = [year for year, months in missing_by_year.items() if not months]

    def get_year_rows(selected_years: Sequence[str]) -> DataFrame:
        month_filter = col("file_month").isin(
            [month for month in present_months if month[:4] in selected_years]
        )
        rows = repair.get_latest_rows(
            archive.where(month_filter), ("file_month", *repair.ENTRY_KEY)
        )
        return rows.select("*", file_year())

    files.write(get_year_rows(complete_years))
    unwritten_rows = get_year_rows(
        [year for year in missing_by_year if year not in complete_years]
    )
    counts = files.counts(complete_years).unionByName(
        count_races_and_rows(unwritten_rows, "file_year")
    )
    coverage = create_literal_df(
        archive.sparkSession,
        [
            (year, 12 - len(months), "|".join(months))
            for year, months in missing_by_year.items()
        ],
        "file_year string, months_present int, missing_months string",
    )
    return (
        coverage.join(counts, "file_year", "left")
        .select(*coverage.columns, "row_count", "race_count")
        .fillna(0)
        .withColumn("file_year", col("file_year").cast("int"))
        .withColumn("written", col("months_present") == 12)
    )
