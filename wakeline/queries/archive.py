"""Jobs on the monthly archive: repair, type casting, validation, exports and upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from wakeline.functions import keys
from wakeline.inputs import Inputs
from wakeline.operators import repair, summaries, typed, validation
from wakeline.operators.calendar import FIRST_MONTH
from wakeline.operators.entries import failed_races, race_entries
from wakeline.plans.upsert import entry_table, upsert_races, with_actions
from wakeline.plans.year_build import export_archive_years
from wakeline.queries import CURRENT_MONTH
from wakeline.queries.output import output_folder, report, write_by_race_month
from wakeline.schemas import ENTRY_COLUMNS
from wakeline.sources.csv_files import CsvFiles
from wakeline.sources.scratch import materialize
from wakeline.sources.tables import write_table


def archive_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one repaired row per race and lane, partitioned by month; quarantine invalid rows."""
    inputs = Inputs(spark, data_dir)
    output_dir = output_folder(spark, output, "archive-repair")
    write_table(repair.find_invalid_rows(inputs.archive), f"{output_dir}/quarantine")
    return write_table(inputs.clean_entries, f"{output_dir}/entries", "file_month")


def entries_typed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the clean entries with typed columns, partitioned by year and month."""
    output_dir = output_folder(spark, output, "entries-typed")
    return write_by_race_month(
        Inputs(spark, data_dir).typed_entries, f"{output_dir}/typed_entries"
    )


def archive_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each archived race's rule violations, and report the count per rule."""
    inputs = Inputs(spark, data_dir)
    output_dir = output_folder(spark, output, "archive-validation")
    violations = validation.find_rule_violations(inputs.archive, inputs.venues)
    findings = write_table(violations, f"{output_dir}/findings")
    report(
        findings.groupBy("rule").agg(count("*").alias("races")),
        f"{output_dir}/rule_counts",
    )
    return findings


def month_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the clean entries as monthly CSV files, then read back and return their records."""
    files = CsvFiles(
        spark, f"{output_folder(spark, output, 'month-export')}/months", "file_month"
    )
    files.write(Inputs(spark, data_dir).clean_entries)
    return files.read_records()


def year_union_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    current_month: str = CURRENT_MONTH,
) -> DataFrame:
    """Export complete years as CSV files, and report the missing months of incomplete years."""
    files = CsvFiles(
        spark, f"{output_folder(spark, output, 'year-export')}/years", "file_year"
    )
    years = range(int(FIRST_MONTH[:4]), int(current_month[:4]) + 1)
    return export_archive_years(Inputs(spark, data_dir).archive, files, years)


def archive_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the clean entries, upsert the races from the landed pages, and return the result.

    A race whose pages cannot be fully read keeps its existing rows and is listed in `quarantine`.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = output_folder(spark, output, "archive-upsert")
    table = entry_table(spark, f"{output_dir}/entries")
    table.create(inputs.clean_entries.withColumns(keys.year_month_partitions()))
    landed_entries = materialize(
        race_entries(inputs.attempts, inputs.venues), "landed-races"
    )
    write_table(failed_races(landed_entries), f"{output_dir}/quarantine")
    actions = upsert_races(table, landed_entries.where("error IS NULL").drop("error"))
    return with_actions(table.read(), actions).select("action", *ENTRY_COLUMNS)


def race_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each race as one nested record."""
    documents = typed.race_documents(Inputs(spark, data_dir).typed_entries)
    return write_table(
        documents, f"{output_folder(spark, output, 'race-documents')}/races"
    )


def archive_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per winning combination of each archived race."""
    return Inputs(spark, data_dir).winning_combinations


def payout_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived winning combinations that contradict the finishing order."""
    return validation.find_payout_mismatches(Inputs(spark, data_dir).clean_entries)


def race_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find race numbers missing from archived meetings, as candidates for refetching."""
    return validation.race_number_gaps(
        repair.filter_valid_rows(Inputs(spark, data_dir).archive)
    )


def month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the races and rows in each archived month file."""
    return summaries.month_summary(Inputs(spark, data_dir).archive)


def distinct_counts_approx(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monthly cardinality sketches, and estimate distinct races and racers from them alone."""
    sketches = summaries.month_sketches(Inputs(spark, data_dir).archive)
    output_dir = output_folder(spark, output, "distinct-counts")
    return summaries.distinct_counts(
        write_table(sketches, f"{output_dir}/month_sketches")
    )
