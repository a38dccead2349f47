"""Jobs that route, decode, parse and audit fetched pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wakeline.inputs import Inputs
from wakeline.operators import (
    decoding,
    entries,
    extraction,
    page_audits,
    pages,
    table_cells,
)
from wakeline.queries.output import output_folder, write_by_race_month
from wakeline.sources.tables import write_table


def _write_entries(rows: DataFrame, folder: str, name: str = "entries") -> DataFrame:
    """Write entries. Partially parsed races keep their data and are listed in `quarantine`."""
    stored_df = write_by_race_month(rows, f"{folder}/{name}")
    write_table(entries.failed_races(stored_df), f"{folder}/quarantine")
    return stored_df.drop("error")


def race_entries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write six entry rows per race from cards and results, partitioned by year and month."""
    inputs = Inputs(spark, data_dir)
    folder = output_folder(spark, output, "race-entries")
    entries_df = entries.race_entries(inputs.attempts, inputs.venues)
    return _write_entries(entries_df, folder)


def race_entries_typed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write typed race entries, with false and late start flags and signed temperatures."""
    inputs = Inputs(spark, data_dir)
    folder = output_folder(spark, output, "race-entries-typed")
    entries_df = entries.typed_race_entries(inputs.attempts, inputs.venues)
    return _write_entries(entries_df, folder, "typed_entries")


def response_entries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write six entry rows per race directly from raw response bytes."""
    inputs = Inputs(spark, data_dir)
    folder = output_folder(spark, output, "response-entries")
    decoded_df = decoding.decode_responses(inputs.table("raw_responses"))
    attempts_df = pages.with_route(decoding.to_fetch_attempts(decoded_df), inputs.site)
    return _write_entries(entries.race_entries(attempts_df, inputs.venues), folder)


def page_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page kind, venue, day and race number of each requested URL."""
    inputs = Inputs(spark, data_dir)
    return pages.with_route(
        inputs.table("race_pages").select("url").distinct(), inputs.site
    )


def current_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate fetch attempts to the latest page per URL and write the result."""
    folder = output_folder(spark, output, "current-pages")
    return write_table(
        pages.current_pages(Inputs(spark, data_dir).attempts), f"{folder}/pages"
    )


def decode_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode response bytes into page text.

    A single pass writes decoded pages to the `outcome=decoded` partition and quarantines the
    remaining responses, with their raw bytes, in `outcome=undecodable`.
    """
    path = f"{output_folder(spark, output, 'decode-responses')}/responses"
    responses_df = (
        Inputs(spark, data_dir).table("raw_responses").dropDuplicates(["response_id"])
    )
    decoded_df = decoding.decode_responses(responses_df)
    outcome = when(col("encoding").isNull(), "undecodable").otherwise("decoded")
    decoded_df.withColumn("outcome", outcome).write.parquet(path, partitionBy="outcome")
    stored_df = spark.read.schema(decoded_df.schema).parquet(path)
    return stored_df.select("response_id", "url", "encoding", "html")


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the links from the latest version of each page, in document order."""
    return pages.page_links(Inputs(spark, data_dir).attempts)


def page_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the position and text of each table cell on race cards and result pages."""
    return table_cells.page_table_cells(Inputs(spark, data_dir).attempts)


def race_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the racer, motor and boat for each lane of each race card."""
    return extraction.race_card(Inputs(spark, data_dir).attempts)


def card_form_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the form figures from race cards as numeric columns."""
    return extraction.card_form_figures(Inputs(spark, data_dir).attempts)


def race_finish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract finishing positions and times."""
    return extraction.race_finish(Inputs(spark, data_dir).attempts)


def race_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract start courses and start timings."""
    return extraction.race_start(Inputs(spark, data_dir).attempts)


def race_payouts_long(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all payouts from result pages in long format, including dead heats."""
    payouts_df = extraction.race_payouts_long(Inputs(spark, data_dir).attempts)
    return write_table(
        payouts_df, f"{output_folder(spark, output, 'race-payouts')}/payouts"
    )


def race_payouts_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's payouts in wide format, as the 14 payout columns."""
    return extraction.race_payouts_wide(Inputs(spark, data_dir).attempts)


def race_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the weather, water conditions and winning move of each race."""
    return extraction.race_conditions(Inputs(spark, data_dir).attempts)


def page_layout_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check pages for layout changes and truncated downloads, and write the findings."""
    issues_df = page_audits.layout_issues(Inputs(spark, data_dir).attempts)
    return write_table(
        issues_df, f"{output_folder(spark, output, 'layout-audit')}/findings"
    )


def parse_error_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse status, error and output for each section of each page."""
    return page_audits.section_outcomes(Inputs(spark, data_dir).attempts)


def result_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes in positions and times between successive versions of a result page."""
    return page_audits.result_revisions(Inputs(spark, data_dir).attempts)
