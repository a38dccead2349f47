"""Jobs that monitor collector runs and fetches."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.inputs import Inputs
from wakeline.operators import fetch_log, run_log
from wakeline.operators.summaries import month_summary
from wakeline.queries.output import output_folder
from wakeline.sources.tables import Table


def run_log_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append each run's start and end records to the run log, skipping existing records."""
    inputs = Inputs(spark, data_dir)
    records = run_log.run_records(inputs.runs, month_summary(inputs.archive))
    table = Table(
        spark, f"{output_folder(spark, output, 'run-log')}/run_log", records.schema
    )
    table.append(records.join(table.read(), ["run_id", "step"], "left_anti"))
    return table.read()


def run_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted completion and error notice fields for finished runs."""
    inputs = Inputs(spark, data_dir)
    return run_log.run_notices(inputs.runs, month_summary(inputs.archive))


def run_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's fetch count, throughput, throttling and overrun."""
    inputs = Inputs(spark, data_dir)
    return fetch_log.run_throughput(inputs.runs, inputs.attempts)


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize request outcomes by day and page type."""
    return fetch_log.fetch_outcomes(Inputs(spark, data_dir).attempts)


def retry_wait_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether collectors waited the required backoff delay before each retry."""
    return fetch_log.retry_waits(Inputs(spark, data_dir).attempts)


def session_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether collectors paused between requests and renewed their sessions on time."""
    inputs = Inputs(spark, data_dir)
    return fetch_log.audit_sessions(inputs.attempts, inputs.site)


def hot_urls_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs that account for at least 1% of all requests, using bounded memory."""
    return fetch_log.hot_urls(Inputs(spark, data_dir).attempts)
