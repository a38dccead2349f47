"""Parse the raw lines of partial CSV files left by interrupted runs.

Spark's CSV parser silently repairs malformed quoting, so it would accept truncated lines. Lines
are therefore validated and split using a strict CSV grammar.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

from wakeline.functions.text import strip_byte_order_mark
from wakeline.operators.ordering import bucket_of
from wakeline.operators.repair import invalid_key_reason, repair_values
from wakeline.schemas import ENTRY_COLUMNS

LINE_COLUMNS = ["file_id", "line_no", "file_month"]

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
# Matches a field in an already validated line; group 1 is its content without the outer quotes.
_FIELD_CONTENT_PATTERN = r'"?((?<=")(?:[^"]++|"")*+|[^",]*+)"?'


def validate_lines(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate lines, drop valid headers, and add keys and a nullable rejection `reason`."""
    text = col("text")
    stripped_line = regexp_replace("line_text", r"\r\z", "")
    is_header = strip_byte_order_mark(text) == ",".join(ENTRY_COLUMNS)
    # Replicate each file's header check per line bucket, so no task receives all of a huge file.
    bucket = bucket_of("line_no").alias("bucket")
    accepted_files = (
        lines.where(col("line_no") == 1)
        .withColumn("text", stripped_line)
        .where(is_header)
        .select("file_id", lit(True).alias("accepted"))
        .distinct()
        .join(lines.select("file_id", bucket).distinct(), "file_id")
    )
    key_fields = {
        name: regexp_extract(
            text,
            rf"^(?:{_FIELD_PATTERN},){{{ENTRY_COLUMNS.index(name)}}}{_FIELD_CONTENT_PATTERN}",
            1,
        )
        for name in ("race_id", "waku")
    }
    reason = (
        when(col("accepted").isNull(), "bad_header")
        .when(
            text.rlike(
                rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(ENTRY_COLUMNS) - 1}}}\z"
            ),
            invalid_key_reason(),
        )
        .when(text.isNull() | (text == ""), "blank_line")
        .when(text.rlike(rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"), "field_count")
        .otherwise("bad_quoting")
    )
    return (
        lines.select(*LINE_COLUMNS, *extra_columns, bucket, stripped_line.alias("text"))
        .distinct()
        .join(accepted_files, ["file_id", "bucket"], "left")
        .where(col("accepted").isNull() | (col("line_no") > 1))
        .withColumns(key_fields)
        .select(
            *LINE_COLUMNS, *extra_columns, text, *key_fields, reason.alias("reason")
        )
    )


def filter_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    return validated_lines.where(col("reason").isNotNull())


def filter_valid_lines(validated_lines: DataFrame) -> DataFrame:
    return validated_lines.where(col("reason").isNull())


def restore_entry_rows(validated_lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse valid lines into repaired entry rows. Races stored twice are not deduplicated."""
    escaped_fields = regexp_extract_all(
        concat(lit(","), "text"), lit(f",{_FIELD_CONTENT_PATTERN}"), 1
    )
    fields = transform(
        escaped_fields, lambda field: replace(field, lit('""'), lit('"'))
    )
    column_exprs = (
        f"get(fields, {index}) AS {name}" for index, name in enumerate(ENTRY_COLUMNS)
    )
    race_no = col("race_no")
    return repair_values(
        filter_valid_lines(validated_lines)
        .withColumn("fields", fields)
        .selectExpr(*LINE_COLUMNS, *extra_columns, *column_exprs)
        .withColumn(
            "race_no", when(race_no.rlike(r"^[0-9]{1,9}\z"), race_no.cast("int"))
        )
    )
