"""Decode response bodies by detecting their encoding, since Content-Type is often wrong."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, is_valid_utf8, lit, pandas_udf, struct, when

from wakeline.functions.text import strip_byte_order_mark
from wakeline.session import configure_arrow_batch_size

# Tried in this order after UTF-8. EUC-JP is often also valid Shift_JIS, but rarely the reverse.
LEGACY_ENCODINGS = ("euc-jp", "shift_jis")


def _decode_legacy(body: Column) -> Column:
    def decode(raw: bytes | None) -> tuple[str | None, str | None]:
        for encoding in LEGACY_ENCODINGS if raw is not None else ():
            try:
                return encoding, raw.decode(encoding)
            except UnicodeDecodeError:
                continue
        return None, None

    @pandas_udf("encoding string, html string")
    def decode_legacy(bodies: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(decode, bodies), columns=["encoding", "html"])

    # Mark the UDF nondeterministic, or the optimizer duplicates it into filters, each with its
    # own Python worker.
    return decode_legacy.asNondeterministic()(body)


def decode_responses(responses: DataFrame) -> DataFrame:
    """Decode each response into `encoding` and `html`, keeping `body` only if decoding fails.

    UTF-8 is decoded in the JVM. Only the remaining bodies are sent to Python.
    """
    configure_arrow_batch_size(responses.sparkSession)
    body_text = col("body").cast("string")
    is_utf8 = is_valid_utf8(body_text)
    html = strip_byte_order_mark(body_text).alias("html")
    utf8_result = struct(lit("utf-8").alias("encoding"), html)
    legacy_result = _decode_legacy(when(~is_utf8, col("body")))
    return responses.withColumn(
        "decoded", when(is_utf8, utf8_result).otherwise(legacy_result)
    ).select(
        "response_id",
        "url",
        "fetched_at",
        "decoded.*",
        when(col("decoded.encoding").isNull(), col("body")).alias("body"),
    )


def to_fetch_attempts(decoded_responses: DataFrame) -> DataFrame:
    """Convert decoded responses to the fetch attempt schema for routing and parsing."""
    return decoded_responses.select(
        col("response_id").alias("page_id"),
        "url",
        "html",
        "fetched_at",
        lit(200).alias("http_status"),
    )
