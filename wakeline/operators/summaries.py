"""Monthly and yearly summary counts for the archive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    regexp_replace,
    substring,
)

from wakeline.functions.text import empty_to_null

# 2**14 registers give a standard error under 1% and use at most 16 KB.
HLL_LG_CONFIG_K = 14


def file_year() -> Column:
    return substring("file_month", 1, 4).alias("file_year")


def month_summary(archive: DataFrame) -> DataFrame:
    """Count the races and rows in each monthly file as stored. Duplicate row IDs count once."""
    return archive.groupBy("file_month").agg(
        count_distinct(empty_to_null("race_id")).alias("race_count"),
        count_distinct("row_id").alias("row_count"),
        F.max("saved_at").alias("last_saved_at"),
    )


def month_sketches(archive: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of each month's race IDs and racer registration numbers."""
    reg_no = regexp_replace("reg_no", r"\.0\z", "")
    return archive.groupBy("file_month").agg(
        hll_sketch_agg(empty_to_null("race_id"), HLL_LG_CONFIG_K).alias("races"),
        hll_sketch_agg(empty_to_null(reg_no), HLL_LG_CONFIG_K).alias("racers"),
    )


def distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct race and racer counts per month, per year and overall ('all')."""
    periods = array("file_month", file_year(), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            *(
                hll_sketch_estimate(hll_union_agg(c)).alias(c)
                for c in ("races", "racers")
            )
        )
    )
