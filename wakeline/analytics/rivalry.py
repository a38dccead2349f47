"""Head-to-head records between racers and the strength ratings estimated from them."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    sort_array,
    struct,
)

from wakeline.functions import keys
from wakeline.schemas import LANES
from wakeline.sources.scratch import WorkingTable, materialize

STRENGTH_ITERATIONS = 20


def compute_head_to_head(typed_df: DataFrame) -> DataFrame:
    """Compute the head-to-head record of each pair of racers who finished the same race.

    A race has at most six rows, so it yields at most 15 pairs and no self-join is needed.
    """
    finishers_df = typed_df.where(col("rank").isNotNull() & col("reg_no").isNotNull())
    races_df = finishers_df.groupBy("race_id").agg(
        sort_array(collect_list(struct("reg_no", "rank"))).alias("field")
    )
    index_pairs = array(
        *(array(lit(i), lit(j)) for i, j in combinations(range(len(LANES)), 2))
    )
    a, b = (get("field", col("seats")[side]) for side in (0, 1))
    return (
        races_df.select("field", keys.parse_date("race_id").alias("date"))
        .withColumn("seats", explode(index_pairs))
        .where(a["reg_no"] < b["reg_no"])
        .groupBy(a["reg_no"].alias("reg_a"), b["reg_no"].alias("reg_b"))
        .agg(
            count("*").alias("encounters"),
            count_if(a["rank"] < b["rank"]).alias("a_ahead"),
            count_if(a["rank"] > b["rank"]).alias("b_ahead"),
            count_if(a["rank"] == b["rank"]).alias("ties"),
            F.max("date").alias("last_date"),
        )
    )


def estimate_racer_strength(
    pairs_df: DataFrame, iterations: int = STRENGTH_ITERATIONS
) -> DataFrame:
    """Fit Bradley-Terry strengths to `compute_head_to_head` using Hunter's (2004) MM algorithm.

    As a prior, every racer gets one win and one loss against an opponent of strength 1, which
    keeps all strengths finite and positive. Strengths are materialized after each iteration: as
    long as that table is small, Spark broadcasts it and the pairs are never shuffled.
    """
    pairs_df = materialize(
        pairs_df.select("reg_a", "reg_b", "a_ahead", "b_ahead"), "racer-pairs"
    )
    table = WorkingTable("racer-strength")
    strengths_df = table.save(
        _update_strengths(pairs_df.withColumns({"a": lit(1.0), "b": lit(1.0)}))
    )
    for _ in range(iterations - 1):
        previous_df = strengths_df.select("reg_no", "strength")
        a_df = previous_df.toDF("reg_a", "a")
        b_df = previous_df.toDF("reg_b", "b")
        strengths_df = table.save(
            _update_strengths(pairs_df.join(a_df, "reg_a").join(b_df, "reg_b"))
        )
    return strengths_df


def _update_strengths(rated_pairs_df: DataFrame) -> DataFrame:
    """Run one MM iteration over pairs whose previous strengths are in columns `a` and `b`."""
    unpivoted_df = rated_pairs_df.selectExpr(
        "stack(2, reg_a, a_ahead, a, reg_b, b_ahead, b) AS (reg_no, won, own)",
        "a_ahead + b_ahead AS met",
        "a + b AS combined",
    )
    return unpivoted_df.groupBy("reg_no").agg(
        F.sum("won").alias("ahead"),
        F.sum("met").alias("decided"),
        expr("(sum(won) + 1) / (2 / (max(own) + 1) + sum(met / combined))").alias(
            "strength"
        ),
    )
