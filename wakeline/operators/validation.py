"""Data quality checks for incomplete or inconsistent stored races.

Rows are deduplicated to their latest version before grouping, so each race has at most six rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    bit_count,
    bit_or,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    inline,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

from wakeline.functions import keys
from wakeline.functions.text import true_condition_names
from wakeline.operators import repair
from wakeline.operators.entries import filter_valid_venues
from wakeline.operators.ordering import bucket_of, latest_per_key, with_previous
from wakeline.schemas import BET_TYPES, CONDITION_COLUMNS, GRADES, LANES, PAYOUT_COLUMNS


def _build_validation_inputs(archive: DataFrame) -> DataFrame:
    """Return the latest rows with the derived columns that the validation rules need.

    Text values are reduced to 64-bit hashes before the shuffle.
    """
    course = col("course")
    derived_cols = {
        "keys_agree": (
            col("date").eqNullSafe(keys.format_iso_date("race_id"))
            & col("jcd").eqNullSafe(keys.venue_of("race_id"))
            & col("race_no").eqNullSafe(keys.number_of("race_id"))
        ),
        "shared": xxhash64(*PAYOUT_COLUMNS, *CONDITION_COLUMNS),
        "racer": when(col("reg_no") != "", xxhash64("reg_no")),
        "grade_known": col("grade").isin("", *GRADES),
        "has_course": course != "",
        "course_bit": when(course.isin(*LANES), expr("shiftleft(1, int(course))")),
        "ranked": col("rank") != "",
    }
    df = repair.repair_values(repair.filter_valid_rows(archive)).withColumns(
        derived_cols
    )
    return latest_per_key(df, repair.ENTRY_KEY, *repair.ROW_VERSION)


def find_rule_violations(archive: DataFrame, venues: DataFrame) -> DataFrame:
    """Validate the latest repaired entry rows, returning one row per race and violated rule."""
    racers = (F.max(when(col("waku") == lane, col("racer"))) for lane in LANES)
    by_race = _build_validation_inputs(archive).groupBy("race_id")
    races = by_race.agg(
        count("*").alias("rows"),
        (F.min("shared") != F.max("shared")).alias("uneven"),
        bool_and("keys_agree").alias("keys_agree"),
        bool_and("grade_known").alias("grades_known"),
        bool_or("ranked").alias("ranked"),
        array_compact(array(*racers)).alias("racers"),
        count_if("has_course").alias("courses"),
        zeroifnull(bit_count(bit_or("course_bit"))).alias("distinct_known_courses"),
    )
    violations = true_condition_names(
        lanes=col("rows") < len(LANES),
        uneven=col("uneven"),
        key=~col("keys_agree"),
        venue=col("venue").isNull(),
        grade=~col("grades_known"),
        racer_twice=size(array_distinct("racers")) < size("racers"),
        course=col("distinct_known_courses") < col("courses"),
        no_card=size("racers") == 0,
        no_result=~col("ranked"),
    )
    return (
        races.withColumn("jcd", keys.venue_of("race_id"))
        .join(filter_valid_venues(venues), "jcd", "left")
        .select("race_id", explode(violations).alias("rule"))
    )


def with_unambiguous_podium(entries: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return races with exactly one lane in each of the top three places, listed in `podium`."""
    podium_lanes = [
        when(count_if(has_rank) == 1, F.max(when(has_rank, col("waku"))))
        for has_rank in (col("rank").cast("string") == rank for rank in "123")
    ]
    podium = array_compact(array(*podium_lanes)).alias("podium")
    return (
        entries.groupBy("race_id").agg(podium, *extra_aggs).where(size("podium") == 3)
    )


def find_payout_mismatches(entries: DataFrame) -> DataFrame:
    """Find each race's bet types whose first stored combination does not match the finish order."""
    first_two = F.slice("podium", 1, 2)
    expected = {
        "sanrentan": array_join("podium", "-"),
        "sanrenpuku": array_join(sort_array("podium"), "="),
        "niren_tan": array_join(first_two, "-"),
        "niren_puku": array_join(sort_array(first_two), "="),
        "tansho": get("podium", 0),
    }
    first_combos = struct(
        *(substring_index(BET_TYPES[name][1], "|", 1).alias(name) for name in expected)
    )
    checks = [
        struct(
            lit(name).alias("bet_type"),
            combo.alias("expected"),
            col("first_combos")[name].alias("stored"),
        )
        for name, combo in expected.items()
    ]
    return (
        with_unambiguous_podium(
            entries, min_by(first_combos, "waku").alias("first_combos")
        )
        .select("race_id", inline(array(*checks)))
        .where(col("expected") != col("stored"))
    )


def race_number_gaps(entries: DataFrame) -> DataFrame:
    """Return the ranges of missing race numbers below each meeting's highest race number."""
    race_no = col("race_no")
    races = entries.select(
        keys.venue_of("race_id").alias("jcd"),
        keys.parse_date("race_id").alias("date"),
        keys.number_of("race_id").alias("race_no"),
    ).distinct()
    prev_race_no = zeroifnull("previous.race_no")
    return (
        with_previous(
            races, ["jcd", "date"], bucket_of(race_no), ["race_no"], ["race_no"]
        )
        .where(race_no - prev_race_no > 1)
        .select(
            "jcd",
            "date",
            (prev_race_no + 1).alias("first_missing"),
            (race_no - 1).alias("last_missing"),
            (race_no - prev_race_no - 1).alias("missing"),
        )
    )
