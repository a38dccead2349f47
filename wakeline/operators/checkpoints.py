"""Process the JSON checkpoints that track each collector's listed and completed races.

Each checkpoint is one document in one row, so per-checkpoint operations stay within that row.
Races are exploded into rows only for the ledger, which merges collectors.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    bit_count,
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    expr,
    floor,
    from_json,
    get,
    lit,
    posexplode,
    schema_of_variant,
    size,
    struct,
    substring,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from wakeline.functions import keys
from wakeline.functions.times import format_local_time
from wakeline.operators.ordering import latest_per_key, running_totals

CHECKPOINT_KEY = ["collector_id", "file_month"]
# Readable checkpoints always take precedence over unreadable ones.
CHECKPOINT_VERSION = ("readable", "written_at", "save_id")
# Number of collector race lists indexed per task; each list is bounded by one document's size.
COLLECTORS_PER_BUCKET = 100

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CHECKPOINT_SCHEMA = "done_items variant, all_races variant, saved_at string"
_RACE_ITEM_PATTERN = r"^[0-9]{2},[0-9]{8},[0-9]{1,9}\z"


def is_json_object() -> Column:
    """Check whether `body` is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, wrap the body in
    an array followed by a sentinel it cannot contain, and check that the sentinel comes second.
    """
    sentinel = xxhash64("body").cast("string")
    wrapped_json = concat(lit("["), "body", lit(',{"seal":"'), sentinel, lit('"}]'))
    second_element = get(
        from_json(wrapped_json, "array<struct<seal: string>>", _STRICT_JSON_OPTIONS), 1
    )
    return coalesce(
        col("body").rlike(r"^\s*\{") & (second_element["seal"] == sentinel), lit(False)
    )


@cache
def _parse_race_ids(field: str) -> Column:
    """Parse an array field of the document into race ids, with null for each malformed item."""

    def to_string_array(item: Column) -> Column:
        return when(
            schema_of_variant(item) == "ARRAY<STRING>", item.try_cast("array<string>")
        )

    def to_race_id(parts: Column) -> Column:
        is_valid = (size(parts) == 3) & array_join(parts, ",", "null").rlike(
            _RACE_ITEM_PATTERN
        )
        jcd, hd, rno = (get(parts, index) for index in range(3))
        return when(is_valid, keys.race_id(jcd, hd, rno.try_cast("int")))

    items = col(f"document.{field}").try_cast("array<variant>")
    return coalesce(transform(transform(items, to_string_array), to_race_id), array())


def get_latest_checkpoints(checkpoints: DataFrame) -> DataFrame:
    """Return the latest readable checkpoint for each collector and month.

    The `done` and `listed` race ids are deduplicated and keep their file order. A collector with
    no readable checkpoint still gets a row, with `readable` false and empty lists.
    """
    latest = latest_per_key(
        checkpoints.withColumn("readable", is_json_object()),
        CHECKPOINT_KEY,
        *CHECKPOINT_VERSION,
    )
    document = from_json(
        when(col("readable"), col("body")), _CHECKPOINT_SCHEMA, _STRICT_JSON_OPTIONS
    )
    return (
        latest.withColumn("document", document)
        .withColumns(
            {
                "done": _parse_race_ids("done_items"),
                "listed": _parse_race_ids("all_races"),
            }
        )
        .select(
            *CHECKPOINT_KEY,
            *CHECKPOINT_VERSION,
            "document.saved_at",
            array_distinct(array_compact("done")).alias("done"),
            array_distinct(array_compact("listed")).alias("listed"),
            size(F.filter(concat("done", "listed"), lambda item: item.isNull())).alias(
                "bad_items"
            ),
        )
    )


def checkpoint_report(checkpoints: DataFrame) -> DataFrame:
    """Count checkpoints and summarize the latest one for each collector and month."""
    counts = (
        checkpoints.select(
            *CHECKPOINT_KEY, "save_id", is_json_object().alias("readable")
        )
        .distinct()
        .groupBy(*CHECKPOINT_KEY)
        .agg(count("*").alias("saves"), count_if(~col("readable")).alias("unreadable"))
    )
    return (
        get_latest_checkpoints(checkpoints)
        .join(counts, CHECKPOINT_KEY)
        .select(
            *CHECKPOINT_KEY,
            when(col("readable"), col("save_id")).alias("save_id"),
            "saved_at",
            "saves",
            "unreadable",
            size("done").cast("bigint").alias("done_count"),
            size("listed").cast("bigint").alias("listed_count"),
            col("bad_items").cast("bigint"),
        )
    )


def merge_race_lists(latest_checkpoints: DataFrame) -> DataFrame:
    """Merge the collectors' race lists into one row per month and race.

    Each race keeps the position of its first occurrence, preferring `listed` over `done`.
    """
    exploded_races = posexplode(concat("listed", "done")).alias("position", "race_id")
    occurrences = latest_checkpoints.withColumn("listed_count", size("listed")).select(
        "*", exploded_races
    )
    is_done_item = col("position") >= col("listed_count")
    return (
        occurrences.groupBy("file_month", "race_id")
        .agg(
            bool_or(~is_done_item).alias("listed"),
            bool_or(is_done_item).alias("done"),
            F.min(struct(is_done_item, "collector_id", "position")).alias("first"),
        )
        .select(
            "file_month",
            "race_id",
            "listed",
            "done",
            "first.collector_id",
            "first.position",
        )
    )


def race_states(latest_checkpoints: DataFrame) -> DataFrame:
    """Return `listed` and `done` flags per month and race, true if set by any collector."""
    return merge_race_lists(latest_checkpoints).drop("collector_id", "position")


def ledger(merged_races: DataFrame) -> DataFrame:
    """Add race keys and monthly list positions to the output of `merge_race_lists`.

    The input is scanned twice.
    """
    numbered_races = running_totals(
        merged_races,
        ["file_month"],
        floor(col("collector_id") / COLLECTORS_PER_BUCKET),
        ["collector_id", "position"],
        list_pos=col("listed").cast("int"),
    )
    return numbered_races.select(
        "file_month",
        "race_id",
        keys.venue_of("race_id").alias("jcd"),
        keys.day_of("race_id").alias("hd"),
        keys.number_of("race_id").alias("rno"),
        "listed",
        "done",
        when(col("listed"), col("list_pos")).alias("list_pos"),
    )


def _pending_race_ids() -> Column:
    return array_except("listed", "done")


def is_finished() -> Column:
    """Check whether a parsed checkpoint has a non-empty race list and no pending races."""
    return (size("listed") > 0) & (size(_pending_race_ids()) == 0)


def pending_races(latest_checkpoints: DataFrame) -> DataFrame:
    """Return each collector's pending races, with queue and batch numbers in list order."""
    queue_no = col("position").cast("bigint") + 1
    return latest_checkpoints.select(
        *CHECKPOINT_KEY, posexplode(_pending_race_ids()).alias("position", "race_id")
    ).select(
        *CHECKPOINT_KEY,
        "race_id",
        queue_no.alias("queue_no"),
        keys.batch_number(queue_no).alias("batch_no"),
    )


def advance_one_batch(latest_checkpoints: DataFrame) -> DataFrame:
    """Mark each readable checkpoint's next batch as done, with its race count in `added`."""
    batch = F.slice(_pending_race_ids(), 1, keys.BATCH_SIZE)
    return latest_checkpoints.where("readable").select(
        *CHECKPOINT_KEY,
        concat("done", batch).alias("done"),
        "listed",
        size(batch).cast("bigint").alias("added"),
    )


def serialize_checkpoints(latest_checkpoints: DataFrame) -> DataFrame:
    """Serialize each checkpoint to a JSON `body` in collector format, with the current timestamp."""

    def to_race_item(race_id: Column) -> Column:
        return array(
            keys.venue_of(race_id),
            keys.day_of(race_id),
            keys.number_of(race_id).cast("string"),
        )

    document = struct(
        substring("file_month", 1, 4).try_cast("int").alias("year"),
        substring("file_month", 6, 2).try_cast("int").alias("month"),
        transform("done", to_race_item).alias("done_items"),
        translate(format_local_time(current_timestamp()), " ", "T").alias("saved_at"),
        when(size("listed") > 0, transform("listed", to_race_item)).alias("all_races"),
    )
    return latest_checkpoints.select(
        *CHECKPOINT_KEY, to_json(document, {"ignoreNullFields": "true"}).alias("body")
    )


def summarize_progress(
    collector_months: DataFrame, latest_checkpoints: DataFrame
) -> DataFrame:
    """Count listed, done and remaining races per month in `collector_months`, across collectors."""
    listed, done = col("listed"), col("done")
    collector_counts = collector_months.groupBy("file_month").agg(
        count_distinct("collector_id").alias("collectors")
    )
    race_counts = (
        race_states(latest_checkpoints)
        .groupBy("file_month")
        .agg(
            count_if(listed).alias("total"),
            count_if(listed & done).alias("done"),
            count_if(listed & ~done).alias("remaining"),
            count_if(~listed).alias("stray_done"),
        )
    )
    return (
        collector_counts.join(race_counts, "file_month", "left")
        .fillna(0)
        .withColumn("complete", (col("total") > 0) & (col("remaining") == 0))
    )


def month_progress(checkpoints: DataFrame) -> DataFrame:
    return summarize_progress(checkpoints, get_latest_checkpoints(checkpoints))


def reconcile(states: DataFrame, stored_entries: DataFrame) -> DataFrame:
    """Find mismatches between `race_states` and stored entries for the months in `states`."""
    race_key = ["file_month", "race_id"]
    # Safe to broadcast: one row per calendar month, regardless of the number of races.
    months = broadcast(states.select("file_month").distinct())
    lane_bit = expr("shiftleft(1, cast(waku as int))")
    stored_lanes = stored_entries.join(months, "file_month", "left_semi").select(
        *race_key, lane_bit.alias("lane_bit")
    )
    done, lane_count = col("done"), col("lanes")
    issue = (
        when(done.isNull(), "rows_not_done")
        .when(lane_count == 0, "done_no_rows")
        .when(lane_count < 6, "done_short")
    )
    return (
        stored_lanes.unionByName(
            states.where(done).select(*race_key, done), allowMissingColumns=True
        )
        .groupBy(*race_key)
        .agg(
            bool_or(done).alias("done"),
            zeroifnull(bit_count(bit_or("lane_bit"))).alias("lanes"),
        )
        .select(*race_key, issue.alias("issue"), lane_count)
        .where(col("issue").isNotNull())
    )
