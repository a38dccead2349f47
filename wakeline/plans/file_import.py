"""Incrementally import the daily collector files into the input tables of a data folder.

    entry_archive.parquet/     month file rows, with the imports that inserted and last updated them
    checkpoint_saves.parquet/  every checkpoint version ever received
    partial_lines.parquet/     the latest version of each partial file
    quarantine/                invalid files and records with a reason, partitioned by import
    imports/                   a marker file for each completed import

Only changed month partitions are written. An interrupted import can be rerun and reuses its import
number.

Entry rows are wide and most arrive unchanged. Races are therefore compared using hashes computed
at scan time, and only changed races are merged row by row. Header validation and that comparison
also identify the months with errors, changes or duplicate lanes; later steps read only those
months.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    exists,
    expr,
    lit,
    map_from_entries,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wakeline.functions.text import or_blank
from wakeline.operators import repair
from wakeline.operators.ordering import (
    latest_where_repeated,
    make_replace_rule,
    running_totals,
)
from wakeline.operators.sieve import sieve, get_bloom_filter_misses
from wakeline.schemas import ENTRY_COLUMNS, INPUT_TABLES
from wakeline.sources.collector_files import CollectorFiles, add_line_numbers
from wakeline.sources.files import Folder
from wakeline.sources.scratch import materialize
from wakeline.sources.tables import Table

_RACE_KEY = ["file_month", "race_id"]
_ROW_KEY = ["file_month", *repair.ENTRY_KEY]
_VALUE_COLUMNS = [name for name in ENTRY_COLUMNS if name not in _ROW_KEY]
_RECORD_VERSION = ("saved_at", "file", "position")
# Number of buckets used to assign IDs to new rows. Hashing the key distributes the rows evenly.
_NUMBERING_GROUPS = 2**14


@dataclass(frozen=True)
class ImportReport:
    import_no: int
    changed_months: list[str]
    set_aside: int


class ImportStore:
    """The target tables for file imports. Concurrent imports are not supported."""

    def __init__(self, spark: SparkSession, root: str):
        def make_table(name: str, extra_columns_ddl: str = "") -> Table:
            schema = INPUT_TABLES[name] + extra_columns_ddl
            return Table(spark, f"{root}/{name}.parquet", schema, ["file_month"])

        self.spark = spark
        self._imports = Folder(spark, f"{root}/imports")
        self.entries = make_table(
            "entry_archive", ", first_import int, last_import int"
        )
        self.saves = make_table("checkpoint_saves")
        self.partial_lines = make_table("partial_lines")
        quarantine_schema = "file string, file_month string, reason string, record string, import_no int"
        self.quarantine = Table(
            spark, f"{root}/quarantine", quarantine_schema, ["import_no"]
        )

    def take_in(self, folder: str) -> ImportReport:
        """Import a folder with the layout expected by `CollectorFiles`.

        An incoming month replaces its stored rows, and a row keeps its `row_id` as long as it is
        present in the source. Rows are deduplicated by month, race and lane, keeping the latest.
        If any file or record of a month is quarantined, none of its stored rows are deleted.
        """
        files = CollectorFiles(self.spark, folder)
        import_no = len(self._imports.find("[0-9]*")) + 1
        records = materialize(
            _with_validation_errors(files.month_records()), "delivered-records"
        )
        month_files = materialize(
            _validate_files(files.month_files(), records), "delivered-files"
        )
        error_counts = (
            month_files.where("set_aside > 0").groupBy("file_month").sum("set_aside")
        )
        error_counts = dict(error_counts.collect())
        valid_rows, rejects = _validate_records(
            records, month_files, list(error_counts)
        )
        self.quarantine.replace_partitions(
            rejects.withColumn("import_no", lit(import_no))
        )
        changed_months = self._merge_months(
            valid_rows, month_files, list(error_counts), import_no
        )
        self._add_saves(files)
        self._replace_partial_files(files)
        self._imports.touch(str(import_no))
        return ImportReport(import_no, changed_months, sum(error_counts.values()))

    def _merge_months(
        self, rows: DataFrame, files: DataFrame, error_months: list[str], import_no: int
    ) -> list[str]:
        self.entries.recover()
        stored = self.entries.read(self.entries.partitions_of(files))
        races = materialize(_find_changed_races(stored, rows), "differing-races")
        by_month = races.groupBy("file_month").agg(
            bool_or("is_new"), bool_or("repeats")
        )
        month_flags = by_month.collect()
        if not month_flags:
            return []
        insert_months = [
            month for month, has_new_race, _ in month_flags if has_new_race
        ]
        candidate_months = [
            month for month, has_new_race, _ in month_flags if not has_new_race
        ]
        has_duplicates = col("file_month").isin(
            [m for m, _, has_dups in month_flags if has_dups]
        )
        stored, rows = (
            sieve(
                side.where(col("file_month").isin(insert_months + candidate_months)),
                races,
                "race_id",
            )
            for side in (stored, rows)
        )
        latest = latest_where_repeated(
            rows.where(has_duplicates), _ROW_KEY, *_RECORD_VERSION
        )
        rows = rows.where(~has_duplicates).unionByName(latest)
        merged = materialize(
            _merge_rows(stored, rows, error_months, import_no), "imported-rows"
        )
        changes = merged.where(col("file_month").isin(candidate_months)).where(
            "changed OR dropped"
        )
        months = sorted(
            insert_months
            + [m for (m,) in changes.select("file_month").distinct().collect()]
        )
        if months:
            retained_rows = merged.where(
                col("file_month").isin(months) & ~col("dropped")
            )
            self.entries.rewrite(
                [f"file_month={month}" for month in months],
                self._with_row_ids(retained_rows.drop("changed", "dropped")),
                lambda old, new: get_bloom_filter_misses(
                    old, races, "race_id"
                ).unionByName(new),
            )
        return months

    def _with_row_ids(self, rows: DataFrame) -> DataFrame:
        """Assign a `row_id` to each row that lacks one.

        IDs are computed from the keys alone and joined back by race, because a race's rows share
        most values and compress better when stored together.
        """
        max_id = self.entries.read().agg(zeroifnull(F.max("row_id"))).first()[0]
        bucket = pmod(xxhash64(*_ROW_KEY), lit(_NUMBERING_GROUPS))
        new = rows.where("row_id IS NULL")
        row_numbers = running_totals(
            new.select(_ROW_KEY), [], bucket, _ROW_KEY, number=lit(1)
        )
        by_lane = map_from_entries(collect_list(struct("waku", "number"))).alias(
            "numbers"
        )
        new = new.join(
            row_numbers.groupBy(_RACE_KEY).agg(by_lane).hint("shuffle_merge"), _RACE_KEY
        )
        new = new.withColumn("row_id", col("numbers")[col("waku")] + max_id).drop(
            "numbers"
        )
        return rows.where("row_id IS NOT NULL").unionByName(new)

    def _add_saves(self, files: CollectorFiles) -> None:
        self.saves.append(files.saves().join(self.saves.read(), "save_id", "left_anti"))

    def _replace_partial_files(self, files: CollectorFiles) -> None:
        def hash_files(lines: DataFrame) -> DataFrame:
            return lines.groupBy("file_id").agg(
                bit_xor(xxhash64("line_no", "line_text"))
            )

        blocks = files.partial_blocks()
        table = self.partial_lines
        if blocks.isEmpty():
            table.append(table.empty())
            return
        table.recover()
        lines = add_line_numbers(materialize(blocks, "partial-blocks"))
        changed_files = hash_files(lines).subtract(hash_files(table.read()))
        lines = materialize(
            lines.join(changed_files, "file_id", "left_semi"), "partial-lines"
        )
        table.merge(lines, table.partitions_of(lines), make_replace_rule("file_id"))


def _values(side: str) -> Column:
    return struct(*(f"{side}.{name}" for name in _VALUE_COLUMNS))


def _find_changed_races(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return races whose incoming and stored rows differ, compared by count and 128-bit hash.

    `is_new` flags races with no stored rows in their month; `repeats` flags duplicate lanes.
    """
    hashes = {f"hash_{seed}": xxhash64(lit(seed), *ENTRY_COLUMNS) for seed in range(2)}
    old, new = (
        rows.withColumns(hashes).select(*_ROW_KEY, *hashes, lit(sign).alias("surplus"))
        for rows, sign in ((stored, -1), (incoming, 1))
    )
    lane_bit = when(col("surplus") > 0, expr("shiftleft(1, try_cast(waku as int))"))
    races = old.union(new).groupBy(_RACE_KEY)
    races = races.agg(
        array(F.sum("surplus"), *map(bit_xor, hashes)).alias("balances"),
        (F.sum("surplus") == count(lane_bit)).alias("is_new"),
        (count(lane_bit) > bit_count(bit_or(lane_bit))).alias("repeats"),
    )
    is_changed = exists("balances", lambda diff: diff != 0) | col("repeats")
    return races.where(is_changed).drop("balances")


def _merge_rows(
    stored: DataFrame, incoming: DataFrame, error_months: list[str], import_no: int
) -> DataFrame:
    """Merge incoming and stored rows, flagging upserts as `changed` and deletes as `dropped`."""
    is_new = col("old.row_id").isNull()
    is_missing = col("new.saved_at").isNull()
    is_changed = ~is_missing & (is_new | (_values("old") != _values("new")))
    is_dropped = is_missing & ~col("file_month").isin(error_months)
    latest_values = (
        when(is_changed, col(f"new.{name}")).otherwise(col(f"old.{name}")).alias(name)
        for name in ["saved_at", *_VALUE_COLUMNS]
    )
    merged = stored.alias("old").join(
        sieve(incoming, stored, "race_id").alias("new"), _ROW_KEY, "full"
    )
    merged = merged.select(
        *(*_ROW_KEY, "row_id", *latest_values),
        coalesce("first_import", lit(import_no)).alias("first_import"),
        when(is_changed, import_no).otherwise(col("last_import")).alias("last_import"),
        is_changed.alias("changed"),
        is_dropped.alias("dropped"),
    )
    new_race_rows = get_bloom_filter_misses(incoming, stored, "race_id").select(
        *(*_ROW_KEY, "saved_at", *_VALUE_COLUMNS),
        *(lit(import_no).alias(name) for name in ("first_import", "last_import")),
        lit(True).alias("changed"),
        lit(False).alias("dropped"),
    )
    return merged.unionByName(new_race_rows, allowMissingColumns=True)


def _record_text() -> Column:
    return coalesce("malformed", concat_ws(",", *map(or_blank, ENTRY_COLUMNS)))


def _with_validation_errors(records: DataFrame) -> DataFrame:
    """Add `fault` (the validation error, null for a valid entry row) and an `is_header` flag."""
    error = when(col("malformed").isNotNull(), "field_count").otherwise(
        repair.invalid_key_reason()
    )
    # A header never has a valid key, so skip building the record text for valid records.
    is_header = col("fault").isNotNull() & (_record_text() == ",".join(ENTRY_COLUMNS))
    return records.withColumn("fault", error).withColumn("is_header", is_header)


def _validate_files(files: DataFrame, records: DataFrame) -> DataFrame:
    """Add `has_header` (null for an empty file) and `set_aside` (the quarantine count) per file.

    A file without a header is quarantined entirely and counts as one.
    """
    file_stats = records.groupBy("file").agg(
        F.min("position").alias("first_position"),
        min_by("is_header", "position").alias("has_header"),
        count("fault").alias("faults"),
    )
    quarantine_count = when(col("has_header"), col("faults") - 1).otherwise(1)
    return files.join(file_stats, "file", "left").withColumn(
        "set_aside", quarantine_count
    )


def _validate_records(
    records: DataFrame, files: DataFrame, error_months: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split records into valid rows, with their `file` and `position`, and rows to quarantine."""
    in_error_month = col("file_month").isin(error_months)
    files = files.where(in_error_month)
    is_first = col("position") == col("first_position")
    reason = when(col("has_header"), when(~is_first, col("fault")))
    rejects = (
        records.where(in_error_month)
        .join(files.select("file", "first_position", "has_header"), "file")
        .withColumn("reason", reason.when(is_first, "bad_header"))
        .where("reason IS NOT NULL")
        .select("file", "file_month", "reason", _record_text().alias("record"))
    )
    empty_files = files.where("has_header IS NULL").select("file", "file_month")
    empty_files = empty_files.withColumn("reason", lit("empty_file"))

    valid_rows = records.where("fault IS NULL").join(
        files.where("NOT has_header"), "file", "left_anti"
    )
    valid_rows = valid_rows.select(*_ROW_KEY, *_RECORD_VERSION, *_VALUE_COLUMNS)
    # The keys are never null here, and filling them would prevent pushdown of month filters.
    valid_rows = valid_rows.withColumn(
        "race_no", col("race_no").try_cast("int")
    ).fillna("", _VALUE_COLUMNS)
    return valid_rows, rejects.unionByName(empty_files, allowMissingColumns=True)
