"""Restore a resumed month's race list, completed races and entry rows from collector state."""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit

from wakeline.functions import keys
from wakeline.inputs import Inputs
from wakeline.operators import checkpoints, partial_files
from wakeline.operators.ordering import latest_per_key
from wakeline.plans.store import RACE_KEY, RESTORE_STEP, Store
from wakeline.sources.scratch import materialize


class CollectorState:
    """The collectors' checkpoints and partial files for the given months."""

    def __init__(self, inputs: Inputs, months: Collection[str]):
        self._inputs = inputs
        self._saves = inputs.saves.where(col("file_month").isin(*months))
        self._months = months

    @cached_property
    def _races(self) -> DataFrame:
        merged = checkpoints.merge_race_lists(
            checkpoints.get_latest_checkpoints(self._saves)
        )
        return materialize(merged, "merged-races")

    @cached_property
    def _holdings(self) -> list:
        """One row per month: (month, has a race list, has a completed race)."""
        if not self._months:
            return []
        races_by_month = self._races.groupBy("file_month")
        return races_by_month.agg(bool_or("listed"), bool_or("done")).collect()

    @property
    def months_with_list(self) -> set[str]:
        return {month for month, has_list, _ in self._holdings if has_list}

    @property
    def months_with_done_races(self) -> set[str]:
        return {month for month, _, has_done_races in self._holdings if has_done_races}

    def race_list(self) -> DataFrame:
        position = col("list_pos")
        listed_races = checkpoints.ledger(self._races.where("listed"))
        return listed_races.select(
            *RACE_KEY,
            position.alias("work_no"),
            keys.batch_number(position).alias("batch_no")
        )

    def done_races(self) -> DataFrame:
        return self._races.where("done").select(*RACE_KEY)

    def restore(self, store: Store) -> None:
        """Write the rows of the completed races, then commit those races to the ledger.

        Lanes are deduplicated by keeping the last line. Rows of races not marked done are dropped.
        """
        months = self.months_with_done_races
        done_races = self.done_races()
        lines = self._inputs.partial_lines.where(col("file_month").isin(*months))
        lines = partial_files.filter_valid_lines(partial_files.validate_lines(lines))
        latest_lines = latest_per_key(lines, [*RACE_KEY, "waku"], "file_id", "line_no")
        rows = partial_files.restore_entry_rows(
            latest_lines.join(done_races, RACE_KEY, "left_semi")
        )
        store.rows.replace_partitions(rows.withColumn("step", lit(RESTORE_STEP)))
        null_batch = lit(None).cast("int")
        ledger_columns = {
            "step": lit(RESTORE_STEP),
            "run_no": lit(0),
            "batch_no": null_batch,
        }
        store.mark_done(
            done_races.withColumns(ledger_columns), dict.fromkeys(months, RESTORE_STEP)
        )
