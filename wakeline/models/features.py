"""Pre-race features derived from the race card, the weather and historical results.

A history feature is the mean of a measure over the previous starts of a racer, motor or venue,
shrunk toward zero when the sample is small.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, year

from wakeline.schemas import GRADES

# Typical start timing in seconds, used to center the timing features.
TYPICAL_ST = 0.16


@dataclass(frozen=True)
class HistoryFeatureGroup:
    """Smoothed historical means that share the same grouping keys.

    `measures` are SQL expressions centered near zero. Each mean is smoothed with `prior`
    zero-valued pseudo-observations.
    """

    name: str
    keys: tuple[str, ...]
    prior: int
    measures: dict[str, str]

    def overall(self, typed_entries: DataFrame) -> DataFrame:
        """Compute one row of features per key over all of `typed_entries`."""
        return self._sums(typed_entries).select(*self.keys, *self._means(col))

    def before_each_day(self, typed_entries: DataFrame) -> DataFrame:
        """Compute point-in-time features per key and race day, using only earlier days.

        The window runs over daily aggregates.
        """
        window = Window.partitionBy(*self.keys).orderBy("date")
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        means = self._means(lambda column: F.sum(column).over(window))
        return self._sums(typed_entries, "date").select(*self.keys, "date", *means)

    def attach(self, entries: DataFrame, history: DataFrame) -> DataFrame:
        """Left join features from `overall` or `before_each_day`, filling nulls with zero."""
        join_keys = [
            column for column in history.columns if column not in self.measures
        ]
        return (
            _with_season(entries)
            .join(history, join_keys, "left")
            .fillna(0.0, list(self.measures))
        )

    def _sums(self, typed_entries: DataFrame, *extra_keys: str) -> DataFrame:
        valid_entries = _with_season(typed_entries).dropna(subset=list(self.keys))
        return valid_entries.groupBy(*self.keys, *extra_keys).agg(
            *(
                expr(f"{agg_func}({measure})").alias(f"{name}_{agg_func}")
                for name, measure in self.measures.items()
                for agg_func in ("sum", "count")
            )
        )

    def _means(self, get_total: Callable[[str], Column]) -> list[Column]:
        def smoothed_mean(name: str) -> Column:
            return get_total(f"{name}_sum").cast("double") / (
                get_total(f"{name}_count") + self.prior
            )

        return [smoothed_mean(name).alias(name) for name in self.measures]


def _with_season(entries: DataFrame) -> DataFrame:
    """Add the race year as `season`, since venues replace their motors every year."""
    return entries.withColumn("season", year("date"))


_CENTERED_RANK_SQL = "if(rank between 1 and 6, 3.5 - rank, null)"
# Higher for inside courses, which lets a model control for starting position.
_CENTERED_COURSE_SQL = "if(course between 1 and 6, 3.5 - course, null)"
_CENTERED_TIMING_SQL = f"if(st <= 1, st - {TYPICAL_ST}, null)"

RACER_HISTORY = HistoryFeatureGroup(
    "racer",
    keys=("reg_no",),
    prior=30,
    measures={
        "racer_placing": _CENTERED_RANK_SQL,
        "racer_draw": _CENTERED_COURSE_SQL,
        "racer_timing": _CENTERED_TIMING_SQL,
        "racer_moving_in": "if(course between 1 and 6, waku - course, null)",
    },
)
MOTOR_HISTORY = HistoryFeatureGroup(
    "motor",
    keys=("jcd", "season", "motor_no"),
    prior=30,
    measures={"motor_placing": _CENTERED_RANK_SQL, "motor_draw": _CENTERED_COURSE_SQL},
)
VENUE_HISTORY = HistoryFeatureGroup(
    "venue",
    keys=("jcd",),
    prior=100,
    measures={"venue_inside": "if(rank = 1, int(course = 1) - 0.5, null)"},
)
# Start timing has low variance per racer, so a weak prior is enough.
START_HISTORY = HistoryFeatureGroup(
    "starter",
    keys=("reg_no",),
    prior=2,
    measures={
        "starter_timing": _CENTERED_TIMING_SQL,
        "starter_draw": _CENTERED_COURSE_SQL,
    },
)
FINISH_HISTORY_GROUPS = (RACER_HISTORY, MOTOR_HISTORY, VENUE_HISTORY)


def with_history_features(
    typed_entries: DataFrame, *groups: HistoryFeatureGroup
) -> DataFrame:
    """Add each group's features to every entry, using only data from before its race day."""
    entries = typed_entries
    for group in groups:
        entries = group.attach(entries, group.before_each_day(typed_entries))
    return entries


_GRADE_FLAGS = [f"int(grade = '{grade}')" for grade in GRADES]
FINISH_FEATURES = [
    *(f"int(waku = {lane})" for lane in range(1, 6)),
    *_GRADE_FLAGS,
    *RACER_HISTORY.measures,
    *MOTOR_HISTORY.measures,
    "if(waku = 1, racer_moving_in, 0)",
    "if(waku = 1, venue_inside, 0)",
    "if(waku = 1 and wind_speed < 30, wind_speed - 3, 0)",
]
TIMING_FEATURES = ["waku", *_GRADE_FLAGS, *START_HISTORY.measures]


def feature_array(features: list[str]) -> Column:
    """Assemble feature expressions into an array of doubles, replacing nulls with 0."""
    return array(*(expr(f"coalesce(double({feature}), 0)") for feature in features))
