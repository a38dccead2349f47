"""Adaptively choose the number of races to process in each build step."""

import math
import time

from wakeline.functions.keys import BATCH_SIZE

# Races per month in the first step of a run without a time budget.
FIRST_STEP_RACES = 1_000
# Target checkpoint interval. Step size grows quickly until steps take about this long.
CHECKPOINT_SECONDS = 900
MIN_GROWTH, MAX_GROWTH = 2, 16


class StepPacer:
    """Sizes each step from the previous step's throughput, starting small.

    The time budget starts at construction. Every step ends with a checkpoint but also costs a scan
    of its months' pages. Step size therefore at least doubles, which keeps the step count
    logarithmic, unless too little time remains.
    """

    def __init__(
        self, budget_minutes: float | None = None, first_step: int | None = None
    ):
        has_budget = budget_minutes is not None
        self._deadline = time.monotonic() + (
            60 * budget_minutes if has_budget else math.inf
        )
        self.step_races = first_step or (BATCH_SIZE if has_budget else FIRST_STEP_RACES)
        if self.step_races < 1:
            raise ValueError("a step takes at least one race")
        self._least_races = self.step_races
        self._step_began = 0.0

    def begin_step(self) -> bool:
        """Start the step timer and return whether any time budget remains."""
        self._step_began = time.monotonic()
        return self._step_began < self._deadline

    def end_step(self) -> None:
        now = time.monotonic()
        elapsed_seconds = max(now - self._step_began, 1e-3)
        growth_factor = min(
            max(CHECKPOINT_SECONDS / elapsed_seconds, MIN_GROWTH), MAX_GROWTH
        )
        growth_factor = min(growth_factor, (self._deadline - now) / elapsed_seconds)
        self.step_races = max(int(self.step_races * growth_factor), self._least_races)

    def follow(self, races: int) -> None:
        """End a step of `races` races per month and reuse that size next, if time allows."""
        now = time.monotonic()
        scale_factor = min(
            (self._deadline - now) / max(now - self._step_began, 1e-3), 1
        )
        self.step_races = max(int(races * scale_factor), self._least_races)
