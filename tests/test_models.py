"""Evaluate models on held-out races against simple baselines."""

from collections import Counter
from datetime import date
from math import isclose, log, sqrt
from statistics import fmean

import pytest

from tests.support.brute_force import group_rows
from tests.support.compare import assert_same_rows, collect_dicts, run_reference_query
from tests.support.rows import make_archive_row, write_inputs
from wakeline.queries import forecasts, pages

SCORING_START_DATE = date(2025, 1, 1)


@pytest.fixture(scope="module")
def data(sample_dir):
    return sample_dir("sf0.1")


@pytest.fixture(scope="module")
def entries(data):
    return run_reference_query(data, "entries_typed")


@pytest.fixture(scope="module")
def races(entries):
    return {
        race: rows
        for race, rows in group_rows(entries, "race_id").items()
        if len(rows) == 6
    }


def orders(
    races: dict, top_n: int, since: str = "", until: str = "9"
) -> dict[str, tuple]:
    """Return the top-N lanes per race in [since, until), skipping races with a tie or gap there."""
    finish_orders = {}
    for race, rows in races.items():
        lanes_by_rank = [
            [r["waku"] for r in rows if str(r["rank"]) == p] for p in "123"[:top_n]
        ]
        if since <= race < until and all(len(lanes) == 1 for lanes in lanes_by_rank):
            finish_orders[race] = tuple(int(lanes[0]) for lanes in lanes_by_rank)
    return finish_orders


def assert_beats_lane_baseline(
    scores: list[dict], train_labels: dict, test_labels: dict
):
    for rows in group_rows(scores, "race_id").values():
        assert sorted(row["waku"] for row in rows) == [1, 2, 3, 4, 5, 6]
        assert all(0 < row["win_prob"] < 1 for row in rows)
        assert isclose(sum(row["win_prob"] for row in rows), 1)
    win_probs = {(row["race_id"], row["waku"]): row["win_prob"] for row in scores}
    win_counts = Counter(train_labels.values())
    log_loss = fmean(
        -log(win_probs[race, winner]) for race, (winner,) in test_labels.items()
    )
    baseline_loss = fmean(
        -log(win_counts[winner] / len(train_labels)) for winner in test_labels.values()
    )
    assert len(test_labels) > 1_000 and log_loss < 0.97 * baseline_loss


def test_win_probabilities_beat_lane_baseline(spark, data, races, tmp_path):
    scores = collect_dicts(forecasts.win_score_model(spark, data, tmp_path))
    assert {row["race_id"] for row in scores} == {
        race for race in races if race >= "2025"
    }
    assert_beats_lane_baseline(
        scores, orders(races, 1, until="2025"), orders(races, 1, "2025")
    )
    (report,) = collect_dicts(spark.read.parquet(f"{tmp_path}/loss"))
    assert report["loss"] < report["baseline_loss"]


def test_saved_model_scores_new_cards(spark, data, races):
    scores = collect_dicts(forecasts.score_new_cards(spark, data))
    finishes = group_rows(collect_dicts(pages.race_finish(spark, data)), "race_id")
    test_labels = orders(
        {row["race_id"]: finishes[row["race_id"]] for row in scores}, 1
    )
    assert min(row["race_id"] for row in scores) >= "2026"
    assert_beats_lane_baseline(scores, orders(races, 1, until="2026"), test_labels)


def test_trifecta_picks_beat_most_frequent_orders_baseline(spark, data, races):
    picks = group_rows(
        collect_dicts(forecasts.trifecta_forecast(spark, data).sort("pick_no")),
        "race_id",
    )
    assert set(picks) == {race for race in races if race >= "2025"}
    combos = {}
    for race, rows in picks.items():
        combos[race] = {tuple(map(int, row["combo"].split("-"))) for row in rows}
        probs = [row["probability"] for row in rows]
        assert [len(set(combo)) for combo in combos[race]] == [3] * 5
        assert (
            probs == sorted(probs, reverse=True) and probs[-1] > 0 and sum(probs) <= 1
        )
    baseline_orders = dict(
        Counter(orders(races, 3, until="2025").values()).most_common(5)
    )
    test_labels = orders(races, 3, "2025")
    hits = sum(order in combos[race] for race, order in test_labels.items())
    assert hits > sum(order in baseline_orders for order in test_labels.values())


def test_start_timing_model_beats_mean_baseline(spark, data, entries):
    predictions = collect_dicts(forecasts.start_timing_model(spark, data))
    predicted_st = {
        (row["race_id"], row["waku"]): row["predicted_st"] for row in predictions
    }
    valid_entries = [row for row in entries if row["reg_no"] is not None]
    actual_st = {
        (r["race_id"], r["waku"]): r["st"]
        for r in valid_entries
        if r["date"] >= SCORING_START_DATE
    }
    assert len(predictions) == len(actual_st) and all(
        0 <= predicted_st[key] <= 1 for key in actual_st
    )
    train_mean = fmean(
        r["st"]
        for r in valid_entries
        if r["date"] < SCORING_START_DATE and r["st"] is not None
    )
    test_labels = {key: float(st) for key, st in actual_st.items() if st is not None}
    rmse = sqrt(fmean((st - predicted_st[key]) ** 2 for key, st in test_labels.items()))
    assert rmse < 0.9 * sqrt(
        fmean((st - train_mean) ** 2 for st in test_labels.values())
    )


def test_walk_forward_win_rate_matches_predicted_probability(spark, data, races):
    bets = collect_dicts(forecasts.score_walk_forward(spark, data))
    assert sorted(bet["race_id"] for bet in bets) == sorted(
        r for r in races if r >= "2025"
    )
    for quarter, quarter_bets in group_rows(bets, "quarter").items():
        train_labels = orders(
            races, 1, until=f"{quarter[:4]}{int(quarter[-1]) * 3 - 2:02}"
        )
        assert {bet["train_races"] for bet in quarter_bets} == {len(train_labels)}
    entries_by_key = {
        (race, row["waku"]): row for race, rows in races.items() for row in rows
    }
    for bet in bets:
        entry = entries_by_key[bet["race_id"], bet["pick_waku"]]
        payout = entry["tansho_payout"] if entry["tansho_waku"] == entry["waku"] else 0
        assert (bet["won"], bet["returned"]) == (entry["rank"] == 1, payout or 0)
    win_rate = fmean(bet["won"] for bet in bets)
    assert (
        win_rate
        >= fmean(entries_by_key[bet["race_id"], 1]["rank"] == 1 for bet in bets) - 0.02
    )
    assert abs(win_rate - fmean(bet["win_prob"] for bet in bets)) <= 0.06


def race_rows(race_id: str, ranks: str) -> list[dict]:
    return [
        make_archive_row(
            race_id,
            waku,
            reg_no=waku,
            motor_no=waku,
            rank=rank,
            course=rank,
            st=f".1{rank}",
        )
        for waku, rank in zip("123456", ranks)
    ]


def test_same_day_results_do_not_leak_into_scores(spark, tmp_path):
    train_rows = [
        row for day in range(10, 20) for row in race_rows(f"202401{day}0101", "213456")
    ]

    def compute_scores(ranks: str):
        same_day_rows = race_rows("202501010101", ranks) + race_rows(
            "202501010102", ranks
        )
        data_dir = write_inputs(
            tmp_path / ranks, entry_archive=train_rows + same_day_rows
        )
        return forecasts.win_score_model(spark, data_dir)

    assert_same_rows(compute_scores("123456"), compute_scores("654321"))


def test_win_probabilities_are_uniform_without_training_data(spark, tmp_path):
    blank_race = [make_archive_row("202501010101", waku) for waku in "123456"]
    scores_df = forecasts.win_score_model(
        spark, write_inputs(tmp_path, entry_archive=blank_race)
    )
    assert [row["win_prob"] for row in collect_dicts(scores_df)] == pytest.approx(
        [1 / 6] * 6
    )
