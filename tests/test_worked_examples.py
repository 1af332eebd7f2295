"""Tests comparing jobs with hand-computed results on small synthetic inputs with nulls and ties."""

import math
from datetime import date, timedelta

import pytest

from furlong.plans import backtests, datasets, histories, ingest
from tests import made_up
from tests.compare import values
from tests.made_up import SATURDAY, THURSDAY, make_download, snapshot, start

WEEK = timedelta(weeks=1)
SUNDAY = SATURDAY + timedelta(days=1)
ROUND = made_up.week_index(SATURDAY)
DAYS = [date(2022, 1, day) for day in (1, 2, 8)]


@pytest.fixture
def run(spark, tmp_path):
    def run_and_collect(job, **tables) -> set[tuple]:
        rows = job(spark, made_up.write_tables(tmp_path, **tables)).collect()
        assert len(set(rows)) == len(rows)
        return set(map(tuple, rows))

    return run_and_collect


def test_missing_reports(run):
    valid_download = make_download(1, "races")
    # The error page has the same timestamp as the valid download; its higher ID breaks the tie.
    races = [
        valid_download,
        valid_download,
        valid_download | {"report_id": 2, "body": "<html>503"},
        make_download(3, None, SUNDAY),
    ]
    rosters = [
        make_download(1, "x", THURSDAY, kind="horse"),
        make_download(2, None, THURSDAY, kind="horse"),
    ]
    rosters += [make_download(3, "<pre> </pre>", THURSDAY, kind="jockey")]
    rosters += [make_download(4, "x", SATURDAY, kind="trainer")]
    assert run(ingest.missing_reports, race_reports=races, roster_reports=rosters) == {
        (1, "race", SATURDAY, ROUND, "empty", 2),
        (1, "race", SUNDAY, ROUND, "failed", 1),
        (1, "jockey", THURSDAY, ROUND, "empty", 1),
        (1, "trainer", THURSDAY, ROUND, "absent", 0),
    }


def test_snapshot_fallback_join(run):
    horses = [
        snapshot(9, "h", THURSDAY - 5 * WEEK, total_appearances=1),
        snapshot(2, "h", THURSDAY - 2 * WEEK, total_appearances=2, total_first_place=2),
        snapshot(3, "h", THURSDAY - 2 * WEEK, total_appearances=3),
        snapshot(4, "h", THURSDAY + WEEK, total_appearances=4),
        snapshot(5, None),
    ]
    starts = [start(1, horse_name="h"), start(2)]
    assert run(
        datasets.snapshot_fallback_join, race_starts=starts, horse_snapshots=horses
    ) == {
        (1, ROUND, 3, 2, 3, *[None] * 9),
        (2, ROUND, *[None] * 12),
    }


def test_next_day_form(run):
    # Eleven race days: the win on the first falls outside the window, and the last has two rides.
    rides = [*enumerate([1, 5, 5, 5, 5, 5, 5, 5, 3, 0, 2]), (10, None)]
    starts = [
        start(n, SATURDAY + week * WEEK, jockey_name="j", goal_number=position)
        for n, (week, position) in enumerate(rides)
    ]
    starts[-1]["horse_name"], last_race_date = "h", SATURDAY + 10 * WEEK
    assert run(histories.next_day_form, race_starts=starts) == {
        (
            "jockey",
            "j",
            last_race_date,
            1,
            0,
            1,
            11,
            2 / 11,
            4 / 11,
            11,
            1,
            3,
            1 / 11,
            3 / 11,
        ),
        ("horse", "h", last_race_date, *[0] * 11),
    }


@pytest.fixture(scope="module")
def rated_races() -> dict:
    """Build input tables with three decision stump models and four held-out races.

    Each model predicts 3/4 for a rating above 50 and 1/4 otherwise.
    """
    stump = [{"feature": "rating", "threshold": 50.0}]
    stump += [{"leaf_value": -math.log(3)}, {"leaf_value": math.log(3)}]
    nodes = [
        {"stage": "best", "model": model_id, "tree": 0, "node": node_id, **node}
        for model_id in range(3)
        for node_id, node in enumerate(stump, start=1)
    ]
    runners = [
        (DAYS[0], 1, None, 3, 9.0),
        (DAYS[0], 1, 60, 2, 4.0),
        (DAYS[0], 1, 70, 1, 2.0),
        (DAYS[1], 2, 50, 1, 3.125),
        (DAYS[1], 2, None, None, 5.0),
        (DAYS[2], 3, 90, 1, None),
        (DAYS[2], 4, 10, None, 2.0),
        (date(2022, 12, 31), 5, 90, 1, 2.0),
    ]
    starts = [
        start(
            n,
            race_date,
            race,
            start_number=n,
            rating=rating,
            goal_number=position,
            win_odd=odds,
        )
        for n, (race_date, race, rating, position, odds) in enumerate(runners, start=1)
    ]
    return {"tree_nodes": nodes, "race_starts": starts}


def test_winner_backtest(spark, tmp_path, store, rated_races):
    input_dir = made_up.write_tables(tmp_path, **rated_races)
    result_df = backtests.winner_backtest(spark, input_dir, store.path)
    actual = values(result_df, "id", "target", "mean_pred_high_target", "mean_pred")
    assert [row[1:3] for row in actual] == [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
        (0, 0),
        (1, 1),
        (0, 1),
    ]
    assert [4 * row[3] for row in actual] == pytest.approx([1, 3, 3, 1, 1, 3, 1])
    assert values(store.read("hit_report"), "races", "hits") == [(4, 2)]


def test_win_bet_returns(run, rated_races):
    assert run(backtests.win_bet_returns, **rated_races) == {
        (DAYS[0], 1, 0, 0, -100, -100, 100),
        (DAYS[1], 1, 1, 313, 213, 113, 0),
        (DAYS[2], 1, 0, 0, -100, 13, 100),
    }


def test_bet_type_hits(run, rated_races):
    assert run(backtests.bet_type_hits, **rated_races) == {
        ("win", 4, 2, 0.5),
        ("place", 4, 3, 0.75),
        ("quinella", 2, 1, 0.5),
        ("quinella_place", 2, 1, 0.5),
        ("exacta", 2, 0, 0),
        ("trio", 1, 1, 1),
        ("trifecta", 1, 0, 0),
    }


def test_score_calibration(run, rated_races):
    # Sorted by score and then ID, the starts are 1, 4, 5, 7, 2, 3 and 6.
    actual = sorted(run(backtests.score_calibration, **rated_races))
    wins_by_decile = {1: 0, 2: 1, 3: 0, 5: 0, 6: 0, 8: 1, 9: 1}
    assert [row[:4] for row in actual] == [
        (decile, 1, wins, wins) for decile, wins in wins_by_decile.items()
    ]
    assert [4 * row[6] for row in actual] == pytest.approx([1, 1, 1, 1, 3, 3, 3])
