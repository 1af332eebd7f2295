"""Tests for report parsing, using small synthetic reports and hand-computed expected values."""

from datetime import date, datetime

from furlong.plans import ingest
from tests.compare import assert_tables_equal, values
from tests.made_up import (
    THURSDAY,
    block,
    make_download,
    make_runner_lines,
    write_tables,
)


def test_start_combines_header_with_entry_weight_and_odds_lines(spark, tmp_path):
    body = block(
        make_runner_lines(1, 4, "말하나"),
        header="1400M 국5등급 경주명 : 일반 주로:불량 (23%)",
    )
    data_dir = write_tables(tmp_path, race_reports=[make_download(1, body)])
    starts_df = ingest.race_report_load(spark, data_dir)
    assert [row.asDict() for row in starts_df.collect()] == [
        {
            "id": 1,
            "round": 47,
            "round_detail": 1,
            "distance": 1400,
            "humidity": 20,
            "grade": 5,
            "goal_number": 1,
            "start_number": 4,
            "horse_name": "말하나",
            "horse_birth": "한",
            "horse_sex": "수",
            "horse_age": 3,
            "burden_weight": 53,
            "jockey_name": "기수가",
            "teacher_name": "조교가",
            "rating": 41,
            "horse_weight": 480,
            "horse_weight_diff": -6,
            "record": "1:27.3",
            "current_day": date(2019, 7, 6),
            "win_odd": 3.2,
            "place_odd": 1.4,
        }
    ]


def test_invalid_line_rejects_only_affected_runner(spark, tmp_path, store):
    body = block(
        make_runner_lines("중지", 1, "탈락"),
        make_runner_lines(1, 2, "먼저"),
        make_runner_lines(2, 3, "정상"),
        make_runner_lines(1, "02", "나중"),
    )
    data_dir = write_tables(tmp_path, race_reports=[make_download(1, body)])
    starts_df = ingest.race_report_load(spark, data_dir, store.path)
    assert values(starts_df, "id", "horse_name") == [(1, "정상"), (2, "나중")]
    assert values(
        store.read("race_line_rejects"), "line_number", "section", "reason"
    ) == [
        (2, "entry", "malformed"),
        (2, "odds", "unmatched"),
        (2, "weight", "malformed"),
        (3, "entry", "superseded"),
        (3, "odds", "superseded"),
        (3, "weight", "superseded"),
    ]


def test_races_without_loaded_rows_still_consume_sequence_number(spark, tmp_path):
    special_race = block(
        make_runner_lines(1, 1, "특별"), header="경주명 : 특별", dashes=94
    )
    reports = [
        make_download(1, block(make_runner_lines(1, 1, "셋째")), meet=2),
        make_download(2, block() + block(make_runner_lines(1, 1, "둘째")), meet=1),
        make_download(
            3,
            block(make_runner_lines(1, 1, "첫째"), dashes=94) + special_race,
            date(2019, 6, 30),
        ),
        make_download(4, "no rule at all", date(2019, 6, 29)),
    ]
    starts_df = ingest.race_report_load(
        spark, write_tables(tmp_path, race_reports=reports)
    )
    expected = [(1, 1, "첫째"), (2, 4, "둘째"), (3, 5, "셋째")]
    assert values(starts_df, "id", "round_detail", "horse_name") == expected


def test_loads_latest_download_with_non_null_body(spark, tmp_path):
    same_timestamp = {"fetched_at": datetime(2025, 1, 1)}
    reports = [
        make_download(
            1,
            block(make_runner_lines(1, 1, "초안"), make_runner_lines(2, 2, "취소")),
            **same_timestamp
        ),
        make_download(
            2,
            block(make_runner_lines(2, 1, "초안"), make_runner_lines(1, 3, "추가")),
            **same_timestamp
        ),
        make_download(3, None, fetched_at=datetime(2026, 1, 1)),
    ]
    data_dir = write_tables(tmp_path, race_reports=reports + reports)
    assert values(ingest.race_report_load(spark, data_dir), "start_number") == [1, 3]
    changes = values(ingest.report_revisions(spark, data_dir), "start_number", "change")
    assert changes == [(1, "amended"), (2, "removed"), (3, "added")]


def test_horse_fields_are_indexed_from_end_of_line(spark, tmp_path, store):
    lines = [
        "말둘 미 암 2015/07/04 x 외4 x x x x 7 9 2 1 0 5 1 1 0 x x",
        "말하나 한 수 2016/07/04 x 국5 x x x x x 9 2 1 0 5 1 1 0 x 41 x",
        "",
        "말셋 한(포) 거 2019/08/01 x 국미 x x x x 9 2 1 0 5 1 1 0 x x",
        "말넷 한 수 2016/02/30 x 국5 x x x x 9 2 1 0 5 1 1 0 x x",
        "말다섯 한 수 2016/07/04 x 국5 x x x x 9 2 1 0 5 1 ? 0 x x",
        "말여섯 한 수",
    ]
    roster = make_download(1, "\n".join(lines), THURSDAY, kind="horse")
    data_dir = write_tables(tmp_path, roster_reports=[roster])
    horses_df = ingest.horse_roster_load(spark, data_dir, store.path)
    actual = values(
        horses_df, "id", "total_appearances", "yearly_appearances", "rating", "age_day"
    )
    assert actual == [(1, 9, 5, 0, 1461), (2, 9, 5, 41, 1095), (3, 9, 5, 0, 0)]
    rejects = values(store.read("horse_line_rejects"), "line_number", "reason")
    assert rejects == [(5, "bad_date"), (6, "bad_number"), (7, "short")]


def test_jockey_header_lines_are_skipped_not_rejected(spark, tmp_path, store):
    body = "기수명 조 생일\n기수가 x 1990/01/02 29 2018/07/04 52 50 300 30 25 20 100 10 8 7 x"
    data_dir = write_tables(
        tmp_path, roster_reports=[make_download(1, body, THURSDAY, kind="jockey")]
    )
    jockeys_df = ingest.jockey_roster_load(spark, data_dir, store.path)
    actual = values(
        jockeys_df, "age", "weight_1", "weight_2", "yearly_third_place", "carrer_day"
    )
    assert actual == [(29, 52, 50, 7, 365)]
    assert store.read("jockey_line_rejects").isEmpty()


def test_race_report_load_is_idempotent(spark, tiny_dir, store):
    first_load_df = ingest.race_report_load(spark, tiny_dir, store.path)
    ingest.race_report_load(spark, tiny_dir, store.path)
    assert_tables_equal(store.read("race_starts"), first_load_df)
