"""Test data builders for rows and reports. All names and values, even corrupt ones, are synthetic."""

import math
import random
import unicodedata
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from furlong.functions.dates import FIRST_THURSDAY
from furlong.schemas import COUNTERS, KINDS, NAME_COLUMNS, TABLE_SCHEMAS

THURSDAY = date(2019, 7, 4)
SATURDAY = date(2019, 7, 6)
HEADER = "1400M 국5등급 경주명 : 일반 주로:양호 (7%)"


def _to_arrow(name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema, filling omitted fields with null."""
    return spark.createDataFrame(_to_arrow(name, rows), TABLE_SCHEMAS[name])


def write_file(path: Path, name: str, rows: Sequence[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow(name, rows), path)


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are empty."""
    for name in TABLE_SCHEMAS:
        write_file(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def corrupt_files(files: Iterable[Path]) -> None:
    """Overwrite files with zeros, so that a job fails if it opens one."""
    for file in files:
        file.write_bytes(bytes(file.stat().st_size))


def week_index(day: date) -> int:
    return (day - FIRST_THURSDAY).days // 7


def start(row_id: int, day: date = SATURDAY, race: int = 1, **values: object) -> dict:
    return {
        "id": row_id,
        "round": week_index(day),
        "round_detail": race,
        "current_day": day,
        **values,
    }


def snapshot(
    row_id: int, name: str | None, day: date = THURSDAY, **values: object
) -> dict:
    return {
        "id": row_id,
        "round": week_index(day),
        "name": name,
        "current_day": day,
        **values,
    }


def make_download(
    report_id: int, body: str | None, day: date = SATURDAY, **values: object
) -> dict:
    """Build a download record. By default, ``fetched_at`` increases with ``report_id``."""
    fetched_at = datetime(2024, 1, 1, tzinfo=UTC) + timedelta(minutes=report_id)
    defaults = {
        "report_id": report_id,
        "meet": 1,
        "report_date": day,
        "fetched_at": fetched_at,
    }
    return {**defaults, "body": body, **values}


def make_runner_lines(
    position: object, gate: object, horse: str, odds: object = 3.2
) -> list[str]:
    """Build the entry, weight and odds lines for one runner."""
    return [
        f" {position} {gate} {horse} 한 수 3 52.5 기수가 조교가 x 41",
        f" {position} {gate} {horse} 480( -6) 1:27.3 x",
        f" {position} {gate} x x {odds} 1.4",
    ]


def block(*runners: Sequence[str], header: str = HEADER, dashes: int = 97) -> str:
    """Build the report text for one race. The first runner is on line 2 of each section."""
    segments = [header] + [""] * 13
    for offset, lines in zip((2, 4, 6), zip(*runners, strict=True), strict=False):
        segments[offset] = "\n".join(lines)
    return "".join(f"\n{segment}\n" + "-" * dashes for segment in segments)


_NAMES = [
    "가람",
    "나래",
    "다솜",
    "Mira",
    "MIRA",
    "라온",
    "😀",
    unicodedata.normalize("NFD", "가람"),
]
_STORED_NAMES = [
    *_NAMES,
    *_NAMES[:3],
    None,
    "",
    " 가람 ",
    'a,"b"\\',
    "two\r\nlines",
    "#1",
]
_MALFORMED_TOKENS = [
    "",
    "중지",
    "+2",
    "007",
    "-3",
    "1234567890",
    "５",
    "1.5",
    "2019/2/30",
    "0000/1/1",
    "a b",
]
_DAYS = sorted(
    {date(2018, 8, 4) + timedelta(weeks=13 * step, days=step % 2) for step in range(22)}
    | {
        date(2019, 1, 5),
        date(2019, 1, 6),
        date(2019, 6, 30),
        date(2019, 7, 1),
        date(2019, 10, 5),
    }
    | {date(2021, 12, 30), date(2021, 12, 31), date(2022, 1, 1), date(2022, 12, 31)}
)


def _corrupt_line(line: str, rng: random.Random) -> str:
    tokens = line.split(" ")
    if rng.random() < 0.2:
        tokens[rng.randrange(len(tokens))] = rng.choice(_MALFORMED_TOKENS)
    if rng.random() < 0.1:
        tokens = tokens[: rng.randrange(len(tokens))]
    return rng.choice([" ", " ", "  ", "\t", "\u3000", "\u00a0"]).join(tokens)


def _simulate_download_body(text: str, rng: random.Random) -> str | None:
    corrupt_bodies = [
        None,
        "",
        " \n",
        "<html><body>503</body></html>",
        "<html><pre></pre></html>",
        f"<pre>{text}",
        text[: len(text) // 2],
    ]
    valid_bodies = [
        text,
        text.replace("\n", "\r\n"),
        f'<pre class="a">{text}</pre><pre>끝</pre>',
    ]
    return rng.choice(corrupt_bodies if rng.random() < 0.25 else valid_bodies)


def _generate_dirty_race_text(day: date, rng: random.Random) -> str:
    headers = [
        HEADER,
        HEADER,
        "900M 경주명 : 일반전 주로:불량",
        "경주명 : 일반 100%",
        "경주명 : 특별",
        "",
    ]
    dashes = 94 if day < date(2019, 7, 1) else 97
    races = []
    for _ in range(rng.randint(1, 3)):
        runners = [
            make_runner_lines(
                position, rng.randint(1, 7), rng.choice(_NAMES), rng.choice([3.2, 11])
            )
            for position in range(1, 6)
        ]
        lines = [[_corrupt_line(line, rng) for line in runner] for runner in runners]
        separator_width = rng.choice([dashes] * 12 + [94, 97, 200])
        races.append(block(*lines, header=rng.choice(headers), dashes=separator_width))
    return "".join(races)


def _generate_dirty_roster_text(kind: str, rng: random.Random) -> str:
    lines = ["기수명 조교사명 x 생일 " + "x " * 14]
    for name in rng.choices([*_NAMES, "기수가", "기수가", "조교가"], k=9):
        birth_date = rng.choice(["2015/07/04", "2016/7/4", "2031/1/1", "0001/01/01"])
        counters = " ".join(str(rng.randrange(9)) for _ in COUNTERS)
        ignored_fields = "x " * rng.randint(4, 7)
        layouts = {
            "horse": f"한(포) 암 {birth_date} x 외4 {ignored_fields}{counters} 5 {rng.choice(['', '41 '])}x",
            "jockey": f"x {birth_date} 29 2020/7/4 {rng.choice([0, 52, 53])} 50 {counters}",
            "trainer": f"x {birth_date} 49 2020/07/04 {counters} x",
        }
        lines.append(_corrupt_line(f"{name} {layouts[kind]}", rng))
    return "\n".join(lines)


def _generate_dirty_downloads(rng: random.Random) -> dict[str, list[dict]]:
    races, rosters = [], []
    for day, meet in product(_DAYS[:14], (1, 2)):
        thursday = FIRST_THURSDAY + timedelta(weeks=week_index(day))
        for kind in ("race", *KINDS, "own er/%"):
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                metadata = {
                    "meet": meet,
                    "fetched_at": datetime(2024, 1, rng.randint(1, 2)),
                }
                if kind == "race":
                    body = _simulate_download_body(
                        _generate_dirty_race_text(day, rng), rng
                    )
                    races.append(make_download(len(races) + 1, body, day, **metadata))
                else:
                    text = _generate_dirty_roster_text(
                        kind if kind in KINDS else "trainer", rng
                    )
                    body = _simulate_download_body(text, rng)
                    rosters.append(
                        make_download(
                            len(rosters) + 1, body, thursday, kind=kind, **metadata
                        )
                    )
    return {
        "race_reports": races + races[::5],
        "roster_reports": rosters + rosters[::5],
    }


def _generate_dirty_starts(rng: random.Random) -> list[dict]:
    odds = [
        None,
        0.0,
        1.0,
        1.005,
        2.5,
        2.5,
        7.3,
        9999.9,
        10000.5,
        math.nan,
        math.inf,
        -math.inf,
    ]
    choices = {
        "distance": [None, 1000, 1200, 1234],
        "humidity": [None, -1, 0, 4, 5, 14, 19, 20, 99],
        "grade": [3],
        "goal_number": [None, 0, 1, 1, 1, 2, 2, 3, 3, 4, 9],
        "start_number": [None, 1, 2, 3, 4, 5, 6, 7],
        "horse_birth": [None, "한", "미", "한(포)", "호"],
        "horse_sex": [None, "수", "암", "거", "?"],
        "horse_age": [None, 2, 3, 7],
        "burden_weight": [None],
        "rating": [None, 0, 41, 2**31 - 1, -(2**31)],
        "horse_weight": [None, 0, 450, 480, 510],
        "horse_weight_diff": [None, -6, 0, 8],
        "record": [
            None,
            "",
            "-",
            "59.8",
            "1:27.3",
            "1:27.35",
            "1:27.3\n",
            "0:0.0",
            "１:27.3",
        ],
        "win_odd": odds,
        "place_odd": odds,
        **dict.fromkeys(NAME_COLUMNS.values(), _STORED_NAMES),
    }
    ids = rng.sample(range(1, 5_000), 560)
    rows = []
    for row_id in ids[:500]:
        values = {name: rng.choice(options) for name, options in choices.items()}
        if rng.random() < 0.2:
            values["horse_name"] = f"드문{rng.randrange(14)}"
        row = start(row_id, rng.choice(_DAYS), rng.randint(1, 3), **values)
        rows.append(row | {"round": row["round"] + (rng.random() < 0.05)})
    updates = [{}, {}, {"goal_number": 1}, {"jockey_name": "고침"}, {"record": None}]
    reloaded_rows = [
        rng.choice(rows) | rng.choice(updates) | {"id": new_id} for new_id in ids[500:]
    ]
    return rows + reloaded_rows


def _generate_dirty_snapshots(rng: random.Random) -> list[dict]:
    choices = {
        "grade": [
            "국5",
            "국5",
            "외4",
            "국10",
            "😀3",
            "55",
            "5",
            "국미",
            "국산4",
            "국5\n",
            "국５",
            None,
        ],
        "weight_1": [52, 52, 53, -1, 0, None],
        "birth_place": [None, "한", "미", "한(포)", "호"],
        "gender": [None, "수", "암", "거", "?"],
        **dict.fromkeys(
            [*COUNTERS, "age", "carrer_day", "age_day", "rating"], [None, 0, 1, 2, 5]
        ),
    }
    ids = rng.sample(range(1, 5_000), 730)
    rows = []
    for row_id in ids[:700]:
        week = week_index(rng.choice(_DAYS)) + rng.choice([0, 0, 0, 1])
        values = {name: rng.choice(options) for name, options in choices.items()}
        day = FIRST_THURSDAY + timedelta(weeks=week)
        rows.append(snapshot(row_id, rng.choice(_STORED_NAMES), day, **values))
    return rows + [rng.choice(rows) | {"id": row_id} for row_id in ids[700:]]


def generate_dirty_tree_nodes(rng: random.Random, depth: int = 4) -> list[dict]:
    """Generate trees with missing nodes, null or non-finite values, and invalid features."""
    features = [
        "win_odd",
        "place_odd",
        "horse_age",
        "start_number",
        "humidity",
        "record",
        "Rating",
    ]
    rows = []
    for stage, model, tree in product(("normal", "best"), range(3), range(12)):
        for node in range(1, 2 ** (depth + 1)):
            row = {"stage": stage, "model": model, "tree": tree, "node": node}
            invalid_value = (
                rng.choice([None, math.nan, math.inf]) if rng.random() < 0.05 else 0
            )
            if node < 2 ** depth and rng.random() < 0.8:
                threshold = (
                    rng.choice([-1, 0, 2, 2.5, 3, 5])
                    if invalid_value == 0
                    else invalid_value
                )
                row |= {"feature": rng.choice(features), "threshold": threshold}
            else:
                row["leaf_value"] = (
                    rng.randint(-64, 64) / 256 if invalid_value == 0 else invalid_value
                )
            if rng.random() < 0.95:
                rows.append(row)
    return rows


def generate_dirty_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all input tables at small scale, with many nulls, duplicates, ties and bad values."""
    rng = random.Random(seed)
    return {
        "race_starts": _generate_dirty_starts(rng),
        **{f"{kind}_snapshots": _generate_dirty_snapshots(rng) for kind in KINDS},
        **_generate_dirty_downloads(rng),
        "tree_nodes": generate_dirty_tree_nodes(rng),
    }
