"""A copy of the sample tables with synthetic edge-case rows added for the tests."""

import math
import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import TABLE_NAMES, ParquetTables

HEADER = "datetime,season,holiday,workingday,weather,temp,atemp,humidity,windspeed"
VALID_CSV_LINE = "2024-03-10 02:00:00,1,0,1,2,9.5,-8,70,0.25"
EDGE_CASE_LINES = [
    VALID_CSV_LINE,
    ' "2024-01-20 00:00:00" , "1",0 ,NA,"NA","",,-0,007',
    "",
    " ",
    HEADER,
    VALID_CSV_LINE + ",",
    VALID_CSV_LINE + "\r\r",
    VALID_CSV_LINE + "\t",
    VALID_CSV_LINE.replace("03-10", "02-30"),
    VALID_CSV_LINE.replace("2024", "0000"),
    VALID_CSV_LINE.replace("02:00:00", "24:00:00"),
    VALID_CSV_LINE.replace("02:00:00", "23:59:60"),
    VALID_CSV_LINE.replace(" 02", "T02"),
    *(
        VALID_CSV_LINE.replace("9.5", text)
        for text in ["1e3", ".5", "5.", "+5", "NaN", "9" * 400, "na", '"']
    ),
    *(
        VALID_CSV_LINE.replace(",2,", f",{code},")
        for code in [2**31 - 1, 2**31, "2.0", "٢", '" 2"']
    ),
]
EDGE_CASE_TEXTS = [
    "Park",
    "PARK",
    "park ",
    "",
    "NA",
    " NA",
    'say "hi", \\ then\\',
    "one\r\ntwo\rthree\nfour\r",
    "#a.b`c",
    "\N{BICYCLE}",
    "\N{FULLWIDTH LATIN SMALL LETTER A}",
]


def _inject_edge_cases(
    rows: list[dict],
    values_by_column: dict[str, list],
    rng: random.Random,
    times: int = 3,
) -> None:
    for column, edge_values in values_by_column.items():
        for value in edge_values * times:
            rng.choice(rows)[column] = value


def _corrupt_rentals(rows: list[dict], rng: random.Random) -> None:
    hot_key = {name: rows[0][name] for name in ("city_id", "station_id")}
    for row in rows[::3]:
        row.update(hot_key)
    readings = dict.fromkeys(
        ["temp", "windspeed"], [None, math.nan, math.inf, -math.inf, -0.0]
    )
    timestamps = [
        None,
        datetime(2023, 3, 12, 2),
        datetime(2024, 3, 10, 2),
        datetime(2024, 11, 3, 1),
    ]
    codes = {
        "season": [None, -1, 10],
        "holiday": [None, 2],
        "weather": [None, 0, 4, 12],
    }
    _inject_edge_cases(
        rows,
        {**readings, **codes, "datetime": timestamps, "station_id": [None, 7]},
        rng,
    )
    _inject_edge_cases(rows, {"city_id": [rng.randrange(900, 999)]}, rng)
    if "count" in rows[0]:
        _inject_edge_cases(rows, {"count": [None, 0, -1, 1], "casual": [None]}, rng)
    rows += [{**row, "row_id": -1 - i} for i, row in enumerate(rng.sample(rows, 40))]


def _corrupt_heldout_log(rows: list[dict], rng: random.Random) -> None:
    def clone_candidate(source_id: int, candidate_id: int, **overrides) -> list[dict]:
        source_rows = [row for row in rows if row["candidate_id"] == source_id]
        return [
            {**row, "candidate_id": candidate_id, **overrides} for row in source_rows
        ]

    rows += (
        clone_candidate(15, 90)
        + clone_candidate(15, 91)
        + clone_candidate(1, 92, prediction=math.inf)
    )
    rows += [{**clone_candidate(3, 3)[0], "row_id": 10**12}]
    rows += rng.sample(rows, 50) + [rows[0]] * 500
    rng.shuffle(rows)


def _corrupt_uploads(rows: list[dict]) -> None:
    train_lines = [
        f"{line},1,2,{'9' * (18 + i % 2)}"
        for i, line in enumerate(EDGE_CASE_LINES[1:9])
    ]
    bodies = [
        ("test", "\n".join([HEADER, *EDGE_CASE_LINES])),
        ("test", "\N{BYTE ORDER MARK}" + "\r\n".join([HEADER, *EDGE_CASE_LINES, ""])),
        (
            "train",
            "\n".join(
                [
                    HEADER + ',,NA," x"',
                    *train_lines,
                    VALID_CSV_LINE,
                    f"{VALID_CSV_LINE},1,{2**63},3",
                ]
            ),
        ),
        ("train", None),
        ("test", ""),
        ("test", HEADER),
        ("test", "\n" + VALID_CSV_LINE),
    ]
    rows += [
        {**rows[0], "file_id": -1 - i, "file_kind": kind, "body": body}
        for i, (kind, body) in enumerate(bodies)
    ]


def write_edge_case_tables(source: ParquetTables, output_dir) -> None:
    rng = random.Random(7)
    tables = {name: source.arrow(name).to_pylist() for name in TABLE_NAMES}
    _corrupt_rentals(tables["rentals_train"], rng)
    _corrupt_rentals(tables["rentals_test"], rng)
    _corrupt_heldout_log(tables["heldout_log"], rng)
    _corrupt_uploads(tables["uploads"])
    for station, text in zip(tables["stations"], EDGE_CASE_TEXTS):
        station.update(area_kind=text, remarks=text)
    _inject_edge_cases(
        tables["stations"],
        {"elevation": [math.nan, math.inf], "docks": [None]},
        rng,
        times=1,
    )
    _inject_edge_cases(
        tables["lineitem"],
        {"l_returnflag": [None, "r", "R "], "l_tax": [None, math.nan]},
        rng,
    )
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows, source.arrow(name).schema)
        pq.write_table(table, f"{output_dir}/{name}.parquet")
