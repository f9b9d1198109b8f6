"""Small test datasets covering edge cases. All names, IDs and malformed lines are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from larkwood import limits
from larkwood.sources.tables import SCHEMAS

# Low thresholds let small inputs exercise every code path for large or skewed data.
LOW_LIMIT_SETTINGS = {
    limits.BROADCAST_BYTES.setting: -1,
    limits.GROUP_ROWS.setting: 12,
    limits.BLOCK_VECTORS.setting: 24,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
}

WIDE_ID = 2**32
MAX_PLAY_COUNT = 2**31 - 1

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

PLAY_LINES = [
    *(
        "1 10 5",
        "1 10 5",
        "1 20 3  ",
        "+2 007 0",
        "2 30 -4",
        "-2147483648 2147483647 1",
    ),
    *("", " ", "1 10", "1 10 5 7", " 1 10 5", "1  10", " 1 10", "1\t10\t5", "1 10 5\t"),
    *(
        "1 x 5",
        "1 1.5 5",
        "1 1e3 5",
        "1 2147483648 5",
        "1 - 5",
        "1 \u0663 5",
        "1 10 5\u2028",
    ),
]
ARTIST_LINES = [
    *(
        "10\t Blue Anvil \t",
        "10\tAnvil",
        "11\tA\tB",
        "12\t",
        "+013\t\x00\x1fLow\x01",
        "7\t\u00a0x",
    ),
    *(
        "20\tLine\u2028Break\u0085",
        "",
        "13",
        "x\tName",
        "\tName",
        "1.5\tName",
        "14 \tName",
    ),
    "2147483648\tName",
]
ALIAS_LINES = [
    *("30\t12", "20\t10", "030\t20\t\t", "40\t40", "30\tx"),
    *(
        "",
        "\t",
        "\t10",
        "20\t",
        "20",
        "20\t10\t5",
        "20\t\t10",
        "20 \t10",
        "20\t99999999999",
    ),
]


def write_tables(data_dir: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> str:
    """Write every table as Parquet with its declared schema. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        fields = [column.split() for column in schema.split(",")]
        arrow_schema = pa.schema(
            [(column, _ARROW_TYPES[dtype]) for column, dtype in fields]
        )
        records = [
            dict(zip(arrow_schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_lines(path: Path, lines: Sequence[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def make_clustered_pairs(
    users: int = 60, artists: int = 45, artists_per_user: int = 9
) -> list[tuple[int, int, int]]:
    """Generate play counts for distinct user-artist pairs within the same cluster (`id % 3`)."""
    rng = random.Random(1)
    return [
        (user, artist, rng.randint(1, 9))
        for user in range(users)
        for artist in rng.sample(range(user % 3, artists, 3), artists_per_user)
    ]


def make_cell_values(count: int, seed: int = 2) -> list[list[int]]:
    """Generate valid cells whose cover type depends on elevation and soil, plus label noise."""
    rng, cells = random.Random(seed), []
    for _ in range(count):
        elevation = rng.randint(2000, 3599)
        area, soil = rng.randrange(4), rng.randrange(40)
        cover_type = (
            7 if elevation > 3200 else 1 if elevation > 2600 else 5 if soil % 3 else 2
        )
        if rng.random() < 0.05:
            cover_type = rng.choice([1, 2, 3, 5, 7])
        numeric_features = [elevation, *(rng.randint(0, 90) for _ in range(9))]
        area_one_hot = [int(i == area) for i in range(4)]
        soil_one_hot = [int(i == soil) for i in range(40)]
        cells.append([*numeric_features, *area_one_hot, *soil_one_hot, cover_type])
    return cells


def csv_line(values: Sequence) -> str:
    return ",".join(map(str, values))


def edge_case_tables() -> dict[str, list[tuple]]:
    """Build all tables' rows, with nulls, duplicates, ties, hot keys, 64-bit IDs, chains and cycles."""
    lines_by_table = {
        "play_lines": PLAY_LINES,
        "artist_lines": ARTIST_LINES,
        "alias_lines": ALIAS_LINES,
        "cover_lines": _cover_lines(),
    }
    return {
        "plays": _plays(),
        "artists": _artists(),
        "artist_aliases": _with_line_numbers(_corrections()),
        "submissions": _submissions(),
        "target_users": [
            (user,) for user in (0, 0, 1, 2, 90, 91, 92, 500, WIDE_ID + 1, None)
        ],
        "cover_cells": _cells(),
        "code_book": _code_book(),
        **{
            name: _with_line_numbers(list(zip(lines)))
            for name, lines in lines_by_table.items()
        },
    }


def _with_line_numbers(rows: Sequence[tuple]) -> list[tuple]:
    """Prepend non-contiguous line numbers and reverse the rows to expose reliance on row order."""
    return [(3 * i + 5, *row) for i, row in enumerate(rows)][::-1]


def _plays() -> list[tuple]:
    rng = random.Random(3)
    typical_plays = [
        (rng.randrange(1, 30), int(80 * rng.random() ** 2), 2) for _ in range(250)
    ]
    all_artist_plays = [(0, artist, 1 + artist % 3) for artist in range(80)]
    top_artist_plays = [(1, artist, 1) for artist in range(75)]
    hot_key_plays = [(user, 0, 1) for user in range(91, 103)] + [(5, 0, 1)] * 150
    invalid_plays = [
        (None, 3, 1),
        (3, None, 1),
        (90, 3, None),
        (90, 4, 0),
        (4, 200, -7),
        (None, None, None),
    ]
    overflow_plays = [
        (WIDE_ID + 1, 1, MAX_PLAY_COUNT),
        (WIDE_ID + 1, 1, MAX_PLAY_COUNT),
        (-5, WIDE_ID + 2, 4),
        (2, -WIDE_ID, 1),
    ]
    return (
        typical_plays
        + all_artist_plays
        + top_artist_plays
        + hot_key_plays
        + invalid_plays
        + overflow_plays
    )


def _artists() -> list[tuple]:
    valid_rows = [
        (artist, f"Band {artist}") for artist in (0, 1, 2, *range(8, 70), 300)
    ]
    duplicate_id_rows = [
        (1, "Band 1"),
        (2, "\u00c4rger"),
        (2, " Padded"),
        (3, "\uff21"),
        (3, "\U0001f3b5"),
    ]
    return (
        valid_rows
        + duplicate_id_rows
        + [(4, None), (5, ""), (6, " \t\x01"), (7, "\u00a0"), (None, "Nobody")]
    )


def _corrections() -> list[tuple]:
    chain = [(bad_id, bad_id + 1) for bad_id in range(30, 52)]
    cycles = [
        (60, 61),
        (61, 62),
        (62, 60),
        (63, 60),
        (64, 65),
        (65, 64),
        (66, 66),
        (67, 66),
    ]
    overridden = [
        (10, 11),
        (10, 11),
        (10, 0),
        (10, None),
        (None, 9),
        (12, 0),
        (WIDE_ID + 2, 400),
    ]
    return chain + cycles + overridden + [(401, 402)]


def _submissions() -> list[tuple]:
    rng, rows = random.Random(4), []
    for i in range(200):
        user = rng.choice([0, 0, 0, 500, 501, None, *range(1, 12)])
        artist = rng.choice([0, 0, 600, None, *[rng.randrange(80)] * 6])
        received_at = datetime(2025, 3, 3, tzinfo=UTC) + timedelta(minutes=17 * i)
        delay = timedelta(hours=rng.choice([0, 0, 1, 30, -5]))
        pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)
        played_at = rng.choice([*[received_at - delay] * 8, pre_epoch, None])
        rows += [(7 * i, user, artist, played_at, received_at)] * rng.choice([1, 1, 3])
    return rows


def _cells() -> list[tuple]:
    cells = make_cell_values(120)
    overrides = [
        (0, None),
        (1, 361),
        (1, 360),
        (2, -1),
        (3, -9999),
        (3, 0),
        (4, -50),
        (7, 256),
    ]
    overrides += [(9, -1), (10, None), (11, 2), (12, 1), (20, 1), (30, None)]
    overrides += [(54, None), (54, 0), (54, 9)]
    for cell, (column_index, value) in zip(cells, overrides):
        cell[column_index] = value
    cells[30][10:54] = [0] * 44
    cells[31] = cells[32]
    return [(2 * i - 20, *cell) for i, cell in enumerate(cells)]


def _cover_lines() -> list[str]:
    cells = make_cell_values(40)
    overrides = [
        (0, "1.5"),
        (1, ""),
        (2, "2147483648"),
        (3, "9223372036854775808"),
        (4, "n/a"),
    ]
    overrides += [
        (5, " 7"),
        (6, "+007"),
        (7, "-.5e+3"),
        (8, "."),
        (9, "\u0663"),
        (54, "0"),
    ]
    for cell, (column_index, value) in zip(cells, overrides):
        cell[column_index] = value
    lines = [csv_line(cell) for cell in cells]
    return [
        *lines,
        lines[-1],
        "",
        "1,2,3",
        f"{lines[-1]},",
        lines[-1].replace(",", ";"),
    ]


def _code_book() -> list[tuple]:
    unit_codes = {1: "x2", 2: "9", 3: None, 4: ""}
    soil_rows = [
        (
            "soil",
            code,
            f"Soil {code}",
            unit_codes.get(code, f"{code % 8 + 1}{code % 7}00"),
        )
        for code in range(39)
    ]
    sizes = {"wilderness": 4, "cover": 7, "climatic_zone": 9, "geologic_zone": 9}
    other_rows = [
        (category, code, f"{category} {code}", None)
        for category in sizes
        for code in range(sizes[category])
    ]
    return soil_rows + other_rows
