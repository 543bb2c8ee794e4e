"""Small test tables. All data is synthetic, including the malformed CSV lines."""

from __future__ import annotations

import gzip
import math
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sensorfuse.schema import CSV_HEADER

NAN, INF = math.nan, math.inf
START = datetime(2024, 3, 4, 22, tzinfo=timezone.utc)

_LONG = pa.int64()
_INT = pa.int32()
_DOUBLE = pa.float64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_READING_COLUMNS = {
    **dict.fromkeys(("sample_idx", "arrival_time", "creation_time"), _LONG),
    **dict.fromkeys("xyz", _DOUBLE),
    **dict.fromkeys(("subject", "model", "device", "gt"), _TEXT),
}
COLUMNS = {
    "phone_accel": _READING_COLUMNS,
    "phone_gyro": _READING_COLUMNS,
    "csv_lines": {
        "file_name": _TEXT,
        "sensor": _TEXT,
        "line_no": _LONG,
        "line_text": _TEXT,
    },
    "reading_uploads": {
        "upload_id": _LONG,
        "uploaded_at": _TIME,
        "sensor": _TEXT,
        **_READING_COLUMNS,
    },
    "prediction_log": {
        **{
            "reading_id": _LONG,
            "run_id": _LONG,
            "fold": _INT,
            "scored_at": _TIME,
            "subject": _TEXT,
            "model": _TEXT,
        },
        **{"label": _DOUBLE, "prediction": _DOUBLE, "probability": pa.list_(_DOUBLE)},
    },
    "model_runs": {
        **{"run_id": _LONG, "run_kind": _TEXT, "impurity": _TEXT},
        **{
            "max_depth": _INT,
            "num_trees": _INT,
            "max_bins": _INT,
            "class_names": pa.list_(_TEXT),
        },
    },
    "forest_nodes": {
        **{
            "node_id": _LONG,
            "tree_id": _LONG,
            "node_depth": _INT,
            "feature": _TEXT,
            "threshold": _DOUBLE,
        },
        **{"left_id": _LONG, "right_id": _LONG, "leaf_class": _TEXT},
    },
}


def write_table(path: Path, table: str, rows: Iterable[dict]) -> None:
    """Write rows to Parquet using the named table's schema. Missing columns are written as null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), pa.schema(COLUMNS[table].items())), path
    )


def write_study(study_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all study tables to Parquet. Tables that are not provided are written empty."""
    for table in COLUMNS:
        write_table(study_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(study_dir)


def write_csv(path: Path, lines: Sequence[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


def make_reading(
    sample_idx: int | None, gt: str | None = "walk", **overrides: object
) -> dict:
    """Build a sensor reading from default values and optional column overrides."""
    defaults = {
        "arrival_time": 1_000,
        "creation_time": 2_000,
        "x": 0.5,
        "y": 1.5,
        "z": 9.5,
    }
    return {
        "sample_idx": sample_idx,
        **defaults,
        "subject": "a",
        "model": "m",
        "device": "d",
        "gt": gt,
        **overrides,
    }


def make_upload(upload_id: int, minute: int, sensor: str | None, row: dict) -> dict:
    return {
        "upload_id": upload_id,
        "uploaded_at": START + timedelta(minutes=minute),
        "sensor": sensor,
        **row,
    }


def make_separable_readings(n_rows: int, seed: int = 0) -> dict[str, list[dict]]:
    """Generate readings for three activities that are separable only using both accelerometer x and gyroscope y."""
    rng = random.Random(seed)
    centres = {"walk": (0, 0), "sit": (6, 0), "vélo": (6, 6)}
    accel, gyro = [], []
    for index in range(n_rows):
        activity = rng.choices(list(centres), (5, 3, 2))[0]
        shared = {"subject": f"s{index % 7}", "model": f"m{index % 3}"}
        noise = [rng.gauss(0, 1) for _ in range(6)]
        accel.append(
            make_reading(
                index,
                activity,
                x=centres[activity][0] + noise[0],
                y=noise[1],
                z=noise[2],
                **shared,
            )
        )
        gyro.append(
            make_reading(
                index,
                activity,
                x=noise[3],
                y=centres[activity][1] + noise[4],
                z=noise[5],
                **shared,
            )
        )
    return {"phone_accel": accel, "phone_gyro": gyro}


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "phone_accel": _make_edge_case_readings(rng, 500)
        + [make_reading(index, subject="alone") for index in range(3)],
        "phone_gyro": _make_edge_case_readings(rng, 450)
        + [make_reading(1, model="gyro only", creation_time=None)],
        "csv_lines": [
            {
                "sensor": sensor,
                "file_name": file_name,
                "line_no": line_no,
                "line_text": line,
            }
            for (sensor, file_name), lines in EDGE_CASE_FILES.items()
            for line_no, line in reversed(list(enumerate(lines, 1)))
        ],
        "reading_uploads": _make_edge_case_uploads(rng),
        "prediction_log": _make_edge_case_log(rng),
        "model_runs": [
            {
                "run_id": run_id,
                "run_kind": run_kind,
                "impurity": "gini",
                "max_depth": run_id,
                "num_trees": 5,
                "max_bins": 8,
            }
            | {"class_names": class_names}
            for run_id, run_kind, class_names in [
                (1, "grid", ["walk", "sit", "vélo"]),
                (2, "grid", ["sit", "walk"]),
                (3, "Grid", []),
                (5, "grid", ["walk"]),
                (6, "single", ["walk"]),
            ]
        ],
        "forest_nodes": EDGE_CASE_FOREST,
    }


def _choose_with_edge_cases(
    rng: random.Random,
    typical_values: Sequence,
    edge_cases: Sequence,
    edge_case_rate: float = 0.06,
) -> object:
    return rng.choice(edge_cases if rng.random() < edge_case_rate else typical_values)


def _make_edge_case_readings(rng: random.Random, n_rows: int) -> list[dict]:
    rows = []
    for _ in range(n_rows):
        sample_idx = _choose_with_edge_cases(
            rng, [*range(-3, 14), *range(20, 26), 40], [None, 2**40]
        )
        default_label = ["walk", "sit", "null", "walk", "vélo"][
            (sample_idx or 0) // 4 % 5
        ]
        rows.append(
            {
                "sample_idx": sample_idx,
                "arrival_time": _choose_with_edge_cases(
                    rng, range(-120_000, 9_000_000, 30_000), [None, 1]
                ),
                "creation_time": _choose_with_edge_cases(
                    rng,
                    range(-6 * 10**10, 9 * 10**11, 10**10),
                    [None, 1, 1_709 * 10**15 + 1],
                ),
                **{
                    axis: _choose_with_edge_cases(
                        rng, [-1.5, -0.0, 0.0, 0.25, 1.0, 9.81], [None, NAN, INF, -INF]
                    )
                    for axis in "xyz"
                },
                "subject": _choose_with_edge_cases(
                    rng, ["a", "a", "B"], [None, "a ", "ø", "\U0001f6b2", "￮"]
                ),
                "model": _choose_with_edge_cases(rng, ["m", "m", "n"], [None]),
                "device": _choose_with_edge_cases(rng, ["d"], [None, ""]),
                "gt": _choose_with_edge_cases(
                    rng,
                    [default_label],
                    [None, "NULL", "null ", "", "Walk", "sit"],
                    0.2,
                ),
            }
        )
    return rows + rows[:20] + [make_reading(7, "sit")] * 12


def _make_edge_case_uploads(rng: random.Random) -> list[dict]:
    rows = _make_edge_case_readings(rng, 120)
    upload_ids = rng.sample(range(-50, 1_000), len(rows))
    uploads = [
        make_upload(
            upload_id,
            rng.randrange(3),
            _choose_with_edge_cases(
                rng, ["accelerometer", "gyroscope"], [None, "Gyroscope"]
            ),
            row,
        )
        for upload_id, row in zip(upload_ids, rows)
    ]
    return uploads + uploads[::5]


def _make_edge_case_log(rng: random.Random) -> list[dict]:
    edge_case_indices = [None, NAN, INF, -1.0, 0.5, 7.0, -0.0, 1e12]
    edge_case_probs = [
        None,
        [],
        [1.0],
        [0.5, None, 0.5],
        [NAN, 0.5, 0.5],
        [1.5, -0.5, 0.0],
        [0.0, INF, 0.0],
    ]
    valid_probs = [
        [1.0, 0.0, 0.0],
        [0.5, 0.5, 0.0],
        [0.1, 0.2, 0.7],
        [0.3, 0.3, 0.4],
        [0.0, 0.9, 0.1],
    ]
    rows = [
        {
            "reading_id": rng.randrange(-70, 70),
            "run_id": rng.choice([1, 1, 2, 3, 4]),
            "fold": rng.choice([None, 0, 1, 2]),
            "scored_at": START + timedelta(hours=rng.randrange(4)),
            "subject": rng.choice([None, "a", "a ", "b", "c"]),
            "model": rng.choice([None, "m", "n"]),
            "label": _choose_with_edge_cases(
                rng, [0.0, 1.0, 2.0], edge_case_indices, 0.15
            ),
            "prediction": _choose_with_edge_cases(
                rng, [0.0, 1.0, 1.0, 2.0], edge_case_indices, 0.15
            ),
            "probability": _choose_with_edge_cases(
                rng, valid_probs, edge_case_probs, 0.2
            ),
        }
        for _ in range(400)
    ]
    single_label_row = rows[0] | {
        "run_id": 5,
        "fold": 0,
        "label": 0.1,
        "prediction": 0.1,
        "probability": [1.0],
    }
    null_label_row = rows[0] | {"run_id": 7, "label": None}
    return rows + rows[:30] + [single_label_row] * 3 + [null_label_row]


def _make_node(node_id: int, tree_id: int, node_depth: int, *values: object) -> dict:
    columns = (
        ("leaf_class",)
        if len(values) == 1
        else ("feature", "threshold", "left_id", "right_id", "leaf_class")
    )
    return {
        "node_id": node_id,
        "tree_id": tree_id,
        "node_depth": node_depth,
        **dict(zip(columns, values)),
    }


EDGE_CASE_FOREST = [
    # A valid tree with a threshold that many values match exactly.
    _make_node(1, 1, 0, "x_a", 0.25, 2, 3),
    _make_node(2, 1, 1, "walk"),
    _make_node(3, 1, 1, "y_g", -INF, 4, 5),
    _make_node(4, 1, 2, "vélo"),
    _make_node(5, 1, 2, "sit"),
    # A null child at the root, and a dangling child reference one level down.
    _make_node(10, 2, 0, "z_g", 0.0, None, 11),
    _make_node(11, 2, 1, "y_a", 1.0, 12, 999),
    _make_node(12, 2, 2, "Walk"),
    # A cycle, and a leaf with its split columns still populated.
    _make_node(20, 3, 0, "x_g", 0.0, 21, 22),
    _make_node(21, 3, 1, "z_a", 1.0, 20, 5),
    _make_node(22, 3, 1, "x_a", 0.0, 2, 2, "sit"),
    # A NaN threshold, an unknown feature, a null threshold, and an unreachable leaf.
    _make_node(30, 4, 0, "x_a", NAN, 2, 2),
    _make_node(31, 5, 0, "w_a", 0.0, 2, 2),
    _make_node(32, 5, 0, "x_a", None, 2, 2),
    _make_node(33, 5, 4, "stand"),
]

_VALID_LINE = "1,2,3,0.5,-1.5e-3,9,a,m,d,walk"
EDGE_CASE_FILES = {
    ("accelerometer", "mixed.csv.gz"): [
        CSV_HEADER,
        _VALID_LINE,
        _VALID_LINE,
        "",
        "   ",
        "\t",
        CSV_HEADER,
        '+4,"5",007,NaN,.5,5.,"a","m,n","say ""d""",null',
        ",,,,,,,,,",
        '"",,,,,,"", ,d ,',
        "5,6",
        "6,2,3,0,5,1.5,9.5,a,m,d,walk",
        "9223372036854775807,-9223372036854775808,3,1E5,1,1,ø,m,d,vélo",
        "9223372036854775808,2,3,1,1,1,a,m,d,walk",
        " 7,2,3,1,1,1,a,m,d,walk",
        "8.0,2,3,null,1,1,a,m,d,walk",
        *(
            f"9,2,3,{x_value},1,1,a,m,d,walk"
            for x_value in ("1.5f", "Infinity", "nan", "-", "1e", "1 ", "0x1p3", "٣")
        ),
    ],
    ("accelerometer", "only header.csv.gz"): [CSV_HEADER],
    ("accelerometer", "_late header.csv.gz"): ["", CSV_HEADER, _VALID_LINE],
    ("gyroscope", "mixed.csv.gz"): [
        CSV_HEADER,
        _VALID_LINE,
        "2147483648,2147483647,3,1,1,1,1,m,d,sit",
    ],
    ("gyroscope", "lower.csv.gz"): [CSV_HEADER.lower(), _VALID_LINE, CSV_HEADER],
    ("gyroscope", "headless.csv.gz"): ['1,,"a,b"', "2,x,3,surplus", '1,,"a,b"'],
}
