"""A small adversarial snapshot of the edge cases that the table schemas allow. All corrupt text is synthetic."""

import json
import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import (
    CORRECTIONS_SCHEMA,
    DAY,
    HEADER,
    HOUR,
    TIMESTAMP_TYPE,
    RAW_SCHEMA,
    SILVER,
    correction,
    file_name,
    utc_timestamp,
    make_measurement,
    make_raw_row,
)
from towerlake.functions.dates import MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS
from towerlake.schemas import FEED_COLUMNS

FEBRUARY_20 = 1_708_387_200
MARCH_18 = 1_710_720_000

REGIONS = [
    "Alder",
    "alder",
    "Alder\t",
    "Birch, Upper",
    "Caf\u00e9",
    "Cafe\u0301",
    "\uff21",
    "\U0001f4e1",
    "NULL",
    "#5",
]
UNQUOTABLE_REGIONS = ['The "Pit"', "back\\slash\\", "two\nlines", "return\rhere", "\t"]
INVALID_VALUES = {
    "tower": [
        None,
        "",
        " ",
        "7.0",
        "1e3",
        "2147483648",
        "\uff17",
        "7\x00",
        "-",
        '"a",\\"b' * 900,
    ],
    "region": [None, "", "   "],
    "time": [
        None,
        "soon",
        "1710720000000",
        str(MAX_EPOCH_SECONDS + 1),
        str(MIN_EPOCH_SECONDS - 1),
        "9" * 30,
        "1.5",
    ],
    "signal": [
        None,
        "NaN",
        "nan",
        "-Infinity",
        "-120.1",
        "-29.9",
        "-70d",
        "-70,5",
        "-0x1p6",
        "-70 dBm",
    ],
    "volume": [
        None,
        "NaN",
        "Infinity",
        "-Infinity",
        "inf",
        "-0.01",
        "1e999",
        "1f",
        ".",
        "1_000",
    ],
}
EDGE_CASE_VALUES = {
    "tower": ["007", "+7", " 7\t", "-2147483648", "2147483647"],
    "region": [" Alder", "Alder  ", "Alder\N{NO-BREAK SPACE}"],
    "time": [
        "0",
        "-1",
        str(MIN_EPOCH_SECONDS),
        str(MAX_EPOCH_SECONDS),
        "-12219724800",
        f" +{MARCH_18} ",
    ],
    "signal": ["-120", "-30.0", "-8.5e1", " -85.005 ", "-.7E+2"],
    "volume": ["0", "-0.0", "5.", "1e9", "0.004"],
}

SCHEMAS = {
    "upload_files": pa.schema(
        {
            "file_name": pa.string(),
            "arrived_at": TIMESTAMP_TYPE,
            "header_line": pa.string(),
        }
    ),
    "upload_lines": pa.schema(
        {"line_id": pa.int64(), "file_name": pa.string(), "line_text": pa.string()}
    ),
    "bronze_rows": RAW_SCHEMA,
    "silver_rows": SILVER,
    "repaired_rows": RAW_SCHEMA.append(pa.field("_dq_reason", pa.string())),
    "late_corrections": CORRECTIONS_SCHEMA,
    "tower_master": pa.schema(
        {"tower_id": pa.int64(), "region": pa.string(), "report_interval_s": pa.int32()}
    ),
    "validation_log": pa.schema(
        {"line_id": pa.int64(), "log_file": pa.string(), "line_text": pa.string()}
    ),
    "task_runs": pa.schema(
        {
            "task_run_id": pa.int64(),
            "run_date": pa.date32(),
            "task_name": pa.string(),
            "try_number": pa.int32(),
            "outcome": pa.string(),
            "started_at": TIMESTAMP_TYPE,
            "ended_at": TIMESTAMP_TYPE,
        }
    ),
}


def write_adversarial_snapshot(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    silver_rows = _make_silver_rows(rng)
    upload_files, upload_lines = _make_uploads(rng)
    repaired_rows = [
        row
        for day in ("20240220", "20240221")
        for row in _make_upload_rows(rng, day, 0.3, silver_rows)
    ]
    tower_rows = [
        (1, "Alder", 900),
        (2, " Alder ", None),
        (3, None, 7),
        (4, " ", 0),
        (5, "alder", 50_000),
        (77, "", -1),
    ]
    tables = {
        "upload_files": upload_files,
        "upload_lines": upload_lines,
        "bronze_rows": _make_bronze_rows(rng, silver_rows),
        "silver_rows": silver_rows,
        "repaired_rows": [row | {"_dq_reason": "region_null"} for row in repaired_rows],
        "late_corrections": _make_corrections(rng, silver_rows),
        "tower_master": [*tower_rows, (2**40, "Alder", 2**31 - 1)],
        "validation_log": _make_log_lines(rng),
        "task_runs": _make_task_runs(rng),
    }
    return _write(output_dir, tables)


def write_empty_snapshot(output_dir: Path) -> str:
    return _write(output_dir, {name: [] for name in SCHEMAS})


def _write(output_dir: Path, tables: dict[str, list]) -> str:
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _make_silver_rows(rng: random.Random) -> list[dict]:
    """Generate two weeks with a one-day gap. Tower 9999 has a third of the rows, often in two regions per timestamp."""
    rows_by_key = {}
    for _ in range(2_500):
        tower = rng.choice([9999, 9999, 9999, 1, 2, 3, 4, 5, 2**40])
        region = (
            rng.choice(REGIONS + UNQUOTABLE_REGIONS)
            if tower == 9999 or rng.random() < 0.05
            else "Alder"
        )
        time = (
            FEBRUARY_20
            + rng.choice([*range(4), *range(5, 14)]) * DAY
            + rng.randrange(48) * HOUR // 2
        )
        signal = rng.choice(
            [-85.0, -85.01, -84.99, -120.0, -30.0, -rng.randrange(6_000, 11_000) / 100]
        )
        volume = (
            0.1 if tower == 3 else rng.choice([0.0, round(rng.lognormvariate(3, 2), 2)])
        )
        rows_by_key[tower, region, time] = make_measurement(
            tower,
            region,
            time,
            signal,
            volume,
            rng.random() < 0.03,
            f"load-{rng.randrange(3)}.csv",
        ) | {"_ingested_at": utc_timestamp(time + rng.randrange(9) * DAY)}
    return list(rows_by_key.values())


def _make_upload_rows(
    rng: random.Random,
    run_date: str,
    invalid_fraction: float,
    silver_rows: list[dict],
    count: int = 200,
) -> list:
    """Generate raw rows for one upload. A third share the same key, and some keys already exist in silver."""
    midnight = (date.fromisoformat(run_date) - date(1970, 1, 1)).days * DAY
    rows = []
    for i in range(count):
        values = {
            "tower": rng.randrange(1, 9),
            "region": rng.choice(REGIONS) if rng.random() < 0.4 else "Alder",
            "time": midnight + rng.randrange(-12, 26) * HOUR,
            "signal": -rng.randrange(350, 1_150) / 10,
            "volume": rng.randrange(1, 6),
        }
        if i % 3 == 0:
            values |= {"tower": 7, "region": "Alder", "time": MARCH_18}
        elif silver_rows and i % 10 == 1:
            existing = rng.choice(
                [row for row in silver_rows if row["tower_id"] < 2**31]
            )
            values |= {
                "tower": existing["tower_id"],
                "region": existing["region"],
                "time": existing["unix_timestamp"],
            }
        if i < count * invalid_fraction:
            invalid_fields = rng.sample(list(values), rng.choice([1, 2, 5]))
            values |= {
                name: rng.choice(INVALID_VALUES[name]) for name in invalid_fields
            }
        elif rng.random() < 0.3:
            name = rng.choice(list(values))
            values[name] = rng.choice(EDGE_CASE_VALUES[name])
        rows.append(make_raw_row(**values, run_date=run_date))
    return rows


def _make_bronze_rows(rng: random.Random, silver_rows: list[dict]) -> list[dict]:
    invalid_fractions = {
        "20240318": 0,
        "20240319": 0.1,
        "20240320": 0.08,
        "20240321": 0.105,
        "20240323": 0.09,
        "20240324": 1,
    }
    rows = [
        row
        for run_date, fraction in invalid_fractions.items()
        for row in _make_upload_rows(rng, run_date, fraction, silver_rows)
    ]
    return [
        *rows,
        make_raw_row(run_date="20240325"),
        make_raw_row(run_date="20240325", file="network_metrics_20240325.csv\n"),
    ]


def _make_uploads(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    headers = {
        file_name("20240319"): HEADER,
        file_name(
            "20240320"
        ): '"data_volume_mb",Band,band,band,_note,a.b c,timestamp,region,tower_id,signal_strength',
        file_name(
            "20240321"
        ): "Tower_ID,region,timestamp,signal_strength,data_volume_mb",
        file_name("20240323"): None,
        file_name("20240326"): f"{HEADER},region",
        file_name("20240327"): HEADER,
        file_name("20240231"): HEADER,
        "network_metrics_20240328 [2]%20.csv": HEADER,
    }
    upload_files = [(file_name("20240324"), utc_timestamp(MARCH_18), HEADER)]
    upload_lines = [(0, "unlisted.csv", "1,2")]
    for file_index, (name, header) in enumerate(headers.items()):
        upload_files.append(
            (
                name,
                utc_timestamp(
                    MARCH_18 + (file_index + 2) * DAY + (6 + 2 * file_index) * HOUR
                ),
                header,
            )
        )
        columns = (header or HEADER).replace('"', "").split(",")
        run_date = max(name[16:24], "20240319")
        csv_lines = [
            "",
            "  ",
            "\t",
            header or HEADER,
            "1,Alder",
            f"1,Alder,{MARCH_18},-70,1,,,,,,,,,surplus",
        ]
        for row in _make_upload_rows(
            rng, run_date, 0.5 if run_date == "20240327" else 0.05, []
        ):
            fields = [
                row[column] if column in FEED_COLUMNS else rng.choice(["", "a", " b"])
                for column in columns
            ]
            csv_lines.append(
                ",".join(
                    _maybe_quote((field or "").replace('"', "'"), rng)
                    for field in fields
                )
            )
        upload_lines += [
            (1_000 * file_index + 2 * i + 1, name, text)
            for i, text in enumerate(csv_lines)
        ]
    return upload_files, upload_lines


def _maybe_quote(field: str, rng: random.Random) -> str:
    return f'"{field}"' if "," in field or rng.random() < 0.2 else field


def _make_corrections(rng: random.Random, silver_rows: list[dict]) -> list[dict]:
    invalid_overrides = [
        {"tower": None},
        {"region": None},
        {"region": " "},
        {"time": None},
        {"time": 2**63 - 1},
        {"signal": float("nan")},
        {"volume": float("inf")},
        {"volume": -1.0},
    ]
    key_overrides = [
        {"time": MIN_EPOCH_SECONDS},
        {"time": MAX_EPOCH_SECONDS},
        {"tower": -5},
        {"region": " Alder "},
    ]
    rows = []
    for correction_id in rng.sample(range(150), 150):
        existing = rng.choice(silver_rows[:30])
        values = {
            "tower": existing["tower_id"],
            "region": existing["region"],
            "time": existing["unix_timestamp"],
            "volume": float(correction_id),
            "received": MARCH_18 + rng.randrange(4) * DAY,
        }
        rows.append(
            correction(
                correction_id,
                **values | rng.choice([*invalid_overrides, *key_overrides, *[{}] * 15]),
            )
        )
    return rows + rows[:20]


def _make_log_lines(rng: random.Random) -> list[tuple]:
    check_results = [
        {"check": "row_checks", "status": "WARN", "total_rows": 70, "rejected_rows": 7},
        {"check": "row_checks", "status": "PASS", "total_rows": 30, "rejected_rows": 0},
        {
            "check": "row_checks",
            "status": "WARN",
            "total_rows": "9",
            "rejected_rows": 1.5,
        },
        {
            "check": "row_checks",
            "status": "REJECTED",
            "reason": "region_null",
            "rows": 2,
            "Rows": 9,
        },
        {
            "check": "schema_columns",
            "status": "FAIL",
            "missing": ["region", "tower_id"],
            "extra": [],
        },
        {"check": "schema_columns", "status": "WARN", "missing": "region", "file": 5},
        {
            "check": "rejected_fraction",
            "status": "FAIL",
            "fraction": 0.125,
            "threshold": 1,
        },
        {
            "check": "volume_anomaly_zscore",
            "status": "PASS",
            "anomalous_rows": 0,
            "note": {"status": "FAIL"},
        },
        {"check": "duplicates", "status": "fail", "duplicate_rows": None},
    ]
    log_lines = ["", " ", "[]", "null", "retrying task"]
    for _ in range(300):
        day = rng.choice([*range(1, 12), 25, 30])
        ts = f"2024-03-02T0{rng.randrange(5, 9)}:00:00{rng.choice(['+00:00', '+02:00', 'Z', '+00:00', ''])}"
        text = json.dumps(
            {"ts": ts, "run_date": f"202402{day:02d}"} | rng.choice(check_results)
        )
        log_lines.append(
            rng.choice(
                [text[:-1], f"{text}{text}", f"[{text}]", f" {text} ", *[text] * 20]
            )
        )
    return [
        (line_id, f"validation_2024020{line_id % 3 + 1}.jsonl", text)
        for line_id, text in enumerate(log_lines)
    ]


def _make_task_runs(rng: random.Random) -> list[tuple]:
    rows = []
    for task_run_id in range(60):
        day = rng.choice([0, 1, 2, 3, 5, 6, 7, 9])
        start_seconds = MARCH_18 + (day + 1) * DAY + rng.choice([6, 9, 60]) * HOUR
        ended_at = rng.choice(
            [
                None,
                utc_timestamp(start_seconds + HOUR),
                utc_timestamp(start_seconds + HOUR + 0.5),
            ]
        )
        task = rng.choice(["build_silver", "build_gold"])
        outcome = rng.choice(["success", "failed"])
        run_date = utc_timestamp(MARCH_18 + day * DAY).date()
        rows.append(
            (
                task_run_id,
                run_date,
                task,
                rng.randrange(1, 4),
                outcome,
                utc_timestamp(start_seconds),
                ended_at,
            )
        )
    return rows
