"""Small raw tables that are hostile on purpose. Every name, contact and corrupt line here is made up for the tests.

Values are drawn from short lists, so nulls, ties, repeated rows, hot keys and values right on a boundary are
everywhere. The five spec tables hold no unfit value, since that would fail their loads.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NULL_FRACTION = 0.08


def _parse_timestamps(*texts: str) -> list[datetime]:
    return [datetime.fromisoformat(text) for text in texts]


def _parse_dates(text: str) -> list[date]:
    return [date.fromisoformat(part) for part in text.split()]


def _parse_decimals(text: str) -> list[Decimal]:
    return [Decimal(part) for part in text.split()]


def _ids(prefix: str, count: int) -> list[str]:
    """Return a skewed pool of ids in which the first id accounts for about a third of all samples."""
    ids = [f"{prefix}-{i:09d}" for i in range(count)]
    return [*ids, "", *[ids[0]] * (count // 2)]


# 2024-03-10 02:30 does not exist in Los Angeles, and 2025-11-02 01:30 occurs twice (DST transitions).
TIMESTAMPS = _parse_timestamps(
    "1899-12-31",
    "1900-01-01",
    "2023-12-31 23:59:59.999999",
    "2024-02-01",
    "2024-03-10 01:30",
    "2024-03-10 02:30",
    "2024-07-01",
    "2024-12-31 23:59:59.999998",
    "2024-12-31 23:59:59.999999",
    "2025-01-01",
    "2025-01-02",
    "2025-01-02 00:00:00.000001",
    "2025-06-30 12:00",
    "2025-07-01",
    "2025-11-02 01:30",
    "2025-12-31 23:10",
    "2026-01-01",
)
DATES = _parse_dates(
    "1969-12-31 2023-12-31 2024-01-01 2024-01-31 2024-02-01 2024-02-29 2024-03-01 2024-12-02 2024-12-31 2025-01-01 "
    "2025-05-31 2025-06-01 2025-06-30 2025-07-01 2025-12-31 2026-01-01 2099-12-31"
)
PROPERTY_IDS = _ids("PR", 30)
PROPERTY_FOREIGN_KEYS = [
    *PROPERTY_IDS,
    "pr-000000001",
    " PR-000000002\n",
    "PR-000000003\t",
    "PR-999999999",
    "ÿ",
    "😀",
]
RESIDENT_IDS = _ids("RS", 150)
MARKETS = ["A", "A", "a", "", "ÖÖÖÖÖÖÖÖÖÖ", "😀😀😀😀😀😀😀😀😀😀", "￿"]
COSTS = _parse_decimals(
    "-45.005 -0.004 0 0.005 100 100 100 100.004 120.5 130 5100.005 500000.004 500000.005 99999999.99"
)
RENTS = _parse_decimals("-1 0 499.994 499.995 1500 1500.001 2000 50000.005")
SCORES = _parse_decimals(
    "-0.004 -1 59.999 60 70 79.995 89.996 90 100.004 100.005 999.994"
)
NAMES = ["Ann", "ann", "Ann ", "", "Émile", "李", "A."]
NUMERIC_STRINGS = [
    "1",
    "1",
    " 2.5 ",
    "-2.5",
    "+3",
    "007",
    "1500",
    "1500.499",
    "0.005",
    "9999999999.994",
] * 6 + [
    "",
    " ",
    "1.",
    ".5",
    "1e3",
    "NaN",
    "1,5",
    "٣",
    "2\n",
    "\t2",
    "9999999999.995",
    "9223372036854775807.4",
    "9223372036854775807.5",
    "9" * 400,
]
TIMESTAMP_STRINGS = [
    "2024-03-10 02:30:00",
    "03/01/2024",
    " 2025-01-01T00:00:00.000001 ",
    "2026-01-01",
    "2024-02-29",
] * 10 + [
    "",
    "2024",
    "2024-3-1",
    "2023-02-29",
    "13/01/2024",
    "2024-01-01 24:00:00",
    "2024-01-01 10:00",
    "2024-01-01 10:00:00.1234567",
    "2024-01-01T10:00:00Z",
    "03/01/2024 10:00:00",
    "2024-01-01\n",
]
ERROR_MESSAGES = [
    "boom",
    "QC: ",
    "QC: A:unique:X, Y, B:not_null:Z",
    "QC: stray, A:range:X, A:range:X",
    "qc: A:unique:X",
    "QC: B:unique:X, y:z, A:not_null:",
    "QC: A:a:b:c, A::, ",
    "QC: A:regex:X,Y\n, a:unique:X",
]
MALFORMED_JSON_LINES = [
    "",
    "null",
    "[]",
    "7",
    "{}",
    " {\n} ",
    '{"insp_id":"a"',
    '{"insp_id":"a"} x',
    '{"insp_id":"a"}{}',
    "{'insp_id':'a'}",
    '[{"insp_id":"a"}]',
    '{"insp_id":"a","insp_id":null}',
    '{"insp_id":[],"insp_id":true}',
    '{"INSP_ID":"a"}',
    '{"notes_txt":{"a":1}}',
    '{"notes_txt":"[1]"}',
    '{"overall_score":false}',
    '{"x":{"insp_id":"a"}}',
]


def write_edge_case_tables(
    folder: Path, like: str, seed: int = 1, num_rows: int = 300
) -> str:
    """Write every table that the jobs read, with the schemas of the tables in the folder ``like``."""
    rng = random.Random(seed)
    emails = [
        "",
        *["none@example.test"] * 60,
        *(f"{i}@example.test" for i in range(70)),
    ]
    phones = ["", *(f"555-01{i:02d}" for i in range(70))]
    lease_statuses = ["ACTIVE", "ACTIVE", "ACTIVE", "active", "EXPIRED"]
    order_statuses = [
        "OPEN",
        "COMPLETED",
        "COMPLETED",
        "COMPLETED",
        "CANCELLED",
        "ON_HOLD",
        "open",
        "",
    ]
    inspection_pools = {
        "insp_id": ["IN-1", "IN-2", 7, "x" * 30] * 5 + ["x" * 31],
        "insp_dt": TIMESTAMP_STRINGS,
        "insp_ts": TIMESTAMP_STRINGS,
        "overall_score": [89.996, "89.996", 90, None, " 70 "] * 4 + [999.995, "good"],
        "pass_fail_ind": ["PASS", True] * 8 + ["PASSED"],
        "notes_txt": ['a "quoted" \\ line:\n1}', "🔧"],
    }
    payloads = [
        json.dumps(
            {
                key: rng.choice(inspection_pools[key])
                for key in rng.sample(list(inspection_pools), rng.randint(1, 5))
            }
        )
        for _ in range(120)
    ]
    pools_by_table = {
        "raw_property": [
            PROPERTY_IDS,
            MARKETS,
            _parse_decimals("99.4 99.5 -2.5 1500 1500 1500 1800 20000.5"),
            [-1, 3],
            _parse_decimals("1 2.5"),
            _parse_decimals("-0.005 0 250000.004 250000.001 250000 300000 5000000.005"),
            ["LISTED", "SOLD", ""],
            TIMESTAMPS,
            TIMESTAMPS,
            TIMESTAMPS,
        ],
        "raw_resident": [
            RESIDENT_IDS,
            PROPERTY_FOREIGN_KEYS,
            NAMES,
            NAMES,
            emails,
            phones,
            DATES,
            DATES,
            RENTS,
            TIMESTAMPS,
        ],
        "raw_work_order": [
            _ids("WO", 150),
            PROPERTY_FOREIGN_KEYS,
            ["HVAC", "HVAC", "hvac"],
            order_statuses,
            ["P1", "P4", "P1\n", "URGENT", ""],
            TIMESTAMPS,
            TIMESTAMPS,
            COSTS,
            COSTS,
            _ids("VN", 4),
            TIMESTAMPS,
            TIMESTAMPS,
        ],
        "raw_lease": [
            _ids("LS", 400),
            PROPERTY_FOREIGN_KEYS,
            [*RESIDENT_IDS[:9], *RESIDENT_IDS[-9:], "rs-000000001"],
            ["NEW", "RENEWAL"],
            lease_statuses,
            DATES[:-3],
            [*DATES[1:], date(9999, 12, 31)],
            RENTS,
            RENTS,
            TIMESTAMPS,
            TIMESTAMPS,
        ],
        "raw_inspection": [
            _ids("IN", 300),
            PROPERTY_FOREIGN_KEYS,
            ["ANNUAL", "SAFETY"],
            DATES,
            TIMESTAMPS,
            _ids("IP", 3),
            SCORES,
            SCORES,
            SCORES,
            ["PASS", "PASS", "FAIL", "FAIL", "N/A", "fail"],
            ["", "a\nb", "🔧" * 4000],
            TIMESTAMPS,
        ],
        "raw_property_import": [
            [*_ids("PR", 50), "x" * 21],
            [*MARKETS * 4, "A          "],
            *[NUMERIC_STRINGS] * 4,
            ["LISTED", ""],
            TIMESTAMP_STRINGS,
            TIMESTAMP_STRINGS,
            TIMESTAMPS,
        ],
        "raw_inspection_feed": [int, payloads + MALFORMED_JSON_LINES * 2, TIMESTAMPS],
        "load_audit_log": [
            str,
            ("manual", "manual", "Manual", "x", "y"),
            ("A", "A", "A", "a", "B", "LEASE", "INSPECTION"),
            ["incremental", "full_refresh"],
            [0, 1, 20, 99, 100, 100, 101, 500, 501, -3],
            ["SUCCESS", "SUCCESS", "SUCCESS", "FAILED", "FAILED", "failed"],
            ERROR_MESSAGES,
            TIMESTAMPS,
            [*TIMESTAMPS[:-2], *_parse_timestamps("2025-12-30", "2026-01-01 00:00:01")],
            _parse_decimals("0 0.01 99999999.99"),
            ["someone"],
            ["run-1", "run-2"],
        ],
        "customer": [int, NAMES, [1], [0.5], ["AUTO"]],
        "orders": [
            int,
            [1, 2, -7, 10**12],
            ["O", "o", "F"],
            [0.1, 1e300],
            TIMESTAMPS,
            ["1-URGENT"],
        ],
    }
    for table_name, column_pools in pools_by_table.items():
        schema = pq.read_schema(f"{like}/{table_name}.parquet")
        records = [
            [_value(rng, pool, row_index) for pool in column_pools]
            for row_index in range(num_rows)
        ]
        if not isinstance(column_pools[0], type):
            records += records[: num_rows // 10]
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, record, strict=True)) for record in records], schema
        )
        pq.write_table(
            _ensure_landed_after_change(table_name, table),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def _value(rng: random.Random, pool: type | tuple | list, row_index: int) -> object:
    """Generate a column value: unique per row for a type, a non-null sample for a tuple, a nullable one for a list."""
    if isinstance(pool, type):
        return pool(row_index)
    return (
        None
        if isinstance(pool, list) and rng.random() < NULL_FRACTION
        else rng.choice(pool)
    )


def _ensure_landed_after_change(table_name: str, table: pa.Table) -> pa.Table:
    """Swap the change timestamp and ``landed_at`` where they are out of order.

    Only leases keep future change timestamps, which advance the watermark and block all later appends.
    """
    watermark_col = {
        "raw_property": "updated_dt",
        "raw_work_order": "updated_at",
        "raw_inspection": "insp_ts",
    }.get(table_name)
    rows = table.to_pylist()
    for row in rows:
        if watermark_col and row[watermark_col] and row["landed_at"]:
            row[watermark_col], row["landed_at"] = sorted(
                [row[watermark_col], row["landed_at"]]
            )
    return pa.Table.from_pylist(rows, table.schema)
