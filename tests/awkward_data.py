"""A small synthetic test dataset with a high proportion of edge cases.

It has ties, duplicates, nulls, NaN, skewed keys (a product and a file with a third of the rows), timestamps in a
DST gap, a month without loads, unusual paths, and deliberately malformed JSON and log lines.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
WHOLE = pa.int64()
REAL = pa.float64()
TIME = pa.timestamp("us")
METRICS = (
    "num_source_rows",
    "num_target_rows_inserted",
    "num_target_rows_updated",
    "num_output_rows",
    "num_files",
)
RUN_FIELDS = (
    "run_id",
    "job_name",
    "status",
    "rows_read",
    "rows_written",
    "start_time",
    "end_time",
    "error_message",
)
COLUMNS = {
    "product_snapshots": {
        "product_id": WHOLE,
        "title": TEXT,
        "category": TEXT,
        "brand": TEXT,
        "price": REAL,
        "stock": WHOLE,
        "discount_percentage": REAL,
        "rating": REAL,
        "weight": WHOLE,
        "minimum_order_quantity": WHOLE,
        "ingestion_time": TIME,
        "source_file": TEXT,
        "entry_no": WHOLE,
    },
    "landed_files": {"source_file": TEXT, "modified_time": TIME, "body": TEXT},
    "stored_inventory": {
        "product_id": WHOLE,
        "stock": WHOLE,
        "price": REAL,
        "ingestion_time": TIME,
        "source_file": TEXT,
    },
    "run_log": dict.fromkeys(RUN_FIELDS, TEXT),
    "log_lines": {"log_file": TEXT, "line_no": WHOLE, "line_text": TEXT},
    "table_history": {
        "table_name": TEXT,
        "table_version": WHOLE,
        "commit_time": TIME,
        "operation": TEXT,
        "operation_metrics": pa.struct(dict.fromkeys(METRICS, TEXT)),
    },
    "daily_sales": {
        "sale_id": WHOLE,
        "store": TEXT,
        "product_id": WHOLE,
        "sale_date": pa.date32(),
        "units": WHOLE,
    },
    "purchase_orders": {
        "order_id": WHOLE,
        "store": TEXT,
        "product_id": WHOLE,
        "supplier": TEXT,
        "ordered_time": TIME,
        "received_time": TIME,
        "units": WHOLE,
    },
}

DST_GAP_TIME = datetime(2025, 3, 9, 2, 30, 0, 250001)
LOAD_TIMES = [
    datetime(2024, 11, 30, 23, 59, 59, 999999),
    *(datetime(2025, 1, 29) + timedelta(hours=12 * step) for step in range(8)),
    DST_GAP_TIME - timedelta(hours=1),
    DST_GAP_TIME,
    DST_GAP_TIME + timedelta(days=1),
    datetime(2025, 3, 25),
    datetime(2025, 3, 31, 23),
]
STOCKS = [
    -7,
    -1,
    0,
    0,
    1,
    3,
    4,
    9,
    10,
    10,
    50,
    50,
    100,
    101,
    150,
    151,
    200,
    201,
    9999,
    2**40,
]
PRICES = [1.5, 1.5, 2.25, 2.25, 19.99, 0.05, 0.0, -3.0, 400.0]
EXTREME_PRICES = [float("nan"), float("inf"), 1e300, 1e-9]
LABELS = [
    "tea",
    "tea",
    "Tea",
    " tea ",
    "",
    " ",
    "Café",
    "CAFÉ",
    'a "b"\nc',
    "Unknown",
    "Uncategorized",
    None,
]
PATHS = [
    "landing/a/inventory_2025_03_09_02_30_00.json",
    "landing/a/inventory_2025_01_28_00_00_00.json",
    "landing/a/inventory_2025_02_30_00_00_00.json",
    "landing/a/inventory_2025_01_28_00_00_00.json\n",
    "landing/a/old_inventory_2026_01_01_00_00_00.json",
    "landing/b b/inventory_2025_01_28_25_00_00.json",
    "landing/b b/inventory.json",
    "landing/b b/100% (1)+[x]{y}*?#.json",
    "inventory_2025_01_30_06_00_00.json",
    "/rooted//_hidden/../.dot:colon.json",
    "läden/大.json.gz",
    *(f"landing/c/recount_{i}.json" for i in range(25)),
]
NUMBERS = [
    *(
        "7",
        "0",
        "-3",
        "12.0",
        "12.75",
        "-0.5",
        "1e2",
        "25E-1",
        "150",
        "9007199254740993",
        "9223372036854775808",
    ),
    *(
        '"8"',
        '" 8.5 "',
        '"+4"',
        '".5"',
        '"5."',
        '"1.25e1"',
        '"\\t8"',
        '"8\\n"',
        '""',
        '"n/a"',
        '"12,50"',
        '"NaN"',
    ),
    *('"1d"', '"0x10"', '"1e999"', '"٣"', "true", "null", "[1]", '{"value": 1}'),
]
MALFORMED_BODIES = [
    *(
        "",
        " ",
        "<html></html>",
        '{"products": [{"id": 1}',
        "{'products': []}",
        '{"products": [{"id": 01}]}',
    ),
    *(
        '{"products": [{"id": 1}]} x',
        '{"products": [{"id": 1}]}{}',
        '{"products": [{"id": 1}]}]',
        "{},{}",
    ),
    *(
        '[{"products": [{"id": 1}]}]',
        "null",
        "7",
        '"text"',
        "{}",
        '{"Products": [{"id": 1}]}',
    ),
    *(
        '{"products": null}',
        '{"products": "[1]"}',
        '{"products": {"id": 1}}',
        '{"products": []}',
    ),
]
MESSAGES = [
    *(
        "===== A Started =====",
        "===== A Completed =====",
        "A Started =====",
        "",
        "kept | 3 new | 4 seen",
    ),
    *(
        "Started  : read",
        "Started  : write_1",
        "Started  : two words",
        "Started : read",
        "Started  : read\n",
    ),
    *(
        f"Completed: read in {seconds}s"
        for seconds in ("0.1", "0.25", "0.25", "0.3", "1", "1.01", "30", "2.")
    ),
    *(
        "Completed: write_1 in 0s",
        "Completed: write_1 in 2s later",
        "Completed: lesen_ä in 9s",
    ),
    *("Failed   : read → [DISK_2] full → [X]", "Failed   : read → [lower] x"),
    *("Failed   : read → ", "Failed   : read →"),
]


def tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    snapshots = _generate_snapshots(rng)
    rows_by_table = {
        "product_snapshots": snapshots,
        "landed_files": _generate_landed_files(rng),
        "stored_inventory": _generate_stored_inventory(rng, snapshots),
        "run_log": _generate_run_log(rng),
        "log_lines": _generate_log_lines(rng),
        "table_history": _generate_table_history(rng),
        **_generate_sales_and_orders(random.Random(seed)),
    }
    for rows in rows_by_table.values():
        rows += rng.choices(rows, k=len(rows) // 8) + [rng.choice(rows)] * (
            len(rows) // 4
        )
        rng.shuffle(rows)
    return rows_by_table


def write_dataset(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    for name, columns in COLUMNS.items():
        records = [dict(zip(columns, row)) for row in rows_by_table.get(name, [])]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, output_dir / f"{name}.parquet", write_statistics=False)
    return str(output_dir)


def _random_price(rng: random.Random) -> float:
    return rng.choice(EXTREME_PRICES if rng.random() < 0.04 else PRICES)


def _generate_snapshots(rng: random.Random) -> list[tuple]:
    pick = rng.choice
    rows = [
        (
            (
                1
                if rng.random() < 0.33
                else pick([None, -5, 2**41, *range(60), rng.randrange(100, 200)])
            ),
            pick([*LABELS, *(f"item {rng.randrange(300)}" for _ in range(60))]),
            pick(LABELS),
            pick(LABELS),
            _random_price(rng) if rng.random() < 0.9 else None,
            pick([*STOCKS, None, None, None]),
            *(pick([None, 4.5, 120.0]) for _ in range(2)),
            *(pick([None, -1, 0, 60, 75, 144]) for _ in range(2)),
            pick(LOAD_TIMES),
            PATHS[0] if rng.random() < 0.33 else pick(PATHS),
            entry_no,
        )
        for entry_no in range(600)
    ]
    stable_rows = [
        (
            300 + i % 7,
            "steady",
            "tea",
            "b",
            2.0,
            pick(STOCKS),
            None,
            None,
            1,
            1,
            load_time,
            f"once/{step}",
            i,
        )
        for step, load_time in enumerate(LOAD_TIMES)
        for i in range(step, step + 3)
    ]
    null_id_row = (*[None] * 10, datetime(2025, 5, 2), "late.json", 0)
    return [*rows, *stable_rows, null_id_row]


def _generate_stored_inventory(
    rng: random.Random, snapshots: list[tuple]
) -> list[tuple]:
    pick = rng.choice
    snapshot_rows = [
        (
            row[0],
            pick([row[5] or 0] * 3 + [5]),
            row[4] or 0.0,
            row[10],
            pick([row[11], None, None, None, None]),
        )
        for row in rng.sample(snapshots, 90)
        if row[0] is not None
    ]
    manual_rows = [
        (
            pick([1, 2, 900, 901, rng.randrange(60)]),
            pick(STOCKS),
            _random_price(rng),
            pick([None, *LOAD_TIMES]),
            None,
        )
        for _ in range(40)
    ]
    return [
        *snapshot_rows,
        *manual_rows,
        (3, 2, 1.0, datetime(2025, 6, 1), "hand count"),
        (300, 2, 1.0, None, None),
    ]


def _generate_landed_files(rng: random.Random) -> list[tuple]:
    pick = rng.choice
    labels = [
        '"tea"',
        '" Tea "',
        '"Caf\\u00e9"',
        '"a \\"brand\\": 1,"',
        '""',
        "40719",
        "12.5",
        "null",
    ]
    field_values = {
        "id": ["1", "2", "3.9", '" 4 "', *NUMBERS],
        **dict.fromkeys(("title", "category", "brand", "sku", "description"), labels),
        **dict.fromkeys(
            ("price", "stock", "discountPercentage", "rating", "weight"), NUMBERS
        ),
        **dict.fromkeys(
            (
                "minimumOrderQuantity",
                "Stock",
                "SKU",
                "source_file",
                "odd name.",
                "größe",
            ),
            NUMBERS,
        ),
        "tags": ["[]", '["a", null]', '"a"', "null"],
        "dimensions": [
            '{"width": 2}',
            '{"width": 2.5, "depth": []}',
            '{"width": "2"}',
            "{}",
            "[]",
            "3",
        ],
    }

    def random_product() -> str:
        fields = (
            f'"{name}": {pick(values)}'
            for name, values in field_values.items()
            if rng.random() < 0.8
        )
        return pick(
            [
                "null",
                "5",
                "[]",
                '"{\\"id\\": 1}"',
                *["{" + ", ".join(fields) + "}"] * 20,
            ]
        )

    def random_body() -> str:
        return (
            ' {"products": [\r\n'
            + ",\n".join(random_product() for _ in range(rng.randint(1, 6)))
            + "]}\n"
        )

    mtimes = [DST_GAP_TIME + timedelta(microseconds=step) for step in range(3)]
    mtimes += [
        LOAD_TIMES[-1],
        datetime(2025, 4, 1),
        datetime(2025, 4, 2, 5, 59, 59, 999999),
    ]
    paths = [*PATHS[:14], *(f"{path}2" for path in PATHS[:14]), "new/大.json.gz"]
    duplicate_body = random_body()
    files = {
        (pick(paths), pick(mtimes)): pick(
            [random_body(), random_body(), random_body(), duplicate_body, ""]
        )
        for _ in range(70)
    }
    files |= {
        (f"broken/{i}.json", pick(mtimes)): body
        for i, body in enumerate(MALFORMED_BODIES)
    }
    return [(*file_key, body) for file_key, body in files.items()]


def _generate_run_log(rng: random.Random) -> list[tuple]:
    pick = rng.choice
    statuses = [
        "'Succeeded'",
        " 'SUCCEEDED' ",
        "'Failed'",
        "' failed '",
        "Fai'led",
        "Cancelled",
        "Failed\n",
        "",
    ]
    counts = [
        "0",
        "007",
        " 12\r\n",
        "\t3",
        "",
        "1.5",
        "-1",
        "+1",
        "n/a",
        "9" * 18,
        "1" * 19,
        "1 2",
        None,
    ]
    invalid_times = [
        "pending",
        "2025-02-30T01:00:00",
        "2025-03-09 01:00:00",
        "2025-03-09T24:00:00",
        "2025-03-09T01:00",
    ]
    invalid_times += [
        "2025-03-09T01:00:60",
        "2025-03-09T01:00:00+01:00",
        "2025-03-09T01:00:00\n",
        None,
    ]

    def random_time() -> str | None:
        valid_time = f"2025-03-{pick(['08', '09'])}T0{rng.randrange(4)}:30:00{pick(['', '.5', '.9999999'])}"
        return (
            valid_time + pick(["", "Z"]) if rng.random() < 0.85 else pick(invalid_times)
        )

    jobs = ["sync", "sync", "Sync", "backfill"]
    return [
        (
            f"r{i}",
            pick(jobs),
            pick(statuses),
            pick(counts),
            pick(counts),
            random_time(),
            random_time(),
            pick(LABELS),
        )
        for i in range(200)
    ]


def _generate_log_lines(rng: random.Random) -> list[tuple]:
    pick = rng.choice
    malformed_lines = [
        "",
        "\tat feed.call",
        "Caused by: a | b | ERROR | c",
        "2025-03-09 02:00:00,000 | A | INFO",
    ]
    malformed_lines += [
        "2025-02-30 02:00:00,000 | A | ERROR | x",
        "2025-03-09 02:00:00.000 | A | INFO | x",
    ]
    malformed_lines += [
        "2025-03-09 02:00:00,000 | A | | x",
        "2025-03-09 02:00:00,000 | | é | INFO | x",
    ]
    malformed_lines += [
        "2025-03-09 02:00:00,000 | ",
        "2025-02-30 02:00:00,000 | A | INFO | ===== B Started =====",
    ]

    def random_line() -> str:
        timestamp = f"2025-03-09 0{rng.randrange(4)}:59:59,{rng.randrange(1000):03d}"
        level = pick([*["INFO"] * 12, "WARNING", "ERROR", "error", "ERROR "])
        entry = f"{timestamp} | {pick(['A', 'A', 'A', 'B|b', ''])} | {level} | {pick(MESSAGES)}"
        return entry if rng.random() < 0.8 else pick(malformed_lines)

    line_counts = {"long.log": 700, "short.log": 60}
    lines = [
        (file, 2 * i + 2, random_line())
        for file, line_count in line_counts.items()
        for i in range(line_count)
    ]
    return [*lines, ("short.log", 1, "cut off"), ("no entries.log", 1, "")]


def _generate_sales_and_orders(rng: random.Random) -> dict[str, list[tuple]]:
    pick = rng.choice
    units = [None, -2, 0, 1, 7, 30, 75, 2**40]
    timestamps = [
        *LOAD_TIMES,
        datetime(2025, 1, 28),
        DST_GAP_TIME.replace(microsecond=0),
        datetime(2025, 4, 2),
    ]

    def random_store_product() -> tuple:
        return pick(["landing/a/", "landing/a/", "landing/c/", "once/", ""]), pick(
            [None, 1, 1, *range(60)]
        )

    return {
        "daily_sales": [
            (i, *random_store_product(), pick(timestamps).date(), pick(units))
            for i in range(900)
        ],
        "purchase_orders": [
            (
                i,
                *random_store_product(),
                pick(LABELS),
                pick(timestamps),
                pick([None, pick(timestamps), pick(timestamps)]),
                pick(units),
            )
            for i in range(900)
        ],
    }


def _generate_table_history(rng: random.Random) -> list[tuple]:
    pick = rng.choice
    counts = [*["0"] * 8, "3", "007", "9" * 16, "1" * 19, "", " 1", "1\n", "-1", None]
    return [
        (
            f"table_{int(rng.random() ** 3 * 30)}",
            version,
            pick(LOAD_TIMES),
            pick(["MERGE", "MERGE", "MERGE", "merge", "WRITE"]),
            {name: pick(counts) for name in METRICS} if rng.random() < 0.9 else None,
        )
        for version in range(5, 160)
    ]
