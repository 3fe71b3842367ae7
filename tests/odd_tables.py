"""Generate a small synthetic test dataset from edge-case values.

The value pools are small, so ties, duplicates and nulls are common. Keys are skewed: one sale,
one customer and one log source each account for about a third of the rows in their tables.
"""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierhouse.sources.parquet import get_table_path
from tierhouse.sources.schemas import SCHEMAS_BY_TABLE

SALE_IDS = (
    ["S1"] * 30
    + ["", "s1", " S1", "é", "😀", "\uffff"]
    + [f"S{n}" for n in range(2, 56)]
)
KNOWN_CUSTOMER_IDS = [f"C{n}" for n in range(1, 41)]
CUSTOMER_IDS = ["C1"] * 15 + [None, None, "", "c1", "C99"] + KNOWN_CUSTOMER_IDS[1:28]
PRODUCT_IDS = [None, "p1", "P9", "P1", "P1", "P2", "P3", "P4", "P5"]
REGIONS = ["EAST", "EAST", "EAST", "WEST", "SÜD", "", "UNKNOWN", "EAST\t"]
BATCH_IDS = ["007", "10", "9", "0100"]
SALE_DATES = [date.fromisoformat(day) for day in """
    2017-12-31 2018-01-01 2019-12-31 2020-01-01 2022-12-31 2023-01-31 2023-02-28 2023-03-01
    2023-06-30 2023-07-01 2023-11-30 2023-12-31 2024-01-01 2024-01-30 2024-01-31 2024-02-28
    2024-02-29 2024-03-31 2024-04-30 2024-06-30 2024-07-01 2024-12-31 2025-01-01 2026-01-01
    2026-01-02 2030-12-31 2031-01-01""".split()]
RAW_DATES = ["2024-01-31", "2024-02-29", "2026-01-01"] * 8 + [
    *(
        None,
        "",
        "2026-01-02",
        "2023-02-29",
        "2024-1-5",
        " 2024-01-31",
        "2024-01-31\n",
        "20240131",
    )
]
RAW_QUANTITIES = ["1", "2"] * 12 + [
    *(
        None,
        "",
        "0",
        "-1",
        "0.9",
        "2.7",
        " 1\t",
        "+2",
        "1e0",
        "25e-1",
        "2147483648",
        "1,200",
        "x",
    )
]
RAW_PRICES = ["10", "1.005"] * 10 + [
    *(
        None,
        "NaN",
        "-3",
        "0.00004",
        "1.00495",
        "1E+1",
        " 10.",
        ".5",
        "1e14",
        "$4",
        "10.0001",
    )
]
NOTES = [None, None, "", "two\nlines", "倉庫" * 700]
STATUSES = (
    ["RUNNING"] * 4
    + ["FAILED"] * 4
    + ["SUCCESS", "SUCCEEDED", "success", "PAUSED", None]
)
SOURCES = ["dbo.raw_sales"] * 4 + [
    "DBO.RAW_SALES",
    "dbo.dim_product",
    "é.t",
    "Z.t",
    "",
    None,
]
LANDED_AT = datetime(2025, 7, 1, tzinfo=UTC)


def write_edge_case_tables(data_dir: str, seed: int = 1) -> None:
    """Generate all edge-case tables and write them to the data directory."""
    rng = random.Random(seed)
    tables = {
        "raw_sales": _generate_raw_sales(rng),
        "sales_history": _generate_sales_history(rng),
        **_generate_dimensions(rng),
        **_generate_load_state(rng),
        **_generate_telemetry(rng),
    }
    for table, rows in tables.items():
        write_table(data_dir, table, rows)


def write_table(data_dir: str, table: str, rows: list[tuple]) -> None:
    """Write a table to the data directory as Parquet, using its declared schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS_BY_TABLE[table]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), get_table_path(data_dir, table)
    )


def _generate_raw_sales(rng: random.Random) -> list[tuple]:
    modified_times = [None, datetime(1899, 1, 1, tzinfo=UTC)]
    modified_times += [LANDED_AT + timedelta(hours=hours) for hours in range(0, 900, 5)]
    sale_ids = [*SALE_IDS, None, None, None, *(f"N{n}" for n in range(30))]
    pools = sale_ids, CUSTOMER_IDS, PRODUCT_IDS, RAW_DATES, RAW_QUANTITIES, RAW_PRICES
    regions = [None, "  ", " east ", "East", "east\t", "süd", "straße"]
    records = [
        tuple(map(rng.choice, (*pools, regions, NOTES, modified_times)))
        for _ in range(300)
    ]
    return [
        (*record, rng.choice(BATCH_IDS), LANDED_AT + timedelta(days=rng.randrange(3)))
        for record in rng.choices(records, k=450) + records[:1] * 150
    ]


def _generate_sales_history(rng: random.Random) -> list[tuple]:
    month_starts = [
        datetime(y, m, 1, tzinfo=UTC) for y in range(2018, 2025) for m in range(1, 13)
    ]
    timestamps = [
        start + timedelta(microseconds=offset)
        for start in month_starts
        for offset in (-1, 0, 1)
    ]
    rows = []
    for sale_id, valid_from in sorted(
        {(rng.choice(SALE_IDS), rng.choice(timestamps)) for _ in range(400)}
    ):
        quantity = rng.choice([1, 2])
        price = Decimal(rng.choice(["10", "1.005"]))
        revenue = round(quantity * price + Decimal("0.0001"), 2)
        dimension_keys = (
            rng.choice(CUSTOMER_IDS),
            rng.choice(PRODUCT_IDS),
            rng.choice(SALE_DATES),
        )
        sale_fields = (
            quantity,
            price,
            rng.choice(REGIONS),
            rng.choice(NOTES),
            None,
            revenue,
        )
        audit_fields = (
            valid_from,
            "001",
            "dbo.raw_sales",
            "file",
            "incremental",
            valid_from,
            "001",
        )
        scd2_fields = (
            valid_from,
            rng.choice([None, rng.choice(timestamps)]),
            rng.random() < 0.6,
        )
        rows.append(
            (sale_id, *dimension_keys, *sale_fields, *audit_fields, *scd2_fields)
        )
    return rows


def _generate_dimensions(rng: random.Random) -> dict[str, list[tuple]]:
    # The hierarchy has a deep chain, a cycle with a descendant, a self-reference and an orphan.
    parents = {f"C{n}": f"C{n - 1}" for n in range(2, 21)}
    parents |= {
        "C21": "C22",
        "C22": "C23",
        "C23": "C21",
        "C24": "C21",
        "C25": "C25",
        "C26": "C0",
    }
    names = [None, "", "Acme", "Acme", "acme", "Acme ", "😀" * 45]
    names += [f"Shop {n}" for n in range(20)]
    segments = [None, "Wholesale", "Reseller", "wholesale", "Public sector"]
    limits = [
        None,
        *map(Decimal, ["-1.9", "2147483647.9", "2147483648", "-2147483648.5"]),
    ]
    modified_times = [
        None,
        LANDED_AT,
        LANDED_AT - timedelta(microseconds=1),
        LANDED_AT + timedelta(1),
    ]
    customers = [
        (customer_id, rng.choice(names), rng.choice(segments), parents.get(customer_id))
        + tuple(map(rng.choice, (limits, [None, True, False], modified_times)))
        for customer_id in KNOWN_CUSTOMER_IDS
    ]
    months = [
        None,
        "2024-1",
        "2024-01",
        "2024-02",
        "2024-03",
        "2024-05",
        "2017-12",
        "2024-12",
    ]
    amounts = [None, *map(Decimal, ["0", "0", "20", "-20", "10.50"])]
    target_pools = months, [None, "east", *REGIONS], [None, "R1"], amounts
    user = "area.lead@corp.example"
    return {
        "dim_customer": customers,
        "dim_product": [
            ("P1", "Lamp", "Lighting", None, ["A", "B", "A", None], LANDED_AT),
            ("P2", "Lamp", None, None, ["B", "b", ""], None),
            ("P3", None, "Garden", None, [], LANDED_AT),
            ("P4", "lamp", "garden", None, None, None),
            ("P5", "Pot", "Garden", None, [None], None),
            ("P6", "Unsold", "Tools", None, ["C"], None),
        ],
        "dim_region": [
            ("EAST", "Coastal"),
            ("WEST", None),
            ("SÜD", "Coastal"),
            ("NONE", "Inland"),
        ],
        "revenue_targets": [tuple(map(rng.choice, target_pools)) for _ in range(90)],
        "user_region_map": [
            *((user, "east"), (user, "EAST"), (user.upper(), "süd"), (user, "UNKNOWN")),
            *((f" {user}", "WEST"), (None, "WEST"), ("a@corp.example", None)),
            *(("b@corp.example", "sud"), ("c@corp.example", "none")),
        ],
    }


def _generate_load_state(rng: random.Random) -> dict[str, list[tuple]]:
    loads = [
        (9, "nightly_delta", "dbo.raw_sales", "modified_date", LANDED_AT),
        (
            4,
            "nightly_delta",
            "dbo.raw_sales",
            "_ingested_at",
            LANDED_AT + timedelta(hours=25),
        ),
        (
            2,
            "audit_copy",
            "dbo.raw_sales",
            "modified_date",
            datetime(1900, 1, 1, tzinfo=UTC),
        ),
        (
            5,
            "nightly_delta",
            "dbo.dim_customer",
            "LAST_MODIFIED",
            LANDED_AT - timedelta(minutes=1),
        ),
        (6, "nightly_delta", "dbo.dim_customer", "segment", LANDED_AT),
        (
            7,
            "nightly_delta",
            "dbo.dim_product",
            "updated_at",
            datetime(2026, 1, 1, 1, tzinfo=UTC),
        ),
        (20, "nightly_delta", "dbo.elsewhere", "modified_date", LANDED_AT),
    ]
    timestamps = [None] * 10 + [
        LANDED_AT + timedelta(hours=hours, microseconds=offset)
        for hours in range(0, 600, 6)
        for offset in (0, 1)
    ]
    pools = SOURCES, STATUSES, [None, 0, 7], timestamps, [None, "disk full"]
    return {
        "load_control": [(*load, 3, "PENDING", LANDED_AT) for load in loads],
        "load_run_log": [
            (n, *map(rng.choice, pools)) for n in rng.sample(range(5000), 700)
        ],
    }


def _generate_telemetry(rng: random.Random) -> dict[str, list[tuple]]:
    def generate_struct_array(*pools: list) -> list | None:
        structs = [tuple(map(rng.choice, pools)) for _ in range(rng.randrange(4))]
        return rng.choice([None, structs, structs, [None, *structs]])

    usage_pools = (
        [1],
        [None, 0.5, 1.25, 3.0],
        [1.0, 50.0],
        [None, 1, 2, 5],
        [0, 1],
        [None, LANDED_AT],
    )
    partition_pools = (
        [1],
        [None, 0, 5],
        [None, [], [None], [655], [656, 656], [16384], [2**40, None]],
    )
    offset_pools = [None, -2, 0, 0, 3, 20, 4000], [None, -1, -1, -4, 0, 2, 15, 4000]
    execution_pools = (
        [None, 0, 1, 2, 2],
        [None, 1999, 5999, 2**62],
        [None, 1000],
        [None, 7],
    )
    index_types = [
        (0, "HEAP"),
        (2, "NONCLUSTERED"),
        (2, "NONCLUSTERED"),
        (2, "nonclustered"),
    ]
    sql_texts = [None, "", "SELECT 1; SELECT 2", "SELECT '😀倉庫'; SELECT 22"]
    return {
        "missing_indexes": [
            (
                n,
                rng.choice([1, 1, 1, 2]),
                "t",
                None,
                "[a]",
                None,
                generate_struct_array(*usage_pools),
            )
            for n in range(60)
        ],
        "index_catalog": [
            (table_id, index_id, rng.choice([1, 2]), "dbo", rng.choice(["t", "T", "u"]))
            + (
                rng.choice([None, f"ix{index_id}"]),
                *rng.choice(index_types),
                generate_struct_array(*partition_pools),
            )
            for table_id in range(10)
            for index_id in range(table_id + 1)
        ],
        "query_cache": [
            (
                f"0x{n}",
                rng.choice(sql_texts),
                generate_struct_array(*offset_pools, *execution_pools),
            )
            for n in range(30)
        ],
    }
