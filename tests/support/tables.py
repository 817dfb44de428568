"""Small synthetic input tables with nulls, ties, duplicates, whitespace padding and boundary values."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.files import make_edge_case_inbox
from tillhouse.operators.frames import literal_frame
from tillhouse.sources.inputs import input_schema
from tillhouse.sql_terms import COLUMNS, INTENDED_TYPES

WEATHER_API_FIELDS = "temperature_2m_mean precipitation_sum relative_humidity_2m_mean wind_speed_10m_max weather_code".split()
# This local time doesn't exist in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2026, 9, 6, 0, 15)

_ALL_COLUMNS = {
    **COLUMNS,
    "stream_events": [*COLUMNS["stream_events"], "received_ts"],
    "product_deliveries": ["record_id", "delivery_date", *COLUMNS["products"]],
    "store_deliveries": ["record_id", "delivery_date", *COLUMNS["stores"]],
    "weather_responses": "response_id run_id store_id start_date end_date requested_ts http_status body".split(),
    "source_files": "file_id delivery_id file_path file_format dataset received_ts declared_rows content".split(),
}
_TYPES = {
    pa.timestamp(
        "us"
    ): "order_ts updated_at payment_ts event_ts received_ts requested_ts",
    pa.decimal128(
        14, 2
    ): "subtotal discount_amount tax_amount total_amount unit_price line_total amount",
    pa.date32(): "join_date start_date end_date",
    pa.bool_(): "active_flag",
    pa.int32(): "quantity http_status",
    pa.int64(): "response_id run_id file_id delivery_id",
    pa.binary(): "content",
    pa.list_(
        pa.struct({"dataset": pa.string(), "row_count": pa.int64()})
    ): "declared_rows",
}
_DELIVERY_COLUMN_TYPES = {"record_id": pa.int64(), "delivery_date": pa.date32()}


def write_input_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables as Parquet. Any table missing from ``tables`` is written with no rows."""
    column_types = {
        name: dtype for dtype, names in _TYPES.items() for name in names.split()
    }
    for table, columns in _ALL_COLUMNS.items():
        types = (
            _DELIVERY_COLUMN_TYPES
            if table in INTENDED_TYPES or table.endswith("_deliveries")
            else column_types
        )
        schema = pa.schema({name: types.get(name, pa.string()) for name in columns})
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(table, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), data_dir / f"{table}.parquet"
        )
    return str(data_dir)


def make_dataframe(spark, dataset, *rows: dict):
    """Build a DataFrame with the dataset's input schema, filling unspecified columns with null."""
    return literal_frame(
        spark,
        [[row.get(name) for name in dataset.columns] for row in rows],
        input_schema(dataset),
    )


def make_weather_payload(days: list, **overrides) -> str:
    """Build a weather API response body for ``days``. Override a field by keyword, or pass ``...`` to omit it."""
    daily = {
        "time": days,
        **{name: [20.5 + i for i in range(len(days))] for name in WEATHER_API_FIELDS},
    } | overrides
    return json.dumps(
        {"daily": {name: values for name, values in daily.items() if values is not ...}}
    )


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate input tables from small value pools to produce duplicate keys, ties and boundary values."""
    rng = random.Random(seed)

    def generate_rows(count: int, *pools: tuple[list, list]) -> list[tuple]:
        """Sample rows from one (typical, edge-case) pool per column and add duplicates. Null is always an edge case."""
        rows = [
            tuple(
                rng.choice(typical if rng.random() < 0.9 else [None, *edge_cases])
                for typical, edge_cases in pools
            )
            for _ in range(count)
        ]
        return rows + rng.sample(rows, count // 10)

    def make_id_pool(prefix: str, count: int, skew: int = 0) -> tuple[list, list]:
        typical = [f"{prefix}{i}" for i in range(count)] + [f"{prefix}0"] * skew
        return typical, [
            "",
            f" {prefix}1",
            f"{prefix.lower()}2",
            prefix * 31,
            f"{prefix}3" + " " * 30,
            "é, \U0001f600",
        ]

    days = [
        datetime(2026, month, day)
        for month, day in ((5, 31), (6, 1), (6, 7), (7, 1), (8, 1), (8, 31), (9, 1))
    ]
    offsets = [
        timedelta(seconds=seconds)
        for seconds in (0, 0.5, 600, 600.5, 1800, 3600, 3600.000001, 86399.999999)
    ]
    timestamps = [
        day + offset for day in (*days, DST_GAP_TIMESTAMP) for offset in offsets
    ]
    timestamp_pool = timestamps, [datetime(2025, 12, 31, 23, 59, 59)]
    amounts = [*map(Decimal, ("10.00", "10.00", "20.00", "0.00", "0.05"))], [
        Decimal(-5),
        Decimal("999999999999.99"),
    ]
    quantities = ([1, 1, 2], [0, -3, 2**31 - 1])
    currency = (["PKR"], ["pkr", "PKR  ", "EURO"])
    names = ["Ana", "ana ", "Anna", "Ena", "An", "Añа", "Ana b"], [
        "",
        "  ",
        'a"b,\nc\r\nd',
        "x" * 101,
        "É",
        "#\\",
    ]
    money_text = ["2.50", " 007 ", "1.005", "-1.005", "1e2"], [
        "",
        " ",
        "12,50",
        "1e13",
        ".5",
        "NaN",
        "3\n",
    ]
    number_text = ["0.0", "0.99", "1", "10", "57.9", "-57.9", " 20.9", "2.1e1"], [""]
    date_text = [str(day.date()) for day in days], [
        "",
        " 2026-06-02 ",
        "2026-02-30",
        "2026-6-1",
        "0000-01-01",
    ]
    flag_text = ["True", "t", " YES", "1", "no"], ["", "maybe", "F"]
    categories = ["Tea", "tea", "Soap", "All"], ["", " Tea"]
    customers = make_id_pool("C", 40, 10)
    stores = make_id_pool("S", 4, 2)
    products = make_id_pool("P", 7, 3)
    orders = make_id_pool("O", 150, 20)
    promotions = make_id_pool("M", 8)
    suppliers = make_id_pool("V", 4)
    emails = [f"{name}{i}@mail.example" for name in ("a", " A") for i in range(60)], [
        "a@",
        "@a@b",
        "none",
        "",
    ]
    phones = [f"+999-555 {i:04d}" for i in range(150)] + ["0000000"] * 15, [
        "12345",
        "(999) 5550001",
    ]
    statuses = ["completed"] * 4 + ["returned", "cancelled"], [
        "completed ",
        "Completed",
    ]

    events = generate_rows(
        500,
        make_id_pool("E", 350, 30),
        (["item_added", "item_added", "item_removed"], ["viewed", ""]),
        timestamp_pool,
        *(
            orders,
            make_id_pool("C", 6),
            stores,
            products,
            quantities,
            amounts,
            currency,
        ),
    )
    weather = [
        (
            store,
            str(date(2026, 5, 28) + timedelta(offset)),
            *generate_rows(1, *[number_text] * 5, (["log", "é"], [""]))[0],
        )
        for store in ("S0", "S1", "S9", None)
        for offset in range(104)
        if rng.random() < 0.7
    ]
    weather += generate_rows(
        12,
        stores,
        (["2026-05-29"], ["29 May", " 2026-05-29"]),
        *[number_text] * 5,
        (["log"], []),
    )
    weather.append(("S0", "2026-09-20", "warm", " ", "1e30", "inf", "1.", "log"))
    store_rows = generate_rows(
        14,
        stores,
        names,
        names,
        (["North", "South"], [""]),
        money_text,
        names,
        date_text,
        names,
    )
    store_rows += [
        (store, "Ana", None, " North", "31.5", "-74", "2020-01-01", "")
        for store in ("S0", "S1")
    ]

    def generate_deliveries(
        first_day: int, count: int, *pools: tuple[list, list]
    ) -> list[tuple]:
        """Generate rows for five delivery dates, with values that mostly differ only in formatting."""
        delivery_dates = [
            date(2026, 6, first_day) + timedelta(20 * i) for i in range(5)
        ]
        return [
            (record_id, rng.choice(delivery_dates), *row)
            for record_id, row in enumerate(generate_rows(count, *pools))
        ]

    stable_text = (["Ana", " Ana"], ["", "ana"])
    stable_numbers = (["10", "10.00", " 1e1"], ["10.50", "9.52", "-5", "0", "12,50"])
    return {
        "customers": generate_rows(
            110,
            *(
                make_id_pool("C", 70),
                names,
                names,
                emails,
                phones,
                (["Velm", " velm", "Érro"], ["", "érro"]),
            ),
            *(
                (["Gold", "Silver", "Bronze"], [" gOLD", "Iron"]),
                ([date(2021, 1, 1)], []),
                ([True, False], []),
            ),
        ),
        "shop_orders": generate_rows(
            420,
            *(
                orders,
                customers,
                stores,
                timestamp_pool,
                (timestamps[20:], timestamps),
                statuses,
                (["store", "online"], ["Store"]),
            ),
            *(make_id_pool("M", 9), amounts, amounts, amounts, amounts, currency),
        ),
        "order_items": generate_rows(
            1400,
            make_id_pool("L", 1200),
            orders,
            make_id_pool("P", 8, 3),
            quantities,
            amounts,
            amounts,
            currency,
        ),
        "payments": generate_rows(
            500,
            *(
                make_id_pool("Y", 450),
                make_id_pool("O", 160, 150),
                timestamp_pool,
                (["cash", "card"], ["cheque"]),
            ),
            *((["paid", "paid", "refunded", "cancelled"], ["Paid"]), amounts, currency),
        ),
        "products": generate_rows(
            25,
            products,
            names,
            categories,
            suppliers,
            money_text,
            money_text,
            currency,
            flag_text,
        ),
        "stores": store_rows,
        "promotions": generate_rows(
            18,
            promotions,
            names,
            names,
            money_text,
            categories,
            date_text,
            date_text,
            flag_text,
        ),
        "suppliers": generate_rows(
            12,
            make_id_pool("V", 6),
            *[names] * 5,
            (["3", " +4", "-1"], ["4.5", "2147483648"]),
            flag_text,
        ),
        "weather_sample": weather,
        "weather_responses": _make_edge_case_responses(
            sorted({row[0] for row in store_rows} - {None})
        ),
        "stream_events": [(*event, rng.choice(timestamps)) for event in events],
        "source_files": make_edge_case_inbox().rows,
        "product_deliveries": generate_deliveries(
            1,
            80,
            products,
            stable_text,
            (["Tea", " Tea"], ["Soap", ""]),
            stable_text,
            stable_numbers,
            stable_numbers,
            currency,
            (["t", "YES"], ["no"]),
        ),
        "store_deliveries": generate_deliveries(
            7,
            45,
            stores,
            stable_text,
            stable_text,
            (["North"], ["South", " "]),
            stable_numbers,
            stable_numbers,
            (["2020-01-01"], ["2020"]),
            stable_text,
        ),
    }


def _make_edge_case_responses(store_ids: list[str]) -> list[tuple]:
    two_days = ["2026-06-01", "2026-06-02"]
    valid_body = make_weather_payload(
        two_days, temperature_2m_mean=[None, 1, 99], weather_code=[57.9, -57.9]
    )
    invalid_responses = [
        (None, None),
        (502, "<html>Gateway error</html>"),
        (429, valid_body),
        *(
            (200, body)
            for body in (
                None,
                "",
                "{}",
                "[]",
                valid_body[:-1],
                valid_body + " x",
                '{"daily": 3}',
                make_weather_payload([]),
            )
        ),
        (200, make_weather_payload(two_days, time="2026-06-01")),
        (200, make_weather_payload(["2026-06-01", "2026-06-31"])),
        (200, make_weather_payload(["2026-06-01", None])),
        *(
            (200, make_weather_payload(two_days, weather_code=codes))
            for codes in (..., None, [1], [1, "2"], [1, 2, True], [[1], [2]])
        ),
    ]
    runs = [
        ("2026-06-01", "2026-06-02", [(200, valid_body)] * len(store_ids)),
        (
            "2026-06-01",
            "2026-08-31",
            [*invalid_responses, (200, make_weather_payload(two_days * 2))],
        ),
        (
            "2026-07-01",
            "2026-07-02",
            [(200, make_weather_payload([" 2026-07-01", "2026-07-01"]))]
            * len(store_ids),
        ),
        ("2026-08-30", "2026-09-02", [(200, make_weather_payload(["2026-08-30"]))]),
        ("2026-05-01", "2026-05-31", invalid_responses[:1]),
        ("2026-09-15", "2026-09-30", invalid_responses[:1]),
        ("2026-12-31", "2026-12-01", invalid_responses[:1]),
    ]
    rows = [
        (
            run_id,
            store_ids[i % len(store_ids)],
            *map(date.fromisoformat, date_range),
            DST_GAP_TIMESTAMP - timedelta(i % 2),
            *response,
        )
        for run_id, (*date_range, responses) in enumerate(runs, 1)
        for i, response in enumerate(responses)
    ]
    return [(response_id, *row) for response_id, row in enumerate(rows, 1)]
