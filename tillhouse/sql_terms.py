"""Shared SQL fragments for the DuckDB statements in each package's ``sql`` module.

Those statements are reference implementations of the queries, written for clarity rather than scale.
No job runs them: the tests compare Spark's results with theirs.
"""

from __future__ import annotations

import string

# Each table's columns in order, starting with the key.
COLUMNS = {
    "customers": "customer_id first_name last_name email phone city loyalty_tier join_date active_flag".split(),
    "shop_orders": (
        "order_id customer_id store_id order_ts updated_at status channel promo_id "
        "subtotal discount_amount tax_amount total_amount currency_code"
    ).split(),
    "order_items": "order_item_id order_id product_id quantity unit_price line_total currency_code".split(),
    "payments": "payment_id order_id payment_ts payment_method payment_status amount currency_code".split(),
    "products": "product_id product_name category supplier_id cost_price list_price currency_code active_flag".split(),
    "stores": "store_id store_name city region latitude longitude opened_date manager_name".split(),
    "promotions": "promo_id promo_name promo_type discount_value category start_date end_date active_flag".split(),
    "suppliers": "supplier_id supplier_name contact_name email phone city lead_time_days active_flag".split(),
    "weather_sample": (
        "store_id observed_date temperature_c rainfall_mm humidity_pct wind_speed_kmh weather_code source"
    ).split(),
    "stream_events": (
        "event_id event_type event_ts order_id customer_id store_id product_id quantity unit_price currency_code"
    ).split(),
}
OPERATIONAL = ("customers", "shop_orders", "order_items", "payments")
MASTER = ("products", "stores", "promotions", "suppliers")
# Target types for the columns that arrive as strings in source files.
INTENDED_TYPES = {
    "products": {
        "cost_price": "money",
        "list_price": "money",
        "active_flag": "boolean",
    },
    "stores": {"latitude": "number", "longitude": "number", "opened_date": "date"},
    "promotions": {
        "discount_value": "money",
        "start_date": "date",
        "end_date": "date",
        "active_flag": "boolean",
    },
    "suppliers": {"lead_time_days": "int", "active_flag": "boolean"},
    "weather_sample": {
        "observed_date": "date",
        **dict.fromkeys(COLUMNS["weather_sample"][2:7], "number"),
    },
}
# Each entry is (check name, child table, foreign key column, parent table).
FOREIGN_KEYS = (
    ("orders_without_customer", "shop_orders", "customer_id", "customers"),
    ("items_without_order", "order_items", "order_id", "shop_orders"),
    ("payments_without_order", "payments", "order_id", "shop_orders"),
)

_NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]{1,2})?"
_TYPE_FORMATS = {
    "number": (_NUMBER_PATTERN, "DOUBLE"),
    "money": (_NUMBER_PATTERN, "DECIMAL(14,2)"),
    "int": ("[+-]?[0-9]+", "INTEGER"),
    "date": ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "DATE"),
}


def dataset_name(table: str) -> str:
    return table.removeprefix("shop_")


def parse_as(type_name: str, text: str) -> str:
    """Return SQL that parses text as a number, money, int, date or boolean, or gives null if it is invalid."""
    if type_name == "boolean":
        normalised = lower_ascii(strip(text))
        return (
            f"(CASE WHEN {normalised} IN ('true', 't', 'yes', 'y', '1') THEN true "
            f"WHEN {normalised} IN ('false', 'f', 'no', 'n', '0') THEN false END)"
        )
    pattern, sql_type = _TYPE_FORMATS[type_name]
    is_well_formed = f"regexp_full_match({strip(text)}, '{pattern}') AND {strip(text)} NOT LIKE '0000-%'"
    return (
        f"(CASE WHEN {is_well_formed} THEN TRY_CAST({strip(text)} AS {sql_type}) END)"
    )


def strip(text: str) -> str:
    return f"nullif(trim({text}, ' '), '')"


def lower_ascii(text: str) -> str:
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def phone_digits(phone: str) -> str:
    digits = f"regexp_replace({phone}, '[^0-9]', '', 'g')"
    return f"(CASE WHEN length({digits}) >= 7 THEN {digits} END)"


def money_sum(amount: str, where: str = "true") -> str:
    return f"coalesce(sum({amount}) FILTER ({where}), 0)::DECIMAL(38,2)"


def integer_sum(value: str, where: str = "true") -> str:
    return f"coalesce(sum({value}) FILTER ({where}), 0)::BIGINT"


def seconds_between(start: str, end: str) -> str:
    return f"floor((epoch_us({end}) - epoch_us({start})) / 1e6)::BIGINT"


def lacks_parent(foreign_key: str, parent: str) -> str:
    return f"NOT EXISTS (SELECT 1 FROM {parent} parent WHERE parent.{COLUMNS[parent][0]} = {foreign_key})"


def current(table: str, where: str = "true", source: str | None = None) -> str:
    """Return a subquery for the latest row per key in ``table``, or in a ``source`` with the same columns."""
    key, *non_key_columns = COLUMNS[table]
    version_columns = ["updated_at"] if "updated_at" in non_key_columns else []
    order_by = ", ".join(
        f"{column} DESC NULLS LAST" for column in (*version_columns, *non_key_columns)
    )
    return (
        f"(SELECT * FROM {source or table} WHERE {key} IS NOT NULL AND ({where}) "
        f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"
    )


COMPLETED_ORDERS = (
    f"(SELECT * FROM {current('shop_orders')} WHERE status = 'completed')"
)

NULLABLE_COLUMNS = ("phone", "city", "promo_id")
MAX_LENGTHS = {
    **dict.fromkeys(
        ("customer_id", "order_id", "store_id", "promo_id", "product_id"), 20
    ),
    **dict.fromkeys(("loyalty_tier", "status", "channel", "payment_status"), 20),
    **dict.fromkeys(("order_item_id", "payment_id", "payment_method"), 30),
    **{
        "first_name": 100,
        "last_name": 100,
        "city": 100,
        "email": 255,
        "phone": 50,
        "currency_code": 3,
    },
}
_ALLOWED_VALUES = {
    "loyalty_tier": "'Bronze', 'Silver', 'Gold'",
    "status": "'completed', 'cancelled', 'returned'",
    "channel": "'store', 'online'",
    "payment_method": "'cash', 'card', 'wallet', 'bank_transfer'",
    "payment_status": "'paid', 'refunded', 'cancelled'",
    "currency_code": "'PKR'",
}
AMOUNT_COLUMNS = (
    "subtotal",
    "discount_amount",
    "tax_amount",
    "total_amount",
    "unit_price",
    "line_total",
    "amount",
)


def row_rules(table: str) -> list[tuple[str, str, str]]:
    """Return (column, rule, violation condition) for each row-level rule of an operational table."""
    rules = []
    for position, column in enumerate(COLUMNS[table]):
        violations = {
            "not_null": position > 0
            and column not in NULLABLE_COLUMNS
            and f"{column} IS NULL",
            "length": column in MAX_LENGTHS
            and f"length(rtrim({column}, ' ')) > {MAX_LENGTHS[column]}",
            "allowed": column in _ALLOWED_VALUES
            and f"{column} NOT IN ({_ALLOWED_VALUES[column]})",
            "range": (
                f"{column} < 0"
                if column in AMOUNT_COLUMNS
                else column == "quantity" and "quantity < 1"
            ),
            "email": column == "email" and "strpos(email, '@') < 2",
            "time_order": column == "updated_at" and "updated_at < order_ts",
        }
        rules += [
            (column, rule, condition)
            for rule, condition in violations.items()
            if condition
        ]
    return rules


def breaks_row_rule(table: str) -> str:
    return f"coalesce({' OR '.join(condition for _, _, condition in row_rules(table))}, false)"


def valid_rows(table: str, parents: dict[str, str]) -> str:
    """Return a subquery for the latest rows that pass all row rules and foreign key checks against ``parents``."""
    fk_checks = "".join(
        f" AND ({key} IS NULL OR {key} IN (SELECT {key} FROM {parent}))"
        for key, parent in parents.items()
    )
    return f"(SELECT * FROM {current(table)} WHERE NOT {breaks_row_rule(table)}{fk_checks})"


def typed_columns(table: str) -> str:
    """Return a select list that trims a master table's columns and casts them to their target types."""
    types = INTENDED_TYPES[table]
    return ", ".join(
        f"{parse_as(types[col], col) if col in types else strip(col)} AS {col}"
        for col in COLUMNS[table]
    )


def entries(entity: str) -> str:
    """Return a subquery for the last record of each product or store per delivery date."""
    return f"""(
        SELECT * FROM (SELECT record_id, delivery_date, {typed_columns(f"{entity}s")} FROM {entity}_deliveries)
        WHERE {entity}_id IS NOT NULL
        QUALIFY record_id = max(record_id) OVER (PARTITION BY delivery_date, {entity}_id))"""


def effective_delivery_date(entity: str, as_of_date: str) -> str:
    dates = f"(SELECT DISTINCT delivery_date AS delivered FROM {entity}_deliveries)"
    return f"(SELECT max(delivered) FROM {dates} WHERE delivered <= {as_of_date})"


def is_json_object(text: str) -> str:
    return f"coalesce(json_type(CASE WHEN json_valid({text}) THEN {text} END) = 'OBJECT', false)"


# The non-blank lines of landed files. A line's record is null unless the line is a JSON object.
JSON_LINES = rf"""(
    SELECT file_id, CASE WHEN {is_json_object("line")} THEN line END AS record
    FROM (SELECT file_id, unnest(string_split(decode(content), chr(10))) AS line
          FROM source_files WHERE file_format = 'jsonl')
    WHERE regexp_matches(line, '\S'))"""
JSON_RECORDS = f"(SELECT * FROM {JSON_LINES} WHERE record IS NOT NULL)"


def json_text(key: str) -> str:
    return f"(CASE WHEN json_type(record, '$.{key}') = 'VARCHAR' THEN record ->> '$.{key}' END)"
