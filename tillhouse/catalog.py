"""Dataset definitions for the retail chain: schemas, constraints and relationships."""

from __future__ import annotations

from datetime import date

from tillhouse.functions.times import Period
from tillhouse.functions.values import (
    BOOLEAN,
    DATE,
    INT,
    MONEY,
    NUMBER,
    TEXT,
    TIMESTAMP,
)
from tillhouse.schema import (
    EMAIL,
    NOT_NEGATIVE,
    NOT_NULL,
    POSITIVE,
    Relationship,
    declare_dataset,
    max_length,
    not_before,
    one_of,
)

# The limits and allowed values below mirror the operational database's constraints.
CURRENCY = "PKR"
LOYALTY_TIERS = ("Bronze", "Silver", "Gold")
ORDER_STATUSES = COMPLETED, CANCELLED, RETURNED = "completed", "cancelled", "returned"
CHANNELS = IN_STORE, ONLINE = "store", "online"
PAYMENT_METHODS = ("cash", "card", "wallet", "bank_transfer")
PAYMENT_STATUSES = PAID, REFUNDED, VOIDED = "paid", "refunded", "cancelled"
CART_EVENT_TYPES = ITEM_ADDED, ITEM_REMOVED = "item_added", "item_removed"

_ID = (TEXT, NOT_NULL, max_length(20))
_AMOUNT = (MONEY, NOT_NULL, NOT_NEGATIVE)
_CURRENCY_CODE = (TEXT, NOT_NULL, max_length(3, "CHAR"), one_of(CURRENCY))

CUSTOMERS = declare_dataset(
    "customers",
    {
        "customer_id": (TEXT, max_length(20)),
        "first_name": (TEXT, NOT_NULL, max_length(100)),
        "last_name": (TEXT, NOT_NULL, max_length(100)),
        "email": (TEXT, NOT_NULL, max_length(255), EMAIL),
        "phone": (TEXT, max_length(50)),
        "city": (TEXT, max_length(100)),
        "loyalty_tier": (TEXT, NOT_NULL, max_length(20), one_of(*LOYALTY_TIERS)),
        "join_date": (DATE, NOT_NULL),
        "active_flag": (BOOLEAN, NOT_NULL),
    },
)
ORDERS = declare_dataset(
    "orders",
    {
        "order_id": (TEXT, max_length(20)),
        "customer_id": _ID,
        "store_id": _ID,
        "order_ts": (TIMESTAMP, NOT_NULL),
        "updated_at": (TIMESTAMP, NOT_NULL, not_before("order_ts")),
        "status": (TEXT, NOT_NULL, max_length(20), one_of(*ORDER_STATUSES)),
        "channel": (TEXT, NOT_NULL, max_length(20), one_of(*CHANNELS)),
        "promo_id": (TEXT, max_length(20)),
        "subtotal": _AMOUNT,
        "discount_amount": _AMOUNT,
        "tax_amount": _AMOUNT,
        "total_amount": _AMOUNT,
        "currency_code": _CURRENCY_CODE,
    },
    table="shop_orders",
    version="updated_at",
)
ORDER_ITEMS = declare_dataset(
    "order_items",
    {
        "order_item_id": (TEXT, max_length(30)),
        "order_id": _ID,
        "product_id": _ID,
        "quantity": (INT, NOT_NULL, POSITIVE),
        "unit_price": _AMOUNT,
        "line_total": _AMOUNT,
        "currency_code": _CURRENCY_CODE,
    },
)
PAYMENTS = declare_dataset(
    "payments",
    {
        "payment_id": (TEXT, max_length(30)),
        "order_id": _ID,
        "payment_ts": (TIMESTAMP, NOT_NULL),
        "payment_method": (TEXT, NOT_NULL, max_length(30), one_of(*PAYMENT_METHODS)),
        "payment_status": (TEXT, NOT_NULL, max_length(20), one_of(*PAYMENT_STATUSES)),
        "amount": _AMOUNT,
        "currency_code": _CURRENCY_CODE,
    },
)

PRODUCTS = declare_dataset(
    "products",
    {
        "product_id": TEXT,
        "product_name": TEXT,
        "category": TEXT,
        "supplier_id": TEXT,
        "cost_price": MONEY,
        "list_price": MONEY,
        "currency_code": TEXT,
        "active_flag": BOOLEAN,
    },
)
STORES = declare_dataset(
    "stores",
    {
        "store_id": TEXT,
        "store_name": TEXT,
        "city": TEXT,
        "region": TEXT,
        "latitude": NUMBER,
        "longitude": NUMBER,
        "opened_date": DATE,
        "manager_name": TEXT,
    },
)
PROMOTIONS = declare_dataset(
    "promotions",
    {
        "promo_id": TEXT,
        "promo_name": TEXT,
        "promo_type": TEXT,
        "discount_value": MONEY,
        "category": TEXT,
        "start_date": DATE,
        "end_date": DATE,
        "active_flag": BOOLEAN,
    },
)
SUPPLIERS = declare_dataset(
    "suppliers",
    {
        "supplier_id": TEXT,
        "supplier_name": TEXT,
        "contact_name": TEXT,
        "email": TEXT,
        "phone": TEXT,
        "city": TEXT,
        "lead_time_days": INT,
        "active_flag": BOOLEAN,
    },
)
WEATHER_SAMPLE = declare_dataset(
    "weather_sample",
    {
        "store_id": TEXT,
        "observed_date": DATE,
        "temperature_c": NUMBER,
        "rainfall_mm": NUMBER,
        "humidity_pct": NUMBER,
        "wind_speed_kmh": NUMBER,
        "weather_code": NUMBER,
        "source": TEXT,
    },
)
STREAM_EVENTS = declare_dataset(
    "stream_events",
    {
        "event_id": TEXT,
        "event_type": TEXT,
        "event_ts": TIMESTAMP,
        "order_id": TEXT,
        "customer_id": TEXT,
        "store_id": TEXT,
        "product_id": TEXT,
        "quantity": INT,
        "unit_price": MONEY,
        "currency_code": TEXT,
    },
)
# Events as delivered by the collector, with their arrival timestamp.
EVENT_DELIVERIES = declare_dataset(
    "stream_events",
    {**STREAM_EVENTS.types, "received_ts": TIMESTAMP},
    version="received_ts",
)

# In dependency order: parent tables before child tables.
OPERATIONAL = (CUSTOMERS, ORDERS, ORDER_ITEMS, PAYMENTS)
MASTER = (PRODUCTS, STORES, PROMOTIONS, SUPPLIERS)

# The sheets of a branch's workbook, grouped by the source type they feed.
SOURCE_GROUPS = {
    "postgres_seed": OPERATIONAL,
    "flat_files": MASTER,
    "weather": (WEATHER_SAMPLE,),
    "streaming": (STREAM_EVENTS,),
}
# The datasets in a CSV delivery, and the table name for landed weather data.
CSV_DATASETS = (*OPERATIONAL, PRODUCTS)
WEATHER = "weather"
BRONZE_TABLES = (*(dataset.name for dataset in (*OPERATIONAL, *MASTER)), WEATHER)

FOREIGN_KEYS = (
    Relationship("orders_without_customer", ORDERS, "customer_id", CUSTOMERS),
    Relationship("items_without_order", ORDER_ITEMS, "order_id", ORDERS),
    Relationship("payments_without_order", PAYMENTS, "order_id", ORDERS),
)
# Foreign keys that span two source systems, so neither system can enforce them.
CROSS_SOURCE_KEYS = (
    Relationship("orders_without_store", ORDERS, "store_id", STORES),
    Relationship("weather_without_store", WEATHER_SAMPLE, "store_id", STORES),
    Relationship("orders_without_promotion", ORDERS, "promo_id", PROMOTIONS),
    Relationship("items_without_product", ORDER_ITEMS, "product_id", PRODUCTS),
    Relationship("products_without_supplier", PRODUCTS, "supplier_id", SUPPLIERS),
)

# Default date range for landing weather data.
DEFAULT_PERIOD = Period(date(2026, 6, 1), date(2026, 8, 31))
