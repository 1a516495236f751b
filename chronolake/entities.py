"""Data contracts for the retail entities: customers, orders and products."""

from chronolake.contract import Contract, DerivedField, Field
from chronolake.functions import parsing
from chronolake.functions.money import AMOUNT_TYPE, line_amount

# Customer loyalty tiers, from lowest to highest.
TIERS = ("BASIC", "GOLD", "PLATINUM")

_UPDATED_AT = Field("updated_at", "timestamp", parsing.parse_time)

CUSTOMERS = Contract(
    name="customers",
    key="customer_id",
    fields=(
        Field("customer_id"),
        Field("name", rule=parsing.any_text, nullable=True),
        Field("email", rule=parsing.email_address),
        Field("city", rule=parsing.title_case, nullable=True),
        Field("tier", rule=parsing.one_of(*TIERS)),
        Field("is_deleted", "boolean", parsing.parse_flag),
        _UPDATED_AT,
    ),
)

ORDERS = Contract(
    name="orders",
    key="order_id",
    fields=(
        Field("order_id"),
        Field("customer_id"),
        Field("product_id"),
        Field("quantity", "int", parsing.parse_positive_int),
        Field("unit_price", parsing.MONEY_TYPE, parsing.parse_money),
        Field("ordered_at", "timestamp", parsing.parse_time),
        _UPDATED_AT,
    ),
    derived=(
        DerivedField(
            "order_amount", AMOUNT_TYPE, ("quantity", "unit_price"), line_amount
        ),
    ),
)

PRODUCTS = Contract(
    name="products",
    key="product_id",
    fields=(Field("product_id"), Field("product_name"), Field("category"), _UPDATED_AT),
)

ENTITIES = (CUSTOMERS, ORDERS, PRODUCTS)
