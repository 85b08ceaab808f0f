"""Definitions and declared schemas of the four source entities: customers, products, orders and payments."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
WHOLE = LongType()
NUMBER = DoubleType()
BOOLEAN = BooleanType()


def _build_struct_type(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


@dataclass(frozen=True, eq=False)
class Entity:
    """Schema and key columns of a source entity.

    ``id`` is the business key, which can have many versions over time. ``uuid`` identifies a single record, and rows
    that share it are duplicates. ``amount`` is the main monetary column, and ``partition_by`` holds the year and
    month partition columns of the cleaned and curated tables.
    """

    name: str
    id: str
    uuid: str
    amount: str
    partition_by: tuple[str, str]
    schema: StructType

    @property
    def recency(self) -> tuple[str, str]:
        """The columns that order the versions of a business key. The latest record has the greatest values."""
        return "created_at", self.uuid


CUSTOMERS = Entity(
    name="customers",
    id="customer_id",
    uuid="customer_uuid",
    amount="total_spent",
    partition_by=("creation_year", "creation_month"),
    schema=_build_struct_type(
        customer_id=WHOLE,
        customer_uuid=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        phone=TEXT,
        date_of_birth=TEXT,
        registration_date=TEXT,
        country=TEXT,
        country_code=TEXT,
        city=TEXT,
        address=TEXT,
        postal_code=TEXT,
        customer_segment=TEXT,
        customer_lifetime_value=NUMBER,
        preferred_payment_method=TEXT,
        is_active=BOOLEAN,
        last_login_date=TEXT,
        total_orders=WHOLE,
        total_spent=NUMBER,
        created_at=TEXT,
        updated_at=TEXT,
    ),
)

PRODUCTS = Entity(
    name="products",
    id="product_id",
    uuid="product_uuid",
    amount="price",
    partition_by=("creation_year", "creation_month"),
    schema=_build_struct_type(
        product_id=WHOLE,
        product_uuid=TEXT,
        product_name=TEXT,
        sku=TEXT,
        upc=TEXT,
        category=TEXT,
        subcategory=TEXT,
        brand=TEXT,
        description=TEXT,
        price=NUMBER,
        cost_price=NUMBER,
        margin=NUMBER,
        inventory_level=WHOLE,
        total_value=NUMBER,
        supplier_name=TEXT,
        supplier_country=TEXT,
        weight=NUMBER,
        dimensions=TEXT,
        color=TEXT,
        material=TEXT,
        product_rating=NUMBER,
        review_count=WHOLE,
        is_active=BOOLEAN,
        is_discontinued=BOOLEAN,
        created_at=TEXT,
        last_updated=TEXT,
        warranty_months=WHOLE,
        return_policy_days=WHOLE,
    ),
)

ORDER_ITEM_SCHEMA = _build_struct_type(
    product_id=WHOLE,
    product_name=TEXT,
    category=TEXT,
    subcategory=TEXT,
    brand=TEXT,
    unit_price=NUMBER,
    quantity=WHOLE,
    discount_percentage=NUMBER,
    line_total=NUMBER,
)

ORDERS = Entity(
    name="orders",
    id="order_id",
    uuid="order_uuid",
    amount="total_amount",
    partition_by=("order_year", "order_month"),
    schema=_build_struct_type(
        order_id=WHOLE,
        order_uuid=TEXT,
        customer_id=WHOLE,
        customer_segment=TEXT,
        order_date=TEXT,
        order_status=TEXT,
        payment_status=TEXT,
        payment_method=TEXT,
        shipping_method=TEXT,
        shipping_cost=NUMBER,
        discount_percentage=NUMBER,
        discount_amount=NUMBER,
        tax_rate=NUMBER,
        tax_amount=NUMBER,
        subtotal=NUMBER,
        total_amount=NUMBER,
        fulfillment_date=TEXT,
        delivery_date=TEXT,
        tracking_number=TEXT,
        delivery_address=TEXT,
        delivery_city=TEXT,
        delivery_country=TEXT,
        delivery_postal_code=TEXT,
        order_items=ArrayType(ORDER_ITEM_SCHEMA),
        created_at=TEXT,
        updated_at=TEXT,
    ),
)

PAYMENTS = Entity(
    name="payments",
    id="payment_id",
    uuid="payment_uuid",
    amount="order_amount",
    partition_by=("payment_year", "payment_month"),
    schema=_build_struct_type(
        payment_id=WHOLE,
        payment_uuid=TEXT,
        order_id=WHOLE,
        customer_id=WHOLE,
        customer_segment=TEXT,
        payment_method=TEXT,
        payment_status=TEXT,
        payment_gateway=TEXT,
        payment_date=TEXT,
        payment_time=TEXT,
        currency_code=TEXT,
        order_amount=NUMBER,
        transaction_fee_rate=NUMBER,
        transaction_fee=NUMBER,
        net_amount=NUMBER,
        fraud_score=NUMBER,
        chargeback_amount=NUMBER,
        chargeback_date=TEXT,
        chargeback_reason=TEXT,
        payment_reference=TEXT,
        payment_metadata=_build_struct_type(
            ip_address=TEXT, user_agent=TEXT, device_type=TEXT, browser=TEXT
        ),
        created_at=TEXT,
        updated_at=TEXT,
    ),
)

ENTITIES = (CUSTOMERS, PRODUCTS, ORDERS, PAYMENTS)
