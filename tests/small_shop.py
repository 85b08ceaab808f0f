"""A sample dataset small enough to verify by hand. All names and contact details are synthetic.

Customer 1 changes address twice, and the first change arrives late, in August. Order 11 is completed in July,
order 13 references an unknown customer, and order 14 has an invalid date and an unknown product.
"""

from datetime import date, datetime

from tests.support import make_customer, order, payment, make_product

TODAY = date(2025, 1, 1)
JULY = date(2024, 7, 1)
AUGUST = datetime(2024, 8, 1)


def build_sample_records():
    """Return the sample raw records keyed by entity name."""
    customer_fields = {
        "email": "ada@mail.example",
        "country": "varnoria",
        "registration_date": "2024-01-05",
    }
    product_fields = {"product_name": "lamp", "inventory_level": 5}

    def make_order(
        order_id,
        created_at,
        customer_id,
        status="completed",
        product_ids=(1,),
        **fields
    ):
        items = [
            {"product_id": product_id, "quantity": 1, "line_total": 10.0}
            for product_id in product_ids
        ]
        fields |= {
            "customer_id": customer_id,
            "order_status": status,
            "total_amount": 10.0,
            "order_items": items,
        }
        return order(order_id, created_at, **fields)

    def make_payment(payment_id, created_at, status):
        fields = {
            "order_id": 11,
            "customer_id": 1,
            "payment_method": "paypal",
            "order_amount": 10.0,
        }
        return payment(payment_id, created_at, payment_status=status, **fields)

    return {
        "customers": [
            make_customer(
                1, "2024-01-05 10:00:00", address="1 Quay", **customer_fields
            ),
            make_customer(
                1,
                "2024-02-01 10:00:00",
                address="2 Lane",
                landed_at=AUGUST,
                **customer_fields
            ),
            make_customer(
                1, "2024-07-05 10:00:00", address="3 Yard", **customer_fields
            ),
            make_customer(
                2, "2024-04-01 10:00:00", **{**customer_fields, "email": "nobody"}
            ),
        ],
        "products": [
            make_product(
                1, "2024-01-01 10:00:00", category="Home", price=10.0, **product_fields
            ),
            make_product(
                1,
                "2024-07-02 10:00:00",
                category="Garden",
                price=12.0,
                **product_fields
            ),
        ],
        "orders": [
            make_order(11, "2024-03-01 10:00:00", 1, "pending"),
            make_order(11, "2024-07-10 10:00:00", 1, order_date="2024-03-01"),
            make_order(12, "2024-04-02 10:00:00", 2, product_ids=(1, 1)),
            make_order(13, "2024-04-03 10:00:00", 99),
            make_order(
                14, "2024-07-11 10:00:00", 2, product_ids=(99, 1), order_date="n/a"
            ),
        ],
        "payments": [
            make_payment(21, "2024-03-01 10:05:00", "failed"),
            make_payment(22, "2024-07-10 09:00:00", "success"),
        ],
    }
