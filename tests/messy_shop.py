"""Generate synthetic shop data with deliberately high rates of key collisions and corrupt records.

IDs are drawn from small ranges and timestamps at coarse intervals, so ties, duplicate keys and boundary
cases are frequent. For most entities, the first ID is a hot key drawn about a third of the time.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from tests.shop import Shop
from tillbook.silver.rules import EVENT_ENTITY_KEYS, EVENT_TYPES
from tillbook.sources.feeds import FEEDS

_START = datetime(2025, 3, 25)


class _MessyValueGenerator(Random):
    def rarely(self, value, *alternatives):
        return self.choice(alternatives) if self.random() < 0.05 else value

    def padded(self, text):
        return text and self.rarely(
            text, f" {text}", f"{text}\t\n", f"\u00a0{text}\u3000"
        )

    def id(self, prefix: str, cardinality: int, skewed: bool = True):
        number = 0 if skewed and self.random() < 0.3 else self.randrange(cardinality)
        return self.padded(
            self.rarely(
                f"{prefix}{number}", None, "", f"{prefix.lower()}{number}", f"{prefix}é"
            )
        )

    def code(self, *codes: str):
        code = self.choice(codes)
        return self.padded(self.rarely(code, code.lower(), code.title(), "OTHER"))

    def time(self, step_minutes: int = 30, days: int = 12):
        timestamp = _START + timedelta(
            minutes=step_minutes * self.randrange(days * 1440 // step_minutes)
        )
        format_variants = [
            f"{timestamp:%Y-%m-%dT%H:%M:%S}Z",
            f"{timestamp:%Y-%m-%d %H:%M:%S}",
            f"{timestamp + timedelta(minutes=330):%Y-%m-%dT%H:%M:%S}+05:30",
        ]
        edge_cases = [
            f"{timestamp:%Y-%m-%dT%H:%M:%S}.000001Z",
            f"{timestamp:%Y-%m-%d}",
            "2025-02-30T00:00:00Z",
            "n/a",
            None,
        ]
        return self.padded(self.rarely(self.choice(format_variants), *edge_cases))

    def day(self):
        return self.rarely(
            f"{_START + timedelta(days=self.randrange(12)):%Y-%m-%d}",
            self.time(),
            "soon",
            None,
        )

    def money(self):
        amount = self.choice(
            [
                "0",
                "10",
                f"{self.randrange(10_000) / 100:.2f}",
                f"{self.randrange(10_000) / 100:.2f}",
            ]
        )
        return self.padded(
            self.rarely(
                amount,
                "-4.50",
                "1.005",
                "2.5e1",
                "-0.004",
                "12,40",
                "NaN",
                "1e13",
                "",
                None,
            )
        )


def generate_messy_shop(seed: int) -> Shop:
    """Generate all nine bronze tables and the run reports deterministically from ``seed``."""
    rng, shop = _MessyValueGenerator(seed), Shop()

    def add_rows(source: str, num_rows: int, **field_factories) -> None:
        feed = FEEDS[source]
        for _ in range(num_rows):
            lineage = {
                "run_id": rng.choice(["run-1", "run-2", "run-3"]),
                "loaded_at": datetime(2025, 3, 30) + timedelta(days=rng.randrange(4)),
                "source_file": rng.choice(
                    [feed.path, feed.file_name, feed.path.replace("/", "\\")]
                ),
                "source_row_number": rng.randrange(3),
            }
            shop.add(
                source,
                **lineage,
                **{name: factory() for name, factory in field_factories.items()},
            )

    def ids(prefix: str, cardinality: int, hot: bool = True):
        return lambda: rng.id(prefix, cardinality, hot)

    def codes(*values: str):
        return lambda: rng.code(*values)

    def one_of(*values):
        return lambda: rng.choice(values)

    def nullable(factory):
        return lambda: factory() if rng.random() < 0.5 else None

    def timestamps(step_minutes: int, days: int = 12):
        return lambda: rng.time(step_minutes, days)

    city = ids("X", 3)
    store = ids("STORE-", 6)
    promotion = ids("M", 5)
    customer = ids("C", 25)
    product = ids("P", 12)
    order = ids("O", 150)
    channel = codes("WEB", "APP", "SHOP")
    campaign = ids("K", 4)
    validity = {
        "valid_from_utc": timestamps(720),
        "valid_to_utc": timestamps(720, days=30),
    }

    add_rows(
        "cities",
        12,
        city_id=city,
        city_name=codes("Ölm", "Yton"),
        country=codes("xa", "xb"),
    )
    add_rows("sales_channels", 15, channel_id=channel, channel_name=codes("Desk"))
    add_rows(
        "stores",
        24,
        store_id=store,
        store_name=one_of(" Nook "),
        city_id=city,
        location_type=codes("Mall"),
    )
    add_rows(
        "promotions",
        14,
        promotion_id=promotion,
        discount_rate=rng.money,
        start_date=rng.day,
        end_date=timestamps(60, 40),
    )
    add_rows(
        "products",
        40,
        product_id=product,
        sku=one_of(7.0, True, ["a"], "[b]", {"c": 1}, None),
        unit_price=rng.money,
    )
    add_rows(
        "product_categories",
        50,
        product_id=product,
        category_id=ids("G", 3),
        category_name=codes("TÜLLE", "toys"),
        **validity,
    )
    add_rows(
        "customers",
        90,
        customer_id=customer,
        city_id=city,
        customer_segment=codes("Loyal"),
        created_at_utc=timestamps(5000),
    )
    add_rows(
        "customer_profiles",
        90,
        customer_id=customer,
        city_id=city,
        customer_segment=ids("S", 4),
        **validity,
    )
    add_rows(
        "customer_addresses",
        400,
        address_id=ids("A", 900, hot=False),
        customer_id=customer,
        city_id=city,
        **validity,
    )
    add_rows(
        "orders",
        450,
        order_id=order,
        customer_id=customer,
        sales_channel=channel,
        store_id=nullable(store),
        status=codes("PLACED", "CANCELLED"),
        shipping_revenue=rng.money,
        ordered_at_utc=timestamps(360),
        updated_at_utc=timestamps(5000),
    )
    add_rows(
        "order_items",
        700,
        order_item_id=ids("L", 900, hot=False),
        order_id=order,
        product_id=product,
        quantity=one_of("1", "1", "2", "3", "5", "2.0", "1e1", "1.5", "0"),
        unit_price=rng.money,
        item_discount_amount=one_of("0", "0", "0.99", "3", "25", "-1"),
    )
    add_rows(
        "order_promotions",
        200,
        order_id=order,
        promotion_id=promotion,
        discount_amount=rng.money,
    )
    for source, event_types in EVENT_TYPES.items():
        num_rows = 1500 if source == "web_events" else 300
        add_rows(
            source,
            num_rows,
            event_id=ids("E", num_rows),
            event_type=codes(*event_types),
            occurred_at_utc=timestamps(30 if source == "web_events" else 360),
            ingested_at_utc=timestamps(1440),
            order_id=(
                nullable(order) if source in ("web_events", "support_events") else order
            ),
            customer_id=nullable(customer) if source == "web_events" else customer,
            amount=rng.money,
            reason=one_of("Late", "late ", "BROKEN", "", None),
            campaign_id=campaign,
            channel=channel,
            **{EVENT_ENTITY_KEYS[source]: ids("N", num_rows // 2)},
        )
    add_rows(
        "inventory_snapshots",
        350,
        product_id=product,
        location_id=one_of("STORE-0", "STORE-9", "store-9", "DEPOT", "", None),
        snapshot_date=rng.day,
        available_quantity=one_of("0", "0", "0", "0.1", "0.4", "2.5", "7", "-1"),
        reserved_quantity=one_of("0", "0.5", "1"),
        unit_cost=rng.money,
    )
    add_rows(
        "campaign_spend",
        150,
        spend_date=rng.day,
        campaign_id=campaign,
        channel=channel,
        spend_amount=rng.money,
    )
    shop.rows["run_reports"] = [
        _generate_run_report(rng, report_id) for report_id in range(200)
    ]
    return shop


def _generate_run_report(rng: _MessyValueGenerator, report_id: int) -> dict:
    return {
        "report_id": report_id,
        "run_id": f"run-{rng.randrange(9)}",
        "report_kind": rng.choice(["run", "stage", "metric", "Run"]),
        "reported_at": _START + timedelta(hours=rng.randrange(5)),
        "trigger_id": rng.choice(["nightly", None]),
        "stage_name": rng.choice(["silver", "gold", "", None]),
        "status": rng.choice(["RUNNING", "SUCCESS", "FAILED", "failed", None]),
        "error_message": rng.choice(["é" * 6000, "out of memory", None]),
        "metric_name": rng.choice(["rows", "files", None]),
        "metric_value": rng.choice([3, 40, None]),
    }
