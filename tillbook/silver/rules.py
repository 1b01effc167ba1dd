"""Silver rules for each of the 19 sources: field parsers and ordered data quality checks."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from tillbook.functions.parsing import (
    as_date,
    as_lower,
    as_money,
    as_number,
    as_text,
    as_time,
    as_upper,
    as_whole_number,
    quoted,
)
from tillbook.operators.screening import ForeignKeyCheck, RowCheck, UniqueKeyCheck

Parser = Callable[[str], str]


@dataclass(frozen=True, kw_only=True)
class SourceRules:
    """Parsing, deduplication and validation rules for one source.

    Attributes:
        fields: the parser for each field, in table column order.
        before: checks applied before deduplication.
        unique: the business key to deduplicate on.
        after: checks applied to the surviving record after deduplication.
        derived: columns added to accepted rows, as SQL expressions over the fields.
        untrimmed: fields that keep their leading and trailing whitespace.
        history_of: for sources with validity intervals, the entity key whose latest version is marked current.
        is_lookup: whether the source is a small lookup table that does not grow with transaction volume.
    """

    fields: Mapping[str, Parser]
    before: tuple[RowCheck | ForeignKeyCheck, ...] = ()
    unique: UniqueKeyCheck
    after: tuple[RowCheck | ForeignKeyCheck, ...] = ()
    derived: Mapping[str, str] = field(default_factory=dict)
    untrimmed: tuple[str, ...] = ()
    history_of: str | None = None
    is_lookup: bool = False


# Fields common to all events.
EVENT_HEADER = {
    "event_id": as_text,
    "event_type": as_upper,
    "occurred_at_utc": as_time,
    "ingested_at_utc": as_time,
}

# Allowed event types for each event source.
EVENT_TYPES = {
    "payment_events": ("PAYMENT_AUTHORIZED", "PAYMENT_CAPTURED", "PAYMENT_FAILED"),
    "refund_events": ("REFUND_ISSUED", "REFUND_COMPLETED"),
    "return_events": ("RETURN_REQUESTED", "RETURN_RECEIVED", "RETURN_CLOSED"),
    "support_events": ("SUPPORT_TICKET_CREATED", "SUPPORT_TICKET_CLOSED"),
    "web_events": ("PAGE_VIEW", "ADD_TO_CART", "PURCHASE"),
}

# The column that identifies the entity an event belongs to.
EVENT_ENTITY_KEYS = {
    "payment_events": "payment_id",
    "refund_events": "refund_id",
    "return_events": "return_id",
    "support_events": "ticket_id",
    "web_events": "session_id",
}

_CITY_FK = ForeignKeyCheck("invalid_city_reference", "city_id", "cities", "city_id")
_CHANNEL_FK = ForeignKeyCheck(
    "invalid_channel_reference", "channel", "sales_channels", "channel_id"
)
_STORE_FK = ForeignKeyCheck("invalid_store_reference", "store_id", "stores", "store_id")
_PROMOTION_FK = ForeignKeyCheck(
    "invalid_promotion_reference", "promotion_id", "promotions", "promotion_id"
)
_PRODUCT_FK = ForeignKeyCheck(
    "invalid_product_reference", "product_id", "products", "product_id"
)
_CUSTOMER_FK = ForeignKeyCheck(
    "invalid_customer_reference", "customer_id", "customers", "customer_id"
)
_ORDER_FK = ForeignKeyCheck("invalid_order_reference", "order_id", "orders", "order_id")

_VALIDITY_FIELDS = {"valid_from_utc": as_time, "valid_to_utc": as_time}
_VALIDITY_PERIOD = ("valid_from_utc", "valid_to_utc")


def _make_nullable(fk_check: ForeignKeyCheck) -> ForeignKeyCheck:
    return replace(fk_check, applies_when=f"{fk_check.column} IS NOT NULL")


def _build_field_check(
    reason: str,
    *required: str,
    amounts: tuple[str, ...] = (),
    period: tuple[str, ...] = (),
) -> RowCheck:
    """Build a check that rejects nulls in any given field, negative amounts, and a period that ends before it starts."""
    fail_conditions = [f"{column} IS NULL" for column in (*required, *amounts, *period)]
    fail_conditions += [f"{column} < 0" for column in amounts]
    if period:
        fail_conditions.append(" > ".join(period))
    return RowCheck(reason, " OR ".join(fail_conditions))


def _events(
    source: str,
    fields: Mapping[str, Parser],
    *post_dedup_checks: RowCheck | ForeignKeyCheck,
) -> SourceRules:
    header_check = _build_field_check("invalid_event", *EVENT_HEADER)
    is_unknown_type = (
        f"event_type NOT IN ({', '.join(map(quoted, EVENT_TYPES[source]))})"
    )
    return SourceRules(
        fields={**EVENT_HEADER, EVENT_ENTITY_KEYS[source]: as_text, **fields},
        before=(
            replace(
                header_check,
                fails_when=f"{header_check.fails_when} OR {is_unknown_type}",
            ),
        ),
        unique=UniqueKeyCheck(
            "duplicate_event_id", ("event_id",), newest="ingested_at_utc"
        ),
        after=post_dedup_checks,
        derived={
            "is_late_arriving": "ingested_at_utc > occurred_at_utc",
            "arrival_delay_seconds": "(unix_micros(ingested_at_utc) - unix_micros(occurred_at_utc)) / 1e6",
        },
    )


RULES = {
    "cities": SourceRules(
        fields={"city_id": as_text, "city_name": as_text, "country": as_upper},
        unique=UniqueKeyCheck("duplicate_city_id", ("city_id",)),
        after=(_build_field_check("missing_required_field", "city_id", "city_name"),),
        is_lookup=True,
    ),
    "sales_channels": SourceRules(
        fields={"channel_id": as_upper, "channel_name": as_upper},
        unique=UniqueKeyCheck("duplicate_channel_id", ("channel_id",)),
        after=(_build_field_check("missing_channel_id", "channel_id"),),
        is_lookup=True,
    ),
    "stores": SourceRules(
        fields={
            "store_id": as_text,
            "store_name": as_text,
            "city_id": as_text,
            "location_type": as_lower,
        },
        unique=UniqueKeyCheck("duplicate_store_id", ("store_id",)),
        after=(_build_field_check("missing_store_id", "store_id"), _CITY_FK),
        untrimmed=("store_name",),
        is_lookup=True,
    ),
    "promotions": SourceRules(
        fields={
            "promotion_id": as_text,
            "promotion_code": as_upper,
            "promotion_type": as_lower,
            "discount_rate": as_number,
            "start_date": as_date,
            "end_date": as_date,
        },
        unique=UniqueKeyCheck("duplicate_promotion_id", ("promotion_id",)),
        after=(
            _build_field_check(
                "invalid_promotion", "promotion_id", period=("start_date", "end_date")
            ),
        ),
        is_lookup=True,
    ),
    "products": SourceRules(
        fields={
            "product_id": as_text,
            "product_name": as_text,
            "sku": as_text,
            "unit_price": as_money,
        },
        unique=UniqueKeyCheck("duplicate_product_id", ("product_id",)),
        after=(
            _build_field_check(
                "invalid_product", "product_id", amounts=("unit_price",)
            ),
        ),
    ),
    "product_categories": SourceRules(
        fields={
            "product_id": as_text,
            **_VALIDITY_FIELDS,
            "category_id": as_text,
            "category_name": as_lower,
        },
        before=(
            _build_field_check(
                "invalid_product_category",
                "product_id",
                "category_id",
                period=_VALIDITY_PERIOD,
            ),
            _PRODUCT_FK,
        ),
        unique=UniqueKeyCheck(
            "duplicate_version_key", ("product_id", "valid_from_utc")
        ),
        history_of="product_id",
    ),
    "customers": SourceRules(
        fields={
            "customer_id": as_text,
            "city_id": as_text,
            "customer_segment": as_lower,
            "created_at_utc": as_time,
        },
        unique=UniqueKeyCheck(
            "duplicate_customer_id", ("customer_id",), newest="created_at_utc"
        ),
        after=(
            _build_field_check("invalid_customer", "customer_id", "created_at_utc"),
            _CITY_FK,
        ),
    ),
    "customer_profiles": SourceRules(
        fields={
            "customer_id": as_text,
            **_VALIDITY_FIELDS,
            "city_id": as_text,
            "customer_segment": as_lower,
        },
        before=(
            _build_field_check(
                "invalid_temporal_range", "customer_id", period=_VALIDITY_PERIOD
            ),
            _CUSTOMER_FK,
            _CITY_FK,
        ),
        unique=UniqueKeyCheck(
            "duplicate_version_key", ("customer_id", "valid_from_utc")
        ),
        history_of="customer_id",
    ),
    "customer_addresses": SourceRules(
        fields={
            "address_id": as_text,
            "customer_id": as_text,
            "city_id": as_text,
            **_VALIDITY_FIELDS,
        },
        before=(
            _build_field_check(
                "invalid_address", "address_id", period=_VALIDITY_PERIOD
            ),
            _CUSTOMER_FK,
            _CITY_FK,
        ),
        unique=UniqueKeyCheck(
            "duplicate_address_id", ("address_id",), newest="valid_from_utc"
        ),
        history_of="customer_id",
    ),
    "orders": SourceRules(
        fields={
            "order_id": as_text,
            "customer_id": as_text,
            "sales_channel": as_upper,
            "store_id": as_text,
            "status": as_upper,
            "shipping_revenue": as_money,
            "ordered_at_utc": as_time,
            "updated_at_utc": as_time,
        },
        unique=UniqueKeyCheck(
            "duplicate_order_id", ("order_id",), newest="updated_at_utc"
        ),
        after=(
            _build_field_check(
                "invalid_order",
                "order_id",
                "customer_id",
                "ordered_at_utc",
                "updated_at_utc",
            ),
            _build_field_check("invalid_order", amounts=("shipping_revenue",)),
            _CUSTOMER_FK,
            replace(
                _CHANNEL_FK,
                reason="invalid_sales_channel_reference",
                column="sales_channel",
            ),
            _make_nullable(_STORE_FK),
        ),
    ),
    "order_items": SourceRules(
        fields={
            "order_item_id": as_text,
            "order_id": as_text,
            "product_id": as_text,
            "quantity": as_whole_number,
            "unit_price": as_money,
            "item_discount_amount": as_money,
        },
        unique=UniqueKeyCheck("duplicate_order_item_id", ("order_item_id",)),
        after=(
            RowCheck(
                "quantity_must_be_positive_integer",
                "order_item_id IS NULL OR quantity IS NULL OR quantity <= 0",
            ),
            _build_field_check(
                "invalid_order_item_amount",
                amounts=("unit_price", "item_discount_amount"),
            ),
            _ORDER_FK,
            _PRODUCT_FK,
        ),
    ),
    "order_promotions": SourceRules(
        fields={
            "order_id": as_text,
            "promotion_id": as_text,
            "discount_amount": as_money,
        },
        unique=UniqueKeyCheck("duplicate_bridge_key", ("order_id", "promotion_id")),
        after=(
            _build_field_check("invalid_discount_amount", amounts=("discount_amount",)),
            _ORDER_FK,
            _PROMOTION_FK,
        ),
    ),
    "payment_events": _events(
        "payment_events",
        {"order_id": as_text, "amount": as_money},
        _build_field_check("invalid_payment_event", "payment_id", amounts=("amount",)),
        _ORDER_FK,
    ),
    "refund_events": _events(
        "refund_events",
        {"order_id": as_text, "amount": as_money},
        _build_field_check("invalid_refund_event", "refund_id", amounts=("amount",)),
        _ORDER_FK,
    ),
    "return_events": _events(
        "return_events",
        {"order_id": as_text},
        _build_field_check("missing_return_id", "return_id"),
        _ORDER_FK,
    ),
    "support_events": _events(
        "support_events",
        {"customer_id": as_text, "order_id": as_text, "reason": as_lower},
        _build_field_check("missing_ticket_id", "ticket_id"),
        _CUSTOMER_FK,
        _make_nullable(_ORDER_FK),
    ),
    "web_events": _events(
        "web_events",
        {
            "customer_id": as_text,
            "order_id": as_text,
            "campaign_id": as_text,
            "channel": as_upper,
        },
        _build_field_check("missing_session_id", "session_id"),
        _make_nullable(_CUSTOMER_FK),
        _make_nullable(_ORDER_FK),
        _CHANNEL_FK,
    ),
    "inventory_snapshots": SourceRules(
        fields={
            "product_id": as_text,
            "location_id": as_text,
            "snapshot_date": as_date,
            "available_quantity": as_number,
            "reserved_quantity": as_number,
            "unit_cost": as_money,
        },
        unique=UniqueKeyCheck(
            "duplicate_inventory_key", ("product_id", "location_id", "snapshot_date")
        ),
        after=(
            _build_field_check(
                "invalid_inventory_snapshot",
                "snapshot_date",
                amounts=("available_quantity", "reserved_quantity", "unit_cost"),
            ),
            _PRODUCT_FK,
            ForeignKeyCheck(
                "invalid_location_reference",
                "location_id",
                "stores",
                "store_id",
                "location_id LIKE 'STORE-%'",
            ),
        ),
    ),
    "campaign_spend": SourceRules(
        fields={
            "spend_date": as_date,
            "campaign_id": as_text,
            "channel": as_upper,
            "spend_amount": as_money,
        },
        unique=UniqueKeyCheck(
            "duplicate_campaign_spend_key", ("spend_date", "campaign_id", "channel")
        ),
        after=(
            _build_field_check(
                "invalid_campaign_spend",
                "spend_date",
                "campaign_id",
                amounts=("spend_amount",),
            ),
            _CHANNEL_FK,
        ),
    ),
}
