"""Build small input datasets for tests, one record at a time."""

from __future__ import annotations

import json
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.sources.feeds import FEEDS
from tillbook.sources.inputs import EVENT_PAYLOAD_FIELDS, SCHEMAS

LOAD_TIME = datetime(2025, 3, 20, 19)


def write_rows(table: str, rows: list[dict], path: Path) -> None:
    """Write rows to a single Parquet file using the input table's schema. Requires an active Spark session."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))),
        path,
    )


class Shop:
    """Test data builder that holds the rows of each input table. All tables start empty."""

    def __init__(self):
        self.rows: dict[str, list[dict]] = {table: [] for table in SCHEMAS}
        self._ids = count(1)

    def add(self, source: str, **fields) -> int:
        """Add a raw record and return its ID. Lineage columns in ``fields`` override the defaults."""
        feed, record_id = FEEDS[source], next(self._ids)
        lineage = {
            "run_id": "run-1",
            "loaded_at": LOAD_TIME,
            "source_file": feed.path,
            "source_row_number": record_id,
        }
        row = {name: fields.pop(name, default) for name, default in lineage.items()}
        payload = {
            name: fields[name] for name in EVENT_PAYLOAD_FIELDS if name in fields
        }
        payload_columns = {
            "raw_payload": json.dumps(fields),
            "payload": payload or None,
        }
        self.rows[feed.bronze_table].append(
            {"raw_record_id": record_id, **row, **payload_columns, **fields}
        )
        return record_id

    def add_basics(self) -> Shop:
        """Add valid reference data: a city, a store, two channels, two promotions, two products and two customers."""
        self.add("cities", city_id="X", city_name="Xton", country="xa")
        self.add(
            "stores",
            store_id="STORE-1",
            store_name="Corner",
            city_id="X",
            location_type="Arcade",
        )
        for number, channel in enumerate(["app", "web"], start=1):
            self.add("sales_channels", channel_id=channel, channel_name=channel)
            self.add(
                "promotions",
                promotion_id=f"M{number}",
                start_date="2025-03-01",
                end_date="2025-03-05",
            )
            self.add("products", product_id=f"P{number}", unit_price=10)
            self.add(
                "customers",
                customer_id=f"C{number}",
                city_id="X",
                created_at_utc="2024-01-01",
            )
        return self

    def order(
        self, order_id: str | None, at: str = "2025-03-01T10:00:00Z", **fields
    ) -> int:
        defaults = {
            "customer_id": "C1",
            "sales_channel": "WEB",
            "status": "PLACED",
            "shipping_revenue": "0",
        }
        return self.add(
            "orders",
            **{
                **defaults,
                "order_id": order_id,
                "ordered_at_utc": at,
                "updated_at_utc": at,
                **fields,
            },
        )

    def line(
        self,
        order_id: str,
        product_id: str,
        quantity: str = "1",
        unit_price: str = "10",
        **fields,
    ) -> int:
        item_fields = {
            "order_id": order_id,
            "product_id": product_id,
            "quantity": quantity,
            "unit_price": unit_price,
        }
        defaults = {
            "order_item_id": f"L{len(self.rows['raw_order_items'])}",
            "item_discount_amount": "0",
        }
        return self.add("order_items", **{**defaults, **item_fields, **fields})

    def event(self, source: str, event_type: str, at: str, **fields) -> int:
        defaults = {
            "event_id": f"E{next(self._ids):03d}",
            "occurred_at_utc": at,
            "ingested_at_utc": at,
        }
        return self.add(
            f"{source}_events", **{**defaults, "event_type": event_type, **fields}
        )

    def deliver(
        self,
        delivery_id: int,
        contents: dict[str, str | None],
        modified_at: datetime = LOAD_TIME,
    ) -> None:
        """Add a delivery whose files have no records unless overridden in ``contents``. A None value omits the file."""
        defaults = {
            feed.path: "[]" if feed.path.endswith(".json") else "name\n"
            for feed in FEEDS.values()
        }
        for path, text in {**defaults, **contents}.items():
            if text is not None:
                metadata = {
                    "file_id": next(self._ids),
                    "delivery_id": delivery_id,
                    "modified_at": modified_at,
                }
                self.rows["delivered_files"].append(
                    {**metadata, "file_path": path, "file_text": text}
                )

    def write(self, output_dir: Path) -> str:
        for table, rows in self.rows.items():
            write_rows(table, rows, output_dir / f"{table}.parquet")
        return str(output_dir)
