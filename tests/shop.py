"""Helpers for building small raw test tables row by row."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook.sources.tables import SCHEMAS

DEFAULT_RECEIVED_AT = datetime(2024, 1, 1, 12)


def day(offset: int) -> date:
    """Return the date `offset` days after Monday, 1 January 2024."""
    return date(2024, 1, 1) + timedelta(days=offset)


def to_decimal(value) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def write_rows(path: Path, table: str, rows) -> None:
    schema = to_arrow_schema(SCHEMAS[table])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


class ShopBuilder:
    """Builder for raw shop tables. Methods that add a row return its ID."""

    def __init__(self, folder: Path) -> None:
        self.folder = folder
        self.rows = defaultdict(list)
        self.product_ids = set()

    def add(self, table: str, *values, key=None, copies=1) -> int:
        key = len(self.rows[table]) + 1 if key is None else key
        self.rows[table] += [(key, *values)] * copies
        return key

    def product(self, key, name="DES-1", category="Despensa", price=10) -> int:
        self.product_ids.add(key)
        return self.add("shop_products", name, category, to_decimal(price), key=key)

    def order(
        self,
        on=day(0),
        store=1,
        customer=1,
        method="card",
        at=DEFAULT_RECEIVED_AT,
        key=None,
    ) -> int:
        return self.add("shop_orders", customer, store, on, method, at, key=key)

    def line(
        self,
        order,
        product=1,
        price=10,
        quantity=1,
        discount=0,
        at=DEFAULT_RECEIVED_AT,
        copies=1,
    ) -> int:
        return self.add(
            "order_items",
            order,
            product,
            quantity,
            to_decimal(price),
            to_decimal(discount),
            at,
            copies=copies,
        )

    def sale(
        self,
        price,
        on=day(0),
        product=1,
        quantity=1,
        store=1,
        customer=1,
        at=DEFAULT_RECEIVED_AT,
    ) -> int:
        """Add a single-line order and return the line ID. Add the product to the catalogue if it is missing."""
        if product not in self.product_ids:
            self.product(product)
        return self.line(
            self.order(on, store, customer, at=at), product, price, quantity, at=at
        )

    def basket(self, products, on=day(0), customer=1) -> int:
        order_id = self.order(on, customer=customer)
        for product in products:
            if product not in self.product_ids:
                self.product(product)
            self.line(order_id, product)
        return order_id

    def correction(
        self,
        line_id,
        kind,
        at,
        order=None,
        product=None,
        quantity=None,
        price=None,
        copies=1,
    ) -> int:
        return self.add(
            "item_corrections",
            kind,
            at,
            line_id,
            order,
            product,
            quantity,
            to_decimal(price),
            None,
            copies=copies,
        )

    def price_change(self, product, price, valid_from, copies=1) -> int:
        return self.add(
            "price_changes", product, to_decimal(price), valid_from, copies=copies
        )

    def upload(self, feed, body, at=DEFAULT_RECEIVED_AT) -> int:
        return self.add("feed_files", feed, f"{feed}.csv", at, body)

    def save(self) -> str:
        """Write all tables as Parquet, including empty ones, and return the output directory."""
        for table in SCHEMAS:
            write_rows(self.folder / f"{table}.parquet", table, self.rows[table])
        return str(self.folder)


def list_data_files(folder: str) -> set[Path]:
    """Return a table's data files. File names are unique to each write."""
    files = set(Path(folder).rglob("part-*"))
    assert files
    return files
