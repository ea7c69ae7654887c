"""Small hand-built feeds for tests.

Orders are written as conformed rows tagged with the feed that carries them; the
helper splits each feed's rows into that feed's own tables, so the library sees
the same shapes it reads in production. All names, addresses and emails here are
made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from starmart.schemas import CONFORMED_COLS, FEED_TABLES, struct_of
from starmart.sources.feeds import Feeds

D = dt.date.fromisoformat

CRAFTSMEN = {
    "Ada": dict(craftsman_id=11, craftsman_name="Ada", craftsman_address="1 Kiln Lane",
                craftsman_birthday=D("1980-02-03"), craftsman_email="ada@example.com"),
    "Bo": dict(craftsman_id=12, craftsman_name="Bo", craftsman_address="2 Loom Road",
               craftsman_birthday=D("1975-06-07"), craftsman_email="bo@example.com"),
}
PRODUCTS = {
    "Mug": dict(product_id=21, product_name="Mug", product_description="stoneware mug",
                product_type="ceramics", product_price=Decimal("10.05"), maker="Ada"),
    "Vase": dict(product_id=22, product_name="Vase", product_description="tall vase",
                 product_type="ceramics", product_price=Decimal("14.95"), maker="Ada"),
    "Rug": dict(product_id=23, product_name="Rug", product_description="wool rug",
                product_type="textiles", product_price=Decimal("25.00"), maker="Bo"),
}
CUSTOMERS = {
    "Cy": dict(customer_id=31, customer_name="Cy", customer_address="3 Elm Street",
               customer_birthday=D("1990-01-01"), customer_email="cy@example.com"),
    "Di": dict(customer_id=32, customer_name="Di", customer_address="4 Oak Street",
               customer_birthday=D("1991-02-02"), customer_email="di@example.com"),
    "Ed": dict(customer_id=33, customer_name="Ed", customer_address="5 Ash Street",
               customer_birthday=D("1992-03-03"), customer_email="ed@example.com"),
}


def order(order_id, feed, customer, product, created, completed, status, **override):
    """One conformed order row plus its feed, built from the named members."""
    p = dict(PRODUCTS[product])
    row = {"order_id": order_id, "order_created_date": D(created) if created else None,
           "order_completion_date": D(completed) if completed else None, "order_status": status}
    row.update(CRAFTSMEN[p.pop("maker")])
    row.update(p)
    if customer is not None:
        row.update(CUSTOMERS[customer])
    else:
        row.update(customer_id=99, customer_name=None, customer_address=None, customer_birthday=None,
                   customer_email=None)
    row.update(override)
    row["feed"] = feed
    return row


def build_feeds(spark, rows, orphan_customers=()) -> Feeds:
    """Split conformed rows into the eight feed tables.

    `orphan_customers` lists customer ids whose lookup row is left out, so their
    orders are dropped by the feed joins.
    """
    tables = {name: [] for name in FEED_TABLES}

    def pick(r, cols):
        return tuple(r[c] for c in cols)

    for r in rows:
        feed = r["feed"]
        if feed == "wide":
            tables["src1_wide_orders"].append(pick(r, FEED_TABLES["src1_wide_orders"]))
        elif feed == "catalogue":
            tables["src2_orders_customers"].append(pick(r, FEED_TABLES["src2_orders_customers"]))
            tables["src2_masters_products"].append(pick(r, FEED_TABLES["src2_masters_products"]))
        elif feed == "normalised":
            tables["src3_orders"].append(pick(r, FEED_TABLES["src3_orders"]))
            tables["src3_craftsmen"].append(pick(r, FEED_TABLES["src3_craftsmen"]))
            if r["customer_id"] not in orphan_customers:
                tables["src3_customers"].append(pick(r, FEED_TABLES["src3_customers"]))
        elif feed == "external":
            tables["ext_products_orders"].append(pick(r, FEED_TABLES["ext_products_orders"]))
            if r["customer_id"] not in orphan_customers:
                tables["ext_customers"].append(pick(r, FEED_TABLES["ext_customers"]))
        else:
            raise ValueError(feed)
    lookups = {"src2_masters_products", "src3_craftsmen", "src3_customers", "ext_customers"}
    frames = {}
    for name, cols in FEED_TABLES.items():
        data = sorted(set(tables[name]), key=repr) if name in lookups else tables[name]
        frames[name] = spark.createDataFrame(data, struct_of(cols))
    return Feeds.from_frames(frames)


def conformed(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in CONFORMED_COLS) for r in rows], struct_of(CONFORMED_COLS))
