"""Storefront analytics on Spark.

Traffic, conversion, landing-page and billing-page experiments, checkout funnels, growth,
product margin and cross-sell reports over an online shop's sessions, page views, orders,
order lines and product list, written as DataFrame operators that Catalyst plans and
Spark runs at any scale.
"""

from storefront.sources.store import Store, load_store

__all__ = ["Store", "load_store"]
