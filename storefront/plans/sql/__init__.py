"""Plain-SQL statements of what the reports compute, written in the direct
join-and-distinct form over the raw tables (``website_sessions``, ``website_pageviews``,
``store_orders``, ``order_items``, ``products``). They state each report's meaning
independently of the DataFrame plans and serve as their executable specification."""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text of report ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    """Reports that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
