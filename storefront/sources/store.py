"""Load the shop's tables as typed DataFrames.

Each table is read from ``<location>/<name>.parquet`` (a file or a folder of files) and
checked against its declared schema: a missing column or a type that cannot be widened
safely to the declared one fails the load. Values are never altered: NULLs, blanks and
spelling variants are kept, because several reports give them meaning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefront.sources.schemas import TABLES


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it in an incompatible type."""


_INTEGRAL_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}


def _widens(actual: T.DataType, declared: T.DataType) -> bool:
    if actual == declared:
        return True
    a_rank = _INTEGRAL_RANK.get(type(actual))
    d_rank = _INTEGRAL_RANK.get(type(declared))
    if a_rank and d_rank:
        return a_rank <= d_rank
    if isinstance(actual, T.DecimalType) and isinstance(declared, T.DecimalType):
        return (
            actual.scale <= declared.scale
            and actual.precision - actual.scale <= declared.precision - declared.scale
        )
    if a_rank and isinstance(declared, T.DecimalType):
        digits = {1: 3, 2: 5, 3: 10, 4: 19}[a_rank]
        return declared.precision - declared.scale >= digits
    if isinstance(actual, T.StringType) and isinstance(declared, T.StringType):
        return True
    return False


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Select the declared columns, in order, in their declared types.

    Raises :class:`SchemaMismatch` when a column is missing or would need a lossy cast.
    Extra columns are dropped.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif not _widens(actual[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(
        [
            F.col(f.name) if actual[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one shop table under its declared schema."""
    schema = TABLES[name][0]
    return conform(spark.read.parquet(table_path(location, name)), schema, name)


@dataclass(frozen=True)
class Store:
    """The five shop tables, as lazy DataFrames read from one location."""

    sessions: DataFrame
    pageviews: DataFrame
    orders: DataFrame
    items: DataFrame
    products: DataFrame

    def register_views(self, prefix: str = "") -> None:
        """Register the tables as temporary views (``<prefix><table name>``) for SQL users."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(f"{prefix}{name}")

    def tables(self) -> dict[str, DataFrame]:
        return {
            "website_sessions": self.sessions,
            "website_pageviews": self.pageviews,
            "store_orders": self.orders,
            "order_items": self.items,
            "products": self.products,
        }


def load_store(spark: SparkSession, location: str) -> Store:
    """Read the shop's tables from ``location``; nothing is computed until an action."""
    return Store(
        sessions=read_table(spark, location, "website_sessions"),
        pageviews=read_table(spark, location, "website_pageviews"),
        orders=read_table(spark, location, "store_orders"),
        items=read_table(spark, location, "order_items"),
        products=read_table(spark, location, "products"),
    )

