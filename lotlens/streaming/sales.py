"""Streaming aggregations over property sales."""

from abc import abstractmethod
from collections.abc import Mapping, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lotlens.features.sales import (
    RUNNING_AGGREGATES,
    SaleRules,
    filter_qualifying_sales,
)
from lotlens.functions.expressions import columns
from lotlens.storage.batches import KeyedTable
from lotlens.streaming.base import StreamJob


class _RunningAggregate(StreamJob):
    """A stateful aggregation backed by Spark's state store; each micro-batch upserts the changed keys."""

    source_table = "property_sales"
    layout: ClassVar[Mapping[str, str]]
    keys: ClassVar[Sequence[str]]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = KeyedTable(spark, self.output, self.layout, self.keys)

    @abstractmethod
    def aggregate(self, sales_df: DataFrame) -> DataFrame:
        """Aggregate sales to one row per key, with the schema given by ``layout``."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self.aggregate(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._table.upsert)
        )

    def read(self) -> DataFrame:
        return self._table.read()


class LotSalesStream(_RunningAggregate):
    """Maintains the sale count, latest and maximum price, and price trend for each lot."""

    keys = ("bbl",)
    layout = {
        "bbl": "string",
        "n_sales": "bigint",
        "last_sale_price": "double",
        "last_sale_year": "int",
        "max_sale_price": "double",
        "sale_price_trend": "double",
    }

    def __init__(
        self, spark: SparkSession, folder: str, rules: SaleRules = SaleRules()
    ):
        super().__init__(spark, folder)
        self._rules = rules

    def aggregate(self, sales_df: DataFrame) -> DataFrame:
        return (
            filter_qualifying_sales(sales_df, self._rules)
            .groupBy("bbl")
            .agg(*columns(**RUNNING_AGGREGATES))
        )


class MonthlySalesStream(_RunningAggregate):
    """Maintains sales volume by borough and sale month. A sale reported in a later year counts as late."""

    keys = ("borough", "sale_month")
    layout = {
        "borough": "bigint",
        "sale_month": "date",
        "n_sales": "bigint",
        "total_price": "double",
        "max_price": "double",
        "n_late": "bigint",
    }

    def aggregate(self, sales_df: DataFrame) -> DataFrame:
        return (
            sales_df.where("sale_date IS NOT NULL")
            .groupBy("borough", *columns(sale_month="trunc(date(sale_date), 'month')"))
            .agg(
                *columns(
                    n_sales="count(*)",
                    total_price="sum(sale_price)",
                    max_price="max(sale_price)",
                    n_late="count_if(sale_year > year(sale_date))",
                )
            )
        )
