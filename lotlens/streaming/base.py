"""Base classes for streaming jobs, covering output paths, checkpoint locations and triggers."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lotlens.schema import to_ddl


class StreamJob(ABC):
    """A job that maintains an output table. When restarted in the same directory, it resumes from its checkpoint.

    No job uses a watermark: late data is always accepted, since sales and entire years of data can arrive years late.
    """

    source_table: ClassVar[str]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.output = f"{folder}/table"

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream with the schema of ``source_table``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the output table."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Process the available data and stop, or keep running if given a trigger ``interval`` such as '5 minutes'."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.writer(stream_df)
            .trigger(**trigger)
            .start(checkpointLocation=f"{self.folder}/checkpoint")
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the output table."""
        self.start(stream_df).awaitTermination()
        return self.read()


class StatelessStreamJob(StreamJob):
    """A job that transforms each input row independently. Spark's file sink appends the output exactly once."""

    layout: ClassVar[Mapping[str, str]]

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream into output rows."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self.transform(stream_df)
            .select(*self.layout)
            .writeStream.format("parquet")
            .option("path", self.output)
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(to_ddl(self.layout)).parquet(self.output)
