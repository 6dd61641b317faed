"""A report database made of a stored base folder plus folders of newly loaded rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from sidefx.sources.schemas import TABLE_SCHEMAS
from sidefx.sources.storage import path_exists
from sidefx.sources.tables import ReportTables, declared_columns, table_path


class LayeredTables(ReportTables):
    """Each table is the union of its copies in `layers` that exist.

    Lets a job load new records into a folder of its own and read them together
    with the stored tables, without rewriting the stored ones.
    """

    def __init__(self, spark: SparkSession, layers: list[str]):
        super().__init__(spark, layers[0])
        self.layers = layers

    def table(self, name: str) -> DataFrame:
        schema = TABLE_SCHEMAS[name]
        parts = [
            self.spark.read.schema(schema).parquet(table_path(layer, name)).select(*declared_columns(name))
            for layer in self.layers
            if path_exists(self.spark, table_path(layer, name))
        ]
        if not parts:
            return self.spark.createDataFrame([], schema)
        return reduce(DataFrame.unionByName, parts)
