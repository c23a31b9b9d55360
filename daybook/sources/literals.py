"""Small DataFrames built from driver-side values, such as log events and row counts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from Python mappings, filling missing fields with null.

    Passing an Arrow table embeds the rows in the query plan, whereas a list would start Python workers.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
