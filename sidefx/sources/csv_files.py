"""CSV export and import that round-trips text exactly.

Spark's CSV writer trims outer white space by default, and its reader turns
both an empty field and a quoted empty string into NULL when the null marker is
empty. Here NULL is written as an empty field and the empty string as "";
the reader parses an empty field to a marker holding a NUL character, which
text in these tables never contains, and maps only that marker to NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
_NULL_MARK = "\u0000null\u0000"


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write `df` as CSV part files with a header row."""
    df.write.mode(mode).options(**_OPTIONS).option("nullValue", "").option("emptyValue", '""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV part files written by `write_csv` with a declared schema."""
    return (
        spark.read.options(**_OPTIONS)
        .option("nullValue", _NULL_MARK)
        .option("emptyValue", "")
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )
