"""Read and write RFC 4180 CSV, so that any string round-trips through a spreadsheet or pandas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# By default Spark trims whitespace and escapes quotes with a backslash, which other readers misparse.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark's reader only distinguishes an empty cell from "" with a custom nullValue. This one never occurs in text.
_NULL_SENTINEL = "\uffff\uffffnull"


def write_csv(df: DataFrame, folder: str) -> None:
    """Write one file with a header per partition, in order. Nulls become empty cells and empty strings ``""``."""
    df.write.options(**_CSV_OPTIONS).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_csv``, including multiline values."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(folder, multiLine=True, mode="FAILFAST", nullValue=_NULL_SENTINEL)
