"""Export results as CSV files with headers and read them back losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Escape quotes by doubling them, as spreadsheets and pandas expect.
_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}

# Null sentinel for unquoted empty fields on read, so quoted empty fields remain empty strings.
_NULL_MARKER = "\uffff"


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV files to a new directory, or ``overwrite`` or ``append`` to an existing one."""
    df.write.mode(mode).csv(
        str(path),
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all CSV part files in an export directory, ignoring markers and other files.

    A header that does not match ``schema`` fails the read instead of misaligning columns.
    """
    return spark.read.csv(
        str(path),
        schema=schema,
        pathGlobFilter="part-*.csv",
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue=_NULL_MARKER,
        **_CSV_OPTIONS,
    )
