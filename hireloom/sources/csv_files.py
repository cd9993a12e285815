"""Standard CSV I/O that round-trips text: quotes are doubled and whitespace is preserved.

Nulls and empty strings are both written as empty fields and read back as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hireloom.functions.text import empty_to_null
from hireloom.session import prepare_session

CORRUPT_RECORD_COLUMN = "unreadable_record"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # This defaults to NUL, which the reader would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    # If Spark detected CRLF line endings, it would also normalize CRLF to LF inside quoted fields.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write a DataFrame as CSV to a new directory.

    Every file includes the header. Sort order is preserved when the files are read in name order.
    """
    writer = df.write.options(**_CSV_OPTIONS)
    writer.csv(output_dir, emptyValue="", timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSS")


def read_csv(
    spark: SparkSession, path: str, schema: str, keep_unreadable: bool = False
) -> DataFrame:
    """Read CSV files whose header must match the schema's column names and order.

    A malformed record fails the read unless `keep_unreadable` is set, which stores its raw text in
    `CORRUPT_RECORD_COLUMN`. Line endings must be either LF or CRLF across all files. Since fields
    may span lines, files are not splittable, so provide large inputs as multiple files.
    """
    reader = prepare_session(spark).read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False
    )
    *leading_fields, last_field = StructType.fromDDL(schema)
    has_crlf = reader.csv(path).columns[-1:] == [f"{last_field.name}\r"]
    raw_last_field = (
        StructField(f"{last_field.name}\r", StringType()) if has_crlf else last_field
    )
    read_schema = StructType([*leading_fields, raw_last_field])
    if keep_unreadable:
        read_schema = read_schema.add(CORRUPT_RECORD_COLUMN, "string")
        df = reader.csv(
            path, read_schema, columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN
        )
    else:
        df = reader.csv(path, read_schema, mode="FAILFAST")
    df = df.withColumnRenamed(raw_last_field.name, last_field.name)
    return _strip_trailing_cr(df, last_field) if has_crlf else df


def _strip_trailing_cr(df: DataFrame, last_field: StructField) -> DataFrame:
    """Strip the trailing CR from the last column before casting it to its declared type."""
    stripped_value = empty_to_null(F.regexp_replace(last_field.name, r"\r\z", ""))
    if CORRUPT_RECORD_COLUMN not in df.columns:
        return df.withColumn(last_field.name, stripped_value.cast(last_field.dataType))
    typed_value = stripped_value.try_cast(last_field.dataType)
    corrupt_record = F.coalesce(
        CORRUPT_RECORD_COLUMN, F.when(typed_value.isNull(), stripped_value)
    )
    return df.withColumns(
        {last_field.name: typed_value, CORRUPT_RECORD_COLUMN: corrupt_record}
    )
