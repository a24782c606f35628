"""Parse raw text into typed rows, using each file's own header to locate its columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    expr,
    isnotnull,
    lit,
    size,
    transform,
)
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    StructField,
    StructType,
    TimestampType,
)

from tallyhouse.functions.fields import is_data_line, split_fields
from tallyhouse.functions.numbers import parse_decimal, parse_sic_code, parse_integer
from tallyhouse.functions.quarters import base_name, parse_file_batch
from tallyhouse.schemas import DROP_FRACTION


def cast_field(field: StructField) -> Column:
    """Cast the string column named by ``field`` to the field's type; invalid values become null."""
    raw_col = col(field.name)
    if field.metadata == DROP_FRACTION:
        return parse_sic_code(raw_col)
    if isinstance(field.dataType, IntegralType):
        return parse_integer(raw_col, field.dataType)
    if isinstance(field.dataType, FractionalType):
        return parse_decimal(raw_col, field.dataType)
    if isinstance(field.dataType, TimestampType):
        # Source timestamps have no time zone and are UTC, regardless of the session time zone.
        return concat(raw_col, lit(" UTC")).try_cast(field.dataType)
    return raw_col.try_cast(field.dataType)


def cast_fields(schema: StructType) -> list[Column]:
    """Apply ``cast_field`` to every field in the schema, preserving the field names."""
    return [cast_field(field).alias(field.name) for field in schema]


def with_sic_code(filings_df: DataFrame) -> DataFrame:
    """Replace the raw string in ``sic`` with the parsed SIC code."""
    return filings_df.withColumn("sic", parse_sic_code(col("sic")))


def with_layout(files_df: DataFrame, schema: StructType) -> DataFrame:
    """Replace ``header_line`` with ``width`` (column count) and ``places`` (field positions)."""
    header = split_fields(col("header_line"))
    field_names = lit(schema.names)
    layout = {
        "width": coalesce(array_size(header), lit(0)),
        "places": transform(
            field_names, lambda name: array_position(header, name).cast("int") - 1
        ),
    }
    return files_df.withColumns(layout).drop("header_line")


def with_text_fields(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Split data lines using their layout, adding ``n_fields`` and a string column per field.

    Blank lines are dropped. Empty fields and fields missing from a short line become null.
    """
    # Exploding a single-element array keeps downstream filters from re-evaluating the split.
    fields = explode(array(split_fields(col("line_text"))))
    split_df = lines_df.filter(is_data_line(col("line_text"))).withColumn(
        "fields", fields
    )
    columns = {
        name: expr(f"nullif(get(fields, places[{index}]), '')")
        for index, name in enumerate(schema.names)
    }
    return split_df.withColumns({**columns, "n_fields": size("fields")}).drop(
        "fields", "places"
    )


def split_quarter_file_lines(
    files_df: DataFrame, lines_df: DataFrame, file_name: str, schema: StructType
) -> DataFrame:
    """Split the data lines of every quarterly file named ``file_name`` and add their ``batch``.

    ``files_df`` holds ``(file_path, header_line)``. ``lines_df`` holds the remaining lines of those
    files as ``(line_id, file_path, line_text)``.
    """
    path = col("file_path")
    matching_files_df = files_df.withColumn("batch", parse_file_batch(path)).filter(
        isnotnull("batch") & (base_name(path) == file_name)
    )
    return with_text_fields(
        lines_df.join(with_layout(matching_files_df, schema), "file_path"), schema
    )
