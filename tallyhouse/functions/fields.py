"""Column expressions for parsing tab-separated lines."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, split, when

# Matches one field and its leading tab. For a quoted field, captures the text inside the quotes.
_FIELD_PATTERN = r'\t"?+((?<=")[^"]*+|[^\t]*+)[^\t]*+'


def is_data_line(line: Column) -> Column:
    """Check that a line is not blank. The first-character test usually short-circuits the regex."""
    return (line >= "!") | line.rlike(r"\S")


def split_fields(line: Column) -> Column:
    """Split a tab-separated line into an array of strings.

    A field that starts with a quote may contain tabs and ends at the closing quote, or at the end
    of the line if unterminated; the next field starts after the next tab. Quotes elsewhere are
    literal. Most lines have no quotes and use the cheaper plain split.
    """
    quoted_fields = regexp_extract_all(concat(lit("\t"), line), lit(_FIELD_PATTERN))
    return when(line.contains('"'), quoted_fields).otherwise(split(line, "\t"))
