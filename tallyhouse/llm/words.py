"""Column expressions for extracting words and n-grams."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    concat_ws,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sequence,
)

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all matches of a regex, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def extract_normalized_words(text: Column) -> Column:
    """Extract lowercased alphanumeric words, ignoring whitespace and punctuation."""
    return extract_matches(lower(text), WORD_PATTERN)


def word_ngrams(words: Column, n: int) -> Column:
    """Return all word n-grams as structs of ``word0``, ``word1``, ... and a ``start`` index."""
    count = greatest(F.size(words) - (n - 1), lit(0))
    shifted = (
        F.slice(words, offset + 1, count).alias(f"word{offset}") for offset in range(n)
    )
    return arrays_zip(*shifted, index_range(count).alias("start"))


def ngram_to_text(ngram: Column, n: int) -> Column:
    """Join the words of a ``word_ngrams`` struct with spaces."""
    return concat_ws(" ", *(ngram[f"word{offset}"] for offset in range(n)))


def index_range(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, which is empty if ``count`` is not positive."""
    count = greatest(count, lit(0))
    return F.slice(sequence(lit(0), count), 1, count)


def required_overlap(size: Column, threshold: float) -> Column:
    """Return the minimum number of elements that cover a ``threshold`` fraction of a set."""
    if not 0 < threshold <= 1:
        raise ValueError(f"a threshold must be above 0 and at most 1, not {threshold}")
    # Subtract an epsilon so floating-point error cannot round a product that should be 12 up to 13.
    return ceil(size * threshold - 1e-9).cast("int")
