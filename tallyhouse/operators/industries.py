"""Map SIC codes to industries, using the first matching range in priority order."""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, expr, get, lit, when

OTHER_INDUSTRY = "Other"

# The SIC ranges of the Fama-French twelve industries, in order of priority. The twelfth is Other.
STANDARD_INDUSTRIES = {
    "Consumer Nondurables": "100-999 2000-2399 2700-2749 2770-2799 3100-3199 3940-3989",
    "Consumer Durables": (
        "2500-2519 2590-2599 3630-3659 3710-3711 3714-3714 3716-3716 3750-3751 3792-3792 "
        "3900-3939 3990-3999"
    ),
    "Manufacturing": (
        "2520-2589 2600-2699 2750-2769 3000-3099 3200-3569 3580-3629 3700-3709 3712-3713 "
        "3715-3715 3717-3749 3752-3791 3793-3799 3830-3839 3860-3899"
    ),
    "Energy": "1200-1399 2900-2999",
    "Chemicals": "2800-2829 2840-2899",
    "Technology": "3570-3579 3660-3692 3694-3699 3810-3829 7370-7379",
    "Telecommunications": "4800-4899",
    "Utilities": "4900-4949",
    "Retail, Wholesale & Consumer Services": "5000-5999 7200-7299 7600-7699",
    "Healthcare": "2830-2839 3693-3693 3840-3859 8000-8099",
    "Finance": "6000-6999",
}


class CodeRange(NamedTuple):
    """An inclusive range of SIC codes. On overlap, the lowest priority number takes precedence."""

    industry: str
    priority: int
    sic_lo: int
    sic_hi: int


@dataclass(frozen=True)
class IndustryScheme:
    """``CodeRange`` rows held as both a DataFrame and a list. They do not grow with the data."""

    ranges: DataFrame
    inline: Sequence[CodeRange]

    def classify(self, df: DataFrame, sic_col: str = "sic") -> DataFrame:
        """Add an ``industry`` column based on ``sic_col``. Null or unmatched codes map to Other."""
        return df.withColumn("industry", self.industry_of(sic_col))

    def industry_of(self, sic_col: str) -> Column:
        """Return an expression that maps ``sic_col`` to its industry without a join.

        Uses a binary search over an array, so the size of the generated code does not depend on
        the number or width of the ranges.
        """
        starts, industries = zip(*self._intervals)
        industry_ids = {name: i for i, name in enumerate(dict.fromkeys(industries))}
        strides = [1 << bit for bit in reversed(range(len(starts).bit_length()))]

        def advance_index(index: Column, stride: Column) -> Column:
            can_advance = get(_array_literal(starts), index + stride) <= col(sic_col)
            return when(can_advance, index + stride).otherwise(index)

        index = aggregate(_array_literal(strides), lit(0), advance_index)
        return lit(list(industry_ids))[
            _array_literal([industry_ids[name] for name in industries])[index]
        ]

    @cached_property
    def _intervals(self) -> list[tuple[int, str]]:
        """Sorted, disjoint intervals as ``(start_code, industry)`` pairs.

        The first interval covers nulls and all codes below the start of the second.
        """
        pending = sorted(self.inline, key=lambda span: span.sic_lo, reverse=True)
        boundaries = sorted(
            {bound for span in pending for bound in (span.sic_lo, span.sic_hi + 1)}
        )
        intervals = [(0, OTHER_INDUSTRY)]
        active_ranges = []
        for boundary in boundaries:
            while pending and pending[-1].sic_lo <= boundary:
                span = pending.pop()
                heapq.heappush(active_ranges, (span.priority, span))
            while active_ranges and active_ranges[0][1].sic_hi < boundary:
                heapq.heappop(active_ranges)
            industry = active_ranges[0][1].industry if active_ranges else OTHER_INDUSTRY
            if industry != intervals[-1][1]:
                intervals.append((boundary, industry))
        return intervals


def standard_scheme(spark: SparkSession) -> IndustryScheme:
    """Build the default twelve-industry scheme, used when a job is given no scheme file."""
    ranges = [
        CodeRange(industry, priority, *map(int, bounds.split("-")))
        for priority, (industry, range_spec) in enumerate(
            STANDARD_INDUSTRIES.items(), start=1
        )
        for bounds in range_spec.split()
    ]
    df = spark.createDataFrame(
        ranges, "industry string, priority int, sic_lo int, sic_hi int"
    )
    return IndustryScheme(df, ranges)


def _array_literal(values: Sequence[int]) -> Column:
    return expr(f"array({', '.join(map(str, values))})")
