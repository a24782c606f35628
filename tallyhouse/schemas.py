"""Schemas for the source files and published outputs, and the built-in metric definitions."""

from pyspark.sql.types import DecimalType, StructType

AMOUNT_TYPE = DecimalType(28, 4)
TOTAL_TYPE = DecimalType(38, 4)

# Field metadata for an integer that the source may format as a decimal, such as "2615.0".
DROP_FRACTION = {"drop_fraction": True}

FACTS_FILE = "num.txt"
FILINGS_FILE = "sub.txt"

FACT_SCHEMA = (
    StructType()
    .add("adsh", "string")
    .add("tag", "string")
    .add("version", "string")
    .add("ddate", "integer")
    .add("qtrs", "integer")
    .add("uom", "string")
    .add("segments", "string")
    .add("coreg", "string")
    .add("value", AMOUNT_TYPE)
)

FILING_SCHEMA = (
    StructType()
    .add("adsh", "string")
    .add("cik", "long")
    .add("sic", "integer", metadata=DROP_FRACTION)
    .add("form", "string")
    .add("filed", "integer")
    .add("prevrpt", "integer")
)

# Maps each of a quarter's two files to its required columns.
QUARTER_FILES = {FACTS_FILE: FACT_SCHEMA, FILINGS_FILE: FILING_SCHEMA}

# Stored filings keep the raw SIC code string, plus optional columns when the source has them.
STORED_FILING_SCHEMA = (
    StructType([field for field in FILING_SCHEMA if field.name != "sic"])
    .add("sic", "string")
    .add("name", "string")
    .add("period", "integer")
    .add("accepted", "timestamp")
    .add("aciks", "string")
)

# Maps each stored table to its source file and schema.
STORED_TABLES = {
    "facts": (FACTS_FILE, FACT_SCHEMA),
    "filings": (FILINGS_FILE, STORED_FILING_SCHEMA),
}

INDUSTRY_TOTAL_SCHEMA = (
    StructType()
    .add("year", "string")
    .add("industry", "string")
    .add("value", TOTAL_TYPE)
    .add("metric", "string")
)

COMPANY_FIGURE_SCHEMA = (
    StructType()
    .add("cik", "long")
    .add("tag", "string")
    .add("ddate", "integer")
    .add("value", AMOUNT_TYPE)
)

# US-GAAP tags used by the jobs.
PROFIT_TAG = "NetIncomeLoss"
ASSETS_TAG = "Assets"
EQUITY_TAG = "StockholdersEquity"
CAPEX_TAG = "CapitalExpenditures"
LIABILITIES_TAG = "Liabilities"
REVENUE_TAG = "Revenues"
REPURCHASES_TAG = "StockRepurchasedDuringPeriodValue"

# Maps each built-in metric to the tag it sums.
METRICS = {
    "profits": PROFIT_TAG,
    "assets": ASSETS_TAG,
    "stockholders_equity": EQUITY_TAG,
    "capital_expenditures": CAPEX_TAG,
}
