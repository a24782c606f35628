"""Read a warehouse folder, which holds one Parquet table, ``<name>.parquet``, per input type."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.industries import IndustryScheme
from tallyhouse.schemas import METRICS, STORED_TABLES
from tallyhouse.sources.arrivals import create_file_stream_reader
from tallyhouse.sources.holdings import QuarterStore, is_store
from tallyhouse.sources.records import with_sic_code
from tallyhouse.sources.scheme import parse_scheme, read_scheme
from tallyhouse.storage.filesystem import Folder

_SCHEME_FILE = "industries.txt"

TABLE_SCHEMAS = {
    "facts": (
        "adsh string, batch string, tag string, version string, ddate int, qtrs int, uom string, "
        "segments string, coreg string, value decimal(28,4), footnote string"
    ),
    "filings": (
        "adsh string, batch string, cik bigint, name string, sic string, countryba string, "
        "form string, period int, fy int, fp string, filed int, accepted timestamp, prevrpt int, "
        "aciks string"
    ),
    "raw_files": "file_path string, header_line string",
    "raw_lines": "line_id bigint, file_path string, line_text string",
    "quarter_archives": "archive_id bigint, file_name string, zip_bytes binary",
    "industry_lines": "line_no bigint, line_text string",
    "metric_catalog": "metric string, tag string",
}


@dataclass(frozen=True)
class Warehouse:
    """The input tables under one folder. Each table is a single file or a folder of files.

    The folder may also be a store of landed or extracted quarters. In that case the store provides
    ``facts`` and ``filings``, and ``scheme`` is read from ``industries.txt`` in the same folder,
    falling back to the standard scheme.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table as stored, without transformations."""
        if name in STORED_TABLES and self.holdings:
            return self.holdings.table(name)
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, files_per_delivery: int | None = None) -> DataFrame:
        """Read a table as a stream that picks up files as they are added."""
        if name in STORED_TABLES and self.holdings:
            return self.holdings.written_rows(name, files_per_delivery)
        # The batch read fails fast on an invalid path; a stream alone would just wait for files.
        reader = create_file_stream_reader(
            self.spark, self.table(name).schema, files_per_delivery
        )
        # The file stream source only accepts a single file if its path is a glob.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    @property
    def facts(self) -> DataFrame:
        """All reported numeric facts."""
        return self.table("facts")

    @property
    def filings(self) -> DataFrame:
        """All filings, with ``sic`` parsed to a numeric code."""
        return with_sic_code(self.table("filings"))

    @cached_property
    def scheme(self) -> IndustryScheme:
        """The validated industry scheme."""
        if not self.holdings:
            return parse_scheme(self.table("industry_lines"))
        folder = Folder(self.spark, self.folder)
        return read_scheme(
            self.spark, folder / _SCHEME_FILE if folder.find(_SCHEME_FILE) else None
        )

    @cached_property
    def metrics(self) -> dict[str, str]:
        """The catalog's metric-to-tag mapping, or the default for a store without a catalog."""
        if (
            self.holdings
            and not Folder(self.spark, self.path("metric_catalog")).exists()
        ):
            return METRICS
        return dict(self.table("metric_catalog").collect())

    @cached_property
    def holdings(self) -> QuarterStore | None:
        """The folder's ``QuarterStore``, or None if it has a facts table or is not a store."""
        if Folder(self.spark, self.path("facts")).exists() or not is_store(
            self.spark, self.folder
        ):
            return None
        return QuarterStore(self.spark, self.folder)
