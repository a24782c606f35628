"""A unified view of extracted quarter folders and landed quarters."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, split_part

from tallyhouse.errors import InputError
from tallyhouse.schemas import QUARTER_FILES, STORED_TABLES
from tallyhouse.sources.arrivals import stream_new_files
from tallyhouse.sources.folders import (
    QUARTER_FOLDER_PATTERN,
    list_quarter_folders,
    read_quarter_files,
)
from tallyhouse.sources.landing import LandedStore
from tallyhouse.sources.records import with_sic_code
from tallyhouse.storage.filesystem import Folder

FOLDER, LANDED = "folder", "landed"

_LINK_FILE = "extracted-root.txt"


def link_extracted(spark: SparkSession, root: str, extracted_root: str) -> None:
    """Write a link file that points a store to extracted folders outside its own root."""
    Folder(spark, root).write_line(_LINK_FILE, Folder(spark, extracted_root).location())


def is_store(spark: SparkSession, root: str) -> bool:
    """Return whether ``root`` contains landed or extracted quarters, or links to external ones."""
    return bool(
        Folder(spark, root).find(
            f"{{facts,ledger,{_LINK_FILE},{QUARTER_FOLDER_PATTERN}}}"
        )
    )


class QuarterStore:
    """Reader for a store's quarters. A complete extracted folder overrides landed data.

    An extracted file with data but no header raises an error unless ``lenient`` is set.
    """

    def __init__(self, spark: SparkSession, root: str, lenient: bool = False):
        self._spark = spark
        self._root = str(root)
        self._lenient = lenient
        self.landed = LandedStore(spark, root)

    def sources(self) -> dict[str, str]:
        """Map each available quarter to its source, ``folder`` or ``landed``."""
        extracted = self._complete_folders()
        return dict.fromkeys(self.landed.batches(), LANDED) | dict.fromkeys(
            extracted, FOLDER
        )

    def seen_batches(self) -> list[str]:
        """List the quarters that are available, partially extracted or had an archive rejected."""
        folders = list_quarter_folders(self._spark, self.extracted_root)
        return sorted(
            {*folders, *self.landed.batches(), *self.landed.rejected_batches()}
        )

    def table(self, name: str) -> DataFrame:
        """Read the ``facts`` or ``filings`` table, leaving the SIC code as a raw string."""
        landed = self.landed.table(name)
        extracted = self._complete_folders()
        if not extracted:
            return landed
        file_name, schema = STORED_TABLES[name]
        raw = read_quarter_files(
            self._spark,
            self.extracted_root,
            file_name,
            schema,
            prefix=tuple(extracted),
            lenient=self._lenient,
            optional=set(schema.names) - set(QUARTER_FILES[file_name].names),
        )
        return landed.filter(~col("batch").isin(extracted)).unionByName(raw)

    @property
    def facts(self) -> DataFrame:
        """Facts from all available quarters."""
        return self.table("facts")

    @property
    def filings(self) -> DataFrame:
        """Filings from all available quarters, with a numeric SIC code."""
        return with_sic_code(self.table("filings"))

    def changed_batches(self) -> DataFrame:
        """Return a stream that emits a ``batch`` whenever its data is landed or extracted."""
        files = stream_new_files(
            self._spark, f"{self.extracted_root}/{QUARTER_FOLDER_PATTERN}/*.txt"
        )
        folder = split_part("location", lit("/"), lit(-2))
        return self.landed.changed_batches().union(files.select(folder))

    def written_rows(
        self, name: str, max_files_per_trigger: int | None = None
    ) -> DataFrame:
        """Stream a table's rows. Raises ``InputError`` if any quarter is extracted or withdrawn."""
        if self._complete_folders() or self.landed.has_withdrawals():
            raise InputError(
                f"{self._root} has extracted or withdrawn quarters, so no row stream"
            )
        return self.landed.written_rows(name, max_files_per_trigger)

    @cached_property
    def extracted_root(self) -> str:
        """Root of the quarter folders: the linked path if set, otherwise the store's own root."""
        folder = Folder(self._spark, self._root)
        return folder.first_lines(folder.find(_LINK_FILE)).get(_LINK_FILE) or self._root

    def _complete_folders(self) -> list[str]:
        folders = list_quarter_folders(self._spark, self.extracted_root)
        return [batch for batch, is_complete in folders.items() if is_complete]
