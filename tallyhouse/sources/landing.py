"""Landing zone for typed facts and filings, stored as Parquet and partitioned by quarter.

Each ingestion attempt writes a separate load to ``facts/load=<load>/batch=<batch>`` and the same
path under ``filings``. A quarter's partition of a load is committed by writing a ``<batch>.<load>``
marker once both tables are complete. Interrupted attempts therefore stay invisible and need no
cleanup, and nothing relies on directory renames, which are not atomic on object stores.

- ``landed/`` marks a full load of a quarter.
- ``arrived/`` marks an incremental load of a quarter's archives, as discovered by a watcher. These
  are visible only while the quarter has no full load.
- ``withdrawn/`` holds tombstones that cancel markers of either type.
- ``rejected/`` records the quarters that had an archive rejected.
"""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import quote_plus, unquote_plus
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    regexp_replace,
    substring_index,
    url_decode,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.quarters import base_name
from tallyhouse.schemas import STORED_TABLES
from tallyhouse.sources.archives import member_rows
from tallyhouse.sources.arrivals import create_file_stream_reader, stream_new_files
from tallyhouse.sources.records import with_sic_code
from tallyhouse.storage.filesystem import Folder
from tallyhouse.storage.versioned import no_rows

# Archive members to decompress for ``parse_archive_tables``, with no extra required columns.
BOTH_MEMBERS = {member: () for member, _ in STORED_TABLES.values()}

_WHOLE = "landed"
_PART = "arrived"
_WITHDRAWN = "withdrawn"
_REJECTED = "rejected"

_MAX_WRITERS_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_WRITERS = 100


def parse_archive_tables(chunks: DataFrame) -> dict[str, DataFrame]:
    """Parse decompressed archive chunks into the ``facts`` and ``filings`` tables."""
    return {
        table: member_rows(chunks, member, schema).drop("archive_id")
        for table, (member, schema) in STORED_TABLES.items()
    }


@contextmanager
def open_quarter_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers so partitioned writes need no shuffle or sort.

    Each task keeps one file open per quarter and falls back to sorting only at the writer limit.
    A limit already configured on the session is left unchanged.
    """
    if spark.conf.get(_MAX_WRITERS_CONF_KEY, None) is not None:
        yield
        return
    spark.conf.set(_MAX_WRITERS_CONF_KEY, _MAX_CONCURRENT_WRITERS)
    try:
        yield
    finally:
        spark.conf.unset(_MAX_WRITERS_CONF_KEY)


class LandedStore:
    """Parquet store for the quarters landed by batch jobs or a streaming watcher."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._folder = Folder(spark, root)

    def batches(self) -> list[str]:
        """List the quarters that have an active full or incremental load."""
        incremental_loads = self._parts()
        incremental_batches = (
            []
            if incremental_loads is None
            else incremental_loads.select("batch").distinct().collect()
        )
        return sorted(
            {*self._whole_loads(), *(row.batch for row in incremental_batches)}
        )

    def land(self, batches: Iterable[str], tables: Mapping[str, DataFrame]) -> None:
        """Write a full load of the given quarters, committing it only after the write succeeds."""
        self._mark(_WHOLE, batches, self.write_load(tables))

    def write_load(self, tables: Mapping[str, DataFrame]) -> str:
        """Write ``facts`` and ``filings`` as a new, uncommitted load and return its ID."""
        load_id = uuid4().hex
        for table, (_, schema) in STORED_TABLES.items():
            df = tables[table].select(*schema.names, "batch")
            df.write.parquet(
                self._folder / f"{table}/load={load_id}", partitionBy="batch"
            )
        return load_id

    def add_part(self, batches: Iterable[str], load_id: str) -> None:
        """Commit an incremental load alongside earlier ones for its quarters. Idempotent."""
        self._mark(_PART, batches, load_id)

    def note_rejected(self, batches: Iterable[str]) -> None:
        """Record that archives for these quarters failed validation."""
        self._mark(_REJECTED, set(batches) - set(self.rejected_batches()), "archive")

    def rejected_batches(self) -> list[str]:
        """List the quarters that ever had an archive rejected, even if they landed later."""
        return [batch for batch, _ in self._markers(_REJECTED)]

    def withdraw(self, batch: str) -> None:
        """Soft-delete a quarter from all tables so it can be reloaded. Its files are retained."""
        for marker_type in (_WHOLE, _PART):
            for _, load_id in self._markers(marker_type, quote_plus(batch)):
                self._mark(_WITHDRAWN, [batch], load_id)

    def has_withdrawals(self) -> bool:
        """Return whether any quarter was ever withdrawn."""
        return self._folder.exists(_WITHDRAWN)

    def table(self, name: str) -> DataFrame:
        """Read the committed ``facts`` or ``filings``, leaving the SIC code as a raw string."""
        full_loads = self._whole_loads()
        incremental_loads = self._parts()
        is_full_load = concat_ws(".", "batch", "load").isin(
            list(map(".".join, full_loads.items()))
        )
        df = self._read(
            name, {f"load={load_id}" for load_id in full_loads.values()}
        ).filter(is_full_load)
        if incremental_loads is not None:
            remaining_df = self._read(name, [""]).filter(
                ~col("batch").isin(list(full_loads))
            )
            df = df.unionByName(
                remaining_df.join(incremental_loads, ["load", "batch"], "left_semi")
            )
        return df.drop("load")

    @property
    def facts(self) -> DataFrame:
        """Facts from the landed quarters."""
        return self.table("facts")

    @property
    def filings(self) -> DataFrame:
        """Filings from the landed quarters, with a numeric SIC code."""
        return with_sic_code(self.table("filings"))

    def changed_batches(self) -> DataFrame:
        """Return a stream that emits a ``batch`` whenever a load is committed for it."""
        return _parse_marker_names(
            stream_new_files(self._spark, self._folder / f"{{{_WHOLE},{_PART}}}")
        ).drop("load")

    def written_rows(
        self, name: str, max_files_per_trigger: int | None = None
    ) -> DataFrame:
        """Stream all rows ever written to a table. Interrupted loads can produce duplicates."""
        reader = create_file_stream_reader(
            self._spark, _get_load_schema(name), max_files_per_trigger
        )
        return reader.parquet(self._folder / name).drop("load")

    def _mark(self, marker_type: str, batches: Iterable[str], load_id: str) -> None:
        for batch in batches:
            self._folder.mark(f"{marker_type}/{quote_plus(batch)}.{load_id}")

    def _markers(
        self, marker_type: str, batch_pattern: str = "*"
    ) -> list[tuple[str, str]]:
        names = (
            path.partition("/")[2]
            for path in self._folder.find(f"{marker_type}/{batch_pattern}.*")
        )
        return [
            (unquote_plus(batch), load_id)
            for batch, load_id in (n.rsplit(".", 1) for n in names)
        ]

    def _whole_loads(self) -> dict[str, str]:
        """Map each batch to one active full load, even if concurrent runs each landed it."""
        withdrawn = set(self._markers(_WITHDRAWN))
        return dict(
            marker for marker in self._markers(_WHOLE) if marker not in withdrawn
        )

    def _parts(self) -> DataFrame | None:
        """Return ``(batch, load)`` for committed incremental loads that were not withdrawn.

        These markers accumulate over time, so they are read with Spark.
        """

        def read_markers(marker_type: str) -> DataFrame:
            files = self._spark.read.format("binaryFile").load(
                self._folder / marker_type
            )
            return _parse_marker_names(files.selectExpr("path AS location"))

        if not self._folder.exists(_PART):
            return None
        if not self.has_withdrawals():
            return read_markers(_PART)
        return read_markers(_PART).subtract(read_markers(_WITHDRAWN))

    def _read(self, name: str, folders: Iterable[str]) -> DataFrame:
        paths = [self._folder / f"{name}/{folder}" for folder in folders]
        if not paths:
            return no_rows(self._spark, _get_load_schema(name))
        reader = self._spark.read.schema(_get_load_schema(name))
        return reader.option("basePath", self._folder / name).parquet(*paths)


def _get_load_schema(table: str) -> StructType:
    return (
        StructType(list(STORED_TABLES[table][1]))
        .add("load", "string")
        .add("batch", "string")
    )


def _parse_marker_names(markers: DataFrame) -> DataFrame:
    """Parse ``batch`` and ``load`` from marker file names."""
    name = base_name(col("location"))
    batch = url_decode(regexp_replace(name, r"\.\w+\z", ""))
    return markers.select(
        batch.alias("batch"), substring_index(name, ".", -1).alias("load")
    )
