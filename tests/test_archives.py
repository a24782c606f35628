import zipfile
from collections import Counter

import pytest
from tallyhouse.reports.queries import archive_audit
from tallyhouse.schemas import FACT_SCHEMA
from tallyhouse.sources import unzip
from tallyhouse.sources.folders import list_files
from tallyhouse.sources.landing import BOTH_MEMBERS
from tallyhouse.streaming.queries import stream_land_archives
from tests import plain
from tests.support import (
    assert_rows,
    read_table_rows,
    make_zip,
)
from tests.worked_example import MEMBERS

FIRST, SECOND = (make_zip(members) for members in MEMBERS.values())


@pytest.fixture(params=["messy_warehouse", "sample_warehouse"])
def warehouse(request):
    return request.getfixturevalue(request.param)


def read_stored_archives(warehouse):
    """Yield ``(id, batch, (name, bytes), status, rows by member)`` for each stored archive."""
    for row in read_table_rows(warehouse, "quarter_archives"):
        file = (row["file_name"], row["zip_bytes"])
        yield row["archive_id"], plain.parse_batch(file[0]), file, *plain.open_archive(
            *file
        )


def test_audit_matches_reference_parser(spark, warehouse):
    first_ids, expected = {}, []
    for archive_id, batch, file, status, _ in sorted(read_stored_archives(warehouse)):
        expected.append((archive_id, batch, status, len(file[1]), first_ids.get(file)))
        first_ids.setdefault(file, archive_id)
    assert len({status for _, _, status, _, _ in expected}) == 6
    assert_rows(archive_audit(spark, warehouse), expected)


def test_streaming_landing_matches_reference_parser(spark, warehouse):
    counts = Counter()
    unique_archives = {
        file: (batch, status, rows)
        for _, batch, file, status, rows in read_stored_archives(warehouse)
    }
    for batch, status, rows in unique_archives.values():
        counts[batch, status == "sound"] += 1
        counts.update({(batch, member): len(rows[member]) for member in rows})
    count_keys = (True, False, "num.txt", "sub.txt")
    expected = {
        (batch, *(counts[batch, key] for key in count_keys))
        for batch, _ in counts
        if batch
    }
    assert_rows(stream_land_archives(spark, warehouse), expected)


def test_status_check_handles_single_byte_corruption():
    required_columns = {"num.txt": FACT_SCHEMA.names, "sub.txt": ["adsh"]}
    statuses = {
        unzip.get_archive_status(
            FIRST[:offset] + bytes([FIRST[offset] ^ mask]) + FIRST[offset + 1 :],
            required_columns,
        )
        for offset in range(len(FIRST))
        for mask in (0x01, 0x04, 0x06, 0xFF)
    }
    assert statuses == {"sound", "unreadable", "missing_member", "damaged_member"}


def test_each_member_is_decompressed_once(monkeypatch):
    opened_members = []
    original_open = zipfile.ZipFile.open

    def spy_open(archive, name):
        opened_members.append(name)
        return original_open(archive, name)

    monkeypatch.setattr(zipfile.ZipFile, "open", spy_open)
    *chunks, status_record = unzip.iter_archive_chunks(
        FIRST, BOTH_MEMBERS, BOTH_MEMBERS
    )
    assert (
        opened_members
        == [chunk["member"] for chunk in chunks]
        == ["num.txt", "sub.txt"]
    )
    assert status_record == {"status": "sound"}
