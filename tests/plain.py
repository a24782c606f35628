"""A pure-Python reference parser for the file format, used to validate the Spark readers."""

import io
import re
import zipfile
from decimal import ROUND_HALF_UP, Context, Decimal

from tallyhouse.schemas import QUARTER_FILES

_INTEGER_BITS = {
    "ddate": 31,
    "qtrs": 31,
    "filed": 31,
    "prevrpt": 31,
    "sic": 31,
    "cik": 63,
}


def split_line(line: str) -> list[str]:
    fields, delimiter = [], True
    while delimiter:
        if line.startswith('"'):
            field, _, line = line[1:].partition('"')
            _, delimiter, line = line.partition("\t")
        else:
            field, delimiter, line = line.partition("\t")
        fields.append(field)
    return fields


def parse_field(column: str, text: str | None) -> object:
    if not text or column not in (*_INTEGER_BITS, "value"):
        return text or None
    pattern = (
        r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?"
        if column in ("value", "sic")
        else r"[+-]?\d+"
    )
    if (
        not re.fullmatch(pattern, text.strip(" "), re.ASCII)
        or abs(Decimal(text)) >= 10**25
    ):
        return None
    if column == "value":
        amount = Decimal(text).quantize(
            Decimal("0.0001"), ROUND_HALF_UP, Context(prec=40)
        )
        return amount if -(10**24) < amount < 10**24 else None
    number = int(Decimal(text))
    limit = 2 ** _INTEGER_BITS[column]
    return number if -limit <= number < limit else None


def read_text(text: str, file_name: str) -> list[tuple]:
    """Parse a quarter file into typed rows. Raises ``ValueError`` if a column is missing."""
    header, *lines = re.split("\r?\n", text)
    column_indices = {
        name: split_line(header).index(name) for name in QUARTER_FILES[file_name].names
    }
    raw_rows = (dict(enumerate(split_line(line))) for line in lines if line.strip())
    return [
        tuple(parse_field(name, fields.get(i)) for name, i in column_indices.items())
        for fields in raw_rows
    ]


def parse_batch(file_name: str) -> str | None:
    match = re.fullmatch(r"(\d{4})q([1-4])\.zip", file_name)
    return match and f"{match[1]}_Q{match[2]}"


def open_archive(file_name: str, content: bytes) -> tuple[str, dict[str, list[tuple]]]:
    """Return an archive's status and, if it is valid, the parsed rows of both members."""
    empty_members = {name: [] for name in QUARTER_FILES}
    if not parse_batch(file_name):
        return "stray", empty_members
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return "unreadable", empty_members
    archive = zipfile.ZipFile(io.BytesIO(content))
    if set(QUARTER_FILES) - set(archive.namelist()):
        return "missing_member", empty_members
    try:
        text_by_member = {name: archive.read(name).decode() for name in QUARTER_FILES}
        return "sound", {
            name: read_text(text, name) for name, text in text_by_member.items()
        }
    except zipfile.BadZipFile:
        return "damaged_member", empty_members
    except ValueError:
        return "missing_column", empty_members
