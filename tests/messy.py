"""A small synthetic warehouse with many ties, duplicates and edge-case rows."""

import random
import zipfile
from datetime import datetime, timedelta, timezone
from pathlib import Path

from tallyhouse.schemas import METRICS
from tests.support import (
    FACT_HEADER,
    FILING_HEADER,
    append_table_file,
    make_fact,
    make_filing,
    filter_by_batch,
    make_quarter_members,
    to_tsv,
    make_zip,
)

BATCHES = ["2019_Q4", "2020_Q1", "2020_Q3", "2022_Q4", "2023_Q1", "2024_Q2"]

SCHEME_TEXT = (
    ' Farms, Fields:\r\n\t0100-0199 \n300-300\n\nEmpty:\nCafés "A":\n150-250\n900-800\n'
    "150-250\nOther:\n400-410\nMills:\n0-0\n2000-2999"
)

_SICS = [
    None,
    "x",
    "",
    "0100",
    "199.9",
    " 200 ",
    "3e2",
    "850",
    "2500",
    "-5",
    "99999999999",
    "405",
]
_FORMS = (
    ["10-K"] * 9
    + ["10-Q"] * 4
    + ["10-K/A", "10-K/A", "10-Q/A", "10-K/A/A", "/A", "10-k"]
)
_FILED = [
    20080101,
    20191231,
    20191332,
    20200301,
    20200301,
    20210301,
    20241231,
    20250101,
    7,
]
_PERIODS = [
    year * 10_000 + day for year in range(2016, 2022) for day in (331, 630, 930, 1231)
]
_EDGE_CASE_PERIODS = [
    20191215,
    20200230,
    20201340,
    10081231,
    2019123,
    201912310,
    0,
    -20191231,
]
_TAGS = [
    *METRICS.values(),
    *[
        "Assets",
        "NetIncomeLoss",
        "NetIncomeLoss",
        "Liabilities",
        "Revenues",
        "Revenues",
    ],
    "StockRepurchasedDuringPeriodValue",
]
_EDGE_CASE_TAGS = [
    "assets",
    "Assets ",
    "",
    'Say "x", \\ y',
    "Ünï注",
    "\U0001d400",
    "Ａ",
]
_VALUES = [None, 0, 1, 1, -1, 2, 3, 5, -5, 1000, -1000, "0.001", "12.3456", 40, 41, 42]
_HUGE_VALUES = ["999999999999999999999999.9999", "-123456789012345678.0001"]
_SEGMENTS = [
    "Area=N;",
    "Area=S;",
    "Line=A;",
    "Area=N;Line=A;",
    "Area=;",
    "",
    " ",
    "Area=N;\n",
]
_CO_REGISTRANTS = [None] * 30 + [
    "",
    "n/a 0007",
    "901  902",
    "902 +3",
    "1234567890123456789",
    "1 1",
]


def build_messy_warehouse(warehouse_dir: Path, seed: int = 0) -> str:
    """Write each table as multiple Parquet files and return the warehouse path."""
    rng = random.Random(seed)
    filings = _generate_filings(rng)
    facts = _generate_facts(rng, filings)
    text_by_path = {
        f"{batch}/{name}": _generate_corrupted_text(
            rng, header, filter_by_batch(rows, batch)
        )
        for batch in BATCHES
        for name, header, rows in (
            ("num.txt", FACT_HEADER, facts),
            ("sub.txt", FILING_HEADER, filings),
        )
    }
    tables = {
        "facts": facts,
        "filings": filings,
        **_build_raw_tables(text_by_path),
        "quarter_archives": _build_archives(text_by_path),
        "industry_lines": [
            {"line_no": 3 * index, "line_text": line}
            for index, line in enumerate(SCHEME_TEXT.split("\n"))
        ],
        "metric_catalog": [
            {"metric": metric, "tag": tag}
            for metric, tag in (
                ("a", "Assets"),
                ("b, c", "Assets"),
                ("d", "Assets "),
                ("e", "No"),
            )
        ],
    }
    for name, rows in tables.items():
        shuffled = rng.sample(rows, len(rows))
        for part in range(3):
            append_table_file(warehouse_dir, name, shuffled[part::3])
    return str(warehouse_dir)


def _generate_filings(rng: random.Random) -> list[dict]:
    quarter_end = datetime(2020, 3, 31, 23, 30, tzinfo=timezone.utc)
    filings = []
    for index in range(260):
        cik = 1 if index % 3 == 0 else rng.randrange(2, 25)
        filings.append(
            make_filing(
                f"f{rng.randrange(100):02d}-{index}",
                cik,
                batch=rng.choice(BATCHES[:-1]),
                name=rng.choice(["ACME", "Zed, Inc. ", "É"]),
                sic=rng.choice(_SICS) if rng.random() < 0.4 else "2500",
                form=rng.choice(_FORMS),
                period=rng.choice([None, 20191231, 20191231, 20201231, 20200230]),
                filed=rng.choice(_FILED),
                accepted=quarter_end + timedelta(hours=rng.randrange(-150, 150)),
                prevrpt=rng.choice([0] * 8 + [1, 2]),
                aciks=rng.choice(_CO_REGISTRANTS),
            )
        )
    redelivered = [
        row | {"batch": BATCHES[-1], "prevrpt": rng.randrange(2)}
        for row in filings[:30]
    ]
    return filings + redelivered + rng.choices(filings, k=30)


def _generate_facts(rng: random.Random, filings: list[dict]) -> list[dict]:
    facts = []
    for _ in range(9000):
        filing = rng.choice(filings)
        is_edge_case = [rng.random() < 0.04 for _ in range(8)]
        tag = rng.choice(_EDGE_CASE_TAGS if is_edge_case[0] else _TAGS)
        has_segments = rng.random() < (0.7 if tag == "Revenues" else 0.03)
        facts.append(
            make_fact(
                "orphan" if is_edge_case[1] else filing["adsh"],
                rng.choice(_HUGE_VALUES if is_edge_case[2] else _VALUES),
                batch=rng.choice(BATCHES) if is_edge_case[3] else filing["batch"],
                tag=tag,
                version=(
                    rng.choice(["ifrs/2019", "US-GAAP/2019"])
                    if is_edge_case[4]
                    else "us-gaap/2019"
                ),
                ddate=rng.choice(_EDGE_CASE_PERIODS if is_edge_case[5] else _PERIODS),
                qtrs=rng.choice([0, 0, 1, 3, 4, 4, 4]),
                uom=rng.choice(["EUR", "USD "]) if is_edge_case[6] else "USD",
                segments=rng.choice(_SEGMENTS) if has_segments else None,
                coreg=rng.choice(["", "Sub"]) if is_edge_case[7] else None,
            )
        )
    return facts + rng.choices(facts, k=300)


def _generate_corrupted_text(
    rng: random.Random, header: list[str], rows: list[dict]
) -> str:
    """Return a quarter file's TSV text with a random column order and some corrupted lines."""
    single_line_rows = [row for row in rows if "\n" not in (row.get("segments") or "")]
    header_line, *lines = to_tsv(
        rng.sample(header, len(header)), single_line_rows
    ).split("\n")[:-1]
    edge_cases = [
        "",
        "n/a",
        "1,250",
        "(340)",
        " 4 ",
        "+4",
        "4.0",
        "1e3",
        "0.00005",
        "9" * 30,
        '5" pipe',
    ]
    for line_index in rng.sample(range(len(lines)), len(lines) // 5):
        fields = lines[line_index].split("\t")
        field_index = rng.randrange(len(fields))
        fields[field_index] = rng.choice([*edge_cases, '"a\tb"', '""', '"open', '"4"'])
        corrupted_variants = [fields] * 5 + [
            fields[:field_index],
            [*fields, "surplus"],
            [" ", ""],
        ]
        lines[line_index] = "\t".join(rng.choice(corrupted_variants))
    return "\n".join([header_line, *lines])


def _build_raw_tables(text_by_path: dict[str, str]) -> dict[str, list[dict]]:
    filings_text = text_by_path["2020_Q1/sub.txt"]
    folders = ["2020_Q5", "old/2020_Q1", "old/../2017_Q1", "2021_Q2"]
    extra_files = {f"{folder}/sub.txt": filings_text for folder in folders}
    empty_quarter = {
        f"2009_Q1/{name}": text for name, text in make_quarter_members([], []).items()
    }
    files, lines = [], [{"file_path": "2018_Q1/num.txt", "line_text": "of no file"}]
    for path, text in (
        text_by_path | extra_files | empty_quarter | {"2020_Q1/_SUCCESS": ""}
    ).items():
        header, *data_lines = text.split("\n")
        files.append({"file_path": path, "header_line": header or None})
        lines += ({"file_path": path, "line_text": line} for line in data_lines)
    lines_with_ids = [line | {"line_id": 2 * index} for index, line in enumerate(lines)]
    return {"raw_files": files, "raw_lines": lines_with_ids}


def _build_archives(text_by_path: dict[str, str]) -> list[dict]:
    def get_members(batch: str, line_ending: str = "\n") -> dict[str, str]:
        return {
            n: text_by_path[f"{batch}/{n}"].replace("\n", line_ending)
            for n in ("num.txt", "sub.txt")
        }

    valid_members = get_members("2023_Q1")
    archives = [
        ("2020q1.zip", make_zip(get_members("2020_Q1"))),
        (
            "2021q1.zip",
            make_zip(get_members("2019_Q4", "\r\n") | {"readme.htm": "<p>"}),
        ),
        ("2021q1.zip", make_zip(valid_members)),
        ("2021q1.zip", make_zip(valid_members)),
        ("2021q2.zip", make_zip(valid_members)),
        ("2021q3.zip", make_zip(make_quarter_members([], []))),
        ("2021q4.zip", make_zip(get_members("2022_Q4"))),
        ("2021q4.zip", b""),
        ("2022q1.zip", make_zip(valid_members)[:-40]),
        ("2022q1.zip", make_zip(valid_members)[:-40]),
        (
            "2022q2.zip",
            make_zip(
                {
                    "inner/num.txt": valid_members["num.txt"],
                    "sub.txt": valid_members["sub.txt"],
                }
            ),
        ),
        (
            "2022q3.zip",
            make_zip(valid_members, zipfile.ZIP_STORED).replace(b"ACME", b"ACNE", 1),
        ),
        (
            "2024q1.zip",
            make_zip(
                valid_members
                | {"num.txt": valid_members["num.txt"].replace("uom", "UOM", 1)}
            ),
        ),
        ("2026q1.zip", make_zip(get_members("2020_Q3"))),
        ("2021q5.zip", make_zip(valid_members)),
        ("2021q1.zip.tmp", b"junk"),
    ]
    return [
        {"archive_id": 100 - index, "file_name": name, "zip_bytes": content}
        for index, (name, content) in enumerate(archives)
    ]
