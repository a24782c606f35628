import pytest

from tallyhouse.cli import main
from tallyhouse.schemas import INDUSTRY_TOTAL_SCHEMA
from tallyhouse.sources.exports import read_csv
from tests.support import assert_rows, write_files, make_zip
from tests.worked_example import FILES, MEMBERS, TOTALS_DELIVERED_IN_2020


@pytest.fixture
def run(spark, tmp_path, messy_warehouse, capsys):
    """Provide a CLI runner that expands ``@name`` to a temp path and returns stdout without spaces."""
    write_files(tmp_path / "raw", FILES)
    write_files(
        tmp_path / "zips",
        {"2020q1.zip": make_zip(MEMBERS["2020_Q1"]), "2020q2.zip": b""},
    )
    (tmp_path / "warehouse").symlink_to(messy_warehouse)

    def run_command(line: str) -> str:
        main([arg.replace("@", f"{tmp_path}/") for arg in line.split()])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_output_option_writes_csv_instead_of_printing(spark, run, tmp_path):
    assert run("totals @raw @totals --test-mode --output @copy") == ""
    for folder in ("totals", "copy"):
        output_df = read_csv(spark, str(tmp_path / folder), INDUSTRY_TOTAL_SCHEMA)
        assert_rows(output_df, TOTALS_DELIVERED_IN_2020)


def test_queries_run_on_ingested_data(run, tmp_path):
    run("ingest @zips @store")
    assert "|1800|COMPANY1800|2834|Healthcare|" in run("query company_directory @store")
    write_files(tmp_path / "store", {"industries.txt": "Drugs:\n2834-2834"})
    assert "|2019|Drugs|115.0000|assets|" in run("query sum_all_metrics @store")


def test_series_prints_published_figures(run):
    run("figures @raw @figures")
    assert "|2020-06-30|5.0000|" in run("series @figures 1800 Assets")


@pytest.mark.parametrize("line", ["totals @zips @totals", "query nonsense @warehouse"])
def test_invalid_input_exits_with_error_message(run, capsys, line):
    with pytest.raises(SystemExit, match="1"):
        run(line)
    assert "tallyhouse: no qu" in capsys.readouterr().err
