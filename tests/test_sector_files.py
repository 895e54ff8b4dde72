"""Tests for parsing sector CSV files. All files are synthetic."""

import csv
import io
import random

from tests import plain_files
from tests.compare import assert_same_rows
from tickerloom.plans.files import sector_csv_scan
from tickerloom.sources.sector_files import sector_records


def parse_sector_files(spark, files):
    return sector_records(
        spark.createDataFrame(files.items(), "path STRING, content STRING")
    )


def test_scan_matches_csv_module(spark, data_dir):
    expected = plain_files.parse_sector_records(
        plain_files.read_file_contents(data_dir, "sector_files")
    )
    assert_same_rows(sector_csv_scan(spark, data_dir), expected)


def test_random_files_match_csv_module(spark):
    rng = random.Random(0)
    alphabet = [
        "a",
        "é",
        " ",
        "\t",
        "\u00a0",
        ",",
        '"',
        "\n",
        "\r\n",
        ":",
        "\\",
        "#",
        "'",
    ]
    files = {}
    for number in range(500):
        buffer = io.StringIO()
        line_ending = rng.choice(["\n", "\r\n"])
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        for _ in range(rng.randrange(8)):
            lengths = [rng.randrange(5) for _ in range(rng.randrange(6))]
            fields = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
            csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerow(
                fields
            )
        content = buffer.getvalue().removesuffix(rng.choice([line_ending, ""]))
        files[f"{number}.csv"] = rng.choice(["", "\ufeff"]) + content
    assert_same_rows(
        parse_sector_files(spark, files), plain_files.parse_sector_records(files)
    )


def test_preserves_long_fields_and_unescaped_quotes(spark):
    long_name = 'a""b\n' * 50_000
    records = parse_sector_files(
        spark, {"a.csv": f'h\n"{long_name}",S\n5" Pipes,T\nNext,U\n'}
    )
    expected = [(long_name.replace('""', '"'), "S"), ('5" Pipes', "T"), ("Next", "U")]
    assert_same_rows(records.select("company", "sector"), expected)
