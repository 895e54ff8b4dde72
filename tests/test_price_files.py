"""Tests for reading YAML price files. All files, including the malformed ones, are synthetic."""

import datetime as dt
from collections import defaultdict
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests import plain_files
from tests.compare import assert_same_rows, collect_rows
from tests.markets import write_tables
from tickerloom.plans import files as queries
from tickerloom.sources import price_files
from tickerloom.sources.price_files import (
    _flat_map,
    get_all_records,
    decode_price_files,
    profile_keys,
    read_price_folder,
    get_rejects,
)
from tickerloom.sources.tables import read_table
from tickerloom.sources.yaml_text import RejectedFileError, read_records, split_file
from tickerloom.storage.publishing import Snapshot


def decode(spark, **contents):
    files = [(f"{name}.yaml", content) for name, content in contents.items()]
    return decode_price_files(
        spark.createDataFrame(files, "path STRING, content STRING")
    )


def test_scan_matches_reference_parser(spark, data_dir):
    expected = plain_files.parse_yaml_records(
        plain_files.read_file_contents(data_dir, "price_files")
    )
    assert_same_rows(queries.yaml_bar_scan(spark, data_dir), expected, tolerance=0)


def test_quarantine_accounts_for_every_file_and_record(spark, data_dir, target):
    files = plain_files.read_file_contents(data_dir, "price_files")
    rejected = queries.yaml_quarantine(spark, data_dir, target)
    assert_same_rows(rejected, plain_files.find_yaml_rejects(files))
    snapshot = Snapshot(spark, target)
    valid_records = [
        record
        for record in plain_files.parse_yaml_records(files)
        if record[2] and record[3]
    ]
    assert_same_rows(snapshot.read("accepted_records"), valid_records)
    assert all(message for *_, message in collect_rows(snapshot.read("rejected_input")))


def test_key_profile_matches_reference_counts(spark, data_dir):
    paths_by_key = defaultdict(list)
    parse_results = plain_files.parse_yaml_mappings(
        plain_files.read_file_contents(data_dir, "price_files")
    )
    for path, mappings in parse_results.items():
        for mapping in [] if isinstance(mappings, str) else mappings:
            for key in mapping:
                paths_by_key[key].append(path)
    expected = [
        (key, len(paths), len(set(paths)), min(paths))
        for key, paths in paths_by_key.items()
    ]
    assert_same_rows(queries.yaml_key_profile(spark, data_dir), expected)


def test_large_file_batch_is_converted_in_small_slices():
    files = pa.record_batch(
        {"content": [b"%5000d" % number for number in range(4_000)]}
    )
    stub_df = SimpleNamespace(
        mapInArrow=lambda convert, _schema: list(convert([files]))
    )
    batches = _flat_map(stub_df, lambda content: [(content,)], "content BINARY")
    assert max(batch.nbytes for batch in batches) < 1 << 20
    assert pa.Table.from_batches(batches).equals(pa.Table.from_batches([files]))


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (queries.full_refresh_ingest, 1),
        (queries.yaml_bar_scan, 3_000),
        (queries.yaml_key_profile, 7),
        (queries.yaml_quarantine, 0),
    ],
)
def test_workers_receive_size_limited_arrow_batches(
    spark, monkeypatch, tmp_path, query, rows
):
    def check_batch_size(batch):
        if batch.nbytes > 1 << 20:
            raise MemoryError(f"a worker was sent {batch.nbytes} bytes at once")
        yield batch

    bar = "{ticker: A, date: 2024-01-02, open: 1, high: 1, low: 1, close: 1, volume: 1}"
    landed_at = dt.datetime(2024, 1, 3)
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    data_dir = write_tables(
        tmp_path,
        price_files=[
            (f"{n}.yaml", landed_at, f"# {n:4000}\n{bar}") for n in range(3_000)
        ],
        sector_files=[
            ("list.csv", landed_at, "COMPANY,sector,Symbol\nAcme,TOOLS,Acme: A")
        ],
    )
    monkeypatch.setattr(price_files, "_in_slices", check_batch_size)
    original_value = spark.conf.get(conf_key)
    assert len(collect_rows(query(spark, data_dir))) == rows
    assert spark.conf.get(conf_key) == original_value


def test_splitting_files_into_chunks_preserves_results(spark, odd_dir):
    files = read_table(spark, odd_dir, "price_files")
    assert_same_rows(
        decode_price_files(files, piece_bytes=50), decode_price_files(files)
    )
    assert_same_rows(profile_keys(files, piece_bytes=50), profile_keys(files))


def test_long_list_is_split_at_record_boundaries():
    records = b"- ticker: A\n  close: 1\n" * 1_000
    chunks = list(split_file(b"# bulk export\n---\n" + records, 1_000))
    assert len(chunks) > 20
    assert b"".join(chunk for _, chunk in chunks) == records


YAML_FRAGMENTS = [
    *["- a: 1\n", "- {b: 2}\r\n"] * 6,
    *[
        "  c: 'open\n",
        "  closed'\n",
        "- d: [1,\n",
        " 2]\n",
        "- e: &x 5\n",
        "- f: *x\n",
        "- text\n",
    ],
    *[
        "---\n",
        "...\n",
        "# note\n",
        "\n",
        "-\n",
        "  g: |\n    - h: 1\n",
        "k: v\n",
        "\t",
        "\r",
    ],
    *[
        "\u2028",
        "- - a: 1\n",
        "  - i: 3\n",
        "\ufeff",
        "- j: >+\n",
        "%YAML 1.1\n",
        '- m: "x\\\n',
    ],
    "- note: 'quoted\n- looks: like an item'\n",
    "- deep: " + "[" * 1_001 + "]" * 1_001 + "\n",
]


@settings(max_examples=1_500, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(YAML_FRAGMENTS), max_size=8), st.integers(1, 60))
@example(["---\n", "---\n", "- a: 1\n"], 1)
@example(["- a: 1\n", "- a: 1\n", "-"], 1)
def test_chunked_parsing_matches_whole_file_parsing(fragments, chunk_bytes):
    def parse_chunks(chunks):
        try:
            return [
                row
                for offset, text in chunks
                for row in enumerate(read_records(text), offset)
            ]
        except RejectedFileError as error:
            return len(chunks), error.args[0]

    content = "".join(fragments).encode()
    assert parse_chunks(list(split_file(content, chunk_bytes))) == parse_chunks(
        [(0, content)]
    )


def test_keys_are_case_insensitive_and_duplicates_use_last_value(spark):
    decoded = decode(
        spark,
        repeated="{ticker: A, Ticker: B, ticker: ON, close: 1, CLOSE: [2], date: 2024-01-02}",
        aliased="- &bar {ticker: &name 007, volume: 1.9e1}\n- *bar\n- {ticker: *name, [a]: b}",
    )
    assert_same_rows(
        get_all_records(decoded).select(
            "position", "ticker", "bar_time", "close", "volume"
        ),
        [
            (1, "ON", dt.datetime(2024, 1, 2), None, None),
            (1, "007", None, None, 19),
            (2, "007", None, None, 19),
            (3, "007", None, None, None),
        ],
    )


def test_malformed_files_are_rejected_entirely(spark):
    cases = {
        "syntax": [
            "a: 'cut",
            "a: 1\n---\na: 2",
            "a: *nowhere",
            "[" * 200_000,
            "a: \x00",
        ],
        "structure": [
            "",
            "# nothing",
            "text",
            "~",
            "- {a: 1}\n- b",
            "- [{a: 1}]",
            "&a [*a]",
        ],
    }
    files = {
        f"{reason}{n}": text for reason in cases for n, text in enumerate(cases[reason])
    }
    decoded = decode(spark, fine="[]", **files)
    expected = [(f"{name}.yaml", 0, name[:-1]) for name in files]
    assert_same_rows(decoded.select("path", "position", "reason"), expected)


def test_folder_is_read_recursively(spark, tmp_path):
    bar = b"{ticker: A, date: 2024-01-02}"
    files = {
        "a.yaml": bar,
        "x y/z/b%20.yml": bar,
        "c.txt": bar,
        "d.YAML": bar,
        "e.yml": b"a: \xff",
    }
    for name, content in (files | {"x y/zero + 100%.yaml": b""}).items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    decoded = decode_price_files(read_price_folder(spark, f"{tmp_path}/"))
    assert_same_rows(
        get_all_records(decoded).select("path"), [("a.yaml",), ("x y/z/b%20.yml",)]
    )
    expected = [("e.yml", "syntax"), ("x y/zero + 100%.yaml", "structure")]
    assert_same_rows(get_rejects(decoded).select("path", "reason"), expected)


def test_reads_hidden_files_and_treats_glob_characters_literally(spark, tmp_path):
    names = [
        "a.yaml",
        "_b.yaml",
        "_late/c.yaml",
        ".d/e.yml",
        "2024-01-02 15:30:00.yaml",
    ]
    names += [
        "a:b/[c]{d,e}*?.yml",
        "k=v/é.yaml",
        "folder.yaml/.yml",
        "back\\slash #1.yaml",
    ]
    root = tmp_path / "g[2024] 100%"
    files = {name: f"close: {len(name)}" for name in names}
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(content)
    records = get_all_records(decode_price_files(read_price_folder(spark, str(root))))
    assert_same_rows(records, plain_files.parse_yaml_records(files))


def test_deep_nesting_does_not_drop_records(spark):
    flow = "[a: " * 1_500 + "1" + "]" * 1_500
    block = "- " * 3_000
    decoded = decode(
        spark, deep=f"- {{ticker: A, notes: {flow}}}\n- ticker: B\n  notes:\n  {block}x"
    )
    assert_same_rows(decoded.select("position", "ticker"), [(1, "A"), (2, "B")])


def test_empty_folder_returns_no_rows_and_missing_folder_raises(spark, tmp_path):
    assert decode_price_files(read_price_folder(spark, str(tmp_path))).isEmpty()
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_price_folder(spark, str(tmp_path / "nowhere"))
