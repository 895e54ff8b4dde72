"""Small test corpora. All texts and languages are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tickerloom.sources.tables import table_location

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = {
    "aa": "ka lo mi ra tu ne so pa".split(),
    "bb": "schw erk ünd ach pfel icht zug örn".split(),
    "cc": "да ни ко ве ру ст ло мя".split(),
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "bucket cell copies copy count digest end fingerprint flags kept kind labels lane length "
    "measures n_words offset place rank rate right_source root row score size spans start "
    "survives target text_hash weight word"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "ÄB\u00a0c\u2003𝔸 É\x0bz\x0c\x1c\x85\x00",
    "same " * 9,
]


def make_documents_table(rows):
    """Build an Arrow documents table from rows of ID, text and optional language and source."""
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def documents(spark, rows):
    return spark.createDataFrame(make_documents_table(rows)).repartition(3)


def write_documents(data_dir, rows):
    pq.write_table(
        make_documents_table(rows), table_location(str(data_dir), "documents")
    )
    return str(data_dir)


def read_rows(data_dir, *columns):
    table = pq.read_table(table_location(data_dir, "documents"), columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def with_conflicting_columns(docs):
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def generate_text(seed, num_words, lang="aa"):
    """Generate sentences in which about a third of the words are short, high-frequency words."""
    rng = random.Random(f"{seed}{lang}")
    syllables = SYLLABLES[lang]
    words = (
        "".join(rng.choices(syllables, k=rng.choice([1, 3, 4])))
        for _ in range(num_words)
    )
    return " ".join(word + rng.choice(["."] + [""] * 11) for word in words)


def make_edge_case_corpus():
    """Build rows with empty, long and duplicate texts and shared passages.

    IDs are unique, and every other column includes nulls.
    """
    rows = [
        (3 * n - 20, generate_text(n, 60 + 7 * n, lang), lang, source)
        for n, (lang, source) in enumerate(
            zip([*SYLLABLES] * 12, ["b", "B", "é", None] * 9)
        )
    ]
    passage = generate_text("passage", 70)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        rows[30][1],
        rows[30][1],
        rows[30][1] + " more",
        f"{generate_text('before', 30)}\n{passage}\n{passage}",
        f"{passage}\t{generate_text('after', 30)} to@example.org 10.0.0.1 token={'ab12' * 8}",
        generate_text("long", 70_000),
        "echo " * 3_000,
    ]
    return rows + [
        (1_000 + n, text, [None, "aa"][n % 2], "") for n, text in enumerate(texts)
    ]
