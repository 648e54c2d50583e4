"""Small synthetic corpora for the tests."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import make_arrow_table, make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id bigint, text string"

# Names that collide with the operators' intermediate or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "digest",
    "size",
    "Offset",
    "ticket",
    "spans",
    "score",
    "shard",
    "positions",
    "leaks",
    "a.b c",
)


def random_words(seed, length, vocabulary=5000):
    """Generate a list of random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return [
        "w"
        + "".join("abcdefghij"[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(length)
    ]


def random_sentence(seed, length):
    return " ".join(random_words(seed, length))


EDGE_CASE_ROWS = [
    (900, None, "a"),
    (901, "", None),
    (902, " \t\n\x0b\x0c\r", "a"),
    (903, "one", ""),
    (904, "ONE", "b"),
    (905, "É é x 😀 \x1c \x00", "é"),
    (906, random_sentence("long", 40_000), "a"),
    (907, random_sentence("twice", 50), "b"),
    (907, random_sentence("twice", 50), "b"),
    (908, random_sentence("first of one id", 45), "b"),
    (908, random_sentence("second of one id", 45), None),
    (None, random_sentence("nameless", 40), "a"),
    (None, random_sentence("twice", 50), "a"),
    (None, None, None),
]


def make_document_rows(texts, source="a"):
    return [(doc_id, text, source) for doc_id, text in enumerate(texts)]


def make_documents_df(spark, rows):
    return make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)


def with_conflicting_columns(docs_df):
    return docs_df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_conflicting_columns_preserved(rows, *added_columns):
    """Assert that each conflicting column appears once and is unchanged unless it is in ``added_columns``."""
    for row in rows:
        assert len({name.lower() for name in row.__fields__}) == len(row)
        assert {name for name in CONFLICTING_COLUMNS if row[name] != "mine"} == set(
            added_columns
        ) & set(CONFLICTING_COLUMNS)


def read_sample_rows(
    data_root, scale, table="documents", columns=("doc_id", "text", "source")
):
    arrow_table = pq.read_table(
        data_root / scale / f"{table}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def write_corpus(output_dir, docs=(), labels=(), benchmark=()):
    tables = {
        "documents": (DOCUMENTS_SCHEMA, docs),
        "labels": (LABELS_SCHEMA, labels),
        "benchmark": (BENCHMARK_SCHEMA, benchmark),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(make_arrow_table(schema, rows), output_dir / f"{name}.parquet")
    return str(output_dir)
