"""Synthetic corpora for the tests."""

import random

import duckdb

from lotlens.sources.tables import table_path
from lotlens.storage.reports import create_small_dataframe
from tests.support import assert_same_rows

SYLLABLES = (
    "an",
    "bel",
    "cor",
    "dun",
    "es",
    "fa",
    "gri",
    "hol",
    "in",
    "ju",
    "ké",
    "lo",
    "mer",
    "nu",
    "ost",
    "pra",
)

# Column names that collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "row",
    "key",
    "position",
    "slice_no",
    "owner",
    "text_hash",
    "lines",
    "dropped",
    "size",
    "added",
    "changed",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two Words",
    "It's 12,345.60 €!!  Isn't it?\r\n\r\n\tYES'LL do. <|endoftext|> <|startoftext|>",
    "é J̌ İstanbul ΟΔΟΣ straße     \x1c \x85 \x00 ǅ a ́b",
    "日本語のテキスト。中文，没有空格 😀👩‍👩‍👧 עברית",
]


def prose(seed, n_words, words_per_line=0):
    """Generate sentences of synthetic words, optionally split into lines. Deterministic for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    separators = (
        (
            ".\n"
            if words_per_line and i % words_per_line == 0
            else ". " if i % 9 == 0 else " "
        )
        for i in range(1, n_words + 1)
    )
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).rstrip()


def abusive_prose(seed, n_words, endings=SYLLABLES):
    """Prose with three insults in it. The insults are nonsense words, made up for the tests."""
    rng = random.Random(seed)
    words = prose(seed, n_words).split(" ")
    for _ in range(3):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(("zorgw", "vwix", "Blarf")) + rng.choice(endings),
        )
    return " ".join(words)


def documents(spark, texts, doc_ids=None, clashing=(), n_partitions=3):
    """Create a DataFrame of ``doc_id``, ``text`` and one column per ``clashing`` name, filled with that name."""
    rows = [
        (doc_id, text, *clashing)
        for doc_id, text in zip(
            range(len(texts)) if doc_ids is None else doc_ids, texts
        )
    ]
    schema = {"doc_id": "bigint", "text": "string", **dict.fromkeys(clashing, "string")}
    return create_small_dataframe(spark, rows, schema).repartition(n_partitions)


def assert_colliding_columns_preserved(df):
    """Assert that the columns in ``COLLIDING_COLUMNS`` still hold their original values."""
    assert {tuple(row) for row in df.select(*COLLIDING_COLUMNS).collect()} == {
        COLLIDING_COLUMNS
    }


def assert_matches_document_sql(df, data_dir, query):
    """Assert that ``df`` has the same columns and rows as a DuckDB query over the documents in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(query)
        assert df.columns == expected.columns
        assert_same_rows(df.collect(), expected.fetchall())
