from hypothesis import given
from hypothesis import strategies as st

from lotlens.llm.merkle import (
    build_tree,
    compare_versions,
    diff_trees,
    fingerprint_documents,
    tree_difference,
)
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    prose,
)
from tests.support import collect_by_key

TEXTS = st.text("ab .!\n\r#é", max_size=30)


@given(TEXTS, TEXTS)
def test_root_hashes_match_iff_texts_are_equal(first, second):
    assert (build_tree(first)[:16] == build_tree(second)[:16]) == (first == second)


@given(TEXTS, TEXTS)
def test_characters_outside_diff_spans_match_in_both_texts(old, new):
    def get_chars_outside_spans(text, spans):
        return sorted(
            char
            for i, char in enumerate(text)
            if not any(start <= i < end for start, end in spans)
        )

    similarity, removed, added = diff_trees(build_tree(old), build_tree(new))
    assert get_chars_outside_spans(old, removed) == get_chars_outside_spans(new, added)
    assert (
        0 <= similarity <= 1
        and similarity == diff_trees(build_tree(new), build_tree(old))[0]
    )


def test_diff_isolates_the_edited_sentence():
    old = "Première phrase. Second one.\nThird one. Fourth one.\n\n# Heading\nLast one."
    new = old.replace("Third", "Changed")
    _, removed, added = diff_trees(build_tree(old), build_tree(new))
    assert [old[start:end] for start, end in removed] == ["Third one. "]
    assert [new[start:end] for start, end in added] == ["Changed one. "]


def test_subtrees_after_an_insertion_still_match():
    text = prose(1, 3000, words_per_line=30)
    inserted = "A new first paragraph.\n"
    similarity, removed, added = diff_trees(
        build_tree(text), build_tree(inserted + text)
    )
    assert (removed, added) == ([], [(0, len(inserted))]) and similarity > 0.99


def test_fingerprints_cover_full_text_of_edge_case_rows(spark):
    long_text = prose(2, 300_000, words_per_line=50)
    texts = [*EDGE_CASE_TEXTS, long_text, long_text[:-1] + "?", "one"]
    result_df = fingerprint_documents(
        documents(spark, texts, clashing=(*COLLIDING_COLUMNS, "Fingerprint"))
    )
    fingerprints = {
        doc_id: row.fingerprint
        for doc_id, row in collect_by_key(result_df, "doc_id").items()
    }
    assert result_df.columns == [
        "doc_id",
        "text",
        *COLLIDING_COLUMNS,
        "fingerprint",
        "tree",
    ]
    assert (
        fingerprints[0] == fingerprints[1]
        and fingerprints[3] == fingerprints[len(texts) - 1]
    )
    assert len(set(fingerprints.values())) == len(texts) - 2
    assert_colliding_columns_preserved(result_df)


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    assert (
        fingerprint_documents(documents(spark, ["a", "a", "b"], [1, 1, None]))
        .select("tree")
        .distinct()
        .count()
        == 2
    )
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_compares_version_columns_within_each_row(spark):
    rows = [
        (1, "Aa. Bb. ", "Aa. Cc. ", "x"),
        (2, None, "", "x"),
        (3, "Aa.", "Bb.", "x"),
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, later string, own string"
    )
    comparisons = collect_by_key(compare_versions(docs_df, {"new": "later"}), "doc_id")
    assert [comparisons[doc_id].new_difference.likeness for doc_id in (1, 2, 3)] == [
        0.5,
        1.0,
        0.0,
    ]
    assert comparisons[1].new_difference.added == [(4, 8)] and comparisons[1].own == "x"
    assert comparisons[2].fingerprint == comparisons[2].new_fingerprint


def test_tree_difference_is_null_for_null_tree(spark):
    trees_df = spark.createDataFrame(
        [(build_tree("a"), None)], "old binary, new binary"
    )
    assert trees_df.select(tree_difference("old", "new")).first()[0] is None
