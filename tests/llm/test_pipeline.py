from collections import defaultdict

import numpy as np

import corpus_pipeline
from lotlens.sources.tables import table_path
from lotlens.storage.workspace import materialize
from tests.llm.corpus import COLLIDING_COLUMNS, abusive_prose, documents, prose

FOOTER = "Subscribe to our newsletter"


def write_data_folder(spark, folder, texts, doc_ids, labels):
    docs_df = documents(
        spark, texts, doc_ids, (*COLLIDING_COLUMNS, "score", "n_lines", "spans")
    )
    docs_df.selectExpr("*", "bigint(length(text)) AS n_chars").write.parquet(
        table_path(folder, "documents")
    )
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        table_path(folder, "labels")
    )
    return str(folder)


def test_each_stage_processes_the_previous_stage_output(spark, tmp_path, library_ids):
    labelled_texts = {
        doc_id: (abusive_prose if doc_id % 3 == 0 else prose)(doc_id, 120)
        for doc_id in range(300)
    }
    # The password is a fake test value.
    cases = {
        1000: (abusive_prose(1000, 5000), None),
        1001: (f"{prose(1001, 50)}\n{FOOTER}",) * 2,
        1002: (f"{FOOTER}\n{prose(1002, 50)}", prose(1002, 50)),
        1003: (prose(1003, 300),) * 2,
        1004: (f"an {prose(1003, 300)}", None),
        1005: (prose(1003, 300), ""),
        1006: (
            f"{prose(1006, 40)} password=correct-horse",
            f"{prose(1006, 40)} [SECRET]",
        ),
        1007: (None, ""),
        1008: (" ".join(["an"] * 50_000),) * 2,
        None: (prose(1009, 20),) * 2,
    }
    texts = labelled_texts | {doc_id: text for doc_id, (text, _) in cases.items()}
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in labelled_texts]
    folder = write_data_folder(
        spark, tmp_path, list(texts.values()), list(texts), labels
    )
    df = spark.read.parquet(table_path(folder, "documents"))
    input_dtypes = df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_dtypes
        df = materialize(stage(spark, df, folder), "stage")

    token_ids_by_doc = defaultdict(list)
    for piece in sorted(df.collect(), key=lambda piece: piece.start):
        token_ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    expected = {doc_id: text for doc_id, text in labelled_texts.items() if doc_id % 3}
    expected |= {
        doc_id: text for doc_id, (_, text) in cases.items() if text is not None
    }
    assert token_ids_by_doc == {
        doc_id: [*library_ids(text), 1] for doc_id, text in expected.items()
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_data_folder(spark, tmp_path, [], [], [])
        ).collect()
        == []
    )


def test_pipeline_handles_duplicate_rows_without_labels(spark, tmp_path):
    folder = write_data_folder(spark, tmp_path, [FOOTER, FOOTER, ""], [1, 1, 2], [])
    assert sorted(
        piece.doc_id for piece in corpus_pipeline.run(spark, folder).collect()
    ) == [1, 1, 2]
