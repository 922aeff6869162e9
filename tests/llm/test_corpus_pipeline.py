import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from oreflow.llm import queries
from oreflow.llm.vocabulary import resolve_vocabulary_path
from tests.llm.support import load_labels, load_texts, words_of
from tests.support import (
    assert_rows_equal,
    data_dir,
    make_df,
    collect_rows,
    write_parquet,
)


def test_pipeline_removes_injected_defects_by_stage_and_packs_remaining_docs(
    spark, tmp_path
):
    input_dir = data_dir("sf0.001")
    texts = load_texts()
    labels = load_labels("quality", "sf0.001")
    source_id = min(
        doc_id
        for doc_id in labels
        if labels[doc_id] and len(words_of(texts[doc_id])) > 300
    )
    words = words_of(texts[source_id])
    unique_text = " ".join(reversed(words))
    # Synthetic defects: corrupted text, an exact duplicate, a near duplicate and a long repeated passage.
    injected_texts = {
        9001: "$$$ ".join(words),
        9002: texts[source_id].replace(" ", "  "),
        9003: texts[source_id].lower(),
        9004: f"{unique_text} {' '.join(words[100:160])}",
    }
    original_df = queries.read_documents(spark, input_dir)
    injected_rows = [
        (doc_id, text, "en", "planted", len(text))
        for doc_id, text in injected_texts.items()
    ]
    write_parquet(
        original_df.union(make_df(spark, original_df.schema.toDDL(), injected_rows)),
        tmp_path / "documents.parquet",
    )
    write_parquet(
        spark.read.parquet(f"{input_dir}/labels.parquet"), tmp_path / "labels.parquet"
    )

    docs = queries.read_documents(spark, str(tmp_path))
    expected_ids_by_stage = [{9002, 9003, 9004}, {9003, 9004}, {9004}, {9004}]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES[:-1], expected_ids_by_stage, strict=True
    ):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        retained = dict(collect_rows(docs.select("doc_id", "text")))
        assert (
            docs.schema == original_df.schema
            and source_id in retained
            and retained.keys() & injected_texts.keys() == expected_ids
        )
    assert (
        retained[9004] == unique_text
        and docs.filter("n_chars != length(text)").isEmpty()
    )

    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(queries.PACKING_TOKENIZER))
    packed_ids = dict.fromkeys(retained, b"")
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        packed_ids[piece.doc_id] += piece.ids
    assert_rows_equal(
        [
            (doc_id, np.frombuffer(ids, "<u4").tolist())
            for doc_id, ids in packed_ids.items()
        ],
        [
            (doc_id, [*tokenizer.encode(text, add_special_tokens=False).ids, 2])
            for doc_id, text in retained.items()
        ],
    )
