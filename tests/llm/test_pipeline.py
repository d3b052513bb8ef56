"""End-to-end pipeline tests on a synthetic corpus with injected toxic and duplicate documents."""

import zlib
from collections import Counter

import numpy as np

import corpus_pipeline
from policylake.llm.corpus import read_table
from policylake.llm.packing import build_sequences
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    reference_token_ids,
    generate_text,
    records,
    write_corpus,
)

CLEAN_DOCUMENTS = [
    make_document(100 + n, generate_text(n, 150), source=f"source {n % 3}")
    for n in range(90)
]
TOXIC_DOCUMENTS = [
    make_document(n, f"{generate_text(n, 60)} nitwit {generate_text(-n, 60)} nitwit")
    for n in range(200, 230)
]
EXACT_DUPLICATE = make_document(300, CLEAN_DOCUMENTS[0]["text"])
NEAR_DUPLICATE = make_document(301, CLEAN_DOCUMENTS[1]["text"] + " and more")


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    labels = [
        {"doc_id": row["doc_id"], "toxic": int(row in TOXIC_DOCUMENTS)}
        for row in CLEAN_DOCUMENTS + TOXIC_DOCUMENTS
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *CLEAN_DOCUMENTS,
        *TOXIC_DOCUMENTS,
        EXACT_DUPLICATE,
        NEAR_DUPLICATE,
    ]
    data_dir = write_corpus(tmp_path, documents=rows, labels=labels)
    stage_inputs = []

    def spy_on_stage(stage):
        def wrapper(spark, docs, sf_dir):
            assert docs.dtypes == read_table(spark, data_dir, "documents").dtypes
            stage_inputs.append(
                Counter(row.doc_id for row in docs.select("doc_id").collect())
            )
            return stage(spark, docs, sf_dir)

        return wrapper

    stages = [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    segments = records(corpus_pipeline.run(spark, data_dir))

    raw, non_toxic, exact_deduped, near_deduped, mixture = stage_inputs
    assert set(raw - non_toxic) == {None, *(row["doc_id"] for row in TOXIC_DOCUMENTS)}
    assert sorted((non_toxic - exact_deduped).elements()) == [-5, 3, 5, 100]
    assert sorted((exact_deduped - near_deduped).elements()) == [1, 301]
    assert mixture.keys() <= near_deduped.keys() and max(mixture.values()) == 2

    token_counts = Counter()
    texts = {row["doc_id"]: row["text"] for row in rows}
    for segment in segments:
        token_counts[segment["doc_id"]] += segment["length"]
    expected_ids = reference_token_ids([texts[doc_id] for doc_id in mixture], 1)
    assert token_counts == {
        doc_id: mixture[doc_id] * len(ids) for doc_id, ids in zip(mixture, expected_ids)
    }


def test_final_stage_emits_all_token_ids_for_sequence_assembly(spark, tmp_path):
    rows = [
        *CLEAN_DOCUMENTS[:20],
        make_document(400, generate_text("several sequences", 3_000)),
    ]
    data_dir, (_, stage) = (
        write_corpus(tmp_path, documents=rows),
        corpus_pipeline.STAGES[-1],
    )
    packed_df = stage(spark, read_table(spark, data_dir, "documents"), data_dir)

    segments = records(packed_df, "doc_id", "start")
    expected = np.concatenate(
        reference_token_ids([row["text"] for row in rows], 1)
    ).astype("<u4")
    assert b"".join(segment["ids"] for segment in segments) == expected.tobytes()
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in records(build_sequences(packed_df, pad_id=0))
    }
    for segment in segments:
        assert segment["ids_crc32"] == zlib.crc32(segment["ids"])
        assert sequences[segment["sequence_id"]].startswith(
            segment["ids"], 4 * segment["offset"]
        )


def test_empty_corpus_returns_no_segments(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
