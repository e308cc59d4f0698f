import pytest

import corpus_pipeline
from halfstar.storage.scratch import materialize
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import assert_same_rows

PASSAGE = generate_text("passage", 60)
SEEDED_DOCUMENTS = [
    *((n, generate_text(n, 200), f"source{n % 2}") for n in range(1, 5)),
    (10, generate_text(10, 200).replace(" ", "### ")),
    (11, generate_text(1, 200)),
    (12, replace_random_words(generate_text(2, 200), 2, 0)),
    (13, f"{generate_text(13, 100)}\n{PASSAGE}"),
    (14, f"{generate_text(14, 100)} {PASSAGE}"),
    *[(15, generate_text(15, 200))] * 2,
    (None, generate_text(16, 20_000)),
    *EDGE_CASE_ROWS,
]


def test_each_stage_removes_only_its_seeded_defects(spark):
    docs = documents(spark, SEEDED_DOCUMENTS)
    expected_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""))
        assert docs.dtypes == expected_dtypes
        ids_by_stage.append([row.doc_id for row in docs.orderBy("doc_id").collect()])
    assert ids_by_stage == [
        [None, 1, 2, 3, 4, 11, 12, 13, 14, 15, 15],
        [None, 2, 3, 4, 11, 12, 13, 14, 15],
        *[[None, 2, 3, 4, 11, 13, 14, 15]] * 2,
    ]
    changed = {tuple(row[:2]) for row in docs.collect()} - {
        row[:2] for row in SEEDED_DOCUMENTS
    }
    assert changed == {(14, f"{generate_text(14, 100)} ")}
    assert {
        chunk.doc_id for chunk in corpus_pipeline.pack(spark, docs, "").collect()
    } == set(ids_by_stage[-1])


def test_interrupted_run_resumes_at_failed_stage_with_same_output_and_cleans_up(
    spark, tmp_path, monkeypatch
):
    def instrument_stage(name, stage):
        def run_stage(*args):
            started_stages.append(name)
            if len(started_stages) == fail_on_call:
                raise InterruptedError
            return stage(*args)

        return name, run_stage

    def get_persisted_stages():
        return {path.parts[-3] for path in tmp_path.glob("out/*/*/_SUCCESS")}

    names, started_stages, fail_on_call = (
        [name for name, _ in corpus_pipeline.STAGES],
        [],
        4,
    )
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [instrument_stage(*entry) for entry in corpus_pipeline.STAGES],
    )
    documents(spark, SEEDED_DOCUMENTS[:7]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    assert get_persisted_stages() == {names[2]}

    chunks = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()
    expected_docs = documents(
        spark, [row for row in SEEDED_DOCUMENTS[:7] if row[0] in (2, 3, 4, 11)]
    )
    assert_same_rows(chunks, corpus_pipeline.pack(spark, expected_docs, "").collect())
    corpus_pipeline.main(
        ["--data-dir", str(tmp_path), "--output-dir", f"{tmp_path}/out"]
    )
    assert (started_stages, get_persisted_stages()) == (
        names[:4] + names[3:],
        {names[2], names[4]},
    )

    documents(spark, SEEDED_DOCUMENTS[7:8]).write.mode("append").parquet(
        f"{tmp_path}/documents.parquet"
    )
    fail_on_call = len(started_stages) + 1
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    assert started_stages[-1] == names[0]


def test_empty_input_returns_empty_result(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
