from halfstar.llm import __main__ as command_line
from halfstar.llm.corpus import with_row_ids, read_documents
from halfstar.storage.stored import StoredTable
from tests.llm.samples import EDGE_CASE_ROWS, documents


def test_row_ids_are_unique_and_consistently_ordered_with_null_and_duplicate_doc_ids(
    spark,
):
    orderings = []
    for df in (
        documents(spark, EDGE_CASE_ROWS, 1),
        documents(spark, EDGE_CASE_ROWS[::-1], 5),
    ):
        rows = with_row_ids(df).orderBy("row_id").collect()
        assert len({row.row_id for row in rows}) == len(EDGE_CASE_ROWS)
        orderings.append([(row.doc_id, row.text) for row in rows])
    assert orderings[0] == orderings[1]
    assert [doc_id for doc_id, _ in orderings[0]] == [
        None,
        901,
        902,
        903,
        904,
        904,
        905,
        905,
    ]


def test_cli_writes_job_output(spark, sample_dir, tmp_path):
    assert len(command_line.JOBS) == 13
    command_line.main(
        ["quality_rules", "--data-dir", sample_dir, "--output-dir", str(tmp_path)]
    )
    assert (
        StoredTable(spark, f"{tmp_path}/quality_rules").latest().count()
        == read_documents(spark, sample_dir).count()
    )
