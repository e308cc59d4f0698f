"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages but the last return documents with their input
columns, whatever their names; the last returns the segments of the packed sequences. Every stage processes texts of
any length without truncation, and returns an empty DataFrame for empty input.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar.llm.corpus import read_documents
from halfstar.llm.hash_index import drop_exact_duplicates
from halfstar.llm.jaccard import drop_near_duplicates
from halfstar.llm.packing import pack_documents
from halfstar.llm.quality import filter_quality
from halfstar.llm.queries import PACKING_TOKENIZER
from halfstar.llm.repeated_spans import remove_repeated_spans
from halfstar.llm.tokenizing import resolve_tokenizer_path
from halfstar.session import build_session
from halfstar.sources.tables import table_path
from halfstar.storage.scratch import new_scratch_path, scratch_scope
from halfstar.storage.stages import Stages
from halfstar.storage.stored import StoredTable, tag_of

log = logging.getLogger(__name__)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Rows are evaluated independently."""
    return filter_quality(docs)


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case, and keep the one with the largest id.

    Null text is treated as empty, null ids sort first, and only one of several identical rows is kept.
    """
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (Jaccard similarity >= 0.8 on five-word shingles) and keep the smallest id per cluster.

    Null or blank texts match nothing and are kept, null ids sort first, and only one of several identical rows is kept.
    """
    return drop_near_duplicates(docs)


def dedup_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every span of 100 bytes or more that occurs earlier, and drop documents that become empty.

    Null or empty texts are unchanged, null ids sort first, and the second of two identical rows counts as a duplicate.
    """
    return remove_repeated_spans(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of 2048 tokens, each with the same source mix as the whole corpus.

    Every row is packed, including duplicates and rows with a null id or source. Null or empty text is one end token.
    """
    return pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", dedup_exact),
    ("ngram_jaccard_join", dedup_near),
    ("suffix_array_dedup", dedup_spans),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, checkpointing each result as Parquet.

    Tables are written to ``output_dir``, or by default to scratch storage that is removed when the application ends.
    If that location has a completed stage built from the same input files, the run resumes from it. Each table written
    by this run is deleted as soon as the next one is complete; tables left by an interrupted run are never deleted.
    """
    documents_path = table_path(sf_dir, "documents")
    checkpoints = Stages.for_inputs(
        spark, output_dir or new_scratch_path(spark, "pipeline"), documents_path
    )
    version = checkpoints.given(stages=[name for name, _ in STAGES]).fingerprint
    tables = [StoredTable(spark, checkpoints.location(name)) for name, _ in STAGES]
    completed = [
        index
        for index, table in enumerate(tables, 1)
        if version in map(tag_of, table.live_parts())
    ]
    n_completed = max(completed, default=0)

    docs = (
        tables[n_completed - 1].latest()
        if n_completed
        else read_documents(spark, sf_dir)
    )
    for index, (name, stage) in enumerate(STAGES[n_completed:], n_completed):
        log.info("running stage %d of %d, %s", index + 1, len(STAGES), name)
        with scratch_scope(spark):
            docs = tables[index].write(stage(spark, docs, sf_dir), version)
        if index:
            tables[index - 1].release_superseded(keep=0)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack documents. Run it again to resume."
    )
    parser.add_argument("--data-dir", required=True)
    parser.add_argument("--output-dir", required=True)
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("halfstar corpus pipeline")
    packed_df = run(spark, options.data_dir, options.output_dir)
    packed_df.selectExpr(
        "count_if(start = 0) AS n_documents", "count_if(offset = 0) AS n_sequences"
    ).show()


if __name__ == "__main__":
    main()
