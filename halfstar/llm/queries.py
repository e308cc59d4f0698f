"""Queries that run the text operators on the tables in a data directory, with reference SQL where possible."""

from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, crc32, expr, lit

from halfstar.llm.corpus import (
    WORD_PATTERN,
    read_benchmark,
    read_conversations,
    read_documents,
    read_embeddings,
    read_pages,
)
from halfstar.llm.extraction import extract_articles
from halfstar.llm.hash_index import find_exact_duplicates
from halfstar.llm.jaccard import find_near_duplicates
from halfstar.llm.lexical_search import TERM, search
from halfstar.llm.mixing import Corpus
from halfstar.llm.packing import pack_documents
from halfstar.llm.quality import assess_quality
from halfstar.llm.quotations import format_chats
from halfstar.llm.repeated_lines import remove_repeated_lines
from halfstar.llm.repeated_spans import find_repeated_spans
from halfstar.llm.suffix_tree import SuffixTree
from halfstar.llm.tokenizing import resolve_tokenizer_path
from halfstar.llm.unigram import UnigramModel, decode_documents, encode_documents
from halfstar.llm.vector_codes import Codebooks
from halfstar.operators.joins import as_counted_table, lookup_join
from halfstar.operators.ordering import add_row_numbers
from halfstar.storage.scratch import materialize

PACKING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = [5, 2, 1]

_LOWERED = f"""
    SELECT doc_id, translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS text FROM documents
"""


def mixture_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences with the same source mix and return the location of each chunk."""
    chunks = pack_documents(
        read_documents(spark, data_dir), resolve_tokenizer_path(PACKING_TOKENIZER)
    )
    checksum = crc32("token_bytes").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article from each page, removing the site's template boilerplate."""
    return extract_articles(read_pages(spark, data_dir))


def quotation_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thread messages into conversations based on their quotes and render them as chat text with quotes stripped."""
    return format_chats(read_conversations(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and runs of lines that occur earlier in the corpus from each document."""
    return remove_repeated_lines(read_documents(spark, data_dir))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, a too-short-or-repetitive flag based on them, and the rule results."""
    return (
        assess_quality(read_documents(spark, data_dir))
        .withColumn(
            "base_failed", expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
        )
        .selectExpr(
            *(
                "doc_id",
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
                "base_failed",
            ),
            "kept AND NOT base_failed AS kept",
            "array_join(failed_rules, ',') AS failed_rules",
        )
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group (ignoring ASCII case) and the document to keep."""
    return find_exact_duplicates(read_documents(spark, data_dir))


EXACT_DEDUP_SQL = f"""
WITH lowered AS ({_LOWERED})
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM lowered WINDOW copies AS (PARTITION BY text)
"""


def unigram_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and the SHA-256 of the decoded text."""
    model = UnigramModel.load(resolve_tokenizer_path(PIECE_MODEL))
    decoded = decode_documents(
        encode_documents(read_documents(spark, data_dir), model), model
    )
    return decoded.selectExpr(
        "doc_id",
        "bigint(size(piece_ids)) AS n_pieces",
        "piece_ids",
        "sha2(text, 256) AS decoded_sha256",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's spans of 100+ bytes that occur earlier in the corpus, and hash the remaining bytes."""
    return find_repeated_spans(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 0.85 on 4-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), 4, Fraction(85, 100)
    ).drop("kept")


JACCARD_COMPONENTS_SQL = f"""
WITH RECURSIVE lowered AS ({_LOWERED}),
worded AS (SELECT doc_id, regexp_extract_all(text, '{WORD_PATTERN}') AS words FROM lowered),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 3], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 2, 2))) AS start FROM worded WHERE len(words) > 0)
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT pair.doc_id, other_id
    FROM (
        SELECT a.doc_id, b.doc_id AS other_id, count(*) AS n_shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ) pair
    JOIN sizes a ON a.doc_id = pair.doc_id JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * n_shared >= 85 * (a.n + b.n - n_shared)
),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, n AS n_shingles, min(other_id) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under suffix tree and unigram models trained with a one-seventh holdout."""
    documents = read_documents(spark, data_dir)
    is_held_out = expr("crc32(string(doc_id)) % 7 <=> 2")
    scores = SuffixTree.train(documents.filter(~is_held_out)).score(documents)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents for each benchmark item, ranked by lexical relevance."""
    return search(read_documents(spark, data_dir), read_benchmark(spark, data_dir))


def _terms_sql(table: str, name: str) -> str:
    lowercase_sql = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
    tokenize_sql = f"SELECT {name}, unnest(regexp_extract_all({lowercase_sql}, '{TERM}')) AS term FROM {table}"
    return f"SELECT {name}, term, count(*) AS tf FROM ({tokenize_sql}) GROUP BY ALL"


RANKED_SEARCH_SQL = f"""
WITH postings AS ({_terms_sql("documents", "doc_id")}),
asked AS ({_terms_sql("benchmark", "item_id")}),
lengths AS (SELECT doc_id, sum(tf) AS n FROM postings GROUP BY doc_id),
corpus AS (SELECT count(*) AS n_documents, sum(n) AS n_terms FROM lengths),
relative_lengths AS (SELECT doc_id, 25 + 75 * n * n_documents // n_terms AS m FROM lengths, corpus),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, corpus GROUP BY term, n_documents
),
scores AS (
    SELECT item_id, doc_id, sum(asked.tf * w * (1000000000 * p.tf // (1000 * p.tf + 8 * m)))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN postings p USING (term) JOIN relative_lengths USING (doc_id) GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix, capped at 3 epochs per source."""
    corpus = Corpus.measure(read_documents(spark, data_dir))
    sources = add_row_numbers(corpus.sources, [asc_nulls_last("source")], "place")
    weight = lit(SOURCE_WEIGHTS)[((col("place") - 1) % len(SOURCE_WEIGHTS)).cast("int")]
    return corpus.mix(sources.select("source", weight.alias("weight"))).repetitions()


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's 16-byte code, its quantisation error and the total error for its label."""
    vectors = read_embeddings(spark, data_dir)
    codebooks = Codebooks.train(vectors)
    label_key = coalesce(col("label").cast("string"), lit(""))
    codes = materialize(codebooks.encode(vectors, keep=("label",))).withColumn(
        "label_key", label_key
    )
    label_stats = materialize(
        codes.groupBy("label_key").agg(
            F.sum("error").alias("label_error"), count("*").alias("n")
        )
    )
    return lookup_join(codes, label_key=as_counted_table(label_stats)).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{codebooks.sha256}' AS codebooks_sha256",
        "label",
    )
