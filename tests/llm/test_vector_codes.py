import math
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import queries
from halfstar.llm.corpus import EMBEDDINGS_SCHEMA, read_embeddings
from halfstar.llm.exact_products import (
    exact_matmul,
    max_limb_bits,
    find_nearest_centroids,
    split_limbs,
)
from halfstar.llm.vector_codes import Codebooks, QuantizerParameters
from halfstar.sources.tables import create_local_table
from tests.llm.samples import add_colliding_columns
from tests.support import assert_same_rows


def embeddings(spark, rows, schema=EMBEDDINGS_SCHEMA):
    return add_colliding_columns(create_local_table(spark, rows, schema).repartition(3))


def reference_codes(rows, n_subvectors=16, n_centroids=64, n_iterations=2, scale=256):
    """Compute the expected product quantization rows using Python's arbitrary-precision integers."""
    rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    rows.sort(key=lambda row: (row[0] is None, row[0], row[1]))
    subvector_dim = len(rows[0][1]) // n_subvectors
    int_vectors = [[math.floor(scale * x) for x in row[1]] for row in rows]
    codebook_values, all_assignments = [], []
    for start in range(0, n_subvectors * subvector_dim, subvector_dim):
        subvectors = [vector[start : start + subvector_dim] for vector in int_vectors]
        codebook = subvectors[:n_centroids]
        for iteration in range(n_iterations + 1):
            assignments = [
                min(
                    (sum((a - b) ** 2 for a, b in zip(subvector, centroid)), i)
                    for i, centroid in enumerate(codebook)
                )
                for subvector in subvectors
            ]
            for i in range(len(codebook) if iteration < n_iterations else 0):
                if members := [
                    subvector
                    for subvector, (_, centroid_id) in zip(subvectors, assignments)
                    if centroid_id == i
                ]:
                    codebook[i] = [
                        sum(column) // len(members) for column in zip(*members)
                    ]
        codebook_values += [value for centroid in codebook for value in centroid]
        all_assignments.append(assignments)
    digest = sha256(",".join(map(str, codebook_values)).encode()).hexdigest()
    error_by_label = Counter()
    encoded_rows = []
    for (vec_id, _, label), assignments in zip(rows, zip(*all_assignments)):
        distances, code = zip(*assignments)
        error_by_label[label] += sum(distances)
        encoded_rows.append((vec_id, bytes(code).hex(), sum(distances), label))
    return [
        (*fields, error_by_label[label], digest, label)
        for *fields, label in encoded_rows
    ]


@settings(deadline=None, max_examples=200)
@given(st.integers(0, 999), st.integers(1, 300), st.integers(0, 53))
def test_limb_matmul_is_exact(seed, length, left_bits):
    rng = np.random.default_rng(seed)
    right_bits = 62 - left_bits - length.bit_length()
    left = rng.integers(-(2**left_bits), 2**left_bits, (2, 3, length), endpoint=True)
    right = rng.integers(-(2**right_bits), 2**right_bits, (2, length, 4), endpoint=True)
    assert (
        exact_matmul(left, right).tolist()
        == (left.astype(object) @ right.astype(object)).tolist()
    )
    max_limb = max(
        int(np.abs(limb).max())
        for operand in (left, right)
        for limb in split_limbs(operand, max_limb_bits(length))
    )
    assert length * max_limb**2 < 2**53


def test_nearest_centroid_is_exact_beyond_float64_and_breaks_ties_by_lowest_index():
    offset = 2**29
    point = np.array([[offset + 1, offset]])
    centroids = np.array([[offset + 3, offset], [offset, offset], [offset + 2, offset]])
    float_scores = (centroids.astype(float) ** 2).sum(axis=1) - 2 * point.astype(
        float
    ) @ centroids.T.astype(float)
    assert float_scores.argmin() == 0
    assert [array.tolist() for array in find_nearest_centroids(point, centroids)] == [
        [1],
        [1],
    ]


def test_edge_cases_and_heavily_duplicated_vector_match_brute_force(
    spark, as_if_large, tmp_path
):
    rng = random.Random(0)

    def generate_vector():
        return [rng.randrange(-12, 12) / 1024 for _ in range(32)]

    hot_vector = generate_vector()
    rows = [
        (n, hot_vector if n % 3 == 0 else generate_vector(), [None, 0, 0, n][n % 4])
        for n in rng.sample(range(-50, 999), 400)
    ]
    rows += [
        (-99, invalid_vector, 1)
        for invalid_vector in (
            None,
            *([x, *hot_vector[1:]] for x in (None, math.nan, math.inf, -math.inf)),
        )
    ]
    rows += [
        (None, generate_vector(), 1),
        (-60, generate_vector(), 1),
        (-60, generate_vector(), 2),
        rows[0],
    ]
    embeddings(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_same_rows(
        queries.vector_codes(spark, str(tmp_path)).collect(), reference_codes(rows)
    )


def test_two_limb_components_match_brute_force_and_overflow_is_rejected(spark):
    rng = random.Random(1)
    parameters = QuantizerParameters(2, 5, 3, 1)
    rows = [
        (
            n,
            [float(rng.choice([-1, 1]) * 2**29 + rng.randrange(4)) for _ in range(4)],
            0,
        )
        for n in range(90)
    ]
    df = embeddings(spark, rows, EMBEDDINGS_SCHEMA.replace("float", "double"))
    codes = Codebooks.train(df, parameters).encode(df).collect()
    expected = reference_codes(rows, 2, 5, 3, 1)
    assert_same_rows(
        [(row.vec_id, row.code.hex(), row.error) for row in codes],
        [row[:3] for row in expected],
    )
    with pytest.raises(ValueError, match="64 bits"):
        Codebooks.train(df)


def test_saved_codebooks_round_trip_small_input_and_return_null_on_dimension_mismatch(
    spark, tmp_path
):
    valid_rows = [(n, [(n * i % 7 - 3) / 4 for i in range(21)], 0) for n in range(6)]
    df = embeddings(spark, [*valid_rows, (6, [], 0), (7, [1.0] * 100_000, 0)])
    Codebooks.train(df).save(spark, f"{tmp_path}/books")
    codebooks = Codebooks.load(spark, f"{tmp_path}/books")
    assert codebooks.entries.shape == (16, 6, 2)
    expected = [*(row[:2] for row in valid_rows), (6, None), (7, None)]
    assert_same_rows(codebooks.decode(codebooks.encode(df)).collect(), expected)


def test_empty_tables(spark, tmp_path):
    Codebooks.train(embeddings(spark, [(1, None, 0)])).save(spark, f"{tmp_path}/books")
    codebooks = Codebooks.load(spark, f"{tmp_path}/books")
    assert codebooks.decode(codebooks.encode(embeddings(spark, []))).count() == 0
    codes_df = codebooks.encode(embeddings(spark, [(1, [], 0), (2, [1.0], 0)]))
    assert_same_rows(codes_df.collect(), [(1, None, None), (2, None, None)])
    embeddings(spark, []).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.vector_codes(spark, str(tmp_path)).count() == 0


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_embeddings(spark, sample_dir).collect()
    assert_same_rows(
        queries.vector_codes(spark, sample_dir).collect(), reference_codes(rows)
    )
