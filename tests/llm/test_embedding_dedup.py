import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quarterbook.llm import embedding_dedup, queries
from quarterbook.llm.cross_polytope import CrossPolytope, hadamard
from quarterbook.llm.embedding_dedup import near_duplicate_vectors
from tests.llm.support import brute_force_connected_components, with_conflicting_columns
from tests.support import (
    assert_matches_sql_statement,
    collect_sorted_rows,
    collect_types_and_rows,
)

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def make_embeddings_table(rows):
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def generate_vector_cluster(rng, size, spread, dimension=48):
    """Generate randomly scaled vectors around one direction. At spread 0.14, half the pairs match."""
    vectors = rng.normal(size=dimension) + spread * rng.normal(size=(size, dimension))
    return list((vectors * rng.uniform(0.1, 9, (size, 1))).astype(np.float32))


def test_fast_hadamard_transform_matches_matrix_product():
    matrix = np.array(
        [[(-1) ** (a & b).bit_count() / 4 for a in range(16)] for b in range(16)]
    )
    values = np.random.default_rng(0).normal(size=(16, 5))
    assert hadamard(values) == pytest.approx(matrix @ values)


@pytest.mark.parametrize(
    ("n_vectors", "dimension"), [(10**3, 5), (10**6, 64), (10**11, 100)]
)
def test_threshold_pairs_collide_at_any_scale_and_multiprobe_improves_recall(
    n_vectors, dimension
):
    lsh = CrossPolytope.sized_for(n_vectors, dimension, 0.98)
    bases = np.linalg.qr(np.random.default_rng(1).normal(size=(500, dimension, 2))).Q
    anchor, near, far = (
        lsh.codes(bases @ [c, math.sqrt(1 - c * c)]) for c in (1, 0.98, 0)
    )
    collisions = anchor == near[:, :, :1]
    assert collisions.any(axis=(1, 2)).all()
    assert collisions.any(axis=2).mean() > 1.3 * collisions[:, :, 0].mean()
    assert (anchor == far[:, :, :1]).mean() < 1e-3


def test_link_counts_and_components_match_brute_force(spark):
    rng = np.random.default_rng(0)
    cluster_specs = (150, 0.1), (150, 0.15), (9, 0.17), (99, 9)
    vectors = [
        vector
        for spec in cluster_specs
        for vector in generate_vector_cluster(rng, *spec)
    ]
    vectors += vectors[::7]
    labels = np.arange(len(vectors)) % 5 // 4
    unit_vectors = np.array(vectors, np.float64)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = brute_force_connected_components(
        len(vectors), lambda a, b: adjacency[a, b]
    )

    df = spark.createDataFrame(
        make_embeddings_table(zip(range(len(vectors)), vectors, labels))
    )
    actual = collect_sorted_rows(near_duplicate_vectors(df, block_rows=16))
    assert actual == list(
        zip(range(len(vectors)), adjacency.sum(axis=1) - 1, component_ids)
    )


def test_counts_dense_cluster_links_without_pairwise_comparison(spark, monkeypatch):
    compared_row_counts = []
    original_tiled = embedding_dedup.tiled

    def tiled_spy(df, block_rows):
        compared_row_counts.append(df.count())
        return original_tiled(df, block_rows)

    monkeypatch.setattr(embedding_dedup, "tiled", tiled_spy)
    cluster = generate_vector_cluster(np.random.default_rng(0), 5000, 0.03)
    df = spark.createDataFrame(
        make_embeddings_table((n, vector, 1) for n, vector in enumerate(cluster))
    )
    assert collect_sorted_rows(near_duplicate_vectors(df)) == [
        (n, 4999, 0) for n in range(5000)
    ]
    assert compared_row_counts == [0]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(30, [1.0, 2.0], None), (31, [1.0, 2.0], None), (32, [1.0, 2.0], 2)]
    rows += [(33, [1.0, 2.0, 0.0], 1), (34, [-1.0, -2.0], 1), (35, [3.0], 1)]
    singletons = [(vec_id, 0, vec_id) for vec_id, _, _ in rows]
    rows += [(None, [1.0, 2.0], 1), (2, [1e-30, 2e-30], 1), (2, [1e-30, 2e-30], 1)]
    rows += [(1, [1e30, 2e30], 1)]

    vectors = with_conflicting_columns(
        spark.createDataFrame(make_embeddings_table(rows))
    )
    duplicates = [(None, 3, 1), (1, 3, 1), (2, 3, 1), (2, 3, 1)]
    assert (
        collect_sorted_rows(near_duplicate_vectors(vectors)) == duplicates + singletons
    )
    assert collect_sorted_rows(near_duplicate_vectors(vectors.limit(0))) == []


def test_query_matches_reference_sql(spark, generated_tables, tmp_path):
    base_table = pq.read_table(f"{generated_tables}/embeddings.parquet").cast(SCHEMA)
    extra_vectors = [
        *generate_vector_cluster(np.random.default_rng(0), 60, 0.17, 64),
        None,
        [0.0] * 64,
        [None] * 64,
    ]
    extra_table = make_embeddings_table(
        (-n, vector, n % 2) for n, vector in enumerate(extra_vectors, 1)
    )
    pq.write_table(
        pa.concat_tables([base_table, extra_table]), tmp_path / "embeddings.parquet"
    )
    actual = collect_types_and_rows(queries.embedding_duplicates(spark, str(tmp_path)))
    assert_matches_sql_statement("embedding_duplicates", tmp_path, *actual)
