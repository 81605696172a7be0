"""Near-duplicate embedding detection with cross-polytope LSH and exact cosine verification.

1. Identical vectors are deduplicated into one node with a copy count.
2. Each node is stored in one primary bucket per hash table and probes several. Only ids are
   shuffled to find probe collisions; vectors are sent only to the buckets that have one.
3. Comparing a dense cluster of near duplicates would take quadratic time. By the triangle
   inequality, all nodes within half the threshold angle of its centroid are linked. They form a
   *ball*, whose internal links are counted without comparison. Ball members are still compared
   with nodes outside the ball.
4. Every other candidate pair is verified in a bounded tile, in the first table where it collides,
   so it is counted once without being stored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.llm.arrays import list_parts
from quarterbook.llm.columns import apply_in_chunks
from quarterbook.llm.cross_polytope import MISS_RATE, CrossPolytope
from quarterbook.llm.tiles import (
    BLOCK_ROWS,
    map_tiles,
    tile_pairs,
    tiled,
    with_component_min,
)
from quarterbook.operators.components import union_components
from quarterbook.operators.execution import materialize
from quarterbook.operators.joins import lookup, semi_join

MIN_COSINE = 0.98
# A primary bucket with more nodes than this is searched for a ball.
DENSE_BUCKET_SIZE = 32

_ROUNDING_MARGIN = 1e-9
_VALUES_PER_BATCH = 2**20


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    miss_rate: float = MISS_RATE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links`` to other rows and ``component_id``.

    The component id is the minimum vec_id in the row's connected component. Two rows are linked if
    they have the same ``label`` and ``embedding`` length, and their double-precision cosine
    similarity is at least ``min_cosine``. There are no false positives. A pair exactly at the
    threshold is missed with probability about ``miss_rate``, and more similar pairs less often.

    A row has no links if its label or vector is null, or the vector is empty, zero or has a null or
    non-finite element. Duplicate rows each get a result row and link to each other. A null vec_id
    links as usual but is ignored when choosing the component id. Other columns are ignored.
    """
    vector = F.when(_is_valid_vector(), F.col("embedding"))
    # Two hashes replace the vector as the join key when the results are joined back.
    digest = F.struct(*(F.xxhash64(F.lit(seed), "label", "vector") for seed in (1, 2)))
    keyed_df = vectors.select("vec_id", "label", vector.alias("vector")).withColumn(
        "digest", digest
    )
    valid_df = keyed_df.filter(F.col("vector").isNotNull())
    n_vectors, dimension = valid_df.agg(
        F.count("*"), F.mode(F.size("vector"), True)
    ).first()
    lsh = CrossPolytope.sized_for(n_vectors, dimension or 1, min_cosine, miss_rate)

    nodes_df = _hashed_nodes(valid_df, lsh)
    members_df = materialize(_ball_members(nodes_df, lsh, min_cosine), "balls")
    nodes_df = lookup(nodes_df, members_df, ["id"])
    collisions_df = tiled(
        materialize(_find_probe_collisions(nodes_df, lsh), "meetings"), block_rows
    )
    verified_df = map_tiles(
        collisions_df.join(nodes_df.select("id", "copies", "vector", "codes"), "id"),
        lambda batch: _verified(batch, lsh, min_cosine),
        "id bigint, root bigint, links bigint",
    )
    links_df = materialize(
        verified_df.unionByName(_links_within_balls(nodes_df)), "vector-links"
    )

    link_counts_df = links_df.groupBy("id").agg(F.sum("links").alias("links"))
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    components_df = with_component_min(
        nodes_df, links_df.select("id", "root").toDF("a", "b")
    )
    node_stats_df = lookup(components_df, link_counts_df, ["id"])
    results_df = node_stats_df.select("digest", "group_first", n_links.alias("n_links"))
    return lookup(keyed_df, results_df, ["digest"]).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("group_first", "vec_id").alias("component_id"),
    )


def _is_valid_vector() -> Column:
    # Spark orders NaN above infinity, so the upper bound also rejects NaN.
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    has_no_nulls = ~F.exists("embedding", F.isnull)
    return (
        F.col("label").isNotNull() & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    )


def _hashed_nodes(valid_df: DataFrame, lsh: CrossPolytope) -> DataFrame:
    def compute_hash_codes(vectors: pa.ListArray) -> pa.ListArray:
        codes = np.zeros((len(vectors), lsh.tables * lsh.probes), np.int32)
        for rows, matrix in _group_by_dimension(vectors):
            codes[rows] = lsh.codes(matrix).reshape(len(rows), -1)
        return list_parts(codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1])

    nodes_df = valid_df.groupBy("digest", "label", "vector").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first")
    )
    codes = apply_in_chunks(compute_hash_codes, F.col("vector"), "array<int>")
    hashed_df = nodes_df.withColumns({"dimension": F.size("vector"), "codes": codes})
    # Materialize immediately because the generated ids could change on recomputation.
    return materialize(
        hashed_df.withColumn("id", F.monotonically_increasing_id()), "vector-nodes"
    )


def _assign_buckets(nodes_df: DataFrame, lsh: CrossPolytope, probes: int) -> DataFrame:
    """Explode each node to one row per ``table`` and ``bucket`` of its first ``probes`` probes."""
    codes = F.slice("codes", F.col("table") * lsh.probes + 1, probes)
    return (
        nodes_df.withColumn(
            "table", F.explode(F.sequence(F.lit(0), F.lit(lsh.tables - 1)))
        )
        .withColumn("code", F.explode(F.array_distinct(codes)))
        .withColumn("bucket", F.xxhash64("label", "dimension", "table", "code"))
    )


def _ball_members(
    nodes_df: DataFrame, lsh: CrossPolytope, min_cosine: float
) -> DataFrame:
    """Return ``id`` and ``ball`` of nodes near the centroid of their largest probed dense bucket."""
    bucket_sizes_df = _assign_buckets(nodes_df, lsh, probes=1).groupBy("bucket").count()
    dense_buckets_df = materialize(
        bucket_sizes_df.filter(F.col("count") > DENSE_BUCKET_SIZE), "crowds"
    )
    candidates_df = (
        lookup(
            _assign_buckets(nodes_df, lsh, lsh.probes),
            dense_buckets_df,
            ["bucket"],
            "inner",
        )
        .groupBy("id")
        .agg(F.max(F.struct("count", "bucket"))["bucket"].alias("ball"))
        .join(nodes_df.select("id", F.col("vector").cast("array<double>")), "id")
    )
    candidates_df = materialize(
        candidates_df.withColumn("norm", F.sqrt(_dot("vector", "vector"))), "crowded"
    )
    centroids_df = (
        candidates_df.select(
            "ball", "norm", F.posexplode("vector").alias("axis", "value")
        )
        .groupBy("ball", "axis")
        .agg(F.sum(F.col("value") / F.col("norm")).alias("value"))
        .groupBy("ball")
        .agg(
            F.array_sort(F.collect_list(F.struct("axis", "value")))["value"].alias(
                "centre"
            )
        )
    )
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + _ROUNDING_MARGIN
    dot_threshold = half_angle_cosine * F.col("norm") * F.sqrt(_dot("centre", "centre"))
    members_df = lookup(candidates_df, centroids_df, ["ball"], "inner").filter(
        _dot("vector", "centre") > dot_threshold
    )
    return members_df.select("id", "ball")


def _links_within_balls(nodes_df: DataFrame) -> DataFrame:
    members_df = nodes_df.filter(F.col("ball").isNotNull()).select(
        "id", "ball", "copies"
    )
    balls_df = members_df.groupBy("ball").agg(
        F.min("id").alias("root"), F.sum("copies").alias("size")
    )
    return lookup(members_df, balls_df, ["ball"]).select(
        "id", "root", (F.col("size") - F.col("copies")).alias("links")
    )


def _find_probe_collisions(nodes_df: DataFrame, lsh: CrossPolytope) -> DataFrame:
    """Return probes that hit a higher-id node outside their ball, and the stored nodes they hit.

    Each bucket is split by ball, so probes can skip the members of their own ball.
    """
    stored_df = _assign_buckets(nodes_df, lsh, probes=1).withColumnRenamed(
        "ball", "stored_ball"
    )
    sub_buckets_df = stored_df.groupBy("bucket", "stored_ball").agg(
        F.max("id").alias("last")
    )
    is_same_ball = F.coalesce(F.col("ball") == F.col("stored_ball"), F.lit(False))
    columns = ("id", "table", F.xxhash64("bucket", "stored_ball").alias("bucket"))
    probes_df = (
        lookup(
            _assign_buckets(nodes_df, lsh, lsh.probes),
            sub_buckets_df,
            ["bucket"],
            "inner",
        )
        .filter((F.col("id") < F.col("last")) & ~is_same_ball)
        .select(*columns, F.lit(True).alias("is_probe"))
    )
    probes_df = materialize(probes_df, "probes")
    matched_df = semi_join(
        stored_df.select(*columns), probes_df.select("bucket").distinct(), ["bucket"]
    )
    return probes_df.unionByName(matched_df.withColumn("is_probe", F.lit(False)))


def _verified(
    batch: pa.RecordBatch, lsh: CrossPolytope, min_cosine: float
) -> pa.RecordBatch:
    """Return the link count and minimum reachable id of each linked node in a batch of tiles."""
    ids, node_idx = np.unique(batch["id"].to_numpy(), return_inverse=True)
    copies = batch["copies"].to_numpy()
    tables = batch["table"].to_numpy()
    codes = (
        batch["codes"].flatten().to_numpy().reshape(len(batch), lsh.tables, lsh.probes)
    )
    roots = np.arange(len(ids))
    link_counts = np.zeros(len(ids), np.int64)

    for rows, matrix in _group_by_dimension(batch["vector"]):
        norms = np.linalg.norm(matrix, axis=1)
        same_dim_batch = batch.select(["bucket", "tile", "is_probe"]).take(rows)
        for pairs in tile_pairs(
            same_dim_batch, _VALUES_PER_BATCH // (matrix.shape[1] + codes[0].size)
        ):
            probe, stored = np.array(pairs)[
                :, node_idx[rows[pairs[0]]] < node_idx[rows[pairs[1]]]
            ]
            dot_products = np.einsum("ij,ij->i", matrix[probe], matrix[stored])
            is_match = dot_products / (norms[probe] * norms[stored]) >= min_cosine
            probe = rows[probe[is_match]]
            stored = rows[stored[is_match]]
            first_table = (
                (codes[probe] == codes[stored, :, :1]).any(axis=2).argmax(axis=1)
            )
            probe, stored = np.array((probe, stored))[:, first_table == tables[probe]]
            np.add.at(link_counts, node_idx[probe], copies[stored])
            np.add.at(link_counts, node_idx[stored], copies[probe])
            roots = union_components(roots, node_idx[probe], node_idx[stored])

    result = pa.record_batch({"id": ids, "root": ids[roots], "links": link_counts})
    return result.filter(link_counts > 0)


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and the matrix of vectors for each distinct vector length."""
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, vectors.take(rows).flatten().to_numpy().astype(np.float64).reshape(
            -1, length
        )


def _dot(left: str, right: str) -> Column:
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)
