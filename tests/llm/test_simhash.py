import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quarterbook.llm import pigeonhole, queries
from quarterbook.llm.simhash import (
    compute_fingerprints,
    near_duplicate_groups,
    without_near_duplicates,
)
from quarterbook.llm.tiles import tiled
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_connected_components,
    make_edge_case_documents,
    get_executed_plan,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows


def plain_fingerprint(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, 1 if words else 0))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        2**bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def test_fingerprints_match_reference_implementation():
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "A b\x0bC\x1cd\xa0É",
        "a b c d",
        "a b c d e",
        "a " * 70_000,
        generate_text(99),
    ]
    actual = compute_fingerprints(pa.array(texts)).to_numpy().view(np.uint64)
    assert actual.tolist() == list(map(plain_fingerprint, texts))


def test_thresholds_have_minimum_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(3, 6, 40)).cumsum(axis=1)
    valid_choices = [
        choice for choice in product(range(-1, 5), repeat=3) if sum(choice) == 4 - 3 + 1
    ]
    for code_index, thresholds in enumerate(pigeonhole.allocate_thresholds(costs).T):
        cost_by_choice = {
            choice: costs[range(3), np.add(choice, 1), code_index].sum()
            for choice in valid_choices
        }
        assert tuple(thresholds) == min(cost_by_choice, key=cost_by_choice.get)


def test_correlated_bits_are_assigned_to_the_same_part():
    rng = np.random.default_rng(0)
    bits = np.tile(rng.integers(2, size=(2000, 4)), 16) ^ (rng.random((2000, 64)) < 0.2)
    bits = np.column_stack((bits, np.ones(2000)))
    parts = pigeonhole.correlated_parts(bits.T @ bits, 4)
    assert sorted(map(sorted, parts)) == [
        list(range(first_bit, 64, 4)) for first_bit in range(4)
    ]


def test_part_count_decreases_as_code_count_grows():
    assert [pigeonhole.cheapest_part_count(10**n, 4) for n in (3, 8, 11)] == [5, 3, 2]


@pytest.mark.parametrize(
    ("n_parts", "distance"), [(2, 4), (3, 4), (4, 6), (5, 4), (None, 1)]
)
def test_hamming_link_components_match_brute_force(spark, n_parts, distance):
    rng = random.Random(n_parts)
    # Half of the codes share 40 bits, which skews the bucket sizes.
    codes = [rng.getrandbits(rng.choice([24, 64])) for _ in range(150)]
    for _ in range(350):
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 2))
        codes.append(rng.choice(codes) ^ sum(2**bit for bit in flipped_bits))
    codes = sorted(set(codes))
    signed_codes = np.array(codes, np.uint64).view(np.int64).tolist()

    codes_df = make_df(spark, [(code,) for code in signed_codes], "id bigint")
    edges = set(
        map(
            frozenset,
            pigeonhole.hamming_links(codes_df, distance, n_parts, 16).collect(),
        )
    )
    actual = brute_force_connected_components(
        len(codes), lambda a, b: {signed_codes[a], signed_codes[b]} in edges
    )
    assert actual == brute_force_connected_components(
        len(codes), lambda a, b: (codes[a] ^ codes[b]).bit_count() <= distance
    )


def test_tiling_splits_skewed_bucket_and_covers_each_pair_once(spark):
    bucket_df = spark.range(300).select(
        "id", F.lit(7).alias("bucket"), F.expr("id < 200 AS is_probe")
    )
    tiles = (
        tiled(bucket_df, block_rows=20)
        .groupBy("tile")
        .agg(F.collect_list("id"))
        .collect()
    )
    pairs = [(a, b) for _, ids in tiles for a in ids for b in ids if a < 200 <= b]
    assert sorted(pairs) == list(product(range(200), range(200, 300)))
    assert max(len(ids) for _, ids in tiles) < 70


def test_groups_and_deduplicates_edge_case_rows(spark):
    text = generate_text(3000)
    rows = [
        (5, text),
        (5, text),
        (3, text + " more"),
        (None, text.upper()),
        (None, "alone"),
    ]
    rows += [(9, None), (8, " "), (5, "another text under the same id")]
    docs = with_conflicting_columns(make_df(spark, rows, "doc_id bigint, text string"))

    assert collect_sorted_rows(
        near_duplicate_groups(docs), "doc_id", "component_id"
    ) == [*[(None, None), (None, 3), (3, 3), (5, 3), (5, 3), (5, 5), (8, 8), (9, 8)]]
    deduplicated_df = without_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        rows[4],
        rows[2],
        rows[7],
        rows[6],
    ]


def test_deduplicates_identical_rows_and_shuffles_texts_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = session.range(5000).selectExpr("id % 2 AS doc_id", "'the same row' AS text")
    deduplicated_df = without_near_duplicates(docs)
    assert get_executed_plan(deduplicated_df).count("Exchange") == 2
    assert collect_sorted_rows(deduplicated_df) == [(0, "the same row")]


def test_empty_input_returns_no_rows(spark):
    empty_df = make_edge_case_documents(spark).limit(0)
    assert (
        near_duplicate_groups(empty_df).isEmpty()
        and without_near_duplicates(empty_df).isEmpty()
    )


def test_query_matches_brute_force(spark, generated_tables):
    docs = sorted(table(generated_tables, "documents"), key=lambda doc: doc["doc_id"])
    ids = [doc["doc_id"] for doc in docs]
    codes = [plain_fingerprint(doc["text"]) for doc in docs]
    components = brute_force_connected_components(
        len(docs), lambda a, b: (codes[a] ^ codes[b]).bit_count() <= 4
    )
    expected = [
        (ids[n], f"{codes[n]:016x}", ids[components[n]]) for n in range(len(docs))
    ]
    assert (
        collect_sorted_rows(queries.simhash_groups(spark, generated_tables)) == expected
    )
