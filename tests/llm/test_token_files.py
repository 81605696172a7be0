import io
import os
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quarterbook.llm import pieces, queries
from quarterbook.llm.elias_fano import EliasFano
from quarterbook.llm.tables import default_tokenizer_path
from quarterbook.llm.token_files import Shard, read_token_files, write_token_files
from tests.llm.support import documents, make_edge_case_documents, generate_text, table
from tests.support import make_df


def round_trip_token_files(docs, output_dir, tokenizer_path=None, end_id=2, **options):
    write_token_files(
        docs,
        str(output_dir),
        tokenizer_path or default_tokenizer_path(),
        end_id,
        **options,
    )
    return (
        read_token_files(docs.sparkSession, str(output_dir)).orderBy("start").collect()
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9)),
    st.integers(1, 90),
    st.data(),
)
def test_elias_fano_round_trips_any_range(values, repeats, data):
    values = sorted(values * repeats)
    encoded = EliasFano.read(
        io.BytesIO(EliasFano.encode(np.array(values, np.uint64)).to_bytes())
    )
    start = data.draw(st.integers(0, len(values)))
    stop = data.draw(st.integers(start, len(values)))
    assert encoded.select(start, stop).tolist() == values[start:stop]


def test_encoded_offsets_use_near_minimal_space():
    offsets = np.random.default_rng(0).geometric(1 / 1000, 100_000).cumsum()
    bits_per_offset = 8 * len(EliasFano.encode(offsets).to_bytes()) / len(offsets)
    assert bits_per_offset < np.log2(1000) + 2.2


def test_rejects_decreasing_values_and_out_of_bounds_ranges():
    with pytest.raises(ValueError):
        EliasFano.encode(np.array([2, 1]))
    with pytest.raises(IndexError):
        EliasFano.encode(np.array([1, 2])).select(1, 3)


def test_edge_case_rows_are_all_stored_in_id_order(spark, tmp_path, tokenizer):
    extreme_ids_df = make_df(
        spark, [(-(2**63), "low"), (2**63 - 1, "high")], "doc_id bigint, text string"
    )
    docs = make_edge_case_documents(
        spark, generate_text(150_000), "a <|endoftext|> b"
    ).unionByName(extreme_ids_df, True)
    rows = round_trip_token_files(docs, tmp_path / "odd name%20")

    expected = [
        (doc.doc_id, [*tokenizer.encode(doc.text or "").ids, 2])
        for doc in docs.collect()
    ]
    assert sorted(repr((r.doc_id, r.token_ids)) for r in rows) == sorted(
        map(repr, expected)
    )
    assert [row.doc_id for row in rows] == [
        None,
        *sorted(doc_id for doc_id, _ in expected if doc_id is not None),
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert round_trip_token_files(documents(spark, []), tmp_path) == []


def test_shards_have_bounded_size_and_support_random_access(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(pieces, "ENCODING_CHUNK_BYTES", 2000)
    texts = [generate_text(40, seed) for seed in range(200)]
    rows = round_trip_token_files(
        documents(spark, texts), tmp_path, tokens_per_shard=1500
    )

    manifest = spark.read.parquet(str(tmp_path / "manifest")).collect()
    assert len(manifest) > 8 and max(entry.n_tokens for entry in manifest) < 3000
    for entry in manifest:
        shard, remaining_rows = (
            Shard((tmp_path / "shards").as_uri(), entry.shard),
            rows[entry.first_doc :],
        )
        assert (
            shard[len(shard) - 1].tolist() == remaining_rows[entry.n_docs - 1].token_ids
        )
        raw_tokens = np.fromfile(tmp_path / "shards" / f"{entry.shard}.bin", "<u2")
        assert raw_tokens.tolist() == [
            token_id
            for row in remaining_rows[: entry.n_docs]
            for token_id in row.token_ids
        ]


def test_ignores_orphan_files_from_failed_tasks(spark, tmp_path):
    (tmp_path / "shards").mkdir()
    # Simulate a truncated shard left by a failed task.
    (tmp_path / "shards" / "lost.bin").write_bytes(b"\x01")
    assert [
        row.token_ids
        for row in round_trip_token_files(documents(spark, ["a"]), tmp_path)
    ] == [[64, 2]]


def test_supports_custom_tokenizer_and_ids_above_uint16(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    (row,) = round_trip_token_files(
        documents(spark, ["Hello,  World"]), tmp_path, path, end_id=70_000
    )
    expected = (
        Tokenizer.from_file(path).encode("Hello,  World", add_special_tokens=False).ids
    )
    assert row.token_ids == [*expected, 70_000]


def test_query_matches_tokenizers_library(spark, generated_tables, tokenizer):
    expected, start = [], 0
    for doc in sorted(
        table(generated_tables, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    actual = queries.token_file_round_trip(spark, generated_tables).collect()
    assert sorted(map(tuple, actual)) == expected
