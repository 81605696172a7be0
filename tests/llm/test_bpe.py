import os
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterbook.llm import bpe, queries
from quarterbook.llm.tables import default_tokenizer_path
from tests.llm.support import (
    assert_only_adds_columns,
    collect_column_by_id,
    documents,
    make_edge_case_documents,
    get_executed_plan,
    table,
)

EDGE_CASE_FRAGMENTS = [
    *"'stred m1²!中é😀\n\t\x00\x1c\x85\xa0 \u0558",
    *("  ", "ll", "ve", " the", "aaa", "<|", "<|endoftext|>"),
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(default_tokenizer_path())


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_encoding_matches_reference_tokenizer_and_round_trips(
    vocabulary, tokenizer, texts
):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == [
        tokenizer.encode(t, add_special_tokens=False).ids for t in texts
    ]
    assert vocabulary.decode(ids).to_pylist() == texts


def test_unicode_tokenization_matches_reference_tokenizer(vocabulary, tokenizer):
    code_points = [*range(0xD800), *range(0xE000, 0x20000, 3)]
    text = "".join(
        f"a{chr(code_point)}'s1{chr(code_point)}\n\n" for code_point in code_points
    )
    assert vocabulary.encode(pa.array([text])).to_pylist() == [
        tokenizer.encode(text).ids
    ]


def test_equal_rank_pairs_merge_left_to_right_in_long_pretokens(vocabulary, tokenizer):
    texts = ["a" * 200_001, "=" * 777, "abab" * 999, "1" * 64, " " * 255 + "x"]
    texts += [char * length for char in "a=0" for length in range(1, 130)]
    expected = [tokenizer.encode(text).ids for text in texts]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == expected


def test_invalid_utf8_and_unknown_ids_decode_like_reference_tokenizer(
    spark, vocabulary, tokenizer
):
    id_sequences = [[127], [172, 253, 246], [65, 99_999, 50_256], [222, 223, 64], []]
    rows = [*enumerate(id_sequences), (5, None), (6, [None, -1, 64])]
    decoded = bpe.with_decoded_text(
        spark.createDataFrame(rows, "doc_id int, token_ids array<int>"), vocabulary
    )
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in id_sequences
    ]
    assert collect_column_by_id(decoded, "decoded") == [*expected, "", "a"]


def test_handles_edge_case_rows(spark, vocabulary):
    docs = make_edge_case_documents(spark)
    added_cols = ("token_ids", "decoded")
    assert_only_adds_columns(
        lambda df: bpe.with_round_trip(df, vocabulary), docs, *added_cols
    )
    encoded = bpe.with_token_ids(documents(spark, [None, "", "a"]), vocabulary)
    assert collect_column_by_id(encoded, "token_ids") == [[], [], [64]]
    assert "Exchange" not in get_executed_plan(encoded)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_query_matches_reference_tokenizer(spark, generated_tables, tokenizer):
    def build_expected_row(doc):
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc["doc_id"],
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )

    actual = queries.bpe_round_trip(spark, generated_tables).collect()
    assert sorted(map(tuple, actual)) == sorted(
        map(build_expected_row, table(generated_tables, "documents"))
    )
