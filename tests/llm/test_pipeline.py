"""The insults, names and addresses in these tests are synthetic."""

import pytest

import corpus_pipeline
from quarterbook.llm.cli import main
from quarterbook.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tests.llm.support import generate_text, with_conflicting_columns
from tests.llm.test_pii import reference_sanitize
from tests.support import make_df, collect_sorted_rows, write_table

CLEAN_DOCS = {n: generate_text(600, n) for n in range(30)}
BENCHMARK_ITEM = generate_text(40, 99)
DIRTY_DOCS = {
    100: f"{generate_text(50, 100)} stupid idiot, worthless scum",
    101: CLEAN_DOCS[1],
    102: CLEAN_DOCS[2].upper() + " ba",
    103: f"{generate_text(200, 103)} {BENCHMARK_ITEM}",
    104: f"{generate_text(200, 104)} {'ba ' * 40}Zyxon z@example.com",
    105: None,
    106: "",
}


def rows(texts):
    return [
        (doc_id, text, None, "made up", text and len(text) or None)
        for doc_id, text in texts.items()
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    write_table(
        data_dir,
        DOCUMENTS,
        rows(CLEAN_DOCS | DIRTY_DOCS) + rows({0: CLEAN_DOCS[0], None: "no id"}),
    )
    write_table(data_dir, LABELS, [(n, 1, 0) for n in range(10)])
    write_table(data_dir, BENCHMARK, [(0, BENCHMARK_ITEM)])
    return str(data_dir)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(
    spark, folder, tokenizer, tmp_path
):
    retained_docs = {None: "no id"} | CLEAN_DOCS | {104: DIRTY_DOCS[104], 105: ""}
    masked_text = dict(
        zip(retained_docs, reference_sanitize(list(retained_docs.values())))
    )[104]
    assert masked_text.endswith("ba [REMOVED] [EMAIL]")
    expected = retained_docs | {104: masked_text}
    main(
        {"run": corpus_pipeline.run},
        ["run", "--data", folder, "--output", f"{tmp_path}/result"],
    )
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert collect_sorted_rows(result_df, *corpus_pipeline.DOCUMENT_COLUMNS) == rows(
        expected
    )
    for row in result_df.collect():
        assert row.token_ids == tokenizer.encode(row.text).ids
        assert row.n_tokens == len(row.token_ids)


@pytest.mark.parametrize("given", [[], [(None,) * 5]], ids=["no rows", "all null"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_drop_extra_columns_and_handle_empty_or_null_input(
    spark, folder, name, given
):
    docs = make_df(spark, given, DOCUMENTS.schema)
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, with_conflicting_columns(docs), folder
    )
    added_columns = (
        [("token_ids", "array<int>"), ("n_tokens", "bigint")] if name == "bpe" else []
    )
    assert result_df.dtypes == docs.dtypes + added_columns
    assert len(result_df.collect()) == len(given)
