"""Small test corpora and shared helpers. All texts are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import make_df

_SYLLABLES = "ba de ki lo mu na pe ri so tu va we xi yo zu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "...!?",
    "Ünïcödé İstanbul ΣΊΣΥΦΟΣ 中文 😀 \ufeff\x00 end",
    "same text twice",
    "same text twice",
]
# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = """
    result row id first digest earlier score toxicity toxic weight count lang_pred token_ids decoded
    licenses benchmark_matches pii_spans sanitized fingerprint component_id mention form n_tokens
    origin text_hash vector copies n_links _right_digest
    """.split()


def generate_text(n_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(spark, texts):
    """Create a DataFrame of ``texts``, using each text's index as its ``doc_id``."""
    return make_df(spark, list(enumerate(texts)), "doc_id bigint, text string")


def make_edge_case_documents(spark, *texts):
    """Create edge-case documents with a null ID, a duplicate row and ID, and conflicting columns."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    rows += [(None, "no id"), rows[0], (0, "same id, other text")]
    return with_conflicting_columns(make_df(spark, rows, "doc_id bigint, text string"))


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def collect_column_by_id(df, column, key="doc_id"):
    """Collect ``column`` into a list ordered by ``key``."""
    return df.toArrow().sort_by(key)[column].to_pylist()


def assert_only_adds_columns(operator, df, *added_cols):
    """Assert that rows and other columns are preserved, and empty input gives the same schema."""
    result = operator(df)
    empty_result = operator(df.limit(0))
    other_cols = [name for name in df.columns if name not in added_cols]
    assert sorted(result.columns) == sorted([*other_cols, *added_cols])
    before, after = (
        frame.toArrow().select(other_cols).to_pylist() for frame in (df, result)
    )
    assert sorted(map(repr, after)) == sorted(map(repr, before))
    assert empty_result.dtypes == result.dtypes
    assert empty_result.collect() == []


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def brute_force_connected_components(n_nodes, is_linked):
    """Label each node with the smallest ID in its connected component, checking all pairs."""
    labels = [None] * n_nodes
    for start in range(n_nodes):
        stack = [start]
        while stack:
            if labels[node := stack.pop()] is None:
                labels[node] = start
                stack += [
                    n
                    for n in range(n_nodes)
                    if labels[n] is None and is_linked(node, n)
                ]
    return labels


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
