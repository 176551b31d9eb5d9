"""Synthetic test documents and a pure-Python reference implementation of word tokenization."""

import random
import re
import string

import duckdb
import pyarrow as pa

from tagloom.llm.queries import TABLE_SCHEMAS

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

#: Null, empty, whitespace-only, very short and non-Latin texts, plus unusual whitespace and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "\n\n\n\n",
    "x",
    "12 34",
    "a\x00b a\x00 a",
    "No break spaces\x1c\x85stay inside",
    "ÉCOLE École école",
    "日本語のテキスト 🙂🙂 é",
    "one\r\ntwo\r\none\r\n",
    "y" * 70_000,
]

#: Names of the operators' output and intermediate columns, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "document",
        "digest",
        "score",
        "kept",
        "count",
        "covered",
        "node",
        "size",
        "copies",
        "cut",
        "a.b",
    ),
    *("found", "id", "vector", "serial", "n", "form"),
    *("decoded", "token_ids", "n_tokens", "removed_lines", "spans", "lang_pred"),
)


def words_of(text, fold_case=False):
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        text.translate(_ASCII_LOWERCASE_TABLE) if fold_case else text,
    )


def make_random_text(
    num_words, seed, alphabet="abcdefghijklmnopqrstuvwxyz", line_words=12
):
    """Generate lines of random words. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + line_words])
        for start in range(0, num_words, line_words)
    )


def replace_random_words(text, num_replacements, seed):
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def make_documents_df(spark, texts, ids=None, **columns):
    """Create a documents DataFrame with three partitions and any extra string columns. Ids default to 0, 1, 2, ..."""
    ids = range(len(texts)) if ids is None else ids
    string_columns = {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **columns}.items()
    }
    return spark.createDataFrame(
        pa.table({"doc_id": pa.array(ids, pa.int64()), **string_columns})
    ).repartition(3)


def with_conflicting_columns(docs_df):
    return docs_df.selectExpr(
        "*", *(f"map('from', 'caller') AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def assert_columns_preserved(rows, replaced=()):
    assert rows
    assert all(
        row[name] == {"from": "caller"}
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in replaced
    )


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def run_sql(sql, **tables):
    """Run a DuckDB query over DataFrames registered under their input table names."""
    with duckdb.connect() as conn:
        for name, df in tables.items():
            assert name in TABLE_SCHEMAS
            conn.register(name, df.toArrow())
        return conn.sql(sql).to_arrow_table()
