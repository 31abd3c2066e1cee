"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = {
    "en": "th er ing tion wh ed ly ou the and".split(),
    "de": "sch ung keit ß ü ei ch tz der und".split(),
    "fr": "eau oi è é aux ment ç eux les et".split(),
    "es": "ción ñ ado ll rr ez ue os que y".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "12 345 !?",
    "It's 3 o'clock, they'll say 's 'S",
    "trailing spaces  ",
    "next\n\n  indented\r\nline \n end\n",
    "no break   and em 　wide \u0085next \x1fcontrol \x00 zero",
    "é ́ İstanbul ΟΔΥΣΣΕΥΣ ǅ K",
    "日本語のテキスト 😀😀 \U0001fae9 \U00016d43 Привет, мир",
    "before  <|endoftext|>  after<|endoftext|><|startoftext|> <|ENDOFTEXT|>",
    "a" * 50_000,
]

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = (
    "row row_id rank group fingerprint cell kept n_words n_tokens score measures scan posteriors rate copies draw "
    "label domain digest node length copy shard col a.b c`d"
).split()


def generate_text(seed, num_words=120, lang="en"):
    rng = random.Random(f"{seed} {lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "".join(
        word + (".\n" if i % 30 == 29 else " ") for i, word in enumerate(words)
    ).strip()


def make_document_table(rows):
    """Build an Arrow table from texts or partial row dicts. `doc_id` defaults to the row index."""
    rows = [row if isinstance(row, dict) else {"text": row} for row in rows]
    return pa.Table.from_pylist(
        [
            {"doc_id": doc_id, "lang": "en", "source": "web", **row}
            for doc_id, row in enumerate(rows)
        ],
        DOCUMENT_SCHEMA,
    )


def make_documents_df(spark, rows, partitions=3):
    return spark.createDataFrame(make_document_table(rows)).repartition(
        partitions, "doc_id"
    )


def with_conflicting_columns(df):
    extra_columns = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.selectExpr(
        "*", *(f"'extra' AS `{name.replace('`', '``')}`" for name in extra_columns)
    )


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.toArrow().to_pylist()}


def find_connected_components(node_ids, edges):
    component_ids = {node: node for node in node_ids}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
