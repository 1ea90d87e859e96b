"""Helpers for building small test corpora. All words, toxic terms and addresses are synthetic."""

from itertools import accumulate, product
from random import Random

import pyarrow as pa
from pyspark.sql.functions import lit

DOCS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
VECTORS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)

VOCABULARY = [
    "".join(parts) for parts in product("bdklmnrst", "aeiou", "lmnrs", ["", *"aeiou"])
]
TOXIC_WORDS = ["zogwit", "fuxnub", "wazzock", "gryphlet"]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(3, len(VOCABULARY) + 3)))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "two  WORDS",
    "nul\x00byte \x1c\x85 no break",
    "ÉCOLE école J̌ é ΟΔΟΣ 漢字 🙂 it's <|endoftext|> A.B,c!!",
    "x" * 70_000,
]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "row score size ticket copies threshold rejected kept language component_id digest number "
    "rank shard count length offset target votes leaves payload sections _salt"
).split()


def table(spark, schema, records):
    """Create a DataFrame from tuples. Omitted trailing columns default to null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(schema.names, record)) for record in records], schema
        )
    )


def make_documents_df(spark, records):
    """Create a documents DataFrame with extra columns to test for column name collisions."""
    return with_conflicting_columns(table(spark, DOCS_SCHEMA, records))


def with_conflicting_columns(df):
    missing_columns = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.withColumns(dict.fromkeys(missing_columns, lit("extra")))


def words(rng: Random, n_words: int) -> list[str]:
    return rng.choices(VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words)


def generate_text(rng: Random, n_words: int) -> str:
    """Generate roughly ``n_words`` words of random text in ten-word sentences."""
    sentences = (
        " ".join(words(rng, 10)).capitalize() for _ in range(max(n_words // 10, 1))
    )
    return ". ".join(sentences) + "."


def reference_components(vertices, edges):
    parent = {vertex: vertex for vertex in vertices}

    def find_root(vertex):
        while parent[vertex] != vertex:
            vertex = parent[vertex]
        return vertex

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {vertex: find_root(vertex) for vertex in parent}
