"""Small test corpora. All texts, names, addresses, numbers and keys are synthetic."""

import os
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators also use, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    anchor bits content digest doc fingerprint group host ids item_id kept key length mask n_tokens
    n_words quality queue root row_no score shard size slot spans start text_no window odd.name
""".split()

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu ché ñu".split()


def generate_text(seed, n_words):
    """Generate sentences of synthetic words. Texts from different seeds share no long n-grams."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return " ".join(word + ("." if rng.random() < 0.1 else "") for word in words)


def apply_random_edits(text, seed, n_edits=1):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows():
    """Return (doc_id, text, source) rows covering every edge case the operators must handle."""
    passage = generate_text("passage", 60)
    page = generate_text("page", 400)
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\n\v\f\r", None),
        (4, "One", "b"),
        (5, "two  WORDS ", "b"),
        (6, generate_text(6, 60_000), "a"),
        (7, "x" * 300_000 + " @", "a"),
        (8, f"{generate_text(8, 50)}\n{passage}", "a"),
        (9, f"{passage}\t{generate_text(9, 50)}", None),
        (10, page, "b"),
        (10, page, "b"),
        (10, generate_text(10, 80), "a"),
        (11, apply_random_edits(page, 11), "c"),
        (None, generate_text("no id", 70), "a"),
        (None, generate_text("no id either", 70), None),
        (None, None, None),
        (-(2**63), "ÉCOLE İstanbul ΟΔΟΣ a b c\x1cd\x85e ́x 😀 語\0 <|endoftext|>", ""),
        (
            2**63 - 1,
            f"{generate_text(12, 40)} 😀 ann@mail.example.com 10.0.0.1 {generate_text(13, 9)}",
            "c",
        ),
    ]


def make_numbered_rows(texts, source="a"):
    return [(doc_id, text, source) for doc_id, text in enumerate(texts)]


def table(rows):
    records = [
        (doc_id, text, None, source, len(text or "")) for doc_id, text, source in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, record)) for record in records],
        DOCUMENT_SCHEMA,
    )


def make_documents(spark, rows):
    """Build a multi-partition DataFrame with an extra column for each conflicting name."""
    docs = spark.createDataFrame(table(rows)).repartition(3)
    return docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def sample_folder():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


def read_sample_table(table_name):
    return pq.read_table(f"{sample_folder()}/{table_name}.parquet").to_pylist()


def read_sample_documents():
    return [
        (row["doc_id"], row["text"], row["source"])
        for row in read_sample_table("documents")
    ]


def count_rows_by(df, *columns):
    """Count rows for each distinct combination of values in the given columns."""
    return Counter(map(tuple, df.select(*columns).collect()))


def count_document_rows(docs):
    return count_rows_by(docs, "doc_id", "text", "source")
