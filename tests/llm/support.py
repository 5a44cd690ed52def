"""Synthetic documents for the corpus tests."""

import random

SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally and that may collide with input columns.
CONFLICTING_COLUMNS = (
    "doc_key _doc_key _doc_id cuts _cuts draw quota size target label ballot node weight region "
    "sketch digest line hash matches item_id start score _scan salt budget kept epoch"
).split()

_SYLLABLES = "ba co di fe gu ha ji ko lu me ni po qua re si tu vo wa xe yo".split()


def generate_text(rng: random.Random, n_words: int) -> str:
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(words)


def create_documents_df(spark, rows):
    """Create a DataFrame from ``(doc_id, text[, source])`` rows, adding ``CONFLICTING_COLUMNS``."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    df = spark.createDataFrame(padded_rows, SCHEMA).coalesce(2)
    return df.selectExpr("*", *(f"'{name}' AS {name}" for name in CONFLICTING_COLUMNS))


def make_edge_case_rows(first_id: int = 9000):
    """Return rows with null, empty, blank and very long text, null IDs, duplicate rows and IDs."""
    rng = random.Random(first_id)
    duplicate_row = (first_id + 4, generate_text(rng, 30))
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \n\t\n \n"),
        (first_id + 3, generate_text(rng, 400_000)),
        duplicate_row,
        duplicate_row,
        (first_id + 4, generate_text(rng, 30)),
        (None, generate_text(rng, 30)),
        (None, None, None),
    ]


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}
