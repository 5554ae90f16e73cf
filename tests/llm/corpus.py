"""Small test corpora. All text defined here is synthetic."""

import os
import random
from collections import Counter

import pyarrow.parquet as pq

from matchform.sources.tables import create_local_dataframe

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sé",
    "vo",
    "ba",
    "ni",
    "zu",
    "ör",
    "pe",
    "qui",
    "da",
)
# Column names that the operators use internally for temporary columns.
CONFLICTING_COLUMNS = (
    "row",
    "version",
    "words",
    "ids",
    "kept",
    "count",
    "changed",
    "spans",
    "bucket",
    "n_words",
    "a.b",
)


def words(seed, n_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def generate_text(seed, n_words):
    return " ".join(words(seed, n_words))


def replace_words(original_words, seed, n_edits):
    """Return a copy of the word list with `n_edits` randomly chosen words replaced."""
    rng = random.Random(seed)
    edited_words = list(original_words)
    for position in rng.sample(range(len(original_words)), n_edits):
        edited_words[position] = f"edit{rng.randrange(10**6)}"
    return edited_words


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r "),
    (903, "one"),
    (None, generate_text("no id", 70)),
    (None, None),
    (904, generate_text("twice", 80)),
    (904, generate_text("twice", 80)),
    (905, generate_text("same id", 60)),
    (905, generate_text("other text", 60)),
    (906, "😀 日本語\u00a0x\u2003y \x00 İß é\u0301 " * 3),
    (907, generate_text("long", 30_000)),
    (908, "z" * 150_000),
    (-(2**63), generate_text("least id", 20)),
]


def create_documents_df(spark, rows):
    """Create a three-partition DataFrame from (doc_id, text) rows, adding columns that collide with internal names."""
    df = create_local_dataframe(
        spark,
        [(*row, len(row[1] or "")) for row in rows],
        "doc_id long, text string, n_chars long",
    )
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    ).repartition(3)


def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def read_sample_rows(table_name, *columns):
    rows = pq.read_table(
        f"{sample_dir()}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def read_sample_documents():
    return read_sample_rows("documents", "doc_id", "text")


def to_multiset(rows):
    """Convert a DataFrame or an iterable of tuples to a multiset of rows."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
