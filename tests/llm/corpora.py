"""Small synthetic corpora and helpers for the brute-force reference implementations."""

import random
import re
import string

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = "key KEY_ range size owner copies count score start end node root unwanted_id a.b c`d"


def tokenize(text):
    """Split on ASCII whitespace, lowercasing ASCII letters only."""
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def generate_text(seed, num_words, vocabulary=3000):
    """Generate deterministic pseudo-random text of ``num_words`` words."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return " ".join(
        str(i).translate(str.maketrans(string.digits, "taenisorlu")) for i in word_ids
    )


def replace_random_words(text, seed, num_edits):
    """Replace ``num_edits`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


def documents(spark, texts):
    """Create a three-partition documents DataFrame with ids starting at 0."""
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    return make_df(spark, DOCUMENT_SCHEMA, rows).repartition(3)


def add_edge_cases(docs):
    """Add an all-null row, a document with a null id, and columns with conflicting names."""
    null_id_rows = [(None, None, None, None), (None, generate_text(0, 80), "en", "web")]
    combined_df = docs.union(make_df(docs.sparkSession, DOCUMENT_SCHEMA, null_id_rows))
    return combined_df.withColumns(
        {name: lit("own") for name in CONFLICTING_COLUMNS.split()}
    )


def records(df):
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def collect_by_id(df, key="doc_id"):
    """Collect a DataFrame as a dictionary of rows indexed by the ``key`` column."""
    return {row[key]: row for row in records(df)}


def read_sample_table(data_dir, name):
    """Read a sample table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_sample_texts(data_dir):
    """Read the sample documents as a mapping from id to text."""
    return {
        row["doc_id"]: row["text"] for row in read_sample_table(data_dir, "documents")
    }
