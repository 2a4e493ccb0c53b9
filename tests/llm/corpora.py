"""Small synthetic corpora and helpers for the corpus tests."""

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = tuple(
    "row score label shard fingerprint leader hash key lines repeats col pos pack start length"
    " contaminated token_ids n_tokens n_dropped".split()
)


def make_text(
    seed: int, num_words: int, syllables: str = "ka mo ri tu se la né po di vu"
) -> str:
    """Generate random words; texts with different seeds share no long word sequence."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_low_quality_text(seed: int, num_words: int) -> str:
    """Generate low-quality text: all uppercase, with excessive punctuation."""
    return make_text(seed, num_words).upper().replace(" ", "?! ")


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r "),
    (None, make_text(900, 60)),
    (None, make_text(901, 60)),
    (None, None),
    (903, make_text(902, 70)),
    (903, make_text(902, 70)),
    (904, make_text(903, 50)),
    (904, make_text(904, 50)),
    (-905, "ÉCOLE École école İstanbul \x00 no\xa0break 漢字 🙂\r\nONE two"),
    (2**62, "Alone"),
    (906, "\n".join(make_text(1000 + line, 100) for line in range(300))),
    (907, "z" * 3000),
]


def make_documents_df(spark, rows, partitions: int = 3) -> DataFrame:
    """Build a DataFrame from (doc_id, text) pairs, adding a column for each conflicting name."""
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(partitions)
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def read_sample_rows(data_dir: str) -> list[tuple[int, str]]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or iterable of rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
