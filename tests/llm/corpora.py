"""Small document tables for the tests. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    Finding finding_ text_hash score predicted words hash bucket node label length offset piece
    sequence_id section lines toxic item_id key start values count n row block a.b
""".split()

SYLLABLES = {
    "xa": "ka ro mi tu se la no pe".split(),
    "xb": "sch ung ei ch öl er ßt ü".split(),
    "xc": "λο γος πα ρα θε μη σις ον".split(),
}


def generate_text(seed, n_words, lang="xa"):
    """Generate text of mostly unique random words, deterministic for a given seed."""
    rng = random.Random(f"{seed}")
    syllable_counts = (rng.randint(2, 5) for _ in range(n_words))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=count)) for count in syllable_counts
    )


def replace_random_words(text, seed, n_edits):
    """Replace ``n_edits`` randomly chosen words in ``text`` with new ones."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"new{seed}at{index}"
    return " ".join(words)


def make_text_array(values):
    """Convert strings to the Arrow ``large_string`` array that a task operates on."""
    return pa.array(values, pa.large_string())


def make_documents(spark, rows):
    """Create a documents DataFrame from texts (IDs start at 0) or ``(id, text[, lang])`` tuples."""
    rows = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    records = [
        record | {"n_chars": len(record["text"] or "") or None} for record in records
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).coalesce(2)


def with_conflicting_columns(docs):
    """Add each column in ``CONFLICTING_COLUMNS``, with its own name as the value."""
    return docs.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


PLAIN = generate_text("plain", 40)
OTHER = generate_text("other", 40)
LONG_TEXT = "\n".join(generate_text(line, 50) for line in range(3000))

EDGE_CASE_ROWS = [
    (1, None, "xa"),
    (2, "", None),
    (3, " \t\n\r\n", "xa"),
    (4, PLAIN, "xa"),
    (4, PLAIN, "xa"),
    (5, PLAIN, "xa"),
    (5, OTHER, None),
    (None, PLAIN, "xa"),
    (6, LONG_TEXT, "xa"),
    (7, "é" * 70_000, None),
]


def make_edge_case_documents(spark):
    """Create a documents DataFrame of edge cases.

    Covers null, empty and very long texts, duplicate rows and IDs, a null ID, and conflicting
    column names.
    """
    return with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
