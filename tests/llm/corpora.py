"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "12 345 ... ###",
    "ÉCOLE école İstanbul ß\u00a0no-break\u2003space\x1cseparator\x00nul",
    "😀 汉字没有空格 😀\r\n😀 汉字没有空格 😀\r\n",
    "\ufeffit's  they'll\n\n  <|endoftext|> end ",
    "x" * 30_000,
]

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "size",
    "id",
    "Score",
    "host",
    "position",
    "_salt",
    "dotted.name",
]


def random_text(seed, num_words, syllables="ba de ki lo mu na pe ri so tu va ze"):
    """Generate text in which each word consists of three random syllables."""
    rng, syllables = random.Random(seed), syllables.split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


def edge_case_rows():
    """Return rows with edge-case and very long texts, duplicate texts/rows/ids, and null ids."""
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 180_000),
        random_text(2, 80),
        random_text(2, 80),
        random_text(3, 60),
    ]
    rows = list(enumerate(texts))
    return [
        *rows,
        rows[-1],
        (3, random_text(4, 70)),
        (None, random_text(5, 90)),
        (None, None),
    ]


def table(spark, rows, num_partitions=3, **columns):
    """Build a DataFrame from tuples. Keyword arguments map column names to Arrow types."""
    records = [dict(zip(columns, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(columns.items()))
    )
    return df.repartition(num_partitions)


def documents(spark, rows, num_partitions=3):
    """Build a DataFrame of `doc_id` and `text`, plus extra columns with conflicting names."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, pa.string())
    padded_rows = [(*row, *CONFLICTING_COLUMNS) for row in rows]
    return table(
        spark,
        padded_rows,
        num_partitions,
        doc_id=pa.int64(),
        text=pa.string(),
        **extra_columns,
    )


def sample(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()
