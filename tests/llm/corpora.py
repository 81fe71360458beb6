"""Small synthetic corpora for tests."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "doc",
    "row",
    "text_hash",
    "at",
    "runs",
    "lines",
    "score",
    "label",
    "ids",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One  TWO\tthree\n",
    "İstanbul ΣΟΦΟΣ straße é ́a   \x1c\x85 日本語の文、です。 😀👩‍👩‍👧 \x00 ²",
    "it's  we'll I'M 'd ''s 12 345,6.7 <|endoftext|>  \n\n x #*$%&|<> \\ ",
    "x" * 200 + " " + "x" * 200 + "y",
]


def random_text(seed, num_words=60, alphabet="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def make_edge_case_rows(long_text_words=60_000):
    """Build rows with edge-case texts, a very long text, a null ID, a duplicate row and a reused ID."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, random_text("long", long_text_words)], start=-2)
    )
    return [
        *rows,
        (None, random_text(1)),
        (50, random_text(2)),
        (50, random_text(2)),
        (50, random_text(3)),
    ]


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame from (doc_id, text[, lang]) rows, with extra columns to test name collisions."""
    table = pa.Table.from_pylist(
        [dict(zip(("doc_id", "text", "lang"), row)) for row in rows],
        pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}),
    )
    docs = (
        spark.createDataFrame(table)
        if rows
        else spark.createDataFrame([], DOCUMENTS_SCHEMA)
    )
    extra_columns = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return docs.repartition(num_partitions).selectExpr("*", *extra_columns)


def read_sample_rows(data_dir, table="documents"):
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def to_sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)


def has_no_python_udfs(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not re.search("EvalPython|InArrow|InPandas", plan)
