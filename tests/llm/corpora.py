"""Synthetic text, documents and edge-case rows for testing the corpus operators."""

import random

import duckdb
import pyarrow as pa

from learnframe.llm import jobs

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "size",
    "score",
    "shard",
    "slot",
    "count",
    "position",
    "_slice",
    "a.b",
)


def prose(seed, words: int) -> str:
    """Generate random pseudo-words, so that texts with different seeds share no word sequence."""
    rng = random.Random(seed)
    syllables = [
        "ba",
        "ce",
        "di",
        "fo",
        "gu",
        "hä",
        "ki",
        "lo",
        "mu",
        "né",
        "pa",
        "ro",
        "su",
        "ti",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def apply_random_edits(text: str, seed, num_edits: int) -> str:
    rng = random.Random(seed)
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(3)}"
    return " ".join(words)


def frame(spark, rows, partitions: int = 3, **column_types):
    """Create a DataFrame from tuples, using the given Arrow column types."""
    schema = pa.schema(column_types)
    table = pa.Table.from_pylist([dict(zip(column_types, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(partitions)


def documents(spark, rows):
    return frame(spark, rows, doc_id=pa.int64(), text=pa.string())


def with_conflicting_columns(df):
    """Add a string column for each name in ``CONFLICTING_COLUMNS``."""
    return df.selectExpr("*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS))


def make_rows_with_bad_ids(texts: dict[int, str | None]) -> list[tuple]:
    """Return the texts as rows, plus a duplicate row, a reused ID with empty text and a null ID."""
    (first_id, text), (second_id, _) = [
        (doc_id, text) for doc_id, text in texts.items() if text
    ][:2]
    return [*texts.items(), (first_id, text), (second_id, ""), (None, text)]


def by_id(rows: list[dict], key: str = "doc_id") -> dict:
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def run_reference_sql(tables, job) -> list[dict]:
    """Run the job's equivalent SQL in DuckDB and return the result rows."""
    connection = duckdb.connect()
    for path in tables.folder.glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    result = connection.sql(jobs.equivalent_sql(job.__name__))
    return [dict(zip(result.columns, row)) for row in result.fetchall()]
