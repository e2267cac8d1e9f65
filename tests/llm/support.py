"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    """doc_no text_key row score spans kept start end ids decoded node count found swaps
    n_items best host path rule blocked features step kind _salt""".split()
)


def random_text(seed: int, n_words: int) -> str:
    """Generate sentences of random words. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    letters = "abcdefghinorstué"
    words = ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n_words)]
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


def documents(spark: SparkSession, rows: dict | list[tuple]) -> DataFrame:
    """Build a DataFrame of ids and texts, plus columns that collide with internal column names."""
    pairs = list(rows.items() if isinstance(rows, dict) else rows)
    return with_colliding_columns(
        spark.createDataFrame(pairs, "doc_id long, text string").coalesce(3)
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in COLLIDING_COLUMNS})


def collect_by_id(df: DataFrame) -> dict[int | None, Row]:
    """Collect rows keyed by the first column, asserting that rows with the same key are equal."""
    rows_by_id = {}
    for row in df.collect():
        assert rows_by_id.setdefault(row[0], row) == row
    return rows_by_id


def assert_extra_columns_unchanged(df: DataFrame) -> None:
    assert df.columns == ["doc_id", "text", *COLLIDING_COLUMNS]
    assert {tuple(row) for row in df.select(*COLLIDING_COLUMNS).collect()} == {
        tuple(COLLIDING_COLUMNS)
    }


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
