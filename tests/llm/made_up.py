"""Small synthetic test corpora, and helpers for building and collecting DataFrames."""

from __future__ import annotations

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from genoloom.runtime import create_local_df

SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu zé ño".split()

# Null, empty, blank, short, non-ASCII and very long texts, a duplicate row and a null ID.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t\r\n"),
    (9004, "one"),
    (9005, "日本語 🙂 \x00 naïve word “quoted”"),
    (9006, "x" * 300_000),
    (9007, "a repeated row"),
    (9007, "a repeated row"),
    (None, "a row without an id"),
]


class TextGenerator(random.Random):
    """Generates random text in a synthetic language."""

    def word(self) -> str:
        return "".join(self.choices(SYLLABLES, k=self.choice([1, 2, 2, 3, 3])))

    def words(self, count: int) -> list[str]:
        return [self.word() for _ in range(count)]

    def line(self, n_words: int = 14) -> str:
        return " ".join(self.words(n_words)).capitalize() + "."

    def lines(self, count: int) -> list[str]:
        return [self.line() for _ in range(count)]

    def prose(self, n_lines: int = 6) -> str:
        return "\n".join(self.lines(n_lines))

    def junk(self) -> str:
        words = self.words(self.randint(60, 120))
        return self.choice(
            [
                " | ".join(words),
                " ".join(word.upper() + "!!" for word in words),
                " ".join(word + self.choice("#$%&") * 3 for word in words),
                " ".join(word for word in words[:4] for _ in range(25)),
            ]
        )

    def edited(self, text: str, n_edits: int) -> str:
        words = text.split(" ")
        for index in self.sample(range(len(words)), n_edits):
            words[index] = self.word() + "x"
        return " ".join(words)


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string").repartition(3)


def make_labels_df(spark: SparkSession, rows) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, label int")


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_doc_id(df: DataFrame, column: str) -> dict:
    return {
        row["doc_id"]: row[column] for row in collect_rows(df.select("doc_id", column))
    }


def has_python_operator(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "InArrow"))


def run_sql(statement: str, data_dir: str, table: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()
