"""Small test corpora and shared test helpers."""

from __future__ import annotations

import os
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import get_physical_plan, collect_rows, sample_tables_dir

DOCUMENT = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}
# Column names used by the operators, added to test inputs to expose name collisions.
COLLIDING_COLUMNS = (
    "row rank n size copies row_hash own_id fingerprint digest suspect_id copy_id keep_id piece "
    "length offset sequence_id found score language toxic id _lane key origin lot serial terms "
    "tfs norm members query query_id block token trains rare groups _row"
).split()


def make_documents(
    spark: SparkSession, rows: list[tuple], add_colliding: bool = True
) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang, source) tuples, padding short ones with nulls."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT, row)) for row in rows], pa.schema(DOCUMENT)
    )
    docs = spark.createDataFrame(table).repartition(3)
    return (
        docs.withColumns({name: lit("extra") for name in COLLIDING_COLUMNS})
        if add_colliding
        else docs
    )


def evaluate(spark: SparkSession, texts: list[str | None], expression: Column) -> list:
    """Evaluate an expression over the ``text`` column and return the values in input order."""
    result_df = make_documents(spark, list(enumerate(texts))).select(
        "doc_id", expression
    )
    return [
        value for _, value in sorted(collect_rows(result_df), key=lambda row: row[0])
    ]


def row_counts(rows) -> Counter:
    return Counter(collect_rows(rows))


def is_native_plan(df: DataFrame) -> bool:
    return not any(
        marker in get_physical_plan(df) for marker in ("Python", "Pandas", "Arrow")
    )


@cache
def sample(table: str = "documents", scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{sample_tables_dir(scale)}/{table}.parquet").to_pylist()


def tokenizer_file(name: str = "word_bpe_49k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file(name)))


def reference_token_ids(text: str | None, name: str = "word_bpe_49k.json") -> list[int]:
    """Encode the full text in a single tokenizer call and append the EOS token id."""
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 1]
