"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table
directory. All stages except the last preserve the input schema, including any extra columns.
Every stage returns an empty DataFrame for empty input, and long texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.llm.batches import use_small_batches
from tickertone.llm.exact_dedup import drop_exact_duplicates
from tickertone.llm.language import LanguageProfiles, filter_by_language
from tickertone.llm.mixing import mix_documents
from tickertone.llm.queries import (
    TRAINING_MIX,
    is_held_out,
    build_packing_layout,
    read_documents,
)
from tickertone.llm.relational import stored
from tickertone.llm.simhash import drop_near_duplicates


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the corpus.

    Language profiles are trained on the ``lang`` labels; rows with a null ``lang`` are still
    classified. Duplicate rows are either all kept or all dropped.
    """
    use_small_batches(spark)
    return filter_by_language(docs, LanguageProfiles.learn(docs.filter(~is_held_out())))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the largest id per group.

    Null text is treated as an empty string, and a null id sorts lowest.
    """
    use_small_batches(spark)
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster.

    Clusters are connected components of SimHashes within a Hamming distance of three. Texts
    without words form one cluster. Duplicate rows are either all kept or all dropped, and a null
    id sorts highest.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights, emitting each row up to three times with the same id.

    Texts without words are dropped. A null source is treated as its own source, and duplicate
    rows are counted separately.
    """
    return mix_documents(docs, TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the pieces of every row, including duplicates, into sequences of at most 4096 tokens.

    Null or empty text is encoded as a single EOS token, and null ids are preserved.
    """
    use_small_batches(spark)
    return build_packing_layout(docs)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing the output of each as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
