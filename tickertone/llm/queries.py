"""Jobs that run the corpus operators on a folder of Parquet tables, mainly ``documents``."""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
)

from tickertone.llm.alignment import align_documents, count_links, with_link_support
from tickertone.llm.batches import use_small_batches
from tickertone.llm.exact_dedup import exact_duplicates
from tickertone.llm.language import LanguageProfiles
from tickertone.llm.lattice import PieceModel
from tickertone.llm.lexical_search import Bm25, search
from tickertone.llm.likelihood import score_documents
from tickertone.llm.mixing import Mix, plan_mix
from tickertone.llm.neighbours import nearest_neighbours
from tickertone.llm.packing import split_into_pieces, pack_pieces
from tickertone.llm.pseudonyms import FORMATS, pseudonymise
from tickertone.llm.relational import stored
from tickertone.llm.secret_scan import RULES, secret_spans
from tickertone.llm.simhash import find_near_duplicates
from tickertone.llm.token_store import read_token_store, write_token_store
from tickertone.llm.tokenizer_pair import TokenizerPair
from tickertone.llm.tokens import Encoder
from tickertone.llm.toxicity_training import learn_lexicon
from tickertone.runtime import new_folder, repartition_small_scan

TRAINING_MIX = Mix(weights=(1, 2, 3), budget=1.0, max_epochs=3)
SEQUENCE_TOKENS = 4096
BENCHMARK_RANKING = Bm25(k1_tenths=8, b_percent=75)
KEY_SETTING = "spark.tickertone.pseudonyms.secret"
_PUBLIC_TRIAL_KEY = "a public key for trial runs"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents, repartitioning a small table so that Python UDFs use all cores."""
    use_small_batches(spark)
    return repartition_small_scan(_table(spark, folder, "documents"), "doc_id")


def is_held_out(folds: int = 4) -> Column:
    """Return whether a document is in the fold held out from training for evaluation."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(2)


def embedding_neighbours(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Find the top ``k`` other rows by inner product for every id divisible by 20."""
    use_small_batches(spark)
    vectors = _table(spark, folder, "embeddings")
    return nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors, k)


def toxicity_scores(
    spark: SparkSession, folder: str, threshold: float = 0.3
) -> DataFrame:
    """Return each document's toxicity score and terms, using a lexicon trained on the labels."""
    docs = read_documents(spark, folder)
    labels = _table(spark, folder, "labels").filter(~is_held_out())
    scored = docs.select(
        "doc_id", learn_lexicon(docs, labels).score("text").alias("found")
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "found.score",
        (col("found.score") >= threshold).cast("int").alias("predicted"),
        array_join("found.terms", ",").alias("terms"),
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and the member to keep (the largest id)."""
    return exact_duplicates(read_documents(spark, folder))


def packed_layout(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Return the position of every document piece in the packed training sequences."""
    return build_packing_layout(read_documents(spark, folder), tokenizer)


def build_packing_layout(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pack ``docs``, replacing each piece's token ids with a checksum."""
    pieces = split_into_pieces(
        docs, Encoder(docs.sparkSession, tokenizer), SEQUENCE_TOKENS
    )
    pieces = pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    return pack_pieces(pieces, SEQUENCE_TOKENS)


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, using profiles trained without the held-out fold."""
    docs = read_documents(spark, folder)
    profiles = LanguageProfiles.learn(docs.filter(~is_held_out()))
    return docs.select("doc_id", profiles.identify("text").alias("found")).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("found.language").alias("lang_pred"),
        "found.score",
    )


def pseudonymised_documents(
    spark: SparkSession, folder: str, key: str | None = None
) -> DataFrame:
    """Pseudonymise the PII in each document and count the replacements by kind.

    Requires either ``key`` or the session setting ``spark.tickertone.pseudonyms.secret``.
    """
    key = key or spark.conf.get(KEY_SETTING, None)
    if not key:
        raise ValueError(f"Give a key, or set {KEY_SETTING}.")
    pseudonymised = pseudonymise("text", key).alias("new")
    kinds = col("new.kinds")
    counts = [_count_kind(kind, kinds) for kind in FORMATS]
    rewritten = _table(spark, folder, "documents").select("doc_id", pseudonymised)
    total = size(kinds).cast("long").alias("n_replaced")
    return rewritten.select("doc_id", "new.text", total, *counts)


def trial_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``pseudonymised_documents``; warn and use a public trial key if the session has none."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        warnings.warn(
            f"Anyone can reverse these pseudonyms. Set {KEY_SETTING}.", stacklevel=2
        )
    return pseudonymised_documents(spark, folder, key or _PUBLIC_TRIAL_KEY)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of rule matches."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    kinds = [rule.kind for rule in RULES]
    spans = col("found")
    rule_spans = F.filter(spans, lambda span: span.kind.isin(kinds))
    docs = _table(spark, folder, "documents")
    return docs.select("doc_id", secret_spans("text").alias("found")).select(
        "doc_id",
        *(_count_kind(kind, spans.kind) for kind in kinds),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def stored_token_ids(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read it back and summarise each document."""
    use_small_batches(spark)
    output = output or new_folder(spark, "token-store")
    write_token_store(
        _table(spark, folder, "documents"), output, Encoder(spark, tokenizer)
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return read_token_store(spark, output).select(
        "doc_id", "start", "n_tokens", checksum
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id among its near-duplicates."""
    groups = find_near_duplicates(
        read_documents(spark, folder), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, folder: str, mix: Mix = TRAINING_MIX) -> DataFrame:
    """Return each document's sampled word count, along with its source's size and target."""
    return plan_mix(_table(spark, folder, "documents"), mix).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def benchmark_matches(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` documents by BM25 score for each item in ``benchmark``."""
    items = _table(spark, folder, "benchmark")
    docs = read_documents(spark, folder)
    return search(items, docs, k, BENCHMARK_RANKING).withColumnRenamed(
        "query_id", "item_id"
    )


def likelihood_scores(
    spark: SparkSession, folder: str, vocabulary: str | None = None, rounds: int = 2
) -> DataFrame:
    """Return each document's log10 probability over all segmentations and a word-model baseline."""
    held_out = is_held_out(folds=7)
    model = PieceModel.from_file(vocabulary)
    scored = score_documents(read_documents(spark, folder), model, ~held_out, rounds)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def token_alignment(
    spark: SparkSession,
    folder: str,
    tokenizer_a: str | None = None,
    tokenizer_b: str | None = None,
) -> DataFrame:
    """Align the output of two tokenizers per document and report corpus support for its links."""
    pair = TokenizerPair(spark, tokenizer_a, tokenizer_b)
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    aligned = align_documents(read_documents(spark, folder), pair).withColumn(
        "groups", digest
    )
    count_columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return with_link_support(aligned, pair).selectExpr(
        "doc_id", *count_columns, "groups AS groups_sha256"
    )


def vocabulary_map(
    spark: SparkSession,
    folder: str,
    tokenizer_a: str | None = None,
    tokenizer_b: str | None = None,
) -> DataFrame:
    """Map each token id of one tokenizer to the other's ids linked to it in the most documents."""
    pair = TokenizerPair(spark, tokenizer_a, tokenizer_b)
    aligned = align_documents(read_documents(spark, folder), pair).drop("groups")
    counts = count_links(stored(aligned, "alignment", compression="zstd"), pair)
    return counts.filter("is_best").drop("is_best")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _count_kind(kind: str, kinds: Column) -> Column:
    return size(F.filter(kinds, lambda x: x == kind)).cast("long").alias(f"n_{kind}")


JOBS = {
    job.__name__: job
    for job in (
        language_predictions,
        exact_duplicate_groups,
        near_duplicate_groups,
        toxicity_scores,
        pseudonymised_documents,
        secret_findings,
        source_mix,
        packed_layout,
        stored_token_ids,
        embedding_neighbours,
        benchmark_matches,
        likelihood_scores,
        token_alignment,
        vocabulary_map,
    )
}
