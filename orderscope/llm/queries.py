"""The operators of this package over a folder of tables, with default parameters.

Each takes (spark, tables folder) and reads whole tables.  Tokenisers come from
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.llm.language_model import encode_documents, score_documents, train_language_model
from orderscope.llm.mixing import draw_mix, mixed_amounts
from orderscope.llm.near_duplicates import near_duplicates
from orderscope.llm.packing import pack_documents
from orderscope.llm.repeated_spans import remove_repeated_spans
from orderscope.llm.rules import BASE_MEASURES, judge_quality
from orderscope.llm.search import search_documents
from orderscope.llm.secret_scan import PATTERNS, find_secrets, sample_strings, train_randomness
from orderscope.llm.token_counts import count_tokens
from orderscope.llm.token_shards import read_token_shards, write_token_shards
from orderscope.llm.tokens import read_tokenizer
from orderscope.llm.url_filter import built_in_labels, judge_urls, train_url_classifier
from orderscope.llm.whitening import fit_whitening, whiten
from orderscope.session import scratch_dir
from orderscope.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1


def default_tokenizer() -> str:
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each document, whether it fails the base limits, and whether it is kept."""
    judged = judge_quality(documents(spark, tables_dir))
    base = F.arrays_overlap("broken", F.array(*map(F.lit, BASE_MEASURES)))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select(
        "doc_id",
        *(F.col("measures")[c].alias(c) for c in counts),
        base.alias("base_failed"),
        (F.size("broken") == 0).alias("kept"),
        "broken",
    )


def token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as binary token shards and describes what they read back as."""
    folder = scratch_dir(spark, "token_shards")
    write_token_shards(documents(spark, tables_dir), folder, default_tokenizer(), END_ID)
    read = read_token_shards(spark, folder)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 2048."""
    return count_tokens(documents(spark, tables_dir), default_tokenizer(), limit=2048)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(documents(spark, tables_dir), default_tokenizer(), SEQUENCE_TOKENS, END_ID)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to allow each page, by rules for hosts and paths or else by the URL classifier."""
    return judge_urls(read_table(spark, tables_dir, "pages"), train_url_classifier(built_in_labels(spark)))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources, weighted 1, 2, 3 in turn, takes from each document."""
    return mixed_amounts(draw_mix(documents(spark, tables_dir)))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates(documents(spark, tables_dir))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text without the passages that an earlier document has."""
    return remove_repeated_spans(documents(spark, tables_dir)).select("doc_id", "text", "n_sentences", "n_removed")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches among all documents for every twentieth document as a query."""
    docs = documents(spark, tables_dir)
    queries = docs.where("doc_id % 20 = 0").select(F.col("doc_id").alias("query_id"), "text")
    return search_documents(docs, queries, k=10)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well a language model trained on all documents predicts each of them."""
    tokenizer = default_tokenizer()
    encoded = encode_documents(documents(spark, tables_dir), tokenizer)
    return score_documents(encoded, train_language_model(encoded, tokenizer))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in each document: how many of each known form, and where all of them are."""
    found = find_secrets(documents(spark, tables_dir), train_randomness(sample_strings(spark)))
    known = [kind for kind, *_ in PATTERNS]

    def of_kind(kind: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"] == kind)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in known),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(known))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 leading components of every usable embedding, scaled to variance one: a row for each."""
    vectors = read_table(spark, tables_dir, "embeddings")
    model = fit_whitening(vectors)
    count, error, shares = (0, 0.0, []) if model is None else (model.count, model.identity_error, model.variances / model.total_variance)
    share = F.get(F.array(*map(F.lit, map(float, shares))).cast("array<double>"), F.col("at"))
    return whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(count).cast("long").alias("n"),
        F.expr("try_cast(deviation as long)").alias("deviation"),
        "whitened",
        share.alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
