"""From raw documents to packed training sequences.

Each stage takes all documents that the one before left and is written to the
shared folder before the next one starts, so a stopped run loses one stage at most:

1. quality rules drop documents outside the limits;
2. of each group of near-duplicates one document stays;
3. passages that an earlier document has are cut out;
4. the sources are mixed to their target weights;
5. the documents are packed into sequences of 4096 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderscope.llm.documents import stored
from orderscope.llm.mixing import mixed_documents
from orderscope.llm.near_duplicates import one_of_each_group
from orderscope.llm.packing import pack_documents
from orderscope.llm.queries import END_ID, SEQUENCE_TOKENS, default_tokenizer, documents
from orderscope.llm.repeated_spans import without_repeats
from orderscope.llm.rules import judge_quality

# Long blocks keep most documents in one piece.
MIX_BLOCK_WORDS = 512


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return judge_quality(docs).where("size(broken) = 0").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed_documents(docs, block_words=MIX_BLOCK_WORDS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, default_tokenizer(), SEQUENCE_TOKENS, END_ID)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables; returns the packed pieces."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
