"""From raw documents to encoded training text, in five steps that each work on what the one before kept.

1. drop documents that a model of trusted text finds unlikely;
2. keep one document of each group of near copies;
3. replace passwords, tokens and keys;
4. repeat and thin out sources to their target weights;
5. encode the texts to token ids, and decode them again as a check on what was lost.

Every step takes ``(spark, docs, folder)`` and returns a DataFrame; all but the last return the
columns of ``docs``. Each result is stored before the next step reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.bpe_encoding import encode_and_decode
from shopledger.llm.mixing import mix_sources
from shopledger.llm.perplexity import judge_perplexity, trusted_documents
from shopledger.llm.secrets import redact_secrets
from shopledger.llm.similar_texts import similar_groups
from shopledger.llm.texts import read_table
from shopledger.session import fresh_location


def drop_unlikely(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the perplexity classifier keeps; null, empty and blank ones go. Rows that
    repeat a doc_id stay if one of them is kept."""
    kept = judge_perplexity(docs, trusted_documents(spark, folder)).where("kept")
    return docs.join(kept.select("doc_id").distinct(), "doc_id", "left_semi").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies. Texts without words
    are no copies of each other; rows that repeat a kept doc_id stay with it."""
    kept = similar_groups(docs).where("doc_id = component_id")
    return docs.join(kept.select("doc_id").distinct(), "doc_id", "left_semi").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, secrets replaced by a mark and ``n_chars`` brought up to date."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else clean


def weigh_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix: documents appear as often as their source's weight asks for."""
    return mix_sources(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, lang, source, ids (4 bytes each), the decoded text and the number of tokens of every row."""
    encoded = encode_and_decode(docs, keep=("doc_id", "lang", "source"))
    return encoded.withColumn("n_tokens", F.expr("cast(octet_length(ids) div 4 as bigint)"))


STAGES = [
    ("quality classifier", drop_unlikely),
    ("near duplicates", drop_near_copies),
    ("secrets", hide_secrets),
    ("source mix", weigh_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all steps to the documents in ``sf_dir``, storing each result in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        place = fresh_location(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(place)
        docs = spark.read.parquet(place)
    return docs
