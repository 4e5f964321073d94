"""The operators applied to whole tables of a folder; each function takes (spark, folder)."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recenseo.llm.bpe_automaton import decode, encode
from recenseo.llm.chat_format import format_chats, read_chats
from recenseo.llm.decontamination import decontaminate
from recenseo.llm.exact_duplicates import exact_duplicates
from recenseo.llm.language_model import fit_language_model, score_texts
from recenseo.llm.near_duplicates import near_duplicates
from recenseo.llm.quality import fit_quality, score_quality
from recenseo.llm.sharding import shard_by_bytes
from recenseo.llm.tables import read_table
from recenseo.llm.token_counts import count_tokens
from recenseo.llm.toxicity import fit_toxicity, score_toxicity
from recenseo.llm.training import held_out, labelled_sample
from recenseo.llm.url_rules import UrlRule, judge_urls
from recenseo.llm.vector_codes import compress_vectors
from recenseo.llm.vocabulary import vocabulary_content

VOCABULARY = "byte_bpe_50k.json"
#: A document is toxic, or good, from this score on.
TOXIC_FROM, GOOD_FROM = 0.3, 0.3
#: Hosts and paths with a known verdict.
URL_RULES = [UrlRule("org/", "allow"), UrlRule("example.org/es/", "block"), UrlRule("example.org/en/1", "block"), UrlRule("com/fr/", "allow"), UrlRule("com/de/", "block")]


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of eight shards of near equal bytes; ``slot`` is its gapless place in the shard."""
    placed, _ = shard_by_bytes(read_table(spark, folder, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels that aren't held out."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(labelled_sample(docs, read_table(spark, folder, "labels"), "toxic", parts=4, part=2))
    return score_toxicity(docs, model).select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicates(read_table(spark, folder, "documents")).drop("text_key")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 512 tokens."""
    return count_tokens(read_table(spark, folder, "documents"), vocabulary_content(VOCABULARY), limit=512).drop("text_key")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items."""
    found = decontaminate(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), "contaminated")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the token ids of every document and of the text decoded from them."""
    vocabulary = vocabulary_content(VOCABULARY)
    coded = decode(encode(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary), vocabulary)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and whether it is the one that stays."""
    return exact_duplicates(read_table(spark, folder, "documents")).drop("text_key")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for the URL of every page."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and returns digests of what reads back from the ids and the loss mask."""
    vocabulary = vocabulary_content(VOCABULARY)
    chats = read_chats(format_chats(turns, vocabulary), vocabulary)
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole.cast("binary"), 256).alias("turns_sha256"), F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"), F.char_length("rendered").cast("long").alias("formatted_chars"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels that aren't held out."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality(labelled_sample(docs, read_table(spark, folder, "labels"), "quality", parts=5, part=0), docs)
    return score_quality(docs, model).select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document, by a model trained on those that aren't held out."""
    docs = read_table(spark, folder, "documents")
    model = fit_language_model(docs.where(~held_out("doc_id", 5, 1)))
    scored = score_texts(docs, model)
    return scored.select("doc_id", held_out("doc_id", 5, 1).alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every vector, and a digest of the codebooks that it refers to."""
    coded, books = compress_vectors(read_table(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return coded.select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
