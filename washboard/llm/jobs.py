"""Corpus jobs ``name(spark, tables_dir)`` over the tables ``documents``, ``labels``,
``benchmark``, ``embeddings`` and ``pages``, each with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from washboard.llm import alignment, backoff, leaks, merkle, mixing, neighbours, pieces, quality, repeats, simhash, toxicity, warc
from washboard.llm.labelled import held_out
from washboard.session import work_dir
from washboard.sources.tables import read_table

TOXIC_LEVEL = 0.7
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-copy group of every document, by SimHash of three-word shingles within two bits."""
    groups = simhash.near_copy_groups(documents(spark, tables_dir), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, from a model fitted on two thirds of the labels."""
    docs = documents(spark, tables_dir)
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    return (toxicity.score_documents(docs, model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= TOXIC_LEVEL).cast("int").alias("predicted"), "spans"))


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, from a model fitted on two thirds of the labels."""
    docs = documents(spark, tables_dir)
    model = quality.train(docs, read_table(spark, tables_dir, "labels"))
    return (quality.score_documents(docs, model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def encoded_documents(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Every document's SentencePiece ids, and whether they decode to the very same text.

    ``model_path`` defaults to the 32k vocabulary in the folder that TOKENIZER_DIR names.
    """
    vocabulary = pieces.load_pieces(model_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    coded = documents(spark, tables_dir).select("doc_id", "text", pieces.encode(F.col("text"), vocabulary).alias("ids"))
    return coded.select("doc_id", F.size("ids").alias("n_pieces"), "ids",
                        (pieces.decode(F.col("ids"), vocabulary) == F.coalesce("text", F.lit(""))).alias("restored"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product over the whole table."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives and report what the archives hold of each.

    A revisit has no payload of its own; size and digest are those of the response it refers to.
    """
    path = work_dir(spark, "archives")
    warc.write_captures(read_table(spark, tables_dir, "pages"), path)
    captures = (warc.assemble_captures(warc.read_records(spark, path, with_payload=False)).where("main is not null")
                .select("capture_id", F.col("metadata")[0]["fields"]["page-id"].cast("bigint").alias("page_id"), "main.*"))
    held = captures.where("type = 'response'").select(
        F.col("capture_id").alias("refers_to"), F.col("page_id").alias("held_by"),
        F.col("payload_bytes").alias("held_bytes"), F.col("payload_digest").alias("held_digest"))
    return (captures.join(held, "refers_to", "left")
            .select("page_id", F.coalesce("held_bytes", "payload_bytes").alias("payload_bytes"),
                    F.coalesce("held_digest", "payload_digest").alias("payload_digest"),
                    F.col("type").alias("record_type"), F.col("held_by").alias("refers_to")))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from each document, and where they stand."""
    planned = mixing.mix(documents(spark, tables_dir), weights=(5, 2, 1), share=1.5, most=2.0)
    return mixing.words_taken(*planned).select("doc_id", "size", "source_size", "target", "taken", "source",
                                               "first_slot", "last_slot")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's Merkle fingerprint, held against an edited copy and the next document."""
    trees = merkle.edited_documents(documents(spark, tables_dir)).select(
        "*", F.sha2("edited", 256).alias("edited_sha256"), merkle.fingerprint(F.col("edited")).alias("edited_fingerprint"))
    near = lambda other: merkle.likeness(F.col("fingerprint"), F.col(other))
    return trees.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                        near("edited_fingerprint").alias("near_edited"), near("next_fingerprint").alias("near_next"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log-probability by a word-pair model of six sevenths of the corpus."""
    return backoff.score_documents(documents(spark, tables_dir))


def cut_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without runs of 50 words that an earlier one holds too."""
    found = repeats.repeated_passages(documents(spark, tables_dir), min_words=50)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "spans")


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizers_dir: str | None = None) -> DataFrame:
    """How the tokens of the byte-level vocabulary and of the SentencePiece one line up in every document.

    ``tokenizers_dir`` holds both files and defaults to the folder that TOKENIZER_DIR names.
    """
    folder = tokenizers_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_VOCABULARY), encoding="utf-8") as a, open(os.path.join(folder, PIECE_MODEL), "rb") as b:
        return alignment.aligned_documents(documents(spark, tables_dir), a.read(), b.read())


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items stand in every document, in runs of ten words, and how many words they cover."""
    found = leaks.find_passages(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"), window_words=10)
    ids = F.array_join(F.sort_array(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", leaks.words_hit(F.col("hits")).alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
