"""From raw documents to token ids for training, in five stages.

Every stage takes what the one before it kept and returns documents with their columns;
the last returns token ids.  ``run`` writes each stage's result to the shared folder and
goes on from there, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from washboard.llm import mixing, pieces, repeats, simhash, toxicity
from washboard.llm.jobs import PIECE_MODEL, TOXIC_LEVEL
from washboard.llm.storage import stored
from washboard.sources.tables import read_table


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that a model fitted on the labelled ones finds toxic."""
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.drop_toxic(docs, model, TOXIC_LEVEL)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near-copies."""
    return simhash.drop_near_copies(docs, shingle_words=3, max_bits=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds too."""
    return repeats.drop_repeats(docs, min_words=50)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents once, several times or not at all, so that sources meet their target weights."""
    return mixing.mixed_documents(docs, weights=(5, 2, 1), share=1.5, most=2.0)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Turn texts into token ids, with the vocabulary in the folder that TOKENIZER_DIR names."""
    vocabulary = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    return docs.select("doc_id", "source", pieces.encode(F.col("text"), vocabulary).alias("ids"))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
