"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before it kept and the folder of the source tables. All but the last
return documents; ``run`` stores each step's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm import line_runs, packing, repeated_text, shingle_join, toxicity
from tarmac.llm.queries import tokenizer_file
from tarmac.llm.storage import read_table, stored

# Repeated passages of more than 50 words are to go. In running text these take 200 bytes
# at least, as words have three letters or more on average.
PASSAGE_BYTES = 200
PASSAGE_GRAM = 40


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents scored as toxic go; the score is learnt from the source's labels."""
    return toxicity.without_toxic(docs, read_table(spark, source_dir, "labels"))


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Later copies of repeated line runs are deleted from the texts."""
    return line_runs.without_repeated_lines(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of each class of near copies, one row with the least id stays."""
    return shingle_join.without_near_copies(docs)


def delete_repeated_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Passages of more than 50 words that occur more than once are deleted from the texts."""
    return repeated_text.without_repeated_text(docs, PASSAGE_BYTES, PASSAGE_GRAM)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents' tokens, packed into sequences."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", delete_repeated_lines),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_text", delete_repeated_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
