"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the documents that its predecessor kept and returns those it keeps itself, with
the same columns; the last one returns what the token files hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbeat.llm.common import id_fold, stored
from reelbeat.llm.decontamination import match_questions
from reelbeat.llm.encoding import store_tokens
from reelbeat.llm.mixing import mix_documents
from reelbeat.llm.setjoin import near_duplicate_groups
from reelbeat.llm.toxicity import fit_toxicity, keep_clean
from reelbeat.tables import load


# The order in which rows were written to the files that a stage reads.
FILE_ORDER = ("_metadata.file_name", "_metadata.row_index")


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` but for the given ``doc_id`` values, whose stored size decides how they are joined."""
    gone = stored(ids.select(F.col("doc_id").alias("gone_id")).distinct(), "gone")
    return docs.join(gone, docs["doc_id"] == gone["gone_id"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a model learned from the labelled ones does not reject."""
    return keep_clean(docs, fit_toxicity(docs, load(spark, sf_dir, "labels").where(id_fold("doc_id", 4) != 2)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return _without(docs, near_duplicate_groups(docs).where("component_id != doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark question."""
    return _without(docs, match_questions(docs, load(spark, sf_dir, "benchmark")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source up to its target; some come more than once."""
    return mix_documents(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files in the order of the mixed files and list their documents."""
    return store_tokens(docs, order=FILE_ORDER)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; each result is written before the next one starts."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
