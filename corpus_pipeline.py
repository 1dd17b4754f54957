"""Turns raw documents into packed training sequences, in four stages.

Each stage takes the rows that the stage before kept. Its result is written to
the session's shared checkpoint folder and read again, so a lost machine never
costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchboard.llm import best_fit, curriculum, jaccard_join, language_kernel
from searchboard.plans.tables import table_path
from searchboard.session import run_folder


def keep_identified(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop null texts and those that have no letter, and fill in the language of the others where it is null.

    Text in a language that no label names is kept, whatever its score.
    """
    languages, weights = language_kernel.fitted(documents)
    own = {name: f"own {name}" for name in ("lang_pred", "score") if name in documents.columns}
    found = language_kernel.identified(documents.withColumnsRenamed(own), languages, weights)
    kept = found.where(found["lang_pred"] != language_kernel.UNKNOWN) if languages else found.where(found["text"].rlike(r"\p{L}"))
    if languages:
        kept = kept.withColumn("lang", F.coalesce("lang", "lang_pred"))
    return kept.select(*(F.col(f"`{own.get(name, name)}`").alias(name) for name in documents.columns))


def keep_one_of_each(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return jaccard_join.without_near_duplicates(documents)


def mix_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents so that each source meets its target weight, in training order."""
    return curriculum.mixed_documents(documents)


def pack_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Place the mix in sequences of equal length, numbered in training order."""
    return best_fit.packed(documents, in_order=True)


STAGES = [
    ("language identification", keep_identified),
    ("near duplicates", keep_one_of_each),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    rows = spark.read.parquet(table_path(folder, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = run_folder(spark, f"corpus-stage-{number}")
        stage(spark, rows, folder).write.parquet(path)
        rows = spark.read.parquet(path)
    return rows
