"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)``: what the stage before it kept, and the folder with the tables
``labels`` and ``benchmark``. All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm.decontamination import remove_contaminated
from tickerpulse.llm.near_duplicates import drop_near_duplicates
from tickerpulse.llm.packing import cut_documents, pack_pieces
from tickerpulse.llm.substrings import COUNTS, remove_copied_passages
from tickerpulse.llm.tables import free_name, written
from tickerpulse.llm.toxicity import labelled_texts, score_toxicity
from tickerpulse.sources.tables import read_table


def own_columns(step: Callable[[DataFrame], DataFrame], docs: DataFrame, added: tuple[str, ...]) -> DataFrame:
    """The columns of ``docs`` after ``step``, with their own values where ``step`` adds a column of the same name."""
    aside = {c: free_name(docs, f"own_{c.lower()}") for c in docs.columns if c.lower() in added}
    return step(docs.withColumnsRenamed(aside)).select(*[F.col(aside.get(c, c)).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones doesn't call toxic."""
    labelled = labelled_texts(docs, read_table(spark, sf_dir, "labels"))
    return own_columns(lambda d: score_toxicity(d, labelled).where("predicted = 0"), docs, ("score", "predicted"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs).select(*docs.columns)


def cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that an earlier one has.

    Documents of which nothing is left go; ``n_chars``, where there is one, follows the text.
    """
    def cut(docs: DataFrame) -> DataFrame:
        out = remove_copied_passages(docs).where("n_removed = 0 or n_removed < n_words")
        if "n_chars" in docs.columns:
            kind = docs.schema["n_chars"].dataType
            out = out.selectExpr("* except (n_chars)", f"cast(if(n_removed > 0, length(text), n_chars) as {kind.simpleString()}) n_chars")
        return out

    return own_columns(cut, docs, COUNTS)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, placed in sequences of 1,024."""
    return pack_pieces(cut_documents(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("copied passages", cut_passages),
    ("benchmark", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
