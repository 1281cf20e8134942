"""Turn raw documents into a training mix, stage by stage.

Each stage takes the documents that the one before kept and returns the same columns.  Between
stages the documents are written to the cluster's shared work folder and read again,
so a failure never repeats a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.corpus import read_table, stored
from podium.llm.decontamination import contamination
from podium.llm.language import UNDETERMINED, identify, learn_prototypes
from podium.llm.lines import drop_repeated_lines
from podium.llm.mixing import mix
from podium.llm.near_duplicates import near_duplicates

#: From this score on, a language other than the declared one counts as a contradiction.
CERTAIN_SCORE = 0.5


def identify_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without a recognisable language, or clearly in another than declared.

    Prototypes are learned from the documents themselves.  Null and empty texts go; a document
    without a declared ``lang`` stays if any language is recognised.
    """
    found = identify(docs, learn_prototypes(docs), row=F.struct("*"))
    declared = F.col("row.lang")
    contradicts = ((F.col("score") >= CERTAIN_SCORE) & declared.isNotNull()
                   & (F.col("lang_pred") != declared))
    return found.where((F.col("lang_pred") != UNDETERMINED) & ~contradicts).select("row.*")


def drop_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Delete passages of whole lines that an earlier document has.

    A document of which no word is left goes; ``n_chars`` follows the text where lines were
    deleted.  Documents that share nothing stay as they are, empty ones too.
    """
    found = drop_repeated_lines(docs)
    changed = F.size("removed") > 0
    columns = {name: F.col(f"row.`{name}`") for name in docs.columns}
    columns["text"] = F.col("text")
    if "n_chars" in columns:
        columns["n_chars"] = F.when(changed, F.char_length("text")).otherwise(
            columns["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return found.where(~changed | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(
        *[column.alias(name) for name, column in columns.items()])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document of the smallest id from each group of near duplicates.

    Rows that repeat an id stay or go together, and rows without an id stay.
    """
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id").distinct(),
                     "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages cover at least one word in 20.

    Rows that repeat an id stay or go together, and rows without an id stay.
    """
    found = contamination(docs, read_table(spark, source_dir, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id").distinct(),
                     "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mix the sources to their target weights: a row per copy taken, in the order of ``served_at``."""
    return mix(docs)


STAGES = [
    ("language identification", identify_languages),
    ("line dedup", drop_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a source folder; returns the mixed documents."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
