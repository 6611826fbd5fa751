"""From raw documents to packed training sequences, in five stages.

Each stage is a function ``(spark, docs, tables_folder) -> DataFrame``. Its result is written as
Parquet and read back as the next stage's ``docs``. All but the last return the columns of
``documents``; ``n_chars`` always counts the code points of ``text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiscope.llm.decontamination import without_benchmark_items
from sentiscope.llm.language import fit_language_model, identify_languages
from sentiscope.llm.line_dedup import drop_repeated_lines
from sentiscope.llm.near_duplicates import near_duplicates
from sentiscope.llm.packing import pack, token_pieces
from sentiscope.llm.queries import tokenizer_file
from sentiscope.llm.stages import stored, without_ids
from sentiscope.llm.tokens import read_definition
from sentiscope.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep texts mostly in one language: those without letters go, and those of which no
    language has half of the letters.

    Languages are learnt from the documents' own labels. Without any, every text with letters stays.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model)
    return found.where("lang_pred != 'und' and score >= 0.5").select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop lines that an earlier document has; documents left without any text go."""
    kept = drop_repeated_lines(docs)
    kept = kept.where(~((F.col("n_dropped") > 0) & (F.trim(F.translate("text", "\n\r\t", "   ")) == "")))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_ids(docs, near_duplicates(docs).where("not kept"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return without_benchmark_items(docs, read_table(spark, tables, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Which tokens of which document stand where in sequences of 1024 tokens."""
    definition = read_definition(tokenizer_file("byte_bpe_50k.json"))
    return pack(token_pieces(docs, definition, end_id=2, checksums=True).drop("ids_crc32"))


STAGES = [
    ("language", known_language),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table ``documents`` of the folder ``tables``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), f"corpus-{name}")
    return docs
