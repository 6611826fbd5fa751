"""One function ``(spark, tables_folder) -> DataFrame`` per operator, over a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiscope.config import new_run_dir
from sentiscope.llm.alignment import align_tokens, with_link_counts
from sentiscope.llm.decontamination import find_benchmark_items
from sentiscope.llm.language import fit_language_model, identify_languages
from sentiscope.llm.line_dedup import drop_repeated_lines
from sentiscope.llm.main_text import extract_main_text
from sentiscope.llm.near_duplicates import near_duplicates
from sentiscope.llm.neighbours import nearest_neighbours
from sentiscope.llm.packing import pack, token_pieces
from sentiscope.llm.quality import fit_quality_model, score_quality
from sentiscope.llm.simhash import simhash_groups
from sentiscope.llm.stages import sampled
from sentiscope.llm.token_files import read_token_files, write_token_files
from sentiscope.llm.tokens import read_definition
from sentiscope.llm.toxicity import fit_toxicity_model, score_toxicity
from sentiscope.llm.vector_codes import compress_vectors
from sentiscope.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 1024 tokens."""
    definition = read_definition(tokenizer_file("byte_bpe_50k.json"))
    return pack(token_pieces(read_table(spark, tables, "documents"), definition, end_id=2, checksums=True))


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Line counts and a digest of every document after lines of other documents are dropped."""
    kept = drop_repeated_lines(read_table(spark, tables, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents, over shingles of four words."""
    return near_duplicates(read_table(spark, tables, "documents"), size=4).drop("class_id")


def _fold(folds: int):
    """A document's fold, from its id alone, so that copies of the job hold out the same rows."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, by a model that never saw the documents of fold 2 of 4."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    model = fit_language_model(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def _labelled(spark: SparkSession, tables: str, most: int, condition: str = "true") -> DataFrame:
    """Texts with their labels, without the held-out fold 1 of 3: a sample of about ``most`` at most.

    The sample is drawn from the labels, so only its texts are read and none are shuffled.
    """
    labels = read_table(spark, tables, "labels").where(_fold(3) != 1).where(condition).select("doc_id", "quality", "toxic")
    return read_table(spark, tables, "documents").select("doc_id", "text").join(F.broadcast(sampled(labels, most)), "doc_id")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for every document, learnt from confirmed toxic and unlabelled texts."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    prior = read_table(spark, tables, "labels").where(_fold(3) != 1).agg(F.avg("toxic")).first()[0] or 0.01
    toxic = _labelled(spark, tables, 20_000, "toxic = 1")
    model = fit_toxicity_model(toxic, docs, prior=min(max(prior, 0.001), 0.999))
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones outside fold 1 of 3."""
    model = fit_quality_model(_labelled(spark, tables, 50_000, "quality is not null"))
    scored = score_quality(read_table(spark, tables, "documents").select("doc_id", "text"), model)
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_items_in_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its place."""
    return find_benchmark_items(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def page_main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The article of every web page."""
    return extract_main_text(read_table(spark, tables, "pages")).select("page_id", "url", "text", "n_chars")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, tables, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def simhash_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprints and groups of all documents, over shingles of four words."""
    return simhash_groups(read_table(spark, tables, "documents"), size=4)


def embedding_codes(spark: SparkSession, tables: str) -> DataFrame:
    """A code of 16 parts for every embedding, and how far it is from the embedding."""
    return compress_vectors(read_table(spark, tables, "embeddings"))


def aligned_document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    definition = read_definition(tokenizer_file("byte_bpe_50k.json"))
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    aligned = with_link_counts(align_tokens(read_table(spark, tables, "documents"), definition, model, checksums=True))
    first = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return aligned.select(*first, "n_overlaps", "n_shared")


def token_files_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place and digest in token files, read back after writing them."""
    definition = read_definition(tokenizer_file("word_bpe_49k.json"))
    folder = new_run_dir(spark, "tokens")
    files = write_token_files(read_table(spark, tables, "documents"), definition, 1, folder)
    return read_token_files(spark, files, checksums=True)
