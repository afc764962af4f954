"""Run the corpus operators with production settings on a directory containing one ``<name>.parquet`` per table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.llm.chats import format_chats
from basketloom.llm.chunk_dedup import with_duplicate_chunks
from basketloom.llm.corpus import read_corpus_table, to_utf8
from basketloom.llm.decontamination import with_contamination
from basketloom.llm.embedding_dedup import with_embedding_clusters
from basketloom.llm.jaccard_join import with_near_duplicate_clusters
from basketloom.llm.language_id import LanguageProfiles
from basketloom.llm.packing import pack_pieces
from basketloom.llm.spans import bytes_in_spans, bytes_outside_spans, remove_spans
from basketloom.llm.suffix_dedup import with_repeated_spans
from basketloom.llm.tokenizing import tokenize_documents
from basketloom.llm.toxicity import ToxicityModel
from basketloom.llm.warc import build_page_index, read_archives, write_archives
from basketloom.operators.partitions import ensure_parallelism
from basketloom.sources.folders import make_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count, component and keep flag at a cosine similarity of 0.93 within its label."""
    clusters = with_embedding_clusters(read_corpus_table(spark, data_dir, "embeddings"))
    return clusters.select("vec_id", "n_links", "component_id", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained without the labels of the 20% holdout set."""
    docs = _read_repartitioned_documents(spark, data_dir)
    is_held_out = _in_fold(0, of=5)
    model = ToxicityModel.train(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping any that are a prefix of a longer conversation."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning each piece's position and a checksum of its token ids."""
    pieces = tokenize_documents(
        _read_repartitioned_documents(spark, data_dir), get_tokenizer_path()
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def chunk_deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of previously seen chunks from each document, and count the bytes and spans removed."""
    annotated = with_duplicate_chunks(read_corpus_table(spark, data_dir, "documents"))
    return remove_spans(
        annotated.select("doc_id", *_span_sizes(), "text", "spans")
    ).drop("spans")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in shared storage with deduplicated payloads, then read back and index them."""
    files = write_archives(
        read_corpus_table(spark, data_dir, "pages"),
        make_scratch_path(spark, "archives"),
    )
    return build_page_index(read_archives(files))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated substrings of at least 400 bytes, and hash the remaining bytes."""
    annotated = with_repeated_spans(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=400, keep_first=False
    )
    return annotated.select(
        "doc_id",
        *_span_sizes(),
        F.sha2(bytes_outside_spans(), 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's language with profiles trained without the 25% holdout set."""
    docs = _read_repartitioned_documents(spark, data_dir)
    is_held_out = _in_fold(2, of=4)
    predictions = LanguageProfiles.learn(docs.filter(~is_held_out)).identify(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster, link count and keep flag at a Jaccard similarity of 0.8 on five-word shingles."""
    clusters = with_near_duplicate_clusters(
        read_corpus_table(spark, data_dir, "documents")
    )
    return clusters.select("doc_id", "class_id", "n_links", "kept")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a 13-gram with a benchmark item (up to two words may differ) or quote a shorter one."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return with_contamination(docs, benchmark).select(
        "doc_id", "contaminated", "n_items", "first_item_id"
    )


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents, repartitioning a table of few files, for operators whose compute far outweighs the shuffle."""
    return ensure_parallelism(read_corpus_table(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


def _span_sizes() -> list[Column]:
    sizes = {
        "n_bytes": F.length(to_utf8()),
        "n_removed": bytes_in_spans(),
        "n_spans": F.size("spans"),
    }
    return [size.cast("long").alias(name) for name, size in sizes.items()]
