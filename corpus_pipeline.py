"""Turn raw documents into packed training sequences: filter toxic text, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory that also contains the ``labels`` and
``benchmark`` tables. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.llm.corpus import read_corpus_table
from basketloom.llm.decontamination import with_contamination
from basketloom.llm.jaccard_join import drop_near_duplicates
from basketloom.llm.packing import pack_pieces
from basketloom.llm.queries import get_tokenizer_path
from basketloom.llm.spans import bytes_in_spans, remove_spans
from basketloom.llm.suffix_dedup import with_repeated_spans
from basketloom.llm.tokenizing import tokenize_documents
from basketloom.llm.toxicity import ToxicityModel
from basketloom.operators.partitions import ensure_parallelism
from basketloom.sources.folders import make_scratch_path

# 50 words at 4 bytes each (three letters and a space), so repeated passages longer than 50 words are detected.
MIN_REPEAT_BYTES = 200


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on this corpus and drop the documents it flags. Null and empty texts are not toxic."""
    model = ToxicityModel.train(docs, read_corpus_table(spark, sf_dir, "labels"))
    return _unnest_doc_columns(
        model.score(_nest_doc_columns(docs)).filter("predicted = 0")
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of exact or near duplicates. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeats of earlier passages and recompute ``n_chars``. Drop documents that consist only of repeats."""
    spans_df = with_repeated_spans(_nest_doc_columns(docs), MIN_REPEAT_BYTES)
    has_no_repeats = F.size("spans") == 0
    deduped_df = remove_spans(
        spans_df.filter(has_no_repeats | (bytes_in_spans() < F.octet_length("text")))
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(has_no_repeats, F.col("doc.n_chars")).otherwise(
            F.length("text")
        )
        deduped_df = deduped_df.withColumn(
            "doc", F.col("doc").withField("n_chars", n_chars)
        )
    return _unnest_doc_columns(deduped_df)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item. Null and empty texts never match."""
    flagged_df = with_contamination(
        _nest_doc_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _unnest_doc_columns(flagged_df.filter("not contaminated"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a 2048-token sequence."""
    return pack_pieces(tokenize_documents(docs, get_tokenizer_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_class),
    ("suffix_array_dedup", cut_repeats),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = ensure_parallelism(read_corpus_table(spark, sf_dir, "documents"))
    scratch_dir = make_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def _nest_doc_columns(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting the other columns in a ``doc`` struct so operators cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("doc")
    )


def _unnest_doc_columns(nested_df: DataFrame) -> DataFrame:
    return nested_df.select(
        F.col("doc").withField("text", F.col("text")).alias("doc")
    ).select("doc.*")
