"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes all of ``docs``. The two classifiers are
trained on the labelled documents in ``sf_dir``. Filter stages return the retained rows with every
column unchanged, regardless of its name; empty input yields empty output. Texts are never
truncated, so a task needs up to 45 bytes of memory per character of the longest text.
"""

from pyspark.sql import DataFrame, SparkSession

from pingrid.execution import release_staged, stage
from pingrid.llm import packing, quality, queries, simhash, toxicity


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a low-quality probability above 0.5, including null and blank texts.

    A probability of exactly 0.5 keeps the document. Duplicate rows are all kept or all dropped.
    """
    return quality.drop_low_quality(docs, queries.quality_model(spark, sf_dir))


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more. Null and blank texts are not toxic.

    Duplicate rows are all kept or all dropped.
    """
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, by lowest id. Null and blank texts form one group."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashConfig(shingle_words=3, max_distance=2)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece with its ``ids`` and position in a sequence of up to 1,024 tokens.

    A null or empty text yields only a separator token. Duplicate rows are packed separately.
    """
    return packing.pack_pieces(queries.checksummed_pieces(docs)).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality", keep_quality),
    ("toxicity", keep_civil),
    ("near_duplicates", keep_one_copy),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging intermediate results as Parquet.

    Each staged copy of the corpus is deleted once the next is written, so at most two exist.
    """
    docs = queries.read_texts(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    for _, apply_filter in filter_stages:
        filtered_docs, _ = stage(apply_filter(spark, docs, sf_dir))
        release_staged(docs)
        docs = filtered_docs
    return final_stage(spark, docs, sf_dir)
