"""Queries that run the operators on a directory of corpus tables stored as ``<name>.parquet``.

The tables are ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``. Token ids and
decoded texts are reported as digests, which makes runs cheap to compare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from pingrid.execution import repartition_if_small
from pingrid.llm import (
    bpe,
    packing,
    quality,
    resampling,
    sharding,
    simhash,
    toxicity,
    url_rules,
)
from pingrid.llm.collocations import mine_collocations
from pingrid.llm.embedding_dedup import group_near_duplicate_vectors
from pingrid.llm.fitting import sample_labelled_documents
from pingrid.llm.main_text import extract_main_text
from pingrid.llm.neighbours import find_nearest_neighbours
from pingrid.llm.revisits import resolve_revisits
from pingrid.llm.url_rules import ALLOW, BLOCK, ListedRule
from pingrid.llm.warc import parse_records, read_records
from pingrid.operators.skew import salted_join

URL_LIST = (
    ListedRule(ALLOW, "com", "/"),
    ListedRule(BLOCK, "example.com", "/en/"),
    ListedRule(ALLOW, "www.example.com", "/en/"),
    ListedRule(BLOCK, "net", "/es/"),
    ListedRule(BLOCK, "net", "/fr/"),
)

SHARDS = sharding.ShardTree.regular(regions=5, racks=2, shards=4)

# Hold out one third of the documents from toxicity model training.
IS_HELD_OUT = "crc32(binary(string(doc_id))) % 3 = 1"

# Grades from the two labels: 0 = low quality, 1 = good but toxic, 2 = good and non-toxic.
GRADE = "CASE WHEN quality = 0 THEN 0 WHEN quality = 1 THEN 2 - toxic END"

QUERY_STRIDE = 20


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def read_texts(spark: SparkSession, sf_dir: str, name: str = "documents") -> DataFrame:
    """Read the documents or pages table for expensive per-text processing.

    Each row group is read by a single task, so a small corpus with fewer files than cores is
    repartitioned first. Any other corpus keeps its input partitioning.
    """
    texts = read_table(spark, sf_dir, name)
    has_few_files = len(texts.inputFiles()) < spark.sparkContext.defaultParallelism
    return repartition_if_small(texts) if has_few_files else texts


def labelled_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return URLs with a ``blocked`` label from ``URL_LIST``, falling back to document labels.

    A page's path ends in its document id. Low-quality or toxic documents are blocked.
    """
    pages = url_rules.apply_listed_rules(
        read_table(spark, sf_dir, "pages").select("url"), URL_LIST
    )
    matched = pages.filter("rule IS NOT NULL").selectExpr(
        "url", f"verdict = '{BLOCK}' AS blocked"
    )
    unmatched = pages.filter("rule IS NULL").selectExpr(
        "url",
        "try_cast(regexp_extract(path, '/([0-9]++)[^/]*+/?$') AS bigint) AS doc_id",
    )
    labels = read_table(spark, sf_dir, "labels")
    blocked_flags = labels.selectExpr("doc_id", "quality = 0 OR toxic = 1 AS blocked")
    labelled = salted_join(
        unmatched.dropna(), blocked_flags, ["doc_id"], "inner", unique_right=True
    )
    return matched.union(labelled.select("url", "blocked"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_LIST``, falling back to rules mined from labelled URLs."""
    mined_rules = url_rules.mine_rules(labelled_urls(spark, sf_dir))
    classified = url_rules.classify_urls(
        read_table(spark, sf_dir, "pages"), mined_rules, URL_LIST
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "mined_rule")


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's matches (cosine similarity >= 0.95), duplicate group and keep flag."""
    return group_near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    encoded = bpe.encode_texts(read_texts(spark, sf_dir).select("doc_id", "text"))
    return bpe.decode_ids(encoded.drop("text")).select(
        "doc_id",
        bpe.count_token_ids("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(f"vec_id % {QUERY_STRIDE} = 0")
    )


def toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on ``labels.toxic``, excluding the held-out documents."""
    labels = read_table(spark, sf_dir, "labels").filter(f"NOT {IS_HELD_OUT}")
    sample = sample_labelled_documents(
        read_table(spark, sf_dir, "documents"), labels, "toxic"
    )
    return toxicity.fit_toxicity_model(toxicity.infer_spans(sample))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction, toxic spans and held-out flag."""
    documents = read_texts(spark, sf_dir)
    return toxicity.score_toxicity(documents, toxicity_model(spark, sf_dir)).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "toxicity AS score",
        f"int(toxicity >= {toxicity.TOXICITY_THRESHOLD}D) AS predicted",
        "toxic_spans",
    )


def quality_model(spark: SparkSession, sf_dir: str) -> quality.QualityModel:
    """Train a quality model on the grades derived from the labels."""
    grades = read_table(spark, sf_dir, "labels").selectExpr(
        "doc_id", f"{GRADE} AS grade"
    )
    sample = sample_labelled_documents(
        read_table(spark, sf_dir, "documents"), grades, "grade"
    )
    return quality.fit_quality_model(sample)


def quality_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's expected grade, ``P(grade >= 1)`` and selection flag."""
    graded = quality.grade_documents(
        read_texts(spark, sf_dir), quality_model(spark, sf_dir)
    )
    return graded.select("doc_id", "expected_grade", "tail_probability", "selected")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and its connected component at Hamming distance <= 2."""
    return simhash.group_near_duplicates(read_texts(spark, sf_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def checksummed_pieces(documents: DataFrame) -> DataFrame:
    """Split documents into pieces and add the CRC-32 of each piece's token ids."""
    return packing.split_documents(documents).withColumn("ids_crc32", crc32("ids"))


def packing_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's sequence and offset when packed into 1,024-token sequences."""
    pieces = checksummed_pieces(read_texts(spark, sf_dir))
    return packing.pack_pieces(pieces.drop("ids"))


def revisit_digests(spark: SparkSession, archive: str) -> DataFrame:
    """Return the outcome, merged headers and payload digest of each revisit in a WARC directory."""
    return resolve_revisits(parse_records(read_records(spark, archive))).selectExpr(
        "* EXCEPT (headers, payload)",
        r"array_join(transform(headers, h -> h.name || ': ' || h.value), '\n') AS headers",
        "bigint(octet_length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_sha256",
    )


def shard_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's placement across 40 shards, and its shard after adding one more."""
    doc_metadata = read_table(spark, sf_dir, "documents").selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 16L AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'key' AS law",
    )
    assigned = sharding.assign_slots(sharding.assign_shards(doc_metadata, SHARDS))
    grown_shard = SHARDS.grown().place(col("doc_id"))["shard"].alias("grown_shard")
    return assigned.select(
        *doc_metadata.columns, "shard", "slot", grown_shard, "region", "rack"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's main content as plain text, with its length."""
    pages = extract_main_text(read_texts(spark, sf_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def top_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language by association score."""
    return mine_collocations(read_texts(spark, sf_dir))


def importance_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's benchmark importance weight, and its rank if in the 10% sample."""
    documents = read_texts(spark, sf_dir)
    model = resampling.fit_importance_model(
        documents, read_table(spark, sf_dir, "benchmark")
    )
    weighted = resampling.add_importance_weights(
        documents.select("doc_id", "text"), model
    )
    return resampling.sample_documents(weighted.drop("text")).drop("n_words")
