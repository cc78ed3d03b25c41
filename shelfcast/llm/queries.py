"""Ready-to-run jobs over the tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .ann import build_index, search_index
from .bpe import decode_tokens, encode_texts
from .decontamination import find_contamination
from .html_extraction import extract_text
from .language import identify_language, learn_profiles
from .line_dedup import remove_repeated_lines
from .manifest import build_manifest, folded_root, leaf_digest, witness_digest
from .packing import pack
from .secrets import find_secrets
from .sharding import shard_rows
from .simhash import near_duplicates
from .suffix_dedup import remove_repeated_bytes


def _hex(column: str):
    return F.lower(F.lpad(F.hex(column), 16, "0"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document.

    Profiles are learned from labelled documents outside the held-out quarter, so
    accuracy can be measured on rows that taught nothing.
    """
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    profiles = learn_profiles(docs.where(~held_out).select("text", "lang"))
    return (identify_language(docs, profiles, keep=["doc_id"])
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and the group of near copies it belongs to."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", _hex("simhash").alias("fingerprint"), "component_id")


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents with the later copies of repeated passages cut out."""
    return (remove_repeated_lines(read_table(spark, root, "documents"))
            .select("doc_id", "n_lines_removed", F.length("text").cast("long").alias("n_chars"), "text"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats phrases of the benchmark, and of which items."""
    found = find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), keep=["doc_id"])
    n_hit = F.aggregate("word_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every tokenised document lies in the training sequences."""
    return pack(read_table(spark, root, "documents"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Forty shards of near equal bytes: each document's shard and place in it."""
    docs = read_table(spark, root, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = shard_rows(rows, 40, "size", ["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("place").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def documents_with_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where credentials stand in each document: pattern matches, and high-entropy strings besides."""
    found = find_secrets(read_table(spark, root, "documents"), keep=["doc_id"])

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(listed("base_spans"), 256).alias("base_sha256"),
                        listed("secret_spans").alias("spans"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The twenty nearest other vectors of every twentieth vector, by inner product."""
    vectors = read_table(spark, root, "embeddings")
    found = search_index(build_index(vectors), vectors.where("vec_id % 20 = 0"), 20)
    return found.select("query_id", "rank", "vec_id", "score")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page, without the furniture around it."""
    found = extract_text(read_table(spark, root, "pages"), keep=["page_id", "url"])
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def documents_without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that also stand elsewhere."""
    found = remove_repeated_bytes(read_table(spark, root, "documents"), keep=["doc_id"])
    n_removed = F.aggregate("removed_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", (n_removed + F.octet_length("kept_bytes")).alias("n_bytes"), n_removed.alias("n_removed"),
                        F.size("removed_spans").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))


def tokenised_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many tokens each document has, with digests of the tokens and of the text they decode to."""
    coded = decode_tokens(encode_texts(read_table(spark, root, "documents"), keep=["doc_id"]))
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


DOCUMENT = ["doc_id", "source", "lang", "n_chars", "text"]


def checked_documents(docs: DataFrame, received_text: str) -> DataFrame:
    """Every document's place in the manifest, and whether its copy with ``received_text`` is unchanged."""
    docs = docs.withColumn("received_leaf", leaf_digest(*DOCUMENT[:-1], received_text))
    found = build_manifest(docs, DOCUMENT, keep=("doc_id", "received_leaf"))
    found = found.withColumn("folded_root", folded_root("received_leaf"))
    return found.select("doc_id", "leaf", "subroot", "root", witness_digest().alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))
