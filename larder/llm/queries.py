"""Corpus jobs: each applies one operator to the tables of a folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.bpe_codec import round_trip
from larder.llm.centroid_clusters import cluster_vectors
from larder.llm.common import scratch_folder, table
from larder.llm.decontaminate import contamination_report
from larder.llm.filter_audit import audit_filters, judge_documents
from larder.llm.id_files import read_id_files, write_id_files
from larder.llm.passage_dedup import remove_known_passages
from larder.llm.piece_counts import piece_count
from larder.llm.secret_scan import secret_spans
from larder.llm.simhash import near_duplicate_groups
from larder.llm.suffix_dedup import remove_repeats
from larder.llm.tokenizer_files import vocabulary_file
from larder.llm.toxicity import ExampleIndex, toxicity, train_toxicity
from larder.llm.url_filter import Rule, matching_rule, url_host, url_path, url_terms, vocabulary_verdict
from larder.llm.vector_search import top_inner_products


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest id of its near-duplicate group."""
    groups = near_duplicate_groups(table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its words, the words that lie in benchmark passages, and the items found."""
    report = contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"), window_words=10)
    return report.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its secrets: counts per fixed pattern, their spans' digest, and all spans."""
    found = table(spark, folder, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    base = F.filter("found", lambda x: x["kind"] != "named")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
        count("named").alias("n_named"),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to byte-level BPE ids and decoded again, as digests."""
    path = vocabulary_file("byte_bpe_50k.json")
    coded = table(spark, folder, "documents").select("doc_id", round_trip(F.col("text"), path).alias("coded"))
    return coded.select(
        "doc_id",
        (F.length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def word_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of greedy longest-match word pieces."""
    path = vocabulary_file("byte_bpe_50k.json")
    return table(spark, folder, "documents").select("doc_id", piece_count(F.col("text"), path).alias("n_pieces"))


#: Site rules: part of the crawl policy, judged before the vocabulary.
SITE_RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with its host and path, the site rule that decides, and the verdict."""
    pages = table(spark, folder, "pages").select(
        "page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
    )
    judged = pages.select(
        "*",
        matching_rule(F.col("host"), F.col("path"), SITE_RULES).alias("site"),
        url_terms(F.col("url")).alias("terms"),
    )
    return judged.select(
        "page_id",
        "host",
        "path",
        F.col("site.rule").alias("rule"),
        F.coalesce("site.verdict", vocabulary_verdict(F.col("terms"))).alias("verdict"),
        F.col("terms.strict").alias("strict_terms"),
        F.col("terms.soft").alias("soft_terms"),
    )


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum in the token-id files written from the corpus."""
    path = scratch_folder(spark, "id-files")
    write_id_files(table(spark, folder, "documents"), path, vocabulary_file("byte_bpe_50k.json"), end_id=0)
    return read_id_files(spark, path).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products for every vector whose id is divisible by 50."""
    found = top_inner_products(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_model(spark: SparkSession, folder: str) -> ExampleIndex:
    """The toxicity index, trained without the held-out labels."""
    labels = table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return train_toxicity(table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its toxicity score, the decision at 0.5 and the nearest labelled examples."""
    judged = table(spark, folder, "documents").select(
        "doc_id", toxicity(F.col("text"), toxicity_model(spark, folder)).alias("judged")
    )
    return judged.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("judged.score").alias("score"),
        (F.col("judged.score") >= 0.5).cast("int").alias("predicted"),
        F.col("judged.neighbours").alias("neighbours"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the bytes lost to strings of 200 bytes that occur again, and a digest of the rest."""
    return remove_repeats(table(spark, folder, "documents"), length=200).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove at every step of every order, per source."""
    return audit_filters(judge_documents(table(spark, folder, "documents"), table(spark, folder, "labels")), "ABCDE")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector with its cluster, its distance to the centroid, and how tight the clusters are."""
    found = cluster_vectors(table(spark, folder, "embeddings"), k=16, rounds=3, dims=64, scale=64.0, seed=1)
    return found.select(
        F.col("id").alias("vec_id"),
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )


def known_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words lost to passages of 13 words that an earlier one holds, and a digest of the rest."""
    return remove_known_passages(table(spark, folder, "documents"), length=13).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
