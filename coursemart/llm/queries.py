"""Queries that run each operator over a full corpus.

A corpus is a folder with `documents`, `pages`, `labels` and `benchmark`, each as `<table>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.llm.cross_entropy import cross_entropy_difference
from coursemart.llm.decontamination import find_contamination
from coursemart.llm.main_text import extract_main_text
from coursemart.llm.quality import apply_quality_rules
from coursemart.llm.simhash import find_near_duplicate_groups
from coursemart.llm.substrings import remove_repeated_passages
from coursemart.llm.subwords import encode_subwords, load_model
from coursemart.llm.toxicity import score_toxicity
from coursemart.llm.toxicity_training import fit_toxicity
from coursemart.llm.urls import (
    ALLOW,
    BLOCK,
    SITE,
    apply_url_rules,
    pattern_rules,
    site_rules,
)
from coursemart.llm.warc import normalise_archives, read_pages, write_archives
from coursemart.llm.words import WHITE_SPACE
from coursemart.operators.frames import literal_frame
from coursemart.sources.scratch import scratch_folder

TOXICITY_THRESHOLD = 0.5

# Per-site crawl policy as (host, path, verdict).
SITE_POLICY = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]

# Applied when no site rule matches: gambling, adult content, pharma, spam, ads and non-prose pages.
BLOCKED_PATTERNS = [
    *("^casino^", "^bets^", "^betting^", "^poker^"),
    *("^adult^", "^porn^", "^xxx^"),
    *("^cheap^pills^", "^viagra^"),
    *("^spam^", "^link^farm^"),
    *("||ads^", "||adserver^", "||tracker.*/pixel^"),
    *("/wp-login.php^", "/cart^", "/checkout^", "^sessionid=", ".exe|"),
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set, whose labels must not be trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, folder, "labels").filter(~held_out())


def tokenized_documents(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Tokenize each document with SentencePiece and check whether the text round-trips."""
    docs = read_table(spark, source, "documents")
    encoded = encode_subwords(docs, load_model(model), verify=True)
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def page_main_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each page, dropping navigation, ads, comments and markup."""
    texts = extract_main_text(read_table(spark, source, "pages"))
    return texts.select(
        "page_id", "url", "text", "n_chars", F.size("blocks").alias("n_blocks")
    )


def simhash_components(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, source, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's benchmark overlap and a digest of the matched item ids."""
    docs, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", item_ids), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text statistics, boilerplate share and quality filter result."""
    return apply_quality_rules(read_table(spark, source, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "boilerplate_share"),
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Count the words each document duplicates from earlier ones and hash the remaining text."""
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " ")
    )
    deduplicated = remove_repeated_passages(read_table(spark, source, "documents"))
    digest = F.sha2(normalised_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity probability and a summary of its toxic passages."""
    docs = read_table(spark, source, "documents")
    scored = score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, source))
    )
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("toxic_passages").alias("n_passages"),
        F.array_min("toxic_passages.p_value").alias("least_p_value"),
    )


def archived_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all pages to indexed WARC files in `target` and read back their record metadata."""
    staging_dir = scratch_folder(spark, "gzip-streams")
    target = target or scratch_folder(spark, "warc")
    write_archives(read_table(spark, source, "pages"), staging_dir)
    if (
        corrupt_archive := normalise_archives(spark, staging_dir, target)
        .dropna(subset="fault")
        .first()
    ):
        raise OSError(f"{corrupt_archive.source}: {corrupt_archive.fault}")
    size = F.length("payload").cast("long")
    digest = F.sha2("payload", 256)
    pages = read_pages(spark, target, payload_bytes=size, payload_digest=digest)
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def cross_entropy_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document against those labelled high quality; lower means more similar."""
    high_quality_labels = read_training_labels(spark, source).filter("quality = 1")
    scores = cross_entropy_difference(
        read_table(spark, source, "documents"), high_quality_labels
    )
    return scores.withColumn("held_out", held_out())


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each page's allow/block verdict and the matching site `rule` or fallback `pattern`."""
    sites = literal_frame(
        spark, SITE_POLICY, "host string, path string, verdict string"
    )
    pattern_rows = [(pattern, BLOCK) for pattern in BLOCKED_PATTERNS]
    patterns = literal_frame(spark, pattern_rows, "pattern string, verdict string")
    rules = site_rules(sites).unionByName(pattern_rules(patterns))
    is_site_rule = F.col("rule_kind") == SITE
    rule = F.col("rule")
    return apply_url_rules(read_table(spark, source, "pages"), rules).select(
        *(
            "page_id",
            "host",
            "path",
            F.when(is_site_rule, rule).alias("rule"),
            "verdict",
        ),
        F.when(~is_site_rule, rule).alias("pattern"),
    )
