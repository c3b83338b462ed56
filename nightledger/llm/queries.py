"""Jobs over the corpus tables of a folder: documents, pages, benchmark and labels."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.llm.boilerplate import page_lines_without_boilerplate
from nightledger.llm.decontamination import contaminated_documents
from nightledger.llm.exact_duplicates import exact_duplicate_groups
from nightledger.llm.licenses import license_notices
from nightledger.llm.mixing import mix_sources
from nightledger.llm.near_duplicates import near_duplicate_groups
from nightledger.llm.quality import fit_quality, quality_scores
from nightledger.llm.repeated_passages import cut_repeated_passages
from nightledger.llm.samples import held_out
from nightledger.llm.source_audit import source_divergence
from nightledger.llm.token_counts import prefix_token_counts, total_tokens
from nightledger.llm.toxicity import ToxicityModel, fit_toxicity, toxic_spans
from nightledger.llm.url_filter import judge_urls
from nightledger.llm.vector_codes import codebooks_digest, encode_vectors, fit_codebooks, with_total_error

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
CONTEXT_TOKENS = 2048
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def page_text_without_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The text of every web page without the lines that its site repeats."""
    return page_lines_without_boilerplate(table(spark, source_dir, "pages"))


def documents_with_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices in documents."""
    return license_notices(table(spark, source_dir, "documents"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(table(spark, source_dir, "documents"))


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which of equal documents stays, for every document."""
    return exact_duplicate_groups(table(spark, source_dir, "documents"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return contaminated_documents(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document; a third of the ids takes no part in training."""
    docs, labels = table(spark, source_dir, "documents"), table(spark, source_dir, "labels")
    test = held_out(3, 1)
    scored = quality_scores(docs, fit_quality(docs, labels.where(~test)))
    return scored.select("doc_id", test.alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed the context; the tokenizer lies in TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = prefix_token_counts(table(spark, source_dir, "documents"), tokenizer)
    counts = counted.select("doc_id", "n_bytes", total_tokens().alias("n_tokens"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a mixture of the sources at set weights takes."""
    mixed = mix_sources(table(spark, source_dir, "documents"), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether to crawl each page's URL."""
    return judge_urls(table(spark, source_dir, "pages"), URL_RULES)


def toxicity_model(spark: SparkSession, source_dir: str) -> ToxicityModel:
    """The model fitted on the labelled documents; a fifth of the ids takes no part in training."""
    return fit_toxicity(table(spark, source_dir, "documents"), table(spark, source_dir, "labels").where(~held_out(5, 0)))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document, with where its toxic words start."""
    scored = toxic_spans(table(spark, source_dir, "documents"), toxicity_model(spark, source_dir))
    predicted = F.when(F.col("score") >= 0.5, 1).otherwise(0)
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", predicted.alias("predicted"), "toxic_at")


def embedding_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding as a code of eight codebook entries, with its error and that of its label."""
    vectors = table(spark, source_dir, "embeddings").select("vec_id", "label", "embedding")
    books = fit_codebooks(vectors, "vec_id", "embedding")
    coded = with_total_error(encode_vectors(vectors, books, "embedding"), "label", total_col="label_error")
    return coded.select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere too."""
    cut = cut_repeated_passages(table(spark, source_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return cut.select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_word_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that tell them apart."""
    return source_divergence(table(spark, source_dir, "documents"))
