"""From raw documents to an ordered training mix.

Toxic documents go first, then near-duplicates and documents that hold benchmark
passages; personal data is masked, and the sources are mixed to their weights. Each
stage reads what the one before has written, so a lost executor costs one stage's work.
Null and empty texts pass every stage but the last, which has no words of them to take.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import contamination, mixing, personal_data, queries, simhash, toxicity
from ledgerflow.session import new_run_dir


def _whole(docs: DataFrame) -> DataFrame:
    """Documents with all their columns in one, so that no operator's columns clash with them."""
    return docs.select("doc_id", "text", F.struct(*docs.columns).alias("__document"))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    tagger = queries.toxicity_model(spark, sf_dir, docs)
    return toxicity.toxic_spans(_whole(docs), tagger, keep=("__document",)).where("score < 0.5").select("__document.*")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.deduplicated(docs)


def remove_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark, without these passages."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = contamination.benchmark_spans(_whole(docs), benchmark, keep=("__document",))
    clean = contamination.without_spans(F.col("__document.text"), F.col("spans"))
    return found.where(~queries.contaminated()).select(F.col("__document").withField("text", clean).alias("__document")).select("__document.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with labels in the place of personal data."""
    return personal_data.sanitised(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in training order, a row for each use, with ``taken`` words in all uses and ``position``.

    These two replace columns of their names; all others stay.
    """
    # All rows are shuffled here, so the text stays out of the struct and travels once.
    read = ("text", "source")
    apart = docs.select("doc_id", *read, F.struct(*[c for c in docs.columns if c not in read]).alias("__document"))
    own = [F.col(c if c in read else f"__document.`{c}`") for c in docs.columns if c not in ("taken", "position")]
    return mixing.training_order(mixing.mix(apart)).select(*own, "taken", "position")


STAGES = [
    ("toxicity", remove_toxic),
    ("near-duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_copies),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written to the shared folder and read again."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
