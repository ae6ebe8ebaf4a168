"""Reports over the corpus tables: each applies one operator to its whole table.

Every function takes (spark, folder of <table>.parquet files).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import contamination, language_model, minhash, mixing, neighbours, personal_data, quality_rules, samples, simhash, token_counts, toxicity, warc
from ledgerflow.session import new_run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _in_fold(remainder: int, folds: int = 5) -> Column:
    """Whether a document belongs to one of the fixed folds, dealt by the CRC of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == remainder, F.lit(False))


def contaminated() -> Column:
    """A document is contaminated if at least a twentieth of its words lie in benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of it stands in the benchmark, and in which items."""
    found = contamination.benchmark_spans(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
        "spans",
    )


def _spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the personal data found by pattern and the words that reveal it."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    order = F.create_map(*[F.lit(x) for pair in zip((*personal_data.KINDS, "generalise", "remove"), range(6), strict=True) for x in pair])
    placed = F.transform(F.concat("base", "revealing"), lambda s: F.struct(s["start"].alias("start"), order[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    return found.select(
        "doc_id",
        *map(number, personal_data.KINDS),
        F.sha2(_spans_text(F.col("base")), 256).alias("base_sha256"),
        _spans_text(F.array_sort(placed)).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the training mix takes of each document, in the order in which it is first due."""
    mixed = mixing.mix(_table(spark, folder, "documents").select("doc_id", "text", "source"))
    first = F.get("positions", F.lit(0))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", first.alias("position")).orderBy(F.col("position").asc_nulls_last(), "doc_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the rules' counts and whether it is kept.

    Texts under ten words, or with over a fifth of their words repeated, always go.
    """
    judged = quality_rules.judged(_table(spark, folder, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & F.col("good")).alias("kept"), "p_good"
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 2048."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = token_counts.count_tokens(_table(spark, folder, "documents"), path)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to whole-file gzip archives, normalised, and read back by their index."""
    pages, target = _table(spark, folder, "pages"), new_run_dir(spark, "archives")
    kind = pages.schema["page_id"].dataType.simpleString()
    captured = warc.capture(pages, f"{target}/captured")
    archives = warc.normalise(captured.select("archive"), f"{target}/captured", f"{target}/normalised", warc.repeated_payloads(captured, kind))
    return warc.read_pages(archives, f"{target}/normalised").select(
        F.col("page").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to")
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its fingerprint and its group of near-duplicates."""
    return simhash.near_duplicates(_table(spark, folder, "documents")).select("doc_id", "fingerprint", "component_id")


def minhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its number of distinct word runs and its group of near-duplicates."""
    return minhash.near_duplicates(_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id", "kept")


MOST_LABELLED = 6000


def _scored(scores: DataFrame, least: float) -> DataFrame:
    return scores.select("doc_id", _in_fold(0).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def toxicity_model(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> toxicity.SpanTagger:
    """A span tagger learned from up to ``MOST_LABELLED`` labelled documents outside the held-out fold."""
    docs = _table(spark, folder, "documents") if docs is None else docs
    return toxicity.train(*samples.labelled_texts(docs, _table(spark, folder, "labels"), "toxic", ~_in_fold(0), MOST_LABELLED))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the probability that it is toxic."""
    return _scored(toxicity.toxic_spans(_table(spark, folder, "documents"), toxicity_model(spark, folder)), 0.5)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the probability that it is of good quality."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = neighbours.fit(*samples.labelled_texts(docs, labels, "quality", ~_in_fold(0), MOST_LABELLED))
    return _scored(neighbours.quality_scores(docs, model), 0.3)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its log10 probability by word counts and by the recurrent network."""
    docs = _table(spark, folder, "documents")
    model, scores = language_model.train_and_score(docs, ~_in_fold(1))
    return scores.select("doc_id", _in_fold(1).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
