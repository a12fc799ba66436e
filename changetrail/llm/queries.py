"""Corpus reports. Each takes a SparkSession and a directory of Parquet tables and covers its entire input table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changetrail.llm import (
    curriculum,
    decontamination,
    language_id,
    near_duplicates,
    passage_dedup,
    periodic_runs,
    sharding,
    simhash,
    suffix_dedup,
    token_alignment,
    toxicity,
    vocabularies,
    warc,
)
from changetrail.llm.documents import text_or_empty
from changetrail.sources.tables import repartition_small_scan
from changetrail.storage.scratch import create_scratch_folder

TOXICITY_THRESHOLD = 0.7

# Mean weights of 5, 2 and 1: one schedule decays, one peaks halfway, and one ramps up toward the end.
SOURCE_SCHEDULES = ((7.5, 2.5), (1.0, 3.0, 1.0), (0.25, 1.75))


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `benchmark`, `labels` or `pages` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return repartition_small_scan(
        read_corpus_table(spark, data_dir, "documents")
    ).select("doc_id", "text", *columns)


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document's id hashes to the given fold. Documents with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _text_bytes() -> Column:
    return F.octet_length(text_or_empty()).cast("long")


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and report the bytes removed per document, with a digest of the remainder."""
    return suffix_dedup.remove_repeated_strings(
        _read_documents(spark, data_dir)
    ).select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        (_text_bytes() - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and whether it is the representative to keep."""
    return near_duplicates.find_near_duplicates(_read_documents(spark, data_dir)).drop(
        "text"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: matched word count, matched item count and longest match."""
    contamination_df = decontamination.find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        F.zeroifnull("longest_match.words").alias("longest_match_words"),
        F.col("longest_match.start").alias("longest_match_start"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives to `output` (default: a scratch folder), then read them back and index them."""
    archive_dir = output or f"{create_scratch_folder(spark)}/archives"
    warc.write_archives(
        repartition_small_scan(read_corpus_table(spark, data_dir, "pages")), archive_dir
    )
    index_df = warc.index_captures(warc.read_archives(spark, archive_dir))
    return index_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "n_segments",
        "problem",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and offending sentences. One third is held out for evaluation."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _in_fold(1, 3)
    model = toxicity.train_toxicity(
        docs.where(~is_held_out),
        read_corpus_table(spark, data_dir, "labels").where(~is_held_out),
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "offending",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the curriculum takes from each document, ordered by first appearance."""
    docs = _read_documents(spark, data_dir, "source")
    plan_df = curriculum.plan_mix(
        docs, curriculum.assign_schedules_round_robin(docs, SOURCE_SCHEDULES)
    )
    positions = F.col("readings.position")
    report_df = plan_df.select(
        *("doc_id", "size", "source_size", "target", "taken"),
        F.array_min(positions).alias("first_position"),
        F.array_max(positions).alias("last_position"),
    )
    return report_df.orderBy(F.asc_nulls_last("first_position"), "doc_id")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that nearly duplicate an earlier one, and report their sources and the remaining text."""
    return passage_dedup.remove_repeated_passages(
        _read_documents(spark, data_dir)
    ).select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        (_text_bytes() - F.octet_length("kept_text")).alias("n_removed"),
        F.size("passages").cast("long").alias("n_passages"),
        F.sort_array(F.array_distinct("passages.source_id")).alias("source_doc_ids"),
        "passages",
        "kept_text",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's language and any spans in other languages. One quarter is held out for evaluation."""
    docs = _read_documents(spark, data_dir, "lang")
    is_held_out = _in_fold(2, 4)
    predictions_df = language_id.identify_languages(
        docs, language_id.train_languages(docs.where(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "lang_spans"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot when the corpus is split into eight shards.

    `law` names the balancing metric. `grown_shard`, the assignment after adding one shard, is always null because
    adding a shard would move every boundary.
    """
    return sharding.assign_shards(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"), 8
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Report each document's periodic run count, longest run, and digests of all runs and of the remaining words.

    Ties for the longest run are broken by earliest start, then by shortest period.
    """
    runs, longest = F.col("runs"), F.col("longest")
    ranked_runs = F.transform(
        runs, lambda run: F.struct((-run["length"]).alias("rank"), run.alias("run"))
    )
    serialized_runs = F.transform(
        runs,
        lambda run: F.format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    normalized_text = F.trim(
        F.regexp_replace("kept_text", r"[\t-\r][\t-\r ]*| [\t-\r ]+", " ")
    )
    runs_df = periodic_runs.find_periodic_runs(docs.select("doc_id", "text"))
    return runs_df.withColumn("longest", F.array_min(ranked_runs)["run"]).select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        *("longest.start", "longest.length", "longest.period"),
        F.call_function("div", longest["length"] * 1000, longest["period"]).alias(
            "exponent_milli"
        ),
        F.sha2(F.array_join(serialized_runs, ""), 256).alias("runs_sha256"),
        F.sha2(normalized_text, 256).alias("collapsed_sha256"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and connected component, linking at a Hamming distance of up to 2."""
    return simhash.find_simhash_duplicates(_read_documents(spark, data_dir)).drop(
        "text"
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report how each document's byte-level BPE tokens align with its SentencePiece tokens."""
    bpe_tokenizer = vocabularies.load_byte_level_bpe(
        vocabularies.resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    sp_tokenizer = vocabularies.load_sentencepiece(
        vocabularies.resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    aligned_df = token_alignment.align_tokenizers(
        _read_documents(spark, data_dir), bpe_tokenizer, sp_tokenizer
    ).documents
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    count_cols = "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"
    return aligned_df.select(
        F.col("doc_id").cast("long"), *count_cols, digest.alias("groups_sha256")
    )
