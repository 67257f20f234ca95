"""Queries that run each operator on the full tables in a data directory, replacing large outputs with digests.

The digests make it cheap to compare two runs or two versions of the library.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.llm.batches import WHITESPACE_CHARS
from nightledger.llm.byte_bpe import encode_texts, load_vocabulary
from nightledger.llm.chat_format import (
    format_chats,
    extract_loss_span_texts,
    parse_turns,
)
from nightledger.llm.digests import digest_parts
from nightledger.llm.documents import text_or_empty
from nightledger.llm.exact_dedup import mark_exact_duplicates
from nightledger.llm.language_id import fit_languages, identify_languages
from nightledger.llm.line_quality import fit_line_quality, score_quality
from nightledger.llm.mixing import assign_cyclic_weights, mix_sources
from nightledger.llm.near_dedup import mark_near_duplicates
from nightledger.llm.personal_data import CORE_RECOGNIZERS, find_personal_data
from nightledger.llm.quality_rules import apply_quality_rules
from nightledger.llm.substring_dedup import remove_repeated_passages
from nightledger.sources.dataset import load_table

# Mixture weights, assigned cyclically to the sorted sources.
SOURCE_WEIGHTS = (5, 2, 1)

# Dropping a good document costs more than keeping a borderline one, so the threshold is below 0.5.
_MIN_QUALITY = 0.3


def _sha256(value: Column | str) -> Column:
    return F.sha2(value, 256)


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to measure accuracy."""
    docs = load_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    model = fit_languages(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "familiarity"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A fifth of the labels are held out of training to measure accuracy."""
    docs = load_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    model = fit_line_quality(
        docs, load_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= _MIN_QUALITY).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data spans, with counts and a digest for the four core kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(parts, ",")

    core_kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]
    return find_personal_data(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ],
        _sha256(format_spans(filter_by_kind(*core_kinds))).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts and compression ratio, and whether it passes the quality rules."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = apply_quality_rules(load_table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "reason", "compression_ratio"
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format each conversation, and return counts and digests of the turns and loss spans parsed back from it."""
    parts = format_chats(conversations).withColumn(
        "parsed", parse_turns(F.col("formatted"), F.col("continued_role"))
    )
    turn_texts = F.transform(
        "parsed",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_texts = extract_loss_span_texts(F.col("formatted"), F.col("loss_spans"))
    texts = {
        "turns": F.array_join(turn_texts, ""),
        "loss": F.array_join(loss_texts, ""),
    }
    counts = {
        "n_turns": F.size("parsed"),
        "loss_chars": F.length("loss"),
        "formatted_chars": F.length("formatted"),
    }
    digests = digest_parts(
        parts.withColumns(texts).withColumns(counts),
        "conv_id",
        list(texts),
        list(counts),
    )
    return digests.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, and return word counts and a digest of the remaining text."""
    normalized_text = F.trim(
        F.regexp_replace("kept_text", rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]", " ")
    )
    deduplicated = remove_repeated_passages(load_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the cluster's representative."""
    marked = mark_near_duplicates(load_table(spark, data_dir, "documents"))
    return marked.select("doc_id", "class_id", "kept")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one that is kept from its group of exact duplicates."""
    docs = load_table(spark, data_dir, "documents").withColumn(
        "text_sha256", _sha256(text_or_empty("text"))
    )
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def byte_bpe(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    encoded = encode_texts(
        load_table(spark, data_dir, "documents"),
        load_vocabulary(ranks_path),
        decode=True,
    )
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to an input-sized mix with cyclic source weights 5, 2 and 1."""
    docs = load_table(spark, data_dir, "documents")
    mixed = mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "rate"
    )
