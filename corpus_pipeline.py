"""From raw documents to token ids: keep known languages, drop exact and near copies, mix the sources, and encode.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last return
input rows with every column unchanged, regardless of column names. Rows with duplicate or null ids are treated as
separate documents, texts are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.llm.byte_bpe import encode_texts, load_vocabulary
from nightledger.llm.documents import text_or_empty
from nightledger.llm.exact_dedup import mark_exact_duplicates
from nightledger.llm.language_id import UNDETERMINED, fit_languages, identify_languages
from nightledger.llm.mixing import assign_cyclic_weights, mix_sources, repeat_copies
from nightledger.llm.near_dedup import mark_near_duplicates
from nightledger.llm.queries import SOURCE_WEIGHTS
from nightledger.session import build_session
from nightledger.sources.dataset import load_table
from nightledger.sources.local import create_local_dataframe
from nightledger.sources.locations import Location
from nightledger.sources.scratch import scratch_scope, written
from nightledger.sources.warehouse import Warehouse

MIN_LANGUAGE_SCORE = 0.65

# Warehouse layer that stores one table per stage.
LAYER = "corpus"


def _pack_rows(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select the required columns and pack the full row into a `row` struct to avoid clashes with operator output."""
    return docs.select(*required_cols, F.struct("*").alias("row"))


def _filter_and_unpack_rows(packed_df: DataFrame, condition: Column) -> DataFrame:
    return packed_df.filter(condition).select("row.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop documents it cannot confidently classify.

    Texts that are null, contain no letters or use a script unknown to the model are dropped. A null label alone does
    not exclude a document. If no documents are labelled, every text containing a letter is kept.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.filter(text_or_empty("text").rlike(r"\p{L}"))
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") * F.col("familiarity") >= MIN_LANGUAGE_SCORE
    )
    return _filter_and_unpack_rows(
        identify_languages(_pack_rows(docs, "text"), model), is_confident
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as an empty string."""
    return _filter_and_unpack_rows(
        mark_exact_duplicates(_pack_rows(docs, "doc_id", "text")), F.col("kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words are always kept."""
    return _filter_and_unpack_rows(
        mark_near_duplicates(_pack_rows(docs, "doc_id", "text")), F.col("kept")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of the word count.

    Repeated documents keep their id. Null is treated as a separate source, and texts with no words are kept once.
    """
    mixed = mix_sources(
        _pack_rows(docs, "doc_id", "text", "source"),
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
    )
    return repeat_copies(mixed).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and `decodes_exactly`, which flags a lossless round trip.

    Null text produces no tokens. Input columns with these names or the name `decoded` are overwritten.
    """
    encoded = encode_texts(docs, load_vocabulary(), decode=True)
    is_lossless = F.col("decoded") == text_or_empty("text").cast("binary")
    with_stats = encoded.withColumns(
        {"n_tokens": F.size("token_ids").cast("long"), "decodes_exactly": is_lossless}
    )
    return with_stats.drop("text", "decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_to_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each as Parquet to the shared checkpoint directory."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs


def build_corpus(spark: SparkSession, data_dir: str, warehouse: Warehouse) -> DataFrame:
    """Like `run`, but save each stage as the table `corpus.NAME` and report its `row_count` and `reused` flag.

    Each table is labelled with its input directory, so an interrupted job resumes at the first incomplete stage and
    a different data directory triggers a full rebuild. Changes within a data directory are not detected.
    """
    docs = load_table(spark, data_dir, "documents")
    input_uri = Location(spark, data_dir).uri()
    report = []
    for name, stage in STAGES:
        table = warehouse.table(LAYER, name)
        reused = table.label() == input_uri
        if not reused:
            with scratch_scope():
                table.replace(stage(spark, docs, data_dir), label=input_uri)
        docs, (input_uri,) = table.read(), table.folders()
        report.append((name, docs.count(), reused))
    return create_local_dataframe(
        spark, report, "stage string, row_count bigint, reused boolean"
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument(
        "warehouse",
        help="where the stages are stored; give the same folder again to resume",
    )
    parser.add_argument(
        "--master", help="a Spark master, unless spark-submit names one"
    )
    args = parser.parse_args()
    spark = build_session(args.master)
    build_corpus(spark, args.data, Warehouse(spark, args.warehouse)).show()


if __name__ == "__main__":
    main()
