"""From raw documents to token ids: filter, deduplicate, pseudonymize, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output, and the input data directory. All but
the last preserve the input columns. Handling of nulls, empty and long texts, duplicate rows and
empty tables follows the underlying operator; extra columns pass through regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgauge.llm import defaults
from callgauge.llm.bpe import encode_texts
from callgauge.llm.frames import bytes_or_empty, unique_column_name
from callgauge.llm.mixing import mix_sources
from callgauge.llm.near_duplicates import drop_near_duplicates
from callgauge.llm.pii import pseudonymize
from callgauge.llm.quality import score_quality
from callgauge.llm.shingles import JaccardSimilarityConfig
from callgauge.session import build_session
from callgauge.sources.scratch import resolve_output_dir
from callgauge.sources.tables import read_table, write_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    score_col = unique_column_name(docs, "quality_score")
    scored_df = score_quality(
        docs, defaults.fit_default_quality_model(spark, sf_dir), score_column=score_col
    )
    return scored_df.filter(F.col(score_col) >= defaults.QUALITY_THRESHOLD).drop(
        score_col
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate group (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(
        docs, JaccardSimilarityConfig(threshold=0.8, shingle_words=5)
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII and recompute ``n_chars`` for the modified texts."""
    spans_col = unique_column_name(docs, "pii_spans")
    pseudonymized_df = pseudonymize(
        docs, defaults.get_pseudonym_key(spark), spans_column=spans_col
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size(spans_col) > 0, F.length("text")).otherwise(
            F.col("n_chars")
        )
        pseudonymized_df = pseudonymized_df.withColumn("n_chars", n_chars)
    return pseudonymized_df.drop(spans_col)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample sources to their target weights, using each document at most three times."""
    return mix_sources(docs, defaults.default_mix_config())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the ``text`` column with ``token_ids`` and ``n_tokens``.

    ``decodes_exactly`` indicates whether the ids decode to the original text, byte for byte.
    """
    vocabulary = defaults.load_default_vocabulary(spark)
    decoded_col = unique_column_name(docs, "decoded")
    round_trip_df = encode_texts(docs, vocabulary, decoded_column=decoded_col)
    summary_cols = {
        "n_tokens": F.size("token_ids").cast("bigint"),
        "decodes_exactly": F.col(decoded_col) == bytes_or_empty("text"),
    }
    return round_trip_df.withColumns(summary_cols).drop("text", decoded_col)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("pii", replace_personal_data),
    ("mixing", mix_to_target_weights),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage's output is written as Parquet to ``output_dir`` and read back by the next stage.
    ``output_dir`` must be a new directory and defaults to one under ``spark.checkpoint.dir``.
    """
    output_path = resolve_output_dir(spark, output_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_path}/{name}.parquet")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents and labels")
    parser.add_argument("output_dir", help="a new folder for the table of each stage")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir, arguments.output_dir)
