"""Jobs that run each operator on its full table, given a Spark session and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgauge.llm import defaults
from callgauge.llm.bpe import encode_texts
from callgauge.llm.capture_index import build_capture_index
from callgauge.llm.frames import bytes_or_empty, text_or_empty
from callgauge.llm.learning import is_held_out
from callgauge.llm.mixing import plan_mix
from callgauge.llm.near_duplicates import near_duplicate_groups
from callgauge.llm.near_vectors import CosineSimilarityConfig, near_vector_groups
from callgauge.llm.pii import pseudonymize
from callgauge.llm.quality import score_quality
from callgauge.llm.repeated_spans import remove_repeated_spans
from callgauge.llm.shingles import JaccardSimilarityConfig
from callgauge.llm.top_k import top_k_inner_products
from callgauge.llm.toxicity import fit_toxicity_chain, score_toxicity
from callgauge.llm.warc import read_archives, resolve_revisits, write_archives
from callgauge.sources.scratch import resolve_output_dir
from callgauge.sources.tables import read_repartitioned, read_table


def repeated_span_removal(
    spark: SparkSession, data_dir: str, min_bytes: int = 400, min_shared_words: int = 51
) -> DataFrame:
    """Remove all repeated spans from the documents and report per-document removal statistics.

    Models tend to memorize repeated passages. ``kept_sha256`` is the digest of the remaining bytes,
    and ``text`` is their decoded form, with U+FFFD where a removal split a multi-byte character.
    ``has_repeats`` flags documents that had any span removed.

    ``shares_passage`` flags documents that share ``min_shared_words`` consecutive words with
    another, even if the span is too short to remove. ``n_shared_words`` counts all such words.
    """
    docs = _read_texts(spark, data_dir)
    deduplicated = remove_repeated_spans(
        docs, min_bytes, min_shared_words=min_shared_words
    )
    n_bytes = F.length(bytes_or_empty("text")).cast("bigint")
    n_shared = F.aggregate(
        "shared_spans", F.lit(0), lambda acc, span: acc + span.stop - span.start
    )
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        (F.size("removed_spans") > 0).alias("has_repeats"),
        text_or_empty("kept_bytes").alias("text"),
        (F.size("shared_spans") > 0).alias("shares_passage"),
        n_shared.cast("bigint").alias("n_shared_words"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document to token ids, decode it again, and return digests of both results.

    The ids are hashed as comma-separated decimal numbers. Tokenization was lossless if
    ``decoded_sha256`` equals the digest of the original text.
    """
    vocabulary = defaults.load_default_vocabulary(spark, tokenizer_dir)
    docs = read_repartitioned(spark, data_dir, "documents", "doc_id").select(
        "doc_id", "text"
    )
    encoded = encode_texts(docs, vocabulary, decoded_column="decoded")
    ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document and report the number and kinds of replacements.

    The key comes from the session setting ``spark.callgauge.pseudonym.secret``.
    """
    return pseudonymize(
        _read_texts(spark, data_dir), defaults.get_pseudonym_key(spark)
    ).select(
        "doc_id",
        "text",
        F.size("pii_spans").cast("bigint").alias("n_replaced"),
        F.array_join(F.array_sort(F.array_distinct("pii_spans.kind")), ",").alias(
            "kinds"
        ),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with weights 1, 2, 3, 1, ... and report each document's word contribution.

    The mix is as large as the corpus. ``target`` is the target word count of a document's source,
    and ``taken`` counts the document's words in the mix, including repeats.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return plan_mix(docs, defaults.default_mix_config()).select(
        F.col("key.id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("word_offsets")).alias("taken"),
        "source",
    )


def near_duplicate_documents(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Group documents by five-word shingle similarity and mark each group's lowest id as kept."""
    groups = near_duplicate_groups(
        _read_texts(spark, data_dir), JaccardSimilarityConfig(threshold)
    )
    assignments = groups.selectExpr(
        "key.id AS doc_id", "n_shingles", "keeper.id AS component_id"
    )
    return assignments.withColumn("kept", F.expr("doc_id <=> component_id"))


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    crawl_time: str = "1970-01-01 00:00:00",
) -> DataFrame:
    """Write the pages to WARC files, read them back, and index the captures by URL and time.

    Identical pages of 1000 bytes or more are stored once. The table has no capture timestamp, so
    all records use ``crawl_time``.
    """
    archive_dir = resolve_output_dir(spark, output_dir, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir, F.lit(crawl_time))
    index = build_capture_index(read_archives(spark, archive_dir, with_payloads=False))
    return resolve_revisits(index).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type"),
        F.col("original_page_id").alias("refers_to"),
        *("url_key", "capture_number", "index_position"),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = defaults.QUALITY_THRESHOLD
) -> DataFrame:
    """Train the quality classifier on 80% of the labels and score every document."""
    scored = score_quality(
        _read_texts(spark, data_dir),
        defaults.fit_default_quality_model(spark, data_dir),
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= threshold).cast("int").alias("predicted"),
    )


def near_duplicate_embeddings(
    spark: SparkSession, data_dir: str, cosine: float = 0.93
) -> DataFrame:
    """Group same-label embeddings by cosine similarity and mark the first per group as kept."""
    embeddings = read_table(spark, data_dir, "embeddings")
    groups = near_vector_groups(
        embeddings, CosineSimilarityConfig(cosine), label_column="label"
    )
    return groups.selectExpr(
        "id AS vec_id", "n_links", "component_id", "id <=> component_id AS kept"
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_step: int = 100
) -> DataFrame:
    """Run an exact top-``k`` inner product search for each id divisible by ``query_step``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % query_step == 0)
    return top_k_inner_products(queries, embeddings, k).withColumnRenamed(
        "id", "vec_id"
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Train a two-category classifier chain on 80% of the labels and flag toxic documents.

    The labels cover two moderation categories. Spam, defined as a quality of 0, is predicted first,
    and its probability is an input to the toxic language model.
    """
    docs = _read_texts(spark, data_dir)
    labels = defaults.load_training_labels(spark, data_dir).withColumn(
        "spam", 1 - F.col("quality")
    )
    scored = score_toxicity(docs, fit_toxicity_chain(docs, labels, ["spam", "toxic"]))
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity.toxic").alias("toxic_score"),
        (F.col("toxicity.toxic") >= threshold).cast("int").alias("toxic"),
        F.col("toxicity.spam").alias("spam_score"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
