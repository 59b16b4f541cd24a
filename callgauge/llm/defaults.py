"""Default keys, vocabulary, mix config and quality model shared by the jobs and the pipeline."""

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgauge.llm.bpe import Vocabulary
from callgauge.llm.learning import is_held_out
from callgauge.llm.mixing import MixConfig
from callgauge.llm.quality import QualityModel, fit_quality_model
from callgauge.sources.tables import read_table

log = logging.getLogger(__name__)

QUALITY_THRESHOLD = 0.3
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.callgauge.pseudonym.secret"
_INSECURE_DEMO_KEY = "a public key for trials, which protects nothing"


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the configured pseudonymization key, or warn and fall back to an insecure demo key."""
    if not (key := spark.conf.get(PSEUDONYM_KEY_SETTING, None)):
        log.warning(
            "%s is not set, so anyone can undo the pseudonyms", PSEUDONYM_KEY_SETTING
        )
    return (key or _INSECURE_DEMO_KEY).encode()


def load_default_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary.load(spark, f"{vocab_dir}/{VOCABULARY_FILE}")


def default_mix_config() -> MixConfig:
    """Return the default data mix, with a budget of the full word count and at most three epochs.

    Source weights cycle through 1, 2, 3 in source name order.
    """
    return MixConfig(
        weight=(F.col("source_number") - 1) % 3 + 1, budget_share=1.0, max_epochs=3
    )


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``labels`` table, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def fit_default_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the documents and training labels in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    return fit_quality_model(docs, load_training_labels(spark, data_dir))
