"""Production settings shared by the named queries and the corpus pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendertill.llm.corpus import read_corpus_table
from tendertill.llm.mixing import MixSettings
from tendertill.llm.tokens import Vocabulary

MIX = MixSettings(weights=(3, 1, 2), total_share=1.5, max_repeats=2)

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def load_training_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the tokenizer from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return Vocabulary.load(path, END_OF_DOCUMENT, ignores_spacing=True, clip_style=True)


def read_quality_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read ``(doc_id, label)``, where the label is 1 for high quality and 0 for low quality."""
    labels = read_corpus_table(spark, tables_dir, "labels")
    return labels.select("doc_id", F.col("quality").alias("label"))
