"""Turn raw documents into packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes a Spark session, the previous stage's output and the data directory. Every stage except the last
preserves its input columns, including any extra ones. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.bpe import ByteBpe
from wardline.llm.mixing import materialize_mix
from wardline.llm.near_duplicates import drop_near_duplicates
from wardline.llm.packing import DEFAULT_CAPACITY, pack_pieces
from wardline.llm.pii.redaction import redact
from wardline.llm.quality import drop_low_quality
from wardline.llm.queries import END_OF_DOCUMENT_ID, TRAINING_MIX, read_corpus_table
from wardline.llm.tokens import tokenize_into_pieces
from wardline.session import new_work_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null and empty texts are too short; long texts are checked in full."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate group, with one row per id.

    Rows with null ids are always kept. Null and empty texts never match. Very long texts are compared in full.
    """
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, null texts stay null, and long texts are scanned in full."""
    return redact(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the source weights, preserving document ids.

    Null is treated as a separate source, duplicate rows count as separate documents, and texts without words are
    dropped. Texts are never truncated, so a source may miss its target by half the length of a very long text.
    """
    return materialize_mix(docs, TRAINING_MIX, whole_documents=True)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece, with its token ids and position in a sequence. Every copy of a document is packed.

    A null or empty text yields only the end-of-document token. Very long texts are split into multiple pieces.
    """
    pieces = tokenize_into_pieces(docs, ByteBpe(), DEFAULT_CAPACITY, END_OF_DOCUMENT_ID)
    return pack_pieces(pieces).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces.

    Each stage writes ``<stage>.parquet`` to ``output`` (default: a new shared directory) for the next stage to read.
    """
    output = output or new_work_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(
            f"{output}/{name}.parquet", compression="zstd"
        )
        docs = read_corpus_table(spark, output, name)
    return docs
