"""Predefined ``(spark, data_dir)`` queries that each run one corpus operator over a full table in a data directory."""

from datetime import UTC, datetime
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import sql
from wardline.llm import warc
from wardline.llm.bpe import ByteBpe
from wardline.llm.frames import checkpoint_and_cleanup
from wardline.llm.licenses import scan_licenses
from wardline.llm.mixing import MixConfig, mix_sources
from wardline.llm.near_duplicates import find_near_duplicates
from wardline.llm.packing import DEFAULT_CAPACITY, pack_pieces
from wardline.llm.passages import remove_repeated_passages
from wardline.llm.pii.redaction import CERTAIN_KINDS, find_personal_data
from wardline.llm.pivots import find_similar_vectors
from wardline.llm.quality import BASE_RULES, assess_quality
from wardline.llm.sentence_pieces import SentencePieceModel, encode_texts
from wardline.llm.tokens import count_tokens, tokenize_into_pieces
from wardline.session import new_work_folder
from wardline.sources.files import escape_glob

END_OF_DOCUMENT_ID = 0
TRAINING_MIX = MixConfig(weights=(5, 2, 1), share=1.5, max_epochs=2)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the Parquet file or directory ``<table>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{escape_glob(data_dir)}/{table}.parquet")


def get_reference_sql(query: str) -> str:
    """Return the brute-force DuckDB reference SQL for a query. Not every query has one."""
    return (files(__package__) / f"{query}.sql").read_text(encoding="utf-8")


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None, limit: int = 1024
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a context length of ``limit`` tokens."""
    return count_tokens(read_corpus_table(spark, data_dir), ByteBpe(vocabulary)).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality counts, whether it is too short or repetitive, and whether all rules pass."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.name for rule in BASE_RULES])
    ).alias("base_failed")
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    assessed = assess_quality(read_corpus_table(spark, data_dir))
    return assessed.select("doc_id", *count_columns, base_failed, "kept", failed_rules)


def packed_pieces(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences, with a checksum of its token ids."""
    docs = read_corpus_table(spark, data_dir)
    pieces = tokenize_into_pieces(
        docs, ByteBpe(vocabulary), DEFAULT_CAPACITY, END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        checkpoint_and_cleanup(
            pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
        )
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, and whether it is retained as the group's representative."""
    return find_near_duplicates(read_corpus_table(spark, data_dir))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's count of near duplicates with the same label, its group, and whether it is retained."""
    return find_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without passages found in an earlier document, and the removed word ranges."""
    ranges_sql = "transform(removed, run -> concat(run.first_word, ':', run.first_word + run.n_words))"
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.selectExpr(
        "doc_id",
        "n_repeated_words > 0 AS has_repeat",
        "n_repeated_words",
        "n_removed_words",
        f"array_join({ranges_sql}, ',') AS removed",
        "text",
    )


def source_mix(
    spark: SparkSession, data_dir: str, mix: MixConfig = TRAINING_MIX
) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    mixed = mix_sources(read_corpus_table(spark, data_dir), mix)
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-kind counts and a digest of each document's high-confidence PII spans, and all spans as ``kind:start:stop``."""

    def format_spans_sql(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, span -> concat_ws(':', span.kind, span.start, span.stop)), ',')"

    high_confidence_spans = (
        f"filter(spans, span -> span.kind IN ({sql.literals(CERTAIN_KINDS)}))"
    )
    return find_personal_data(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in CERTAIN_KINDS
        ),
        f"sha2({format_spans_sql(high_confidence_spans)}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license name positions and labels, all labels including notices, and its best score."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir))
    return scanned.withColumn(
        "names", F.expr("filter(licenses, found -> found.is_name)")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(names)) AS n_base",
        "array_min(names.first_word) AS first_word",
        "array_max(names.first_word) AS last_word",
        "array_join(sort_array(array_distinct(names.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(licenses.label)), ',') AS labels",
        "coalesce(array_max(licenses.score), 0) AS score",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to ``output_dir`` or a new shared directory, and summarize the records read back."""
    output_dir = output_dir or new_work_folder(spark, "warc")
    warc.write_archives(
        warc.pages_to_chunks(
            read_corpus_table(spark, data_dir, "pages"), datetime.now(UTC)
        ),
        output_dir,
    )
    return warc.describe_records(
        warc.read_archives(warc.list_archives(spark, output_dir))
    ).selectExpr(
        f"bigint(headers['{warc.PAGE_ID_HEADER}']) AS page_id",
        "payload_bytes",
        "payload_sha256 AS payload_digest",
        "headers['WARC-Type'] AS record_type",
        f"bigint(original_headers['{warc.PAGE_ID_HEADER}']) AS refers_to",
    )


def sentence_piece_round_trips(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and of the decoded text."""
    return encode_texts(
        read_corpus_table(spark, data_dir), SentencePieceModel(model_file), decode=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', cast(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
