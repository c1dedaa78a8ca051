"""Corpus jobs. Each applies one operator to a full table in a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.class_model import fit_class_model, score_texts
from tidewater.llm.jaccard import jaccard_groups
from tidewater.llm.lines import dedup_lines
from tidewater.llm.mtree import exact_neighbours
from tidewater.llm.packing import pack_documents
from tidewater.llm.piece_model import PieceModel
from tidewater.llm.pieces import encode_pieces
from tidewater.llm.projected_search import approximate_neighbours
from tidewater.llm.secret_scan import PATTERN_KINDS, scan_secrets
from tidewater.llm.tables import read_corpus
from tidewater.llm.tokens import resolve_tokenizer_path
from tidewater.llm.toxicity import DEFAULT_THRESHOLD, classify_toxicity
from tidewater.llm.warc import build_payload_index, read_warc, write_warc
from tidewater.sources.tables import read_table_with_file_schema
from tidewater.storage.scratch import new_scratch_path

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
PIECE_MODEL = "piece_bpe_32k.model"


def _assign_fold(n_folds: int) -> Column:
    """Assign each document a fold that is deterministic across runs and engines. A null id gives a null fold."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents transitively by a Jaccard similarity of at least 0.75 on five-word shingles."""
    return jaccard_groups(read_corpus(spark, data_dir))


def approximate_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every twentieth embedding."""
    vectors = read_table_with_file_schema(spark, data_dir, "embeddings")
    return approximate_neighbours(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels for evaluation.

    `predicted` uses a global threshold, while `rejected` uses the threshold calibrated for the document's language.
    """
    held_out = _assign_fold(3).eqNullSafe(1)
    scored = classify_toxicity(
        read_corpus(spark, data_dir),
        read_table_with_file_schema(spark, data_dir, "labels").filter(~held_out),
    )
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def exact_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every fiftieth embedding, quantised to steps of 1/256."""
    vectors = read_table_with_file_schema(spark, data_dir, "embeddings")
    return exact_neighbours(vectors.filter("vec_id % 50 = 0"), vectors, k=5, scale=256)


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus from every document."""
    return dedup_lines(read_corpus(spark, data_dir).select("doc_id", "text"))


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a class bigram model trained on 90% of the documents."""
    docs = read_corpus(spark, data_dir)
    held_out = _assign_fold(10).eqNullSafe(0)
    model = fit_class_model(docs.filter(~held_out))
    count_cols = (
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
    )
    score_cols = "base_score", "score", "perplexity"
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), *count_cols, *score_cols
    )


def harmonic_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return each piece with a checksum of its token ids."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = pack_documents(
        read_corpus(spark, data_dir), tokenizer_path, END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write all pages as WARC to the new directory `root`, deduplicating payloads, then read back and index them."""
    output_dir = root or new_scratch_path(spark, "warc")
    write_warc(read_corpus(spark, data_dir, "pages"), output_dir)
    return build_payload_index(read_warc(spark, output_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of secrets in each document, with counts and a digest of the basic pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    count_cols = [
        F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in PATTERN_KINDS
    ]
    digest = F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias(
        "base_sha256"
    )
    scanned = scan_secrets(read_corpus(spark, data_dir))
    return scanned.select(
        "doc_id", *count_cols, digest, format_spans(F.col("secrets")).alias("spans")
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids and report whether decoding reproduces the original text."""
    model = PieceModel.load(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    encoded = encode_pieces(
        read_corpus(spark, data_dir).select("doc_id", "text"),
        model,
        round_trip="round_trip",
    )
    return encoded.select(
        "doc_id",
        F.array_size("ids").cast("long").alias("n_pieces"),
        "ids",
        "round_trip",
    )
