"""Ready-to-run jobs over the ``documents``, ``labels``, ``pages`` and ``conversations`` tables in an input directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabweave.execution import new_shared_path
from tabweave.llm import bpe, chat, packing, warc
from tabweave.llm.divergence import source_divergence
from tabweave.llm.exact_dedup import find_exact_duplicates
from tabweave.llm.html_extraction import with_main_text
from tabweave.llm.minhash import MinHash
from tabweave.llm.mixing import MixtureConfig, plan_mixture
from tabweave.llm.near_dedup import find_near_duplicates
from tabweave.llm.quality_classifier import fit_classifier, with_scores
from tabweave.llm.quality_rules import apply_rules, fit_rules
from tabweave.llm.repair import repair_conversations
from tabweave.llm.suffix_dedup import MatchConfig, remove_repeated_passages
from tabweave.llm.tokenizer_json import JsonTokenizer
from tabweave.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute quality metrics for each document and flag the ones to keep, using fixed rules and boosted trees."""
    docs = read_table(spark, sf_dir, "documents")
    return apply_rules(
        docs, fit_rules(docs, read_table(spark, sf_dir, "labels"))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "score",
    )


def token_round_trip(
    spark: SparkSession, sf_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests for comparing tokenizations."""
    docs = read_table(spark, sf_dir, "documents")
    return bpe.token_digests(docs, bpe.Tokenizer.from_file(rank_file)).drop("token_ids")


def passage_dedup(spark: SparkSession, sf_dir: str, min_words: int = 50) -> DataFrame:
    """Find long passages duplicated across documents and remove them from all but the first document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    config = MatchConfig(min_words, min(min_words, MatchConfig.seed_words))
    deduped = remove_repeated_passages(docs, config).withColumn(
        "has_repeat", F.col("repeated_words") > 0
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "repeated_words",
        "removed_words",
        "has_repeat",
        "removed_spans",
        "text",
    )


def near_dedup(spark: SparkSession, sf_dir: str, threshold: float = 0.85) -> DataFrame:
    """Cluster near-duplicate documents and mark the first in each cluster as kept."""
    return find_near_duplicates(
        read_table(spark, sf_dir, "documents"), MinHash(threshold)
    )


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace and mark the longest in each group as kept."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents"))


def html_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = with_main_text(read_table(spark, sf_dir, "pages"))
    return articles.selectExpr(
        "page_id", "url", "text", "CAST(length(text) AS BIGINT) AS n_chars"
    )


def archive_pages(
    spark: SparkSession, sf_dir: str, archives: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in a new directory, then read back, verify and return the records."""
    archive_dir = archives or new_shared_path(spark, "archives")
    warc.write_archives(read_table(spark, sf_dir, "pages"), archive_dir)
    return warc.read_archives(spark, archive_dir).selectExpr(
        "CAST(headers['page-id'] AS BIGINT) AS page_id",
        "IF(record_type = 'revisit', CAST(headers['payload-length'] AS BIGINT), length(payload)) AS payload_bytes",
        "substring_index(headers['warc-payload-digest'], ':', -1) AS payload_digest",
        "record_type",
        "CAST(headers['refers-to-page-id'] AS BIGINT) AS refers_to",
        "error IS NULL AS verified",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a byte-level neural classifier, holding out a third of the labels from training."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_classifier(
        docs, read_table(spark, sf_dir, "labels").filter(~_is_held_out())
    )
    return with_scores(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def source_mix(
    spark: SparkSession, sf_dir: str, weights: dict | tuple = SOURCE_WEIGHTS
) -> DataFrame:
    """Mix the sources by weight and return the number of words sampled from each document."""
    sampled = plan_mixture(
        read_table(spark, sf_dir, "documents"), MixtureConfig(weights)
    ).taken()
    return sampled.select("doc_id", "size", "source_size", "target", "taken", "source")


def chat_transcripts(
    spark: SparkSession, sf_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Format each conversation for training, with its assistant text spans and token count."""
    turns = read_table(spark, sf_dir, "conversations").withColumn(
        "parts", chat.text_parts(F.col("text"))
    )
    return chat.concat_turns(
        chat.format_turns(turns, bpe.Tokenizer.from_file(rank_file))
    )


def repaired_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fix the role order in each conversation, drop blank and duplicate turns, and return the remaining turns."""
    return repair_conversations(read_table(spark, sf_dir, "conversations")).turns


def packed_pieces(
    spark: SparkSession,
    sf_dir: str,
    model_file: str | None = None,
    window: int = packing.DEFAULT_CONTEXT_LENGTH,
) -> DataFrame:
    """Pack all documents into sequences and return each piece's position, with a checksum instead of its token ids."""
    pieces = packing.split_into_pieces(
        read_table(spark, sf_dir, "documents"),
        JsonTokenizer.from_file(model_file),
        window,
    )
    return packing.pack_pieces(pieces.drop("token_ids"), window)


def packed_sequences(
    spark: SparkSession,
    sf_dir: str,
    model_file: str | None = None,
    window: int = packing.DEFAULT_CONTEXT_LENGTH,
) -> DataFrame:
    """Pack all documents into padded sequences of token ids, with segment and position ids."""
    pieces = packing.split_into_pieces(
        read_table(spark, sf_dir, "documents"),
        JsonTokenizer.from_file(model_file),
        window,
    )
    return packing.with_attention_ids(
        packing.build_sequences(packing.pack_pieces(pieces, window), window)
    )


def packing_summary(
    spark: SparkSession,
    sf_dir: str,
    model_file: str | None = None,
    window: int = packing.DEFAULT_CONTEXT_LENGTH,
) -> DataFrame:
    """Report the number of split documents and the padding for a context length, without writing any sequences."""
    return packing.summarise_packing(
        packed_pieces(spark, sf_dir, model_file, window), window
    )


def divergence_audit(
    spark: SparkSession, sf_dir: str, min_documents: int = 30, top_terms: int = 50
) -> DataFrame:
    """For each language and source, rank the other sources by distance and list its most overrepresented terms."""
    return source_divergence(
        read_table(spark, sf_dir, "documents"), min_documents, top_terms=top_terms
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
