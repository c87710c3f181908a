"""One job per corpus operator, run on a data directory with production settings.

For operators that return text or token ids, the job reports their sizes and digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import bpe, quality
from tillstream.llm.corpus import text_bytes
from tillstream.llm.jaccard import find_near_duplicate_groups
from tillstream.llm.line_dedup import MIN_LINE_BYTES, remove_repeated_lines
from tillstream.llm.neighbours import nearest_neighbours
from tillstream.llm.packing import pack_documents
from tillstream.llm.ppm import PpmModel
from tillstream.llm.sharding import assign_shards
from tillstream.llm.substring_dedup import remove_repeated_substrings
from tillstream.llm.tables import read_corpus_table, read_documents, get_tokenizer_path
from tillstream.llm.toxicity import ClassifierChain
from tillstream.llm.unigram import unigram_scores
from tillstream.llm.vocabulary import Vocabulary

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
TRAINING_TOKENIZER = "byte_bpe_50k.json"


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and both digests."""
    vocabulary = Vocabulary.from_rank_file(
        get_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir)
    )
    encoded = bpe.encode(read_documents(spark, data_dir), vocabulary)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        (F.length("ids") / bpe.ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(
    spark: SparkSession,
    data_dir: str,
    min_lines: int = 2,
    min_bytes: int = MIN_LINE_BYTES,
) -> DataFrame:
    """Remove runs of lines seen earlier in the corpus, returning the text and removal counts."""
    return remove_repeated_lines(
        read_documents(spark, data_dir), min_lines, min_bytes
    ).select("doc_id", "text", "n_removed_lines", "n_removed_runs")


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Flag toxic documents using a classifier chain trained on the ``labels`` table.

    The chain predicts two categories: low quality first, then toxicity.
    """
    docs = read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic"
    )
    scores = ClassifierChain.train(docs, labels, ["low_quality", "toxic"]).score(docs)
    is_toxic = (F.col("toxic_probability") > threshold).alias("toxic")
    return scores.select(
        "doc_id", is_toxic, "toxic_probability", "low_quality_probability"
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    window: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack documents into training sequences, returning each chunk's position and checksum."""
    vocabulary = Vocabulary.from_tokenizer_file(
        get_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)
    )
    chunks = pack_documents(read_documents(spark, data_dir), vocabulary, window)
    return chunks.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def shard_assignment(
    spark: SparkSession, data_dir: str, shards: int = 16, seed: int = 0
) -> DataFrame:
    """Shuffle all documents into shards whose row counts differ by at most one.

    ``law`` identifies this balancing guarantee. ``grown_shard`` is null because adding a shard
    reassigns most rows.
    """
    digests = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes()).cast("long") + 1).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
    )
    return assign_shards(digests, shards, seed, keys=digests.columns).select(
        *digests.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter results and boilerplate removal counts."""
    return quality.apply_quality_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        *quality.METRIC_COLUMNS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 4
) -> DataFrame:
    """Return each document's log10 probability under a PPM model and a unigram baseline.

    One fifth of the documents is excluded from training both models and flagged ``held_out``.
    """
    docs = read_documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    train_docs = docs.where(~is_held_out)
    baseline = unigram_scores(train_docs, docs)
    return baseline.join(
        PpmModel.train(train_docs, order).score(docs), "doc_id"
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        *baseline.columns[1:],
        "score",
        "bits_per_byte",
    )


def substring_removals(
    spark: SparkSession, data_dir: str, min_bytes: int = 400, min_words: int = 51
) -> DataFrame:
    """Return each document's substring deduplication statistics and a digest of what remains.

    ``n_removed``, ``n_spans`` and ``kept_sha256`` use only the ``min_bytes`` threshold. A repeated
    passage of ``min_words`` words is often shorter than that, so ``n_repeated`` counts the bytes
    matched by either threshold, and ``text`` has both kinds of repeat removed.
    """

    def sum_span_lengths(spans_col: str) -> Column:
        lengths = F.transform(spans_col, lambda span: span["end"] - span["start"])
        return F.aggregate(lengths, F.lit(0).cast("long"), lambda acc, x: acc + x)

    removed_bytes = sum_span_lengths("by_bytes.spans")
    return remove_repeated_substrings(
        read_documents(spark, data_dir), min_bytes, min_words
    ).select(
        "doc_id",
        (F.length("by_bytes.kept_bytes") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("by_bytes.spans").cast("long").alias("n_spans"),
        F.sha2("by_bytes.kept_bytes", 256).alias("kept_sha256"),
        sum_span_lengths("spans").alias("n_repeated"),
        "text",
    )


def jaccard_components(
    spark: SparkSession, data_dir: str, words: int = 3, similarity: float = 0.9
) -> DataFrame:
    """Return each document's shingle count and the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), words, similarity
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each vector whose id is divisible by ``query_every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors.where(F.col("vec_id") % query_every == 0), vectors, k
    )
