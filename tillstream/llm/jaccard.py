"""Exact Jaccard similarity self-join on word shingles, based on partitioning the shingle universe.

1. Deduplicate documents with identical shingle sets.
2. Index each set by its segment signatures (see ``segments``).
3. Allocate each set's probe budget to the shortest posting lists. This skips segments that are
   empty or contain only boilerplate, and most sets need no index lookups at all.
4. Verify the resulting candidates exactly (see ``overlaps``).
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.batches import Batches, map_batches
from tillstream.llm.corpus import Corpus, text_bytes
from tillstream.llm.overlaps import BLOCK_WEIGHT, find_verified_components
from tillstream.llm.segments import DEEP, DELETED, FLAG_BITS, GUEST, SegmentationScheme
from tillstream.llm.shuffles import (
    find_duplicates_by_digest,
    find_duplicate_key_rows,
    checkpoint_and_cleanup,
    mark_key_occurrences,
)
from tillstream.operators.lookup import lookup_join

_SET_SCHEMA = (
    "doc_id long, bytes long, n_shingles long, digest binary, spare array<long>"
)
_INDEX_ENTRY_SCHEMA = "doc_id long, signature long, slot long, sighting byte"


def find_near_duplicate_groups(
    docs: DataFrame,
    words: int = 5,
    similarity: float = 0.8,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per document.

    Each document is represented by its set of ``words``-word shingles after ASCII lowercasing. A
    shorter text forms a single shingle. Two documents are connected if the Jaccard similarity of
    their sets is at least ``similarity``. ``component_id`` is the minimum id in the document's
    connected component, which may be its own.

    Null or blank texts have no shingles and match nothing. See ``Corpus`` for null and duplicate id
    handling. Other columns are ignored. ``block_weight`` controls task size and does not affect
    the result.
    """
    return _build_groups(
        Corpus(docs), SegmentationScheme(words, similarity), block_weight
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return the lowest-id document of each ``find_near_duplicate_groups`` group, unchanged."""
    corpus = Corpus(docs)
    groups = _build_groups(corpus, SegmentationScheme(words, similarity), BLOCK_WEIGHT)
    duplicates = checkpoint_and_cleanup(
        groups.where("doc_id <> component_id").select("doc_id", "component_id")
    )
    deduplicated = lookup_join(corpus.rows, duplicates, ["doc_id"]).where(
        "component_id IS NULL"
    )
    return corpus.with_columns(deduplicated, {})


def _build_groups(
    corpus: Corpus, scheme: SegmentationScheme, block_weight: int
) -> DataFrame:
    texts = corpus.rows.select("doc_id", text_bytes())
    set_stats = checkpoint_and_cleanup(
        map_batches(texts, partial(_describe_sets, scheme=scheme), _SET_SCHEMA)
    )
    duplicates = find_duplicates_by_digest(
        set_stats.where("n_shingles > 0"), "digest"
    ).where("doc_id <> first_id")
    unique_texts = (
        lookup_join(texts, duplicates, ["doc_id"])
        .where("first_id IS NULL")
        .drop("first_id")
    )

    entries = find_duplicate_key_rows(
        unique_texts,
        partial(_build_index_entries, scheme=scheme),
        _INDEX_ENTRY_SCHEMA,
        "signature",
    )
    components = find_verified_components(
        _build_candidate_cells(entries, set_stats), texts, scheme, block_weight
    )
    return (
        set_stats.join(duplicates, "doc_id", "left")
        .withColumn("first_id", F.coalesce("first_id", "doc_id"))
        .join(components.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
        .withColumn("component_id", F.coalesce("component_id", "first_id"))
        .select("doc_id", "n_shingles", "component_id")
    )


def _describe_sets(batches: Batches, scheme: SegmentationScheme) -> Batches:
    for batch in batches:
        texts = batch["text"].to_pylist()
        shingle_sets = [scheme.shingles(text) for text in texts]
        spare_allowances = [
            [visit.spare for visit in scheme.visits(len(shingles))]
            for shingles in shingle_sets
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "bytes": [len(text) for text in texts],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "spare": pa.array(spare_allowances, pa.list_(pa.int64())),
            }
        )


def _build_index_entries(batches: Batches, scheme: SegmentationScheme) -> Batches:
    for batch in batches:
        chunks = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            shingles = scheme.shingles(text)
            for visit in scheme.visits(len(shingles)):
                signatures, slots = scheme.signatures(shingles, visit)
                chunks.append((np.full(len(slots), doc_id), signatures, slots))
        if chunks:
            ids, signatures, slots = map(np.concatenate, zip(*chunks))
            columns = [ids, signatures, slots, mark_key_occurrences(signatures)]
            yield pa.record_batch(columns, ["doc_id", "signature", "slot", "sighting"])


def _has_flag(flag: int) -> Column:
    return F.col("slot").bitwiseAND(flag) != 0


def _build_candidate_cells(entries: DataFrame, set_stats: DataFrame) -> DataFrame:
    """Group documents into candidate cells so that every similar pair shares at least one cell.

    A posting list holds the sets that share a signature, either of a full segment or of a deletion
    variant. Similar sets share many posting lists, so all lists with the same minimum id are
    merged into one cell, along with the sets that probe them.
    """
    index = entries.where(~_has_flag(GUEST)).select(
        "signature", _has_flag(DELETED).alias("deleted"), "doc_id"
    )
    posting_counts = checkpoint_and_cleanup(
        index.groupBy("signature").agg(
            F.count_if(~F.col("deleted")).alias("wholes"),
            F.count_if("deleted").alias("deletions"),
            F.min("doc_id").alias("cell"),
        )
    )
    probes = checkpoint_and_cleanup(
        _select_cheapest_probes(entries.join(posting_counts, "signature"), set_stats)
    )
    probed_lists = checkpoint_and_cleanup(
        probes.select("signature", "deleted", "cell").distinct()
    )
    matches = index.join(probed_lists, ["signature", "deleted"]).select(
        "doc_id", "cell", F.lit(False)
    )
    return checkpoint_and_cleanup(
        probes.select("doc_id", "cell", F.lit(True).alias("probes"))
        .union(matches)
        .groupBy("doc_id")
        .agg(F.collect_set("cell").alias("cells"), F.max("probes").alias("probes"))
        .join(set_stats, "doc_id")
        .withColumns({"home": F.array_min("cells"), "cell": F.explode("cells")})
        .select("cell", "doc_id", "bytes", "probes", "home")
    )


def _select_cheapest_probes(entries: DataFrame, set_stats: DataFrame) -> DataFrame:
    """Select the posting lists each set probes, skipping its ``spare`` most expensive allowances.

    An allowance of 1 probes for identical segments. An allowance of 2 also probes for segments
    with one shingle added or removed. Its cost is the total length of those posting lists.
    Zero-cost allowances are selected implicitly, so they need no row.
    """

    def build_probe(
        condition: Column, allowance: int, deleted: bool, cost: Column
    ) -> Column:
        fields = F.lit(allowance).alias("allowance"), F.lit(deleted).alias("deleted")
        return F.when(condition, F.struct(*fields, cost.alias("cost")))

    num_other_matches = F.col("wholes") - (~_has_flag(GUEST)).cast("int")
    num_deletions = F.col("deletions")
    is_full_segment = ~_has_flag(DELETED)
    probe_options = F.array(
        build_probe(
            is_full_segment & (num_other_matches > 0), 1, False, num_other_matches
        ),
        build_probe(
            is_full_segment & _has_flag(DEEP) & (num_other_matches + num_deletions > 0),
            2,
            True,
            num_deletions,
        ),
        build_probe(
            ~is_full_segment & (F.col("wholes") > 0), 2, False, F.col("wholes")
        ),
    )
    visit_index = _has_flag(GUEST).cast("int")
    segment = F.shiftright("slot", FLAG_BITS)
    cumulative_cost_window = Window.partitionBy("doc_id", visit_index, segment).orderBy(
        "allowance"
    )
    cost_desc_window = Window.partitionBy("doc_id", visit_index).orderBy(
        F.desc("price"), F.desc("allowance"), segment
    )
    return (
        entries.select("doc_id", "signature", "slot", "cell", F.inline(probe_options))
        .where("allowance IS NOT NULL")
        .join(set_stats.select("doc_id", "spare"), "doc_id")
        .withColumn("price", F.sum("cost").over(cumulative_cost_window))
        .withColumn("place", F.dense_rank().over(cost_desc_window))
        .where((F.col("place") > F.col("spare")[visit_index]) & (F.col("cost") > 0))
        .select("doc_id", "signature", "deleted", "cell")
    )
