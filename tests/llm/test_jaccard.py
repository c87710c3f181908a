"""Test the Jaccard similarity join and its helpers against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_data_dir,
    run_reference_sql,
    collect_tuples,
)
from tillstream.llm import overlaps, queries
from tillstream.llm.components import connected_components
from tillstream.llm.jaccard import drop_near_duplicates, find_near_duplicate_groups
from tillstream.llm.segments import SegmentationScheme


def shingle_set(text, length):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + length])
        for i in range(max(len(words) - length + 1, bool(words)))
    }


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force(texts, length, similarity):
    shingle_sets = [shingle_set(text, length) for text in texts]
    threshold = Fraction(str(similarity))
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and len(a & b) >= threshold * len(a | b)
    ]
    component_ids = reference_connected_components(range(len(shingle_sets)), edges)
    return [(i, len(shingle_sets[i]), root) for i, root in component_ids.items()]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


@pytest.mark.parametrize(
    ("length", "similarity", "block_weight"),
    [(1, 0.8, 10**6), (3, 0.9, 20_000), (5, 0.8, 9_000)],
)
def test_groups_match_brute_force_near_threshold(
    spark, length, similarity, block_weight
):
    rng = random.Random(length)
    long_text = generate_text(rng, 20_000)
    footer = generate_text(rng, 40)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        long_text,
        apply_random_edits(rng, long_text, 50),
    ]
    texts += [f"{generate_text(rng, i % 9)} {footer}" for i in range(40)]
    for size in range(4, 200, 3):
        original, num_edits = (
            generate_text(rng, size),
            round(size * (1 - similarity) / length) + 1,
        )
        num_variants = 40 if size == 100 else rng.randint(1, 3)
        texts += [
            original,
            *(
                apply_random_edits(rng, original, num_edits)
                for _ in range(num_variants)
            ),
        ]
    rng.shuffle(texts)

    result = find_near_duplicate_groups(
        create_documents_df(spark, texts), length, similarity, block_weight
    )

    assert sorted(collect_tuples(result)) == brute_force(texts, length, similarity)


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.9, 0.99])
def test_visited_bands_cover_all_candidate_sizes(similarity):
    scheme = SegmentationScheme(3, similarity)
    band_by_size = [None, *(scheme.visits(size)[0].band for size in range(1, 400))]

    for size in range(1, 400):
        expected_bands = {
            band_by_size[n] for n in range(1, size + 1) if scheme.similar(n, size)
        }
        assert {visit.band for visit in scheme.visits(size)} == expected_bands
        assert all(visit.spare >= visit.deep_segments for visit in scheme.visits(size))


def test_overlap_counts_are_exact_with_chunked_matrix(monkeypatch):
    monkeypatch.setattr(overlaps, "_MATRIX_CELLS", 50)
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcD", k=n)) for n in range(1, 60, 4)]
    shingle_sets = [shingle_set(text, 3) for text in texts]

    counts = overlaps.overlap_counts(tuple(text.encode() for text in texts), 3)

    assert counts.tolist() == [[len(a & b) for a in shingle_sets] for b in shingle_sets]


def test_connected_components_of_chains_stars_and_cycles(spark):
    chain = random.Random(2).sample(range(-30, 30), 60)
    edges = [*zip(chain, chain[1:]), *((199, node) for node in range(100, 150))]
    edges += [(300, 301), (301, 302), (302, 300), (301, 300), (400, 400)]
    component_ids = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )

    result = connected_components(spark.createDataFrame(edges, "a long, b long"))

    assert dict(collect_tuples(result)) == {
        node: root for node, root in component_ids.items() if node != root
    }


def test_keeps_one_document_per_group(spark):
    rows = [
        (None, "a b"),
        (5, "a b"),
        (3, "A  b"),
        (3, "A  b"),
        (7, None),
        (8, None),
        (9, "c"),
    ]

    result = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows))
    )

    assert result.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMNS]
    assert sorted(collect_by_id(result)) == [3, 7, 8, 9]
    assert find_near_duplicate_groups(create_documents_df(spark, [])).count() == 0


def test_job_matches_reference_sql(spark):
    data_dir = get_data_dir("sf0.01")

    result = queries.jaccard_components(spark, data_dir)
    assert_same_rows(result, run_reference_sql(data_dir, "jaccard_components"))
