import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from rosterlake.llm import queries
from rosterlake.llm.pivots import find_close_pairs, build_similarity_edges
from rosterlake.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from rosterlake.operators.summaries import create_local_dataframe
from rosterlake.session import temporary_settings
from rosterlake.sources.workspace import save
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    NO_BROADCASTS,
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    random_text,
    spaced_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_table, collect_tuples


def simhash(text, width=3):
    words = spaced_words(ascii_lower(text))
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + width]), 42) for n in starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def all_close_pairs(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    is_close = np.triu(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance, 1
    )
    return list(map(tuple, np.argwhere(is_close).tolist()))


def reference_components(num_nodes, edges):
    components = [{n} for n in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return list(map(min, components))


def clustered_fingerprints():
    """Generate random walks of one to three bit flips per step, plus a dense cluster near all ones."""
    rng, fingerprints = random.Random(1), set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(15):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
            fingerprints.add(value)
    bit_flips = combinations(range(0, 64, 5), 3)
    return sorted(
        fingerprints | {2**64 - 1 - sum(1 << bit for bit in bits) for bits in bit_flips}
    )


@pytest.mark.parametrize("width", [1, 3])
def test_fingerprints_match_reference(spark, width):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "x " * 9,
        random_text(1, 300_000),
        random_text(2, 50),
    ]
    rows = (
        documents(spark, texts).coalesce(1).select(fingerprint("text", width)).collect()
    )
    assert [value % 2**64 for (value,) in rows] == [
        simhash(text, width) for text in texts
    ]


@pytest.mark.parametrize("distance", [0, 1, 2, 4])
def test_find_close_pairs_returns_each_pair_once(distance):
    fingerprints = clustered_fingerprints()
    batches = find_close_pairs(np.array(fingerprints, np.uint64), distance)
    actual = sorted((min(pair), max(pair)) for batch in batches for pair in zip(*batch))
    assert actual == all_close_pairs(fingerprints, distance)


@pytest.mark.parametrize("cell_size", [8192, 24])
def test_edges_preserve_connectivity_across_shards_and_in_oversized_cells(
    spark, cell_size
):
    fingerprints = clustered_fingerprints()
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = build_similarity_edges(
        create_local_dataframe(spark, zip(signed), "fingerprint BIGINT"), 2, cell_size
    )
    pairs = [(signed.index(a), signed.index(b)) for a, b in collect_tuples(edges)]
    expected = reference_components(len(fingerprints), all_close_pairs(fingerprints, 2))
    assert reference_components(len(fingerprints), pairs) == expected


def test_report_matches_brute_force(spark, sample, tmp_path):
    texts = [row["text"] for row in read_table(sample, "documents")]
    texts += [
        f"{text} {random_text(0, extra_words)}"
        for text in texts[:100]
        for extra_words in range(1, 6)
    ]
    save(documents(spark, texts), "documents", str(tmp_path))
    fingerprints = list(map(simhash, texts))
    component_ids = reference_components(len(texts), all_close_pairs(fingerprints, 2))
    assert len(set(component_ids)) < len(set(fingerprints)) < len(texts)
    expected = [
        (n, f"{value:016x}", component_ids[n]) for n, value in enumerate(fingerprints)
    ]
    with temporary_settings(spark, NO_BROADCASTS):
        assert_same_rows(queries.near_duplicates(spark, str(tmp_path)), expected)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    a, b, c, d = (random_text(seed, 60) for seed in range(4))
    rows = [
        (5, a),
        (5, a),
        (None, a),
        (7, a.upper()),
        (5, b),
        (None, c),
        (None, c),
        (8, None),
    ]
    rows += [(9, " "), *((n, d) for n in range(100, 3000))]
    docs = with_conflicting_columns(
        create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA),
        "identity",
        "place",
        "_salt",
        "count",
    )
    with temporary_settings(spark, NO_BROADCASTS):
        deduplicated = drop_near_duplicates(docs)
        assert deduplicated.columns == docs.columns
        assert_same_rows(
            collect_tuples(deduplicated, "doc_id", "text", "place"),
            [
                (*row, "extra")
                for row in [(5, a), (5, b), (None, c), (8, None), (100, d)]
            ],
        )


def test_null_ids_and_empty_tables(spark):
    docs = create_local_dataframe(
        spark, [(None, "x"), (None, "y"), (4, "y")], DOCUMENTS_SCHEMA
    )
    groups = collect_tuples(find_near_duplicate_groups(docs), "doc_id", "component_id")
    assert_same_rows(groups, [(None, None), (None, 4), (4, 4)])
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
