"""Near-duplicate detection using connected components of similar SimHash fingerprints."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.arrays import expand_ranges, sizes_to_offsets
from rosterlake.llm.batches import store_in_batches
from rosterlake.llm.exclusion import anti_join_exclusions
from rosterlake.llm.pivots import build_similarity_edges
from rosterlake.llm.words import NON_SPACE_MASK, byte_sizes, map_texts, split_words
from rosterlake.operators.components import connected_components
from rosterlake.operators.joins import join_salted
from rosterlake.operators.keyed import first_per_key, unique_column_name
from rosterlake.sources.workspace import store

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash, setting each bit set in over half its XXH64 shingle hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. Every
    occurrence is counted. A shorter text is one shingle, and a text with no words hashes to 0.
    """
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), text, "BIGINT"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the
    minimum ID in the document's connected component, and is null only if all its IDs are null.
    Texts with no words form one group. Fingerprints are deduplicated before the similarity search.
    """
    doc_fingerprints = store_in_batches(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    distinct_fingerprints = store(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("least_id"), F.count("*").alias("copies")
        )
    )
    components = connected_components(
        build_similarity_edges(distinct_fingerprints, max_distance)
    )
    duplicates = store(
        distinct_fingerprints.join(
            components, F.col("fingerprint") == F.col("node"), "left"
        )
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "least_id", "coalesce(component, fingerprint) AS component"
        )
    )
    component_ids = store(
        duplicates.groupBy("component").agg(F.min("least_id").alias("component_id"))
    )
    component_lookup = join_salted(
        duplicates, component_ids, ["component"], "inner"
    ).select("fingerprint", "component_id")
    return join_salted(
        doc_fingerprints, store(component_lookup), ["fingerprint"], "left"
    ).withColumn("component_id", F.coalesce("component_id", "doc_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, preserving all columns.

    The row with the smallest ``doc_id`` is kept (nulls last), with ties broken by digest.
    """
    sort_key = F.expr(
        "struct(doc_id IS NULL AS nameless, doc_id, unhex(md5(text)) AS digest)"
    )
    key_col = unique_column_name("identity", docs)
    groups = find_near_duplicate_groups(
        docs.select(sort_key.alias("doc_id"), "text"), shingle_words, max_distance
    ).selectExpr(f"doc_id AS {key_col}", "doc_id = component_id AS stays")
    duplicate_keys = store(
        groups.groupBy(key_col, "stays").count().filter("NOT stays OR count > 1")
    )

    keyed_docs = docs.withColumn(key_col, sort_key)
    deduped = anti_join_exclusions(keyed_docs, duplicate_keys, key_col)
    tied_keys = duplicate_keys.filter("stays").select(key_col)
    if not tied_keys.isEmpty():
        tied_docs = join_salted(
            keyed_docs, tied_keys, [key_col], "left_semi", skewed_like=groups
        )
        deduped = deduped.union(
            first_per_key(tied_docs, [key_col], [F.md5(F.to_json(F.struct("*")))])
        )
    return deduped.drop(key_col)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(texts, NON_SPACE_MASK)
    all_words = pa.LargeListArray.from_arrays([0, len(words.values)], words.values)
    joined_words = pc.binary_join(all_words, pa.scalar(" ", pa.large_string()))
    joined_words = joined_words[0].as_buffer().to_pybytes()
    word_starts = sizes_to_offsets(byte_sizes(words.values) + 1)
    text_starts = sizes_to_offsets(words.counts)

    widths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(widths, words.counts - widths + 1, 0)
    bit_counts = np.zeros((len(texts), 64), np.int32)
    hash_fn = xxhash.xxh64_intdigest
    for text_idx, word_idx in expand_ranges(
        text_starts[:-1], text_starts[:-1] + n_shingles
    ):
        starts = word_starts[word_idx]
        stops = word_starts[word_idx + widths[text_idx]] - 1
        spans = zip(starts.data, stops.data)
        hashes = np.array(
            [hash_fn(joined_words[a:b], HASH_SEED) for a, b in spans], np.uint64
        )
        run_starts = np.flatnonzero(np.diff(text_idx, prepend=-1))
        for bit in range(64):
            bit_counts[text_idx[run_starts], bit] = np.add.reduceat(
                hashes >> np.uint64(bit) & 1, run_starts
            )
    majority_bits = np.packbits(
        2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little"
    )
    return pa.array(majority_bits.view("<i8").ravel())
