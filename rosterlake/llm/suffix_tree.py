"""Word-level language model based on a probabilistic suffix tree.

The root is a unigram model over all training tokens. A context of one or more tokens becomes a
node if its next-token distribution diverges from that of its suffix. Each token is scored using
the longest suffix of its history that is a node.

A node stores the next tokens that meet a minimum count, and backs off to its suffix's distribution
to allocate the remaining probability mass. Every level therefore grows with the corpus, so it is
kept as a DataFrame and accessed through joins.

Each n-gram is identified by a 64-bit hash, its ``key``. Nodes are stored as factors applied to
their suffix's probabilities, so the log probability of a text is a sum of n-gram weights.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.llm.arrays import build_list_array, sizes_to_offsets, build_struct_array
from rosterlake.llm.batches import enable_shuffle_cleanup, store_in_batches
from rosterlake.llm.key_filter import KeyFilter
from rosterlake.llm.lookups import (
    PACKED_LOOKUPS_TYPE,
    pack_lookups,
    sum_lookups_by_document,
)
from rosterlake.llm.model_files import load_arrays, save_arrays
from rosterlake.llm.words import (
    NON_SPACE_MASK,
    iter_text_chunks,
    map_texts,
    split_words,
)
from rosterlake.operators.joins import join_salted
from rosterlake.sources.workspace import store

# End-of-text token. It cannot collide with a word, since words contain no whitespace.
END = "\n"

# Additive smoothing at the root, applied to every token and to one out-of-vocabulary token.
PSEUDO_COUNT = 0.5

# Max top-frequency weights cached in tasks. The rest are joined, so scores are unaffected.
CACHED_WEIGHTS = 1 << 19

_COUNT_CHUNK_BYTES = 2 << 20
_TOKENS_PER_BUCKET = 1 << 19
_WEIGHT_COLUMNS = ("n_known", "n_in_context", "log_weight", "lift")
_PARTIAL_SCORE_SCHEMA = f"n_tokens BIGINT, {' DOUBLE, '.join(_WEIGHT_COLUMNS)} DOUBLE, lookups {PACKED_LOOKUPS_TYPE}"
_PARTIAL_COUNTS_SCHEMA = (
    "bucket BIGINT, context ARRAY<BIGINT>, suffix ARRAY<BIGINT>, count ARRAY<INT>"
)


@dataclass(frozen=True)
class SuffixTreeParams:
    """Hyperparameters for training the suffix tree.

    Attributes:
        max_depth: Maximum context length in tokens.
        min_count: Minimum number of times a token must follow a context to be stored. Every
            context with such a token is a candidate node.
        discount: Subtracted from each stored count and reallocated to the suffix's distribution.
        min_divergence: Minimum Kullback-Leibler divergence from the suffix, in nats, for a context
            to become a node. The likelihood gain must also exceed the BIC penalty for its entries.
    """

    max_depth: int = 3
    min_count: int = 5
    discount: float = 0.75
    min_divergence: float = 0.01


@dataclass(frozen=True)
class SuffixTreeModel:
    """A trained model, consisting of the weights table, tree depth and training token counts.

    ``weights`` holds each n-gram's ``key``, ``count`` and per-occurrence score contributions:

    * ``n_known`` and ``log_weight``: for a unigram, 1 and the log10 ratio of its root probability
      to that of an unseen token.
    * ``n_in_context``: 1 for a node whose only ancestor node is the root.
    * ``lift``: the log10 backoff weight if the n-gram is a node; plus, if it is a node followed by
      a stored token, that token's log10 factor minus the node's backoff weight.

    Text is split on ASCII whitespace, ASCII-lowercased, and terminated with one ``END`` token.
    """

    weights: DataFrame
    depth: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(
        cls, docs: DataFrame, params: SuffixTreeParams = SuffixTreeParams()
    ) -> Self:
        """Train on the ``text`` column, with one pass for the vocabulary and one per tree level."""
        texts = docs.select("text")
        with enable_shuffle_cleanup(docs.sparkSession):
            counts = texts.mapInArrow(_count_tokens, "key BIGINT, count BIGINT")
            unigrams = store_in_batches(
                counts.groupBy("key").agg(F.sum("count").alias("count"))
            )
            n_tokens, n_distinct = unigrams.selectExpr(
                "ifnull(sum(count), 0)", "count(*)"
            ).first()
            probability = (F.col("count") + PSEUDO_COUNT) / _smoothed_root_total(
                n_tokens, n_distinct
            )
            level = unigrams.where(F.col("count") >= params.min_count).withColumns(
                {"probability": probability, "in_context": F.lit(False)}
            )
            log_weight = f"log10(1 + count / {PSEUDO_COUNT}D)"
            depth, weight_dfs = 0, [
                _select_weights(unigrams, n_known="1", log_weight=log_weight)
            ]
            while depth < params.max_depth:
                ngrams = _count_ngrams(
                    texts, level, depth + 1, n_tokens, params.min_count
                )
                if ngrams.isEmpty():
                    break
                nodes, level = _grow_level(level, ngrams, params)
                weight_dfs.append(
                    _select_weights(
                        nodes, n_in_context="int(NOT below_node)", lift="backoff"
                    )
                )
                weight_dfs.append(
                    _select_weights(level.where("lift IS NOT NULL"), lift="lift")
                )
                depth += 1
            by_ngram = reduce(DataFrame.unionByName, weight_dfs).groupBy("key")
            weights = store(
                by_ngram.agg(F.max("count").alias("count"), *_weight_sum_aggs())
            )
        return cls(weights, depth, n_tokens, n_distinct)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        totals = load_arrays(spark, f"{path}/summary")["totals"].to_pylist()
        return cls(spark.read.parquet(f"{path}/weights"), *totals)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new ``path``. A partially written model cannot be loaded."""
        self.weights.write.parquet(f"{path}/weights")
        save_arrays(
            spark,
            f"{path}/summary",
            totals=(self.depth, self.n_tokens, self.n_distinct),
        )

    def score(
        self, docs: DataFrame, passthrough_cols: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Score each row's ``text``, returning ``passthrough_cols`` and the columns below.

        * ``n_tokens``, ``n_known`` (tokens seen in training) and ``n_in_context`` (tokens scored
          by a non-root node).
        * ``base_score`` and ``score``: log10 probability under the unigram model and the full tree.

        Null or empty text is scored as a single ``END`` token. A model trained on no data scores 0.
        """
        cache = _WeightCache.of(self.weights, self.depth)
        partial_score = map_texts(cache.score_partly, "text", _PARTIAL_SCORE_SCHEMA)
        documents = store_in_batches(
            docs.select(
                F.struct(*passthrough_cols).alias("carried"),
                partial_score.alias("partly"),
            ).select(
                F.monotonically_increasing_id().alias("document"), "carried", "partly.*"
            )
        )
        uncached_weights = self.weights.where(F.col("count") <= cache.above_count).drop(
            "count"
        )
        uncached_sums = sum_lookups_by_document(documents, uncached_weights)
        uncached_sums = uncached_sums.withColumnsRenamed(
            {name: f"_{name}" for name in _WEIGHT_COLUMNS}
        )
        totals = {
            name: F.expr(f"{name} + ifnull(_{name}, 0)") for name in _WEIGHT_COLUMNS
        }
        oov_log_prob = math.log10(
            PSEUDO_COUNT / _smoothed_root_total(self.n_tokens, self.n_distinct)
        )
        base_score = F.col("n_tokens") * oov_log_prob + totals["log_weight"]
        return documents.join(uncached_sums, "document", "left").select(
            "carried.*",
            "n_tokens",
            totals["n_known"].cast("long").alias("n_known"),
            totals["n_in_context"].cast("long").alias("n_in_context"),
            base_score.alias("base_score"),
            (base_score + totals["lift"]).alias("score"),
        )


@dataclass(frozen=True)
class _WeightCache:
    """Weights of n-grams with a count over ``above_count``, and a membership filter of all keys."""

    depth: int
    above_count: int
    keys: pd.Index
    weights: dict[str, np.ndarray]
    weighted: KeyFilter

    @classmethod
    def of(cls, weights: DataFrame, depth: int) -> Self:
        # Safe to collect: counts that sum to n have fewer than sqrt(2 n) distinct values.
        histogram = weights.groupBy("count").agg(F.count("*")).collect()
        count_cutoff, capacity = 0, CACHED_WEIGHTS
        for count, n_keys in sorted(histogram, reverse=True):
            if (capacity := capacity - n_keys) < 0:
                count_cutoff = count
                break
        rows = weights.where(F.col("count") > count_cutoff).drop("count")
        rows = rows.withColumns(
            {name: F.col(name).cast("byte") for name in _WEIGHT_COLUMNS[:2]}
        ).toArrow()
        columns = {name: rows[name].to_numpy() for name in rows.column_names}
        return cls(
            depth,
            count_cutoff,
            pd.Index(columns.pop("key")),
            columns,
            KeyFilter.of(weights),
        )

    def score_partly(self, texts: pa.Array) -> pa.Array:
        """Return each text's cached weight sums and the keys that missed the cache."""
        vocab_keys, token_ids, text_idx = _tokenize(texts)
        # Unigrams repeat often, so look up each distinct token only once.
        keys = vocab_keys[token_ids]
        cache_idx = self.keys.get_indexer(vocab_keys)[token_ids]
        starts = np.flatnonzero(self.weighted.may_hold(vocab_keys)[token_ids])
        candidates = [(keys[starts], text_idx[starts], cache_idx[starts])]
        for length in range(2, self.depth + 2):
            keys = _hash_ngrams(keys[:-1], keys[1:])
            starts = np.flatnonzero(
                _is_within_one_text(text_idx, length) & self.weighted.may_hold(keys)
            )
            ngram_keys = keys[starts]
            candidates.append(
                (ngram_keys, text_idx[starts], self.keys.get_indexer(ngram_keys))
            )

        sums = {name: np.zeros(len(texts)) for name in _WEIGHT_COLUMNS}
        uncached = []
        for keys, key_text_idx, cache_idx in candidates:
            hits = np.flatnonzero(cache_idx >= 0)
            misses = np.flatnonzero(cache_idx < 0)
            uncached.append((keys[misses], key_text_idx[misses]))
            cache_idx = cache_idx[hits]
            bounds = np.searchsorted(key_text_idx[hits], range(len(texts) + 1))
            texts_with_hits = np.flatnonzero(np.diff(bounds))
            for name, weights in self.weights.items():
                hit_weights = weights.take(cache_idx)
                sums[name][texts_with_hits] += np.add.reduceat(
                    hit_weights, bounds[texts_with_hits], dtype=float
                )
        lookups = pack_lookups(*map(np.concatenate, zip(*uncached)), len(texts))
        return build_struct_array(
            n_tokens=np.bincount(text_idx), **sums, lookups=lookups
        )


def _smoothed_root_total(n_tokens: int, n_distinct: int) -> float:
    return n_tokens + PSEUDO_COUNT * (n_distinct + 1)


def _select_weights(ngrams: DataFrame, **exprs: str) -> DataFrame:
    return ngrams.selectExpr(
        "key", "count", *(f"{exprs.get(w, 0)} AS {w}" for w in _WEIGHT_COLUMNS)
    )


def _weight_sum_aggs() -> list[Column]:
    return [F.sum(name).alias(name) for name in _WEIGHT_COLUMNS]


def _grow_level(
    prev_level: DataFrame, ngrams: DataFrame, params: SuffixTreeParams
) -> tuple[DataFrame, DataFrame]:
    """Smooth each context's next-token distribution and return the new nodes and the next level.

    ``context`` (an n-gram minus its last token) and ``suffix`` (minus its first) are join keys into
    ``prev_level``. A context that fails the divergence test inherits its suffix's distribution,
    but can still be extended into a deeper node.
    """
    contexts = (
        ngrams.groupBy("context")
        .agg(F.count("*").alias("n_listed"))
        .join(prev_level.selectExpr("key AS context", "count AS size"), "context")
    )
    suffixes = prev_level.selectExpr(
        "key AS suffix", "probability AS inherited", "in_context"
    )
    entries = join_salted(ngrams, contexts, ["context"], "inner")
    entries = join_salted(entries, suffixes, ["suffix"], "inner", skewed_like=ngrams)
    smoothed_prob = f"(count - {params.discount}D * (1 - n_listed * inherited)) / size"
    entries = store(entries.drop("suffix")).withColumn(
        "smoothed", F.expr(smoothed_prob)
    )

    nodes = store(
        entries.groupBy("context", "size", "n_listed")
        .agg(
            F.expr("1 - sum(smoothed) AS rest"),
            F.expr("try_divide(1 - sum(smoothed), 1 - sum(inherited)) AS factor"),
            F.expr("sum(smoothed * ln(smoothed / inherited)) AS of_listed"),
            F.expr("bool_or(in_context) AS below_node"),
        )
        .withColumn("divergence", F.expr("of_listed + rest * ln(factor)"))
        .where("size * divergence > n_listed * ln(size) / 2")
        .where(F.col("divergence") >= params.min_divergence)
        .selectExpr(
            "context AS key", "size AS count", "log10(factor) AS backoff", "below_node"
        )
    )
    backoffs = nodes.selectExpr("key AS context", "backoff")
    level = join_salted(entries, backoffs, ["context"], "left").selectExpr(
        "key",
        "count",
        "if(backoff IS NULL, inherited, smoothed) AS probability",
        "in_context OR backoff IS NOT NULL AS in_context",
        "log10(smoothed / inherited) - backoff AS lift",
    )
    return nodes, store(level)


def _count_ngrams(
    texts: DataFrame, prev_level: DataFrame, depth: int, n_tokens: int, min_count: int
) -> DataFrame:
    """Count the n-grams of length ``depth + 1`` that occur at least ``min_count`` times.

    ``prev_level`` holds the frequent n-grams of length ``depth``. Most n-grams occur only once,
    so there are many partial counts. They are shuffled as one list per bucket instead of one row
    per n-gram, and the number of buckets scales with the corpus.
    """
    frequent_filter = KeyFilter.of(prev_level)
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(8 * n_partitions, n_tokens // _TOKENS_PER_BUCKET)

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for vocab_keys, token_ids, text_idx in _iter_token_chunks(batches):
            keys = vocab_keys[token_ids]
            for _ in range(depth - 1):
                keys = _hash_ngrams(keys[:-1], keys[1:])
            # Apriori pruning: an n-gram cannot be more frequent than its context or its suffix.
            is_candidate = frequent_filter.may_hold(keys)
            starts = np.flatnonzero(
                is_candidate[:-1]
                & is_candidate[1:]
                & _is_within_one_text(text_idx, depth + 1)
            )
            ngrams = _sum_ngram_counts(
                keys[starts], keys[starts + 1], np.ones(len(starts), np.int32)
            )
            yield _bucket_ngrams(ngrams, n_buckets)

    def merge_partial_counts(bucket: pa.Table) -> pa.Table:
        ngrams = _sum_ngram_counts(
            *(pc.list_flatten(bucket[name]) for name in ("context", "suffix", "count"))
        )
        return pa.table(ngrams).filter(ngrams["count"] >= min_count)

    buckets = texts.mapInArrow(compute_partial_counts, _PARTIAL_COUNTS_SCHEMA).groupBy(
        "bucket"
    )
    schema = "key BIGINT, context BIGINT, suffix BIGINT, count BIGINT"
    return store_in_batches(buckets.applyInArrow(merge_partial_counts, schema))


def _sum_ngram_counts(
    contexts: ArrayLike, suffixes: ArrayLike, counts: ArrayLike
) -> dict[str, np.ndarray]:
    contexts, suffixes, counts = map(np.asarray, (contexts, suffixes, counts))
    codes, keys = pd.factorize(_hash_ngrams(contexts, suffixes))
    row_idx = np.empty(len(keys), np.int64)
    row_idx[codes] = np.arange(len(codes))
    sums = np.bincount(codes, counts).astype(np.int64)
    return {
        "key": keys,
        "context": contexts[row_idx],
        "suffix": suffixes[row_idx],
        "count": sums,
    }


def _bucket_ngrams(ngrams: dict[str, np.ndarray], n_buckets: int) -> pa.RecordBatch:
    codes, buckets = pd.factorize(ngrams["key"] % n_buckets)
    order = np.argsort(codes.astype(np.min_scalar_type(n_buckets)), kind="stable")
    columns = ngrams["context"], ngrams["suffix"], ngrams["count"].astype(np.int32)
    lists = [
        build_list_array(pa.array(column[order]), codes, len(buckets))
        for column in columns
    ]
    return pa.record_batch([buckets, *lists], ["bucket", "context", "suffix", "count"])


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for vocab_keys, token_ids, _ in _iter_token_chunks(batches):
        yield pa.record_batch([vocab_keys, np.bincount(token_ids)], ["key", "count"])


def _iter_token_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"], _COUNT_CHUNK_BYTES):
            yield _tokenize(batch["text"][chunk])


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary's hash keys, and each token's vocabulary index and text index."""
    words = split_words(texts, NON_SPACE_MASK)
    token_ids, vocab = words.encoded()
    vocab_bytes = [
        *vocab.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
        END.encode(),
    ]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64).view(
        np.int64
    )
    token_ids = np.insert(
        token_ids, sizes_to_offsets(words.counts)[1:], len(vocab)
    ).astype(np.intp)
    return hashes, token_ids, np.repeat(np.arange(len(texts)), words.counts + 1)


def _hash_ngrams(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Compute n-gram keys, mixing the context as in SplitMix64 to make them order-sensitive."""
    mixed = contexts.view(np.uint64)
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
    return (mixed ^ mixed >> 31).view(np.int64) + suffixes


def _is_within_one_text(text_idx: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the n-grams of ``length`` tokens that do not cross a text boundary."""
    end_text_idx = text_idx[length - 1 :]
    return text_idx[: len(end_text_idx)] == end_text_idx
