"""Report queries that each apply one corpus operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.llm import corpus, mixing
from rosterlake.llm.corpus import held_out, read_table
from rosterlake.llm.decontamination import PhraseIndex
from rosterlake.llm.quality_rules import STATISTIC_COLUMNS, apply_quality_rules
from rosterlake.llm.simhash import find_near_duplicate_groups
from rosterlake.llm.suffix_tree import SuffixTreeModel
from rosterlake.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from rosterlake.llm.warc import read_warc, resolve_revisits, write_warc
from rosterlake.operators.summaries import create_local_dataframe
from rosterlake.sources.workspace import resolve_output_folder, store

# Static URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are part of a 10-gram match with a benchmark item."""
    index = PhraseIndex.build(read_table(spark, data_dir, "documents"))
    passages = index.search(read_table(spark, data_dir, "benchmark"))
    return index.contamination(passages).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by how well it compresses against high- versus low-quality text."""
    docs = read_table(spark, data_dir, "documents")
    prediction = corpus.train_quality(docs, data_dir).judge()
    scored = _classify_documents(
        docs, prediction, corpus.QUALITY_FOLD, corpus.QUALITY_THRESHOLD
    )
    return scored.withColumn("size_difference", F.col("verdict.difference")).drop(
        "verdict"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and the offsets of its toxic spans."""
    docs = read_table(spark, data_dir, "documents")
    prediction = corpus.train_toxicity(docs, data_dir).tag()
    scored = _classify_documents(
        docs, prediction, corpus.TOXICITY_FOLD, corpus.TOXICITY_THRESHOLD
    )
    offsets = F.expr(
        "array_join(transform(verdict.spans, s -> concat(s.start, '-', s.stop)), ',')"
    )
    return scored.withColumn("toxic_offsets", offsets).drop("verdict")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a suffix tree language model trained on 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(corpus.LANGUAGE_MODEL_FOLD)
    model = SuffixTreeModel.fit(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "n_in_context",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC with payload deduplication, then read back the record metadata."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = resolve_output_folder(spark, output_dir)
    write_warc(pages, archive_dir)
    payload_cols = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = read_warc(spark, archive_dir).withColumns(payload_cols)
    records = records.select(
        "page_id", "record_type", "record_id", "refers_to_record", *payload_cols
    )
    id_type = pages.schema["page_id"].dataType
    return resolve_revisits(store(records), list(payload_cols)).select(
        F.col("page_id").cast(id_type),
        *payload_cols,
        "record_type",
        F.col("refers_to").cast(id_type)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a source mix the size of the corpus."""
    doc_sizes = mixing.measure(read_table(spark, data_dir, "documents"))
    doc_sizes = store(doc_sizes.select("doc_id", "source", "size", "draw"))
    plan = mixing.plan_mix(
        doc_sizes, mixing.assign_cyclic_weights(doc_sizes, corpus.SOURCE_WEIGHTS)
    )
    return mixing.with_repeats(doc_sizes, plan).select(
        "doc_id", "size", "source_size", "target", "taken", "repeats", "source"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum ID in its near-duplicate group."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    ).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule in ``URL_RULES`` that matches its URL."""
    rules = create_local_dataframe(
        spark, URL_RULES, "host STRING, path STRING, verdict STRING"
    )
    results = apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return results.select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are too short, too repetitive, or mostly per-source boilerplate."""
    results = apply_quality_rules(
        read_table(spark, data_dir, "documents"), host="source"
    )
    return results.select(
        "doc_id", *STATISTIC_COLUMNS, "base_failed", "kept", "removed_words"
    )


def _classify_documents(
    docs: DataFrame, prediction: Column, fold: tuple[int, int], threshold: float
) -> DataFrame:
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id",
        held_out(fold).alias("held_out"),
        "verdict.score",
        (F.col("verdict.score") >= threshold).cast("int").alias("predicted"),
        "verdict",
    )
