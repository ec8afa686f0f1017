from collections import Counter

from rosterlake.llm import queries
from rosterlake.llm.quality_rules import (
    STATISTIC_COLUMNS,
    QualityThresholds,
    apply_quality_rules,
)
from rosterlake.operators.summaries import create_local_dataframe
from rosterlake.session import temporary_settings
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    NO_BROADCASTS,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    spaced_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_table, collect_tuples


def reference_statistics(text):
    text, words = text or "", spaced_words(text)
    lines = [line for line in text.split("\n") if spaced_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_words = len(
        {
            n + k
            for n, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 50 or 2 * repeated_words > len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_words,
        failed,
    )


def test_statistics_match_reference(spark):
    half_repeated = f"{random_text(3, 15)} {random_text(4, 30)} {random_text(3, 15)}"
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        random_text(1, 49),
        random_text(1, 50),
        half_repeated,
    ]
    texts += [
        f"{half_repeated} {random_text(3, 3)}",
        random_text(2, 300_000, 300).replace(" a ", "\n"),
    ]
    result = apply_quality_rules(documents(spark, texts).coalesce(1), "source")
    expected = [(n, *reference_statistics(text)) for n, text in enumerate(texts)]
    assert [row[-1] for row in expected[-5:]] == [True, False, False, True, False]
    assert_same_rows(
        collect_tuples(result, "doc_id", *STATISTIC_COLUMNS, "base_failed"), expected
    )


def test_removes_boilerplate_per_host_and_rejects_mostly_boilerplate_documents(spark):
    menu = random_text(99, 40)
    rows = [
        (n, f"Page {n}: HOME!\n{random_text(n, 60)}\n---\npage 7 home", None)
        for n in range(3)
    ]
    rows += [(3, f"Page 3: HOME!\n{random_text(3, 60)}", "other")]
    rows += [
        (4 + n, f"{menu}\n{random_text(n, word_count)}", "shop")
        for n, word_count in enumerate((39, 40, 200))
    ]
    docs = with_conflicting_columns(
        create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA),
        "host",
        "digest",
        "kept",
        "lines",
    )
    with temporary_settings(spark, NO_BROADCASTS):
        result = apply_quality_rules(
            docs, "source", QualityThresholds(max_line_documents=2)
        ).toArrow()
    assert sorted(
        collect_tuples(result, "doc_id", "removed_lines", "removed_words", "clean_text")
    ) == [
        *((n, [0, 3], 6, f"{random_text(n, 60)}\n---") for n in range(3)),
        (3, [], 0, rows[3][1]),
        *(
            (4 + n, [0], 40, random_text(n, word_count))
            for n, word_count in enumerate((39, 40, 200))
        ),
    ]
    assert [
        row for row in collect_tuples(result, "doc_id", "kept") if row[1] is not True
    ] == [(4, False)]
    assert set(collect_tuples(result, "host", "digest", "lines")) == {("extra",) * 3}


def test_boilerplate_requires_six_distinct_documents(spark):
    rows = [(1, random_text(0, 60), "web")] * 20 + [(None, None, None)] * 2
    rows += [
        (n, "rare line\n" * (n < 8) + random_text(n, 60), "web") for n in range(2, 700)
    ]
    rows += [(n, f"rarer one\n{random_text(n, 60)}", "web") for n in range(700, 705)]
    result = apply_quality_rules(
        create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA), "source"
    )
    assert_same_rows(
        collect_tuples(result, "doc_id", "clean_text", "kept"),
        [
            (n, text and text.removeprefix("rare line\n"), text is not None)
            for n, text, _ in rows
        ],
    )


def test_removes_low_frequency_boilerplate_on_large_host(spark):
    passage = random_text(9999, 70)
    rows = [
        (n, f"{passage}\n" * (n < 36) + random_text(n, 60), "web") for n in range(8000)
    ]
    result = apply_quality_rules(
        create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA), "source"
    )
    assert_same_rows(
        collect_tuples(result, "doc_id", "removed_words", "clean_text", "kept"),
        [(n, 70 * (n < 36), random_text(n, 60), n >= 36) for n in range(8000)],
    )


def test_empty_table(spark):
    assert apply_quality_rules(documents(spark, []), "source").isEmpty()


def test_report_matches_reference_statistics_and_keeps_typical_documents(spark, sample):
    report = queries.quality_verdicts(spark, sample).toArrow()
    expected = [
        (row["doc_id"], *reference_statistics(row["text"]))
        for row in read_table(sample, "documents")
    ]
    assert_same_rows(
        collect_tuples(report, "doc_id", *STATISTIC_COLUMNS, "base_failed"), expected
    )
    verdict_counts = Counter(collect_tuples(report, "base_failed", "kept"))
    assert (
        verdict_counts[True, True] == 0
        and verdict_counts[False, True] > 50 * verdict_counts[False, False]
    )
