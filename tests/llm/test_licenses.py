from os.path import commonprefix

from hypothesis import given, settings
from hypothesis import strategies as st

from forgelens.llm import queries
from forgelens.llm.license_texts import TEMPLATES
from forgelens.llm.licenses import scan_licenses
from forgelens.llm.suffix_automaton import SuffixAutomaton
from forgelens.statements import sql_text
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_documents_df,
    tokenize_alphanumeric,
    table,
)
from tests.support import assert_matches_sql

MIT_LICENSE_TEXT = max((text for label, text in TEMPLATES if label == "mit"), key=len)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("abc", max_size=9), max_size=4), st.text("abcd", max_size=25))
def test_matching_statistics_and_occurrences_match_brute_force(templates, text):
    automaton = SuffixAutomaton([template.encode() for template in templates])
    states, lengths = automaton.matching_statistics(text.encode())
    for end, (state, length) in enumerate(zip(states, lengths), 1):
        common_suffix_lengths = {
            (template_id, template_end): len(
                commonprefix([template[:template_end][::-1], text[:end][::-1]])
            )
            for template_id, template in enumerate(templates)
            for template_end in range(1, len(template) + 1)
        }
        assert length == max(common_suffix_lengths.values(), default=0)
        actual = {
            position: min(n, length)
            for position, n in automaton.occurrences(state).items()
        }
        assert actual == {
            position: n for position, n in common_suffix_lengths.items() if n
        }


def test_finds_all_phrase_occurrences_without_crossing_document_boundaries(spark):
    texts = [
        "x CC-BY cc\nby, ALL rights... reserved cc",
        "by general public",
        "license écc by",
    ]
    rows = index_by_id(scan_licenses(create_documents_df(spark, texts).coalesce(1)))
    assert [tuple(occurrence) for occurrence in rows[0].phrases] == [
        ("cc-by", 1, 3),
        ("cc-by", 3, 5),
        ("reserved", 5, 8),
    ]
    assert rows[1].phrases == rows[2].phrases == []


def test_matches_are_chained_across_edits_but_not_reordering_or_large_gaps(spark):
    words = [word.decode() for word in tokenize_alphanumeric(MIT_LICENSE_TEXT)]
    midpoint = len(words) // 2
    texts = [
        "intro\n# " + "\n# ".join(words[:20] + ["made", "up"] + words[23:]),
        " ".join(words[midpoint:] + words[:midpoint]),
        " ".join(words[:midpoint] + ["filler"] * 50 + words[midpoint:]),
        f"{MIT_LICENSE_TEXT} and again {MIT_LICENSE_TEXT}",
    ]
    rows = index_by_id(scan_licenses(create_documents_df(spark, texts)))
    num_words = len(words)
    assert [tuple(span) for span in rows[0].spans] == [
        ("mit", 1, num_words, (num_words - 3) / num_words)
    ]
    assert rows[1].spans == rows[2].spans == []
    assert [(span.start, span.coverage) for span in rows[3].spans] == [
        (0, 1.0),
        (num_words + 2, 1.0),
    ]


def test_distinguishes_similar_license_notices(spark):
    lgpl_text = max((text for label, text in TEMPLATES if label == "lgpl"), key=len)
    expected = {
        lgpl_text: ["lgpl"],
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
        "Licensed under the Apache License, Version 2.0 (the License)": ["apache-2.0"],
        "Released under the ABC License.": [],
    }
    rows = scan_licenses(create_documents_df(spark, expected)).collect()
    assert {row.text: [span.label for span in row.spans] for row in rows} == expected


def test_duplicate_templates_resolve_to_first_label(spark):
    templates = [("first", "a b c d"), ("second", "a b c d"), ("wordless", "...")]
    (row,) = scan_licenses(
        create_documents_df(spark, ["a b c d"]), templates=templates, phrases=[]
    ).collect()
    assert [span.label for span in row.spans] == ["first"]


def test_handles_edge_case_texts_and_finds_phrase_at_end_of_long_text(spark):
    texts = [*EDGE_CASE_TEXTS, "word " * 300_000 + "All rights reserved"]
    rows = index_by_id(scan_licenses(create_documents_df(spark, texts)))
    assert [rows[n].n_words for n in sorted(rows)] == [
        len(tokenize_alphanumeric(text)) for text in texts
    ]
    assert [
        occurrence.start for row in rows.values() for occurrence in row.phrases
    ] == [300_000]


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(spark):
    docs_df = table(
        spark, [(None, "cc by", "old")] * 2, "doc_id long, text string, n_words string"
    )
    assert [row.n_words for row in scan_licenses(docs_df).collect()] == [2, 2]
    assert scan_licenses(docs_df.limit(0)).collect() == []


def test_license_findings_query_matches_reference_sql_and_finds_additional_labels(
    spark, data_dir
):
    findings_df = queries.license_findings(spark, data_dir)
    reference_sql = sql_text("forgelens.llm", "license_phrase_places")
    assert_matches_sql(findings_df.drop("labels", "score"), reference_sql, data_dir)
    rows = findings_df.collect()
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )
    assert all((row.score > 0) == bool(row.labels) and row.score <= 1 for row in rows)
    assert any(row.labels != row.base_labels for row in rows)
