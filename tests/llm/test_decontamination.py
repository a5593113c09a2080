import random

import numpy as np
import pytest

from forgelens.llm import queries
from forgelens.llm.decontamination import drop_contaminated, find_contamination
from forgelens.llm.winnowing import find_matching_shards, winnow
from forgelens.scratch import Scratch
from forgelens.statements import sql_text
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_documents_df,
    generate_random_words,
    tokenize_alphanumeric,
    table,
)
from tests.support import assert_matches_sql, to_multiset

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(text, items):
    words = tokenize_alphanumeric(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_alphanumeric(item_text)
        window_size = min(10, len(item_words))
        windows = {
            tuple(item_words[pos : pos + window_size])
            for pos in range(len(item_words) - window_size + 1)
        }
        for pos in range(len(words)):
            if window_size and tuple(words[pos : pos + window_size]) in windows:
                hit_positions.update(range(pos, pos + window_size))
                item_ids.add(item_id)
    starts = sorted(pos for pos in hit_positions if pos - 1 not in hit_positions)
    ends = sorted(pos + 1 for pos in hit_positions if pos + 1 not in hit_positions)
    return (
        len(words),
        len(hit_positions),
        list(zip(starts, ends)),
        sorted(item_ids - {None}),
    )


def extract_contamination_result(row):
    return row.n_words, row.n_hit, [tuple(span) for span in row.spans], row.item_ids


@pytest.mark.parametrize(
    "options", [{}, {"gram": 1}, {"gram": 10}, {"shard_bytes": 700}]
)
def test_contamination_matches_brute_force_on_small_vocabulary(spark, options):
    rng = random.Random(3)
    items = [
        (n // 2, " ".join(generate_random_words(rng, rng.randint(7, 25), 2)))
        for n in range(16)
    ]
    items += [
        (50, "X"),
        (51, "w0 " * 40),
        (52, None),
        (53, "?"),
        (None, "w2 w2 w2"),
        items[0],
    ]
    texts = [
        " ".join(generate_random_words(rng, rng.randint(0, 80), 2 + n % 2))
        for n in range(150)
    ]
    texts += [*EDGE_CASE_TEXTS, "w0 " * 500]
    rows = index_by_id(
        find_contamination(
            create_documents_df(spark, texts),
            table(spark, items, ITEMS_SCHEMA),
            **options,
        )
    )
    assert [extract_contamination_result(rows[n]) for n in range(len(texts))] == [
        brute_force_contamination(text, items) for text in texts
    ]


def test_detects_ten_word_overlap_at_any_offset_but_ignores_nine_word_overlap(spark):
    item_words = generate_random_words(random.Random(4), 40)
    texts = [
        " ".join(["pad", *item_words[start : start + n], "pad"])
        for n in (10, 9)
        for start in range(30)
    ]
    texts += [
        " ".join(item_words[:5]),
        " ".join(item_words[5:10]),
        "pad " * 400_000 + ",".join(item_words).upper(),
    ]
    docs_df = create_documents_df(spark, texts)
    benchmark_df = table(spark, [(7, " ".join(item_words))], ITEMS_SCHEMA)
    rows = index_by_id(
        find_contamination(docs_df.coalesce(1), benchmark_df).drop("text")
    )
    assert [rows[n].n_hit for n in sorted(rows)] == [10] * 30 + [0] * 32 + [40]


def test_winnowing_selects_a_third_of_ngrams_and_at_least_one_per_window():
    tokens = np.random.default_rng(0).integers(1_000, size=30_000)
    positions, _ = winnow(tokens, np.zeros_like(tokens), window=10, gram=6)
    assert np.diff(positions).max() <= 5
    assert len(positions) == pytest.approx(10_000, rel=0.03)


def test_text_matches_only_shards_sharing_a_full_window(spark):
    rng = random.Random(5)
    items = [generate_random_words(rng, 30) for _ in range(200)]
    texts = [
        (n, " ".join([*items[n][3:13], "pad", *items[n + 1][:9]])) for n in range(199)
    ]
    shards_df = table(spark, enumerate(map(" ".join, items)), "shard long, text string")
    with Scratch(spark) as scratch:
        matches_df = find_matching_shards(
            table(spark, texts, "key long, text string"), shards_df, 10, 6, scratch
        )
        assert to_multiset(matches_df) == to_multiset((n, n) for n in range(199))


@pytest.mark.parametrize("shard_bytes", [20, 1_000])
def test_handles_duplicate_rows_and_column_name_collisions(spark, shard_bytes):
    rows = [(None, "a b", "old", "x", 1)] * 2 + [
        (1, "c", "old", "y", 2),
        (1, "a b", "old", "z", 3),
    ]
    docs_df = table(
        spark, rows, "doc_id long, text string, spans string, digest string, row int"
    )
    benchmark_df = table(
        spark, [("one", "A B"), ("two", "d")], "item_id string, text string"
    )
    result_df = find_contamination(docs_df, benchmark_df, shard_bytes=shard_bytes)
    assert sorted(result_df.columns) == sorted(
        [*docs_df.columns, "n_words", "item_ids", "n_hit"]
    )
    assert to_multiset(result_df.select("digest", "n_hit")) == to_multiset(
        [("x", 2), ("x", 2), ("y", 0), ("z", 2)]
    )
    assert to_multiset(
        drop_contaminated(docs_df, benchmark_df, shard_bytes=shard_bytes)
    ) == to_multiset([rows[2]])


def test_handles_empty_inputs(spark):
    docs_df = create_documents_df(spark, ["a b"])
    benchmark_df = table(spark, [(1, "a b")], ITEMS_SCHEMA)
    assert extract_contamination_result(
        find_contamination(docs_df, benchmark_df.limit(0)).first()
    ) == (2, 0, [], [])
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []
    assert (
        find_contamination(docs_df.limit(0), benchmark_df, shard_bytes=9).collect()
        == []
    )
    no_tokens_df = table(spark, [(1, None), (2, "...")], ITEMS_SCHEMA)
    assert extract_contamination_result(
        find_contamination(docs_df, no_tokens_df, shard_bytes=9).first()
    ) == (2, 0, [], [])


def test_benchmark_overlap_query_matches_reference_sql(spark, data_dir):
    reference_sql = sql_text("forgelens.llm", "benchmark_overlap")
    assert_matches_sql(
        queries.benchmark_overlap(spark, data_dir), reference_sql, data_dir
    )
