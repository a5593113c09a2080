import hashlib
import random
import sys

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from forgelens.llm import arrays, bpe, queries, recipe
from forgelens.llm.pretokenize import PreTokenizer
from tests.llm.support import EDGE_CASE_TEXTS, index_by_id, create_documents_df, table
from tests.support import to_multiset

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks():
    return recipe.load_default_ranks()


@pytest.fixture(scope="module")
def expected_ids(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def finder():
    return PreTokenizer()


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.text("'''  \n\t 　stmdrevllS7½é中!.\U0001f600", max_size=16), max_size=5
    )
)
def test_pretokenizer_matches_reference_regex(finder, texts):
    data, offsets = arrays.flat_bytes(pa.array(texts, pa.string()))
    starts = np.append(finder.piece_starts(data, offsets), len(data))
    expected = [
        piece.encode()
        for text in texts
        for piece in regex.findall(PRETOKENIZE_PATTERN, text)
    ]
    assert arrays.to_arrow_strings(data, starts).to_pylist() == expected


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(
    spark, ranks, expected_ids
):
    rng = random.Random(1)
    code_points = [
        cp for cp in range(0, sys.maxunicode, 37) if not 0xD800 <= cp < 0xE000
    ]
    texts = EDGE_CASE_TEXTS + [
        "<|endoftext|> I'LL say we'll've 'em  \n\n  x  ",
        "a" * 5_001 + " " * 3_000 + "=" * 999,
        "".join(rng.choices("abcdefgh", k=8_000)),
        "".join(f"{chr(cp)}'s" for cp in [*range(256), *code_points, 0x1C89, 0x10D40]),
        "it's a long text, 12 words or so. " * 40_000,
    ]
    encoded = bpe.encode(create_documents_df(spark, texts), ranks)
    rows = index_by_id(encoded.withColumn("decoded", bpe.decode("token_ids", ranks)))
    token_lengths = {rank: len(token) for token, rank in ranks.items()}
    for doc_id, text in enumerate(texts):
        row = rows[doc_id]
        assert row.token_ids == expected_ids(text)
        assert row.decoded == (text or "").encode()
        assert (
            row.offsets
            == np.cumsum([0, *map(token_lengths.get, row.token_ids)])[:-1].tolist()
        )


def test_merge_pairs_scales_to_very_long_piece(ranks):
    assert set(bpe.merge_pairs(b"a" * 200_000, ranks)) == {ranks[b"aaaa"]}


def test_decode_span_returns_text_between_offsets(spark, ranks):
    encoded = bpe.encode(create_documents_df(spark, ["one two three four"]), ranks)
    assert (
        encoded.select(bpe.decode_span(F.lit(3), F.lit(13), ranks)).first()[0]
        == b" two three"
    )


def test_invalid_utf8_becomes_the_replacement_character(spark, ranks, expected_ids):
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    encoded = bpe.encode(invalid_df, ranks, round_trip=True).select(
        "token_ids", "decoded"
    )
    assert tuple(encoded.coalesce(1).first()) == (
        expected_ids("a\ufffdb"),
        "a\ufffdb".encode(),
    )


def test_encode_handles_duplicate_rows_column_name_collisions_and_empty_input(
    spark, ranks
):
    rows = [(None, "a", "old", 1, 2)] * 2
    docs = table(
        spark, rows, "doc_id long, text string, token_ids string, `a.b` int, _ int"
    )
    encoded = bpe.encode(docs, ranks)
    assert encoded.columns == [*docs.columns, "offsets"]
    assert [tuple(row) for row in encoded.collect()] == [
        (None, "a", [ranks[b"a"]], 1, 2, [0])
    ] * 2
    assert bpe.encode(docs.limit(0), ranks).collect() == []


def test_decode_returns_empty_bytes_for_null_and_raises_on_unknown_id(spark, ranks):
    decoded = bpe.decode("ids", ranks)
    assert table(spark, [(None,)], "ids array<int>").select(decoded).first()[0] == b""
    with pytest.raises(PythonException):
        table(spark, [([len(ranks)],)], "ids array<int>").select(decoded).collect()


def test_token_round_trip_returns_digests_for_every_document(
    spark, data_dir, expected_ids
):
    def build_expected_row(doc_id, text):
        ids = expected_ids(text)
        payloads = (" ".join(map(str, ids)), text or "")
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload.encode()).hexdigest() for payload in payloads),
        )

    docs = (
        recipe.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert to_multiset(queries.token_round_trip(spark, data_dir)) == to_multiset(
        build_expected_row(*doc) for doc in docs
    )
