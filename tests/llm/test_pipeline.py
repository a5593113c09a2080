"""The corpus in these tests is synthetic; "grolsk" is a placeholder for an insult."""

import random

import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from forgelens.llm import bpe, recipe
from forgelens.scratch import materialize
from tests.llm.support import junk, prose, table
from tests.support import to_multiset, write_parquet

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN, TOXIC, JUNK, COPIES, LEAKS = (
    range(start, start + 40) for start in range(0, 200, 40)
)
EXTRA_CLEAN_DOC_IDS = range(200, 400)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rng = random.Random(1)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [prose(rng, rng.randint(100, 200)) for _ in range(400)]
    benchmark_items = [(doc_id, prose(rng, 20)) for doc_id in LEAKS]
    for doc_id in TOXIC:
        texts[doc_id] += " Grolsk grolsk."
    for doc_id in JUNK:
        texts[doc_id] = junk(rng, 150)
    for doc_id in COPIES:
        texts[doc_id] = texts[doc_id % 8] + " Kalo mi." * (doc_id % 3)
    for doc_id, item_text in benchmark_items:
        texts[doc_id] += f" {item_text}"
    labels = [
        (doc_id, int(doc_id not in JUNK), int(doc_id in TOXIC))
        for doc_id in range(400)
        if doc_id % 4
    ]
    for table_name, rows, schema in (
        (
            "documents",
            [(doc_id, text, "xx", None, 0) for doc_id, text in enumerate(texts)],
            DOCUMENTS_SCHEMA,
        ),
        ("labels", labels, "doc_id long, quality int, toxic int"),
        ("benchmark", benchmark_items, "item_id long, text string"),
    ):
        write_parquet(
            corpus_dir / f"{table_name}.parquet", rows, StructType.fromDDL(schema)
        )
    return str(corpus_dir)


def test_each_filter_stage_removes_expected_documents_and_preserves_schema(
    spark, folder
):
    long_text = prose(random.Random(2), 200_000)
    edge_cases = [
        (None, None),
        (None, None),
        (500, ""),
        (501, long_text),
        (501, long_text),
        (502, None),
    ]
    edge_cases = table(
        spark, [(*row, None, None, None) for row in edge_cases], DOCUMENTS_SCHEMA
    )
    colliding_columns = (
        "score",
        "toxic",
        "n_hit",
        "row",
        "size",
        "token_ids",
        "n_tokens",
    )
    docs_df = recipe.read_table(spark, folder, "documents")
    *filter_stages, (_, last_stage) = corpus_pipeline.STAGES
    for (_, stage), expected_removed_ids in zip(
        filter_stages, (TOXIC, JUNK, COPIES, LEAKS), strict=True
    ):
        input_df = docs_df.union(edge_cases.coalesce(1)).selectExpr(
            "*", *(f"7 AS {name}" for name in colliding_columns)
        )
        filtered_df = materialize(stage(spark, input_df, folder))
        assert filtered_df.dtypes == input_df.dtypes and to_multiset(
            filtered_df
        ) <= to_multiset(input_df)
        filtered_df = filtered_df.filter("doc_id < 500").drop(*colliding_columns)
        assert {row.doc_id for row in docs_df.exceptAll(filtered_df).collect()} == set(
            expected_removed_ids
        )
        docs_df = filtered_df
    assert to_multiset(
        last_stage(spark, input_df, folder).select("doc_id")
    ) == to_multiset(input_df.select("doc_id"))


def test_end_to_end_run_returns_tokens_of_clean_documents(spark, folder):
    tokens_df = corpus_pipeline.run(spark, folder)
    decoded_text = bpe.decode("token_ids", recipe.load_default_ranks()).cast("string")
    docs_df = recipe.read_table(spark, folder, "documents").select("doc_id", "text")
    clean_df = docs_df.filter(docs_df.doc_id.isin([*CLEAN, *EXTRA_CLEAN_DOC_IDS]))
    assert to_multiset(
        tokens_df.filter("n_tokens = size(token_ids)").select("doc_id", decoded_text)
    ) == to_multiset(clean_df)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, folder, name, stage):
    assert stage(spark, table(spark, [], DOCUMENTS_SCHEMA), folder).collect() == []
