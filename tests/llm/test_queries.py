"""End-to-end tests for the production queries and the corpus pipeline."""

import hashlib
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from areajoin.llm import definitions, queries
from areajoin.llm.bpe import tokenizer_file
from tests.comparing import assert_same_rows, data_folder, collect_rows
from tests.llm.corpus import read_fixture_rows, jaccard_components, table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LICENSE_PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}


@pytest.fixture(scope="module")
def folder() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file(queries.VOCABULARY_FILE)))


@pytest.mark.parametrize(
    ("query", "sql", "source"),
    [
        (queries.top_inner_products, definitions.TOP_INNER_PRODUCTS, "embeddings"),
        (queries.jaccard_components, definitions.JACCARD_COMPONENTS, "documents"),
    ],
    ids=["top inner products", "jaccard components"],
)
def test_query_matches_reference_sql(spark, folder, query, sql, source):
    conn = duckdb.connect()
    conn.read_parquet(f"{folder}/{source}.parquet").create_view(source)
    result = query(spark, folder).toArrow()
    actual = conn.from_arrow(result)
    expected = conn.sql(sql)
    assert (actual.columns, actual.types) == (expected.columns, expected.types)
    assert_same_rows(collect_rows(result), expected.fetchall())


@pytest.mark.parametrize(
    "query", [queries.document_shards, queries.source_mixture, queries.license_labels]
)
def test_native_query_plans_have_no_python_udfs_or_cross_joins(
    spark, folder, query, capsys
):
    query(spark, folder).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_cosine_neighbours_recall_is_at_least_90_percent(spark, folder):
    matrix = np.array(
        [
            row["embedding"]
            for row in sorted(
                read_fixture_rows("embeddings"), key=lambda row: row["vec_id"]
            )
        ]
    )
    expected = {
        (query_id, vec_id)
        for query_id in range(0, len(matrix), 50)
        for vec_id in np.argsort(-matrix @ matrix[query_id])[1:6]
    }
    actual = set(
        collect_rows(
            queries.cosine_neighbours(spark, folder).select("query_id", "vec_id")
        )
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_detects_license_phrases_at_any_position(spark, folder):
    expected = []
    for row in read_fixture_rows("documents"):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", row["text"].encode().lower().decode()
        )
        matches = {
            start: label
            for label, phrase in LICENSE_PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        offset_range = (min(matches, default=None), max(matches, default=None))
        labels = ",".join(sorted({*matches.values()}))
        expected.append(
            (row["doc_id"], len(words), len(matches), *offset_range, labels)
        )
    assert_same_rows(
        collect_rows(queries.license_labels(spark, folder).drop("labels", "score")),
        expected,
    )


def test_token_digests_match_tokenizers_library(spark, folder, tokenizer):
    expected = []
    for row in read_fixture_rows("documents"):
        token_ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, token_ids)), tokenizer.decode(
            token_ids, skip_special_tokens=False
        )
        expected.append(
            (
                row["doc_id"],
                len(token_ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert_same_rows(collect_rows(queries.token_digests(spark, folder)), expected)


def test_predicts_quality_for_held_out_documents(spark):
    labels = {
        row["doc_id"]: row["quality"] for row in read_fixture_rows("labels", "sf0.01")
    }
    scored = collect_rows(queries.quality_scores(spark, data_folder("sf0.01")))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _, _ in scored
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, _, score, predicted in scored
    )
    confusion_matrix = Counter(
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in scored
        if held_out and doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] > 20 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 2 * confusion_matrix[0, 1]
    )


def test_each_pipeline_stage_processes_previous_stage_output(
    spark, folder, tokenizer, tmp_path
):
    labels = {row["doc_id"]: row["quality"] for row in read_fixture_rows("labels")}
    clean_rows = [
        tuple(row.values())
        for row in read_fixture_rows("documents")
        if labels.get(row["doc_id"]) == 1
    ]
    longest_text = max((row[1] for row in clean_rows), key=len)
    # Add synthetic rows: near and exact duplicates, a junk pattern covered by the labels, a repeated row and nulls.
    synthetic_rows = [
        (1000, longest_text + " More."),
        (1001, longest_text),
        (1002, longest_text.replace(" ", "### ")),
    ]
    edge_case_rows = [
        clean_rows[0],
        (None, clean_rows[1][1], None, None, None),
        (1003, None, None, "src0", None),
    ]
    docs_df = table(
        spark,
        [
            *clean_rows,
            *((*row, "en", "src0", 0) for row in synthetic_rows),
            *edge_case_rows,
        ],
        DOCUMENTS_SCHEMA,
    )
    docs_df = docs_df.withColumns(
        {name: lit("mine") for name in ("score", "epoch", "row")}
    )

    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, folder).write.parquet(str(tmp_path / name))
        input_df = docs_df
        docs_df = spark.read.parquet(str(tmp_path / name))
        stage_outputs[name] = collect_rows(docs_df)
        assert name == "tokens" or docs_df.dtypes == input_df.dtypes

    texts = {row[0]: row[1] for row in stage_outputs["quality"]}
    assert (
        1002 not in texts
        and {1000, 1001, *(row[0] for row in clean_rows)} <= texts.keys()
    )
    components = jaccard_components(
        {doc_id: text for doc_id, text in texts.items() if doc_id is not None}, 5, "0.8"
    )
    assert Counter(row[0] for row in stage_outputs["near_duplicates"]) == Counter(
        {None, *(row[2] for row in components)}
    )
    assert set(stage_outputs["mixing"]) < set(stage_outputs["near_duplicates"])
    expected_tokens = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text, *_ in stage_outputs["mixing"]
    ]
    assert_same_rows(
        collect_rows(docs_df.select("doc_id", "token_ids")), expected_tokens
    )


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    for name, schema in (
        ("documents", DOCUMENTS_SCHEMA),
        ("labels", "doc_id bigint, quality int"),
    ):
        table(spark, [], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
