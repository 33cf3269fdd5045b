"""Tests for the reports and the corpus pipeline on sample, edge-case and empty corpora."""

import hashlib
import random
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, junk, prose
from tests.support import assert_same_rows, to_tuples, values
from tillhouse.llm import bpe, queries, queries_sql
from tillhouse.sources.scratch import materialize

TABLES = ("documents", "labels", "embeddings")
DOCUMENT_REPORTS = [
    queries.document_quality,
    queries.likeness_to_good_text,
    queries.source_mix,
    queries.token_digests,
    queries.secret_report,
    queries.personal_data_report,
    queries.document_languages,
    queries.near_duplicates,
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def read(lake: str, name: str) -> pa.Table:
    return pq.read_table(Path(lake) / f"{name}.parquet")


def ask(lake: str, sql: str, **extra_tables: DataFrame) -> list[tuple]:
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.register(name, read(lake, name))
        for name, df in extra_tables.items():
            conn.register(name, df.toArrow())
        return conn.sql(sql).fetchall()


@pytest.fixture(scope="module")
def corpora(small_lake, tmp_path_factory) -> dict[str, str]:
    """Build an empty lake and one with nulls, duplicates and clashes with operator column names."""
    rng = random.Random(0)
    texts = [
        *(kind(rng) for kind in (prose, junk) * 10),
        *EDGE_CASE_TEXTS,
        prose(rng, 3000),
    ]
    rows = [
        {"doc_id": n or None, "text": text, "lang": rng.choice(["north", None])}
        | {
            "source": rng.choice(["a", "b", None]),
            "row": 1,
            "score": 2,
            "spans": 3,
            "size": 4,
        }
        for n, text in enumerate(texts)
    ]
    labels = [{"doc_id": n or None, "quality": 1 - n % 2} for n in range(20)]
    edge_case_tables = {
        "documents": pa.Table.from_pylist(rows * 2),
        "labels": pa.Table.from_pylist(labels * 2),
    }
    lakes = {}
    for kind, tables in {"empty": {}, "awkward": edge_case_tables}.items():
        lakes[kind] = str(tmp_path_factory.mktemp(kind))
        for name in TABLES:
            table = tables.get(name, read(small_lake, name)[:0])
            pq.write_table(table, f"{lakes[kind]}/{name}.parquet")
    return lakes


@pytest.mark.parametrize("kind", ["empty", "awkward"])
@pytest.mark.parametrize("report", DOCUMENT_REPORTS)
def test_report_returns_one_row_per_input_row(
    spark, corpora, side_by_side, report, kind
):
    @side_by_side
    def compare(report, kind):
        expected = values(read(corpora[kind], "documents"), "doc_id")
        assert Counter(values(report(spark, corpora[kind]), "doc_id")) == Counter(
            expected
        )


def test_nearest_vectors_match_brute_force(spark, small_lake, corpora):
    expected = ask(small_lake, queries_sql.NEAREST_VECTORS)
    assert_same_rows(queries.nearest_vectors(spark, small_lake), expected)
    assert queries.nearest_vectors(spark, corpora["empty"]).isEmpty()


def test_quality_classifier_held_out_accuracy_per_class(spark, medium_lake):
    sql = """SELECT avg((predicted = quality)::INT) FROM result JOIN labels USING (doc_id)
             WHERE held_out GROUP BY quality ORDER BY quality"""
    (bad_recall,), (good_recall,) = ask(
        medium_lake, sql, result=queries.document_quality(spark, medium_lake)
    )
    assert bad_recall >= 0.9 and good_recall >= 0.98


def test_language_classifier_held_out_accuracy(spark, medium_lake):
    sql = """SELECT avg((lang_pred = lang)::INT) FROM result JOIN documents USING (doc_id)
             WHERE held_out"""
    ((accuracy,),) = ask(
        medium_lake, sql, result=queries.document_languages(spark, medium_lake)
    )
    assert accuracy >= 0.98


def test_low_quality_documents_are_less_similar_to_target_than_unlabelled(
    spark, medium_lake
):
    sql = """SELECT avg(score) FILTER (quality = 0) > avg(score) FILTER (quality IS NULL)
             FROM result LEFT JOIN labels USING (doc_id)"""
    scored_df = queries.likeness_to_good_text(spark, medium_lake)
    assert ask(medium_lake, sql, result=scored_df) == [(True,)]


@pytest.mark.parametrize(
    ("report", "find"),
    [
        (queries.secret_report, brute_force.secrets),
        (queries.personal_data_report, brute_force.personal_data),
    ],
)
def test_span_report_counts_and_hashes_match_base_spans(
    spark, small_lake, report, find
):
    texts = dict(to_tuples(read(small_lake, "documents").select(["doc_id", "text"])))
    for row in report(spark, small_lake).toArrow().to_pylist():
        spans = find(texts[row["doc_id"]])
        counts = {name[2:]: n for name, n in row.items() if name.startswith("n_") and n}
        assert counts == Counter(kind for *_, kind in spans)
        assert row["base_sha256"] == sha256(brute_force.format_spans(spans))


@pytest.mark.parametrize("kind", ["sample", "awkward", "empty"])
def test_each_stage_transforms_previous_output(
    spark, small_lake, corpora, side_by_side, kind
):
    @side_by_side
    def check_stages(kind):
        lake = corpora.get(kind, small_lake)
        docs = queries.read_table(spark, lake, "documents")
        input_dtypes = docs.dtypes
        snapshots = [to_tuples(docs)]
        for _, stage in corpus_pipeline.STAGES:
            assert docs.dtypes == input_dtypes
            docs = materialize(stage(spark, docs, lake))
            snapshots.append(to_tuples(docs))
        raw, filtered, deduplicated, redacted, mixed, encoded = snapshots
        if kind == "empty":
            assert not any(snapshots)
            return

        assert Counter(raw) > Counter(filtered) > Counter(deduplicated)
        assert {row[1] for row in deduplicated} <= {
            row[1] for row in filtered if row[1].strip()
        }
        assert (
            len({row[1] for row in deduplicated}) == len(deduplicated) == len(redacted)
        )
        assert not any(brute_force.personal_data(row[1]) for row in redacted)
        assert {
            row for row in deduplicated if not any(map(str.isdigit, row[1]))
        } <= set(redacted)
        words_before, words_after = (
            sum(len(brute_force.WORD.findall(r[1])) for r in s) for s in snapshots[3:5]
        )
        assert words_after == pytest.approx(words_before, abs=10) and Counter(
            mixed
        ) != Counter(redacted)
        decoder = bpe.Decoder(queries.load_default_merges())
        decoded = Counter(
            (doc_id, decoder.decode(ids), digest) for doc_id, ids, _, digest in encoded
        )
        assert decoded == Counter(
            (doc_id, text, sha256(text)) for doc_id, text, *_ in mixed
        )
