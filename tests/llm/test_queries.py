"""Tests for the corpus queries and pipeline, using the sample tables."""

import hashlib
import re
import zlib

import duckdb
import pytest
from pyspark.errors import SparkRuntimeException

import corpus_pipeline
from tests.llm.samples import documents, sort_rows, edge_case_rows
from tests.llm.test_repeats import without_repeats
from wayfold.llm import plain_sql, queries
from wayfold.llm.pii_patterns import find_pattern_spans
from wayfold.scratch import materialize_to_parquet

REFERENCE_SQL = {
    queries.nearest_vectors: plain_sql.NEAREST_VECTORS,
    queries.archived_pages: plain_sql.PAGE_RECORDS,
    queries.benchmark_overlap: plain_sql.BENCHMARK_OVERLAP,
    queries.near_duplicate_classes: plain_sql.NEAR_DUPLICATE_CLASSES,
}


@pytest.fixture(scope="module")
def sql(data_dir):
    connection = duckdb.connect()
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection.sql


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, sql, query):
    expected = sql(REFERENCE_SQL[query])
    assert sort_rows(query(spark, data_dir).select(expected.columns)) == sort_rows(
        expected.fetchall()
    )


def test_repeated_substrings(spark, data_dir, sql):
    deduplicated = without_repeats(
        sql("SELECT doc_id, text FROM documents").fetchall(), 200
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in deduplicated
    ]
    assert sort_rows(queries.repeated_substrings(spark, data_dir)) == sort_rows(
        expected
    )


def test_removes_all_exact_duplicates_of_passages_in_earlier_documents(
    spark, data_dir, sql
):
    result = {
        row.doc_id: row
        for row in queries.near_duplicate_passages(spark, data_dir).collect()
    }
    first_doc_by_passage = {}
    duplicated, retained = set(), set()
    for doc_id, text in sql(
        "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ).fetchall():
        words = text.split()
        for start in range(len(words) - 49):
            if (
                first_doc_by_passage.setdefault(
                    " ".join(words[start : start + 50]), doc_id
                )
                < doc_id
            ):
                duplicated.update((doc_id, i) for i in range(start, start + 50))
        removed = {
            i for span in result[doc_id].removed for i in range(span.start, span.end)
        }
        retained.update((doc_id, i) for i in range(len(words)) if i not in removed)
    assert all(result[doc_id].shares_passage for doc_id, _ in duplicated)
    assert duplicated and not duplicated & retained


def test_quality_accuracy_on_held_out_labels(spark, data_dir, sql):
    labels = dict(sql("SELECT doc_id, quality FROM labels").fetchall())
    rows = queries.quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(correct) >= 0.95 * len(correct) > 0


def test_language_detection_accuracy_on_held_out_documents(spark, data_dir, sql):
    languages = dict(sql("SELECT doc_id, lang FROM documents").fetchall())
    rows = queries.document_languages(spark, data_dir).where("held_out").collect()
    assert (
        sum(row.lang_pred == languages[row.doc_id] for row in rows)
        >= 0.98 * len(rows)
        > 0
    )


def test_personal_data(spark, data_dir, sql):
    texts = dict(sql("SELECT doc_id, text FROM documents").fetchall())
    rows = queries.personal_data(spark, data_dir).collect()
    assert len(rows) == len(texts) and any(row.n_learned for row in rows)
    for row in rows:
        pattern_spans = [
            "{}:{}:{}".format(*span) for span in find_pattern_spans(texts[row.doc_id])
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        )
        assert set(pattern_spans) <= set(row.spans.split(",")) and sum(row[1:5]) == len(
            pattern_spans
        )


def test_mixture_halves_token_count_and_downweights_largest_source(spark, data_dir):
    pdf = queries.calibrated_mixture(spark, data_dir).toPandas()
    before, after = (
        tokens.groupby(pdf.source).sum()
        for tokens in (pdf.n_tokens, pdf.n_tokens * pdf.probability)
    )
    assert after.sum() == pytest.approx(before.sum() / 2)
    assert list(after / after.sum()) == pytest.approx(
        list(before**0.5 / (before**0.5).sum())
    )


def test_each_pipeline_stage_takes_effect_and_handles_edge_case_rows(
    spark, data_dir, sql
):
    sample = sql("FROM documents").fetchall()
    rows = sample + [(*row, None, None, None) for row in edge_case_rows()]
    docs = documents(spark, rows, ", lang string, source string, n_chars long")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage_df = materialize_to_parquet(stage(spark, docs, data_dir), name)
        assert stage_df.dtypes == docs.dtypes
        docs, outputs[name] = stage_df, {
            row.doc_id: row
            for row in stage_df.where("doc_id BETWEEN 0 AND 8999").collect()
        }

    labels = sql("SELECT doc_id, quality FROM labels").fetchall()
    assert sum(
        (doc_id in outputs["quality"]) == label for doc_id, label in labels
    ) >= 0.99 * len(labels)
    classes = {
        doc_id: component
        for doc_id, _, component, _ in sql(plain_sql.NEAR_DUPLICATE_CLASSES).fetchall()
    }
    assert sorted(map(classes.get, outputs["near_duplicates"])) == sorted(
        set(map(classes.get, outputs["quality"]))
    )
    contaminated_ids = {
        row[0] for row in sql(plain_sql.BENCHMARK_OVERLAP).fetchall() if row[-1]
    }
    assert (
        outputs["decontamination"].keys()
        == outputs["near_duplicates"].keys() - contaminated_ids
        == outputs["personal_data"].keys()
    )
    for doc_id, row in outputs["personal_data"].items():
        assert not find_pattern_spans(row.text) and row.n_chars == len(row.text)
        assert row.text == outputs["decontamination"][doc_id].text or re.search(
            r"\[[A-Z]+\]", row.text
        )
    assert (
        outputs["mixing"].items() < outputs["personal_data"].items()
        and len(outputs["mixing"]) > len(sample) / 4
    )


def test_pipeline_handles_empty_tables(spark, data_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        queries.read_table(spark, data_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_failed_pipeline_resumes_from_first_incomplete_stage(
    spark, data_dir, tmp_path, monkeypatch
):
    calls = []

    def keep_long_docs(spark, docs, data_dir):
        calls.append("longer")
        return docs.where("n_chars > 1000")

    def fail_once(spark, docs, data_dir):
        calls.append("fails_once")
        return (
            docs
            if calls.count("fails_once") > 1
            else docs.where("assert_true(n_chars < 0) IS NULL")
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("longer", keep_long_docs), ("fails_once", fail_once)],
    )
    workspace = str(tmp_path / "work [1]")
    with pytest.raises(SparkRuntimeException, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.run(spark, data_dir, workspace)
    expected = sort_rows(
        queries.read_table(spark, data_dir, "documents").where("n_chars > 1000")
    )
    for _ in range(2):
        assert sort_rows(corpus_pipeline.run(spark, data_dir, workspace)) == expected
    assert calls == ["longer", "fails_once", "fails_once"]
