"""Test the corpus pipeline on sample documents, with one synthetic bad document per filter stage."""

from __future__ import annotations

import shutil
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from plumbline.llm.__main__ import main
from plumbline.llm.queries import read_corpus
from plumbline.runtime import materialize
from tests.llm.corpus import documents, create_test_df, generate_prose
from tests.results import assert_rows_equal, collect_rows


def test_each_stage_drops_only_its_target_document(spark, small_data):
    texts = {
        row[0]: row[1]
        for row in collect_rows(pq.read_table(f"{small_data}/documents.parquet"))
    }
    benchmark_items = [
        text
        for _, text in collect_rows(pq.read_table(f"{small_data}/benchmark.parquet"))
    ]
    labels = collect_rows(pq.read_table(f"{small_data}/labels.parquet"))
    high_quality_texts = dict.fromkeys(
        texts[doc_id] for doc_id, *doc_labels in labels if doc_labels == [1, 0]
    )
    uncontaminated_texts = (
        text
        for text in high_quality_texts
        if not any(item in text for item in benchmark_items)
    )
    clean_texts = [text for text in uncontaminated_texts if 500 < len(text) < 3_000][
        :40
    ]
    injected_rows = [
        (101, "WIN!! NOW!! " * 100),
        (102, f"{clean_texts.pop()} {'m0ron, 1diot and SCUM ' * 3}"),
        (103, clean_texts[0].replace(" ", "  ")),
        (104, f"{clean_texts.pop()} {benchmark_items[0]}"),
    ]
    docs_df = documents(
        spark, [*enumerate(clean_texts), (0, clean_texts[0]), *injected_rows]
    )
    columns = docs_df.columns
    remaining_ids = {*range(len(clean_texts)), 101, 102, 103, 104}
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for (_, stage), (dropped_id, _) in zip(filter_stages, injected_rows, strict=True):
        docs_df = materialize(stage(spark, docs_df, small_data))
        remaining_ids.remove(dropped_id)
        assert (
            docs_df.columns == columns
            and {row[0] for row in collect_rows(docs_df)} == remaining_ids
        )
    assert_rows_equal(
        encode(spark, docs_df, small_data).select("doc_id"), zip(remaining_ids)
    )


def test_pipeline_handles_edge_case_rows_end_to_end(spark, small_data, tmp_path):
    benchmark_item, *_ = pq.read_table(f"{small_data}/benchmark.parquet")[
        "text"
    ].to_pylist()
    long_text, (dup_text, dup_row_text, null_id_text, dup_id_text) = generate_prose(
        1, 200_000
    ), (generate_prose(n, 60) for n in range(2, 6))
    retained_rows = [
        (1, None),
        (3, long_text),
        (5, dup_text),
        (7, dup_row_text),
        (None, null_id_text),
        (8, dup_id_text),
    ]
    dropped_rows = [
        (2, ""),
        (4, f"{long_text} more"),
        (6, dup_text),
        (None, dup_text),
        (7, dup_row_text),
        (8, benchmark_item),
    ]
    dropped_rows += [
        (9, f"{generate_prose(7, 100_000)} {benchmark_item}"),
        (10, "WIN!!! " * 50),
        (11, f"{generate_prose(8, 60)} z0rg zorg"),
    ]
    # Training data for the filters: spam is labeled low quality, and one made-up word signals toxicity.
    spam_rows = [(100 + n, "BUY!!! " * (n + 5)) for n in range(40)]
    toxic_rows = [(200 + n, f"{generate_prose(200 + n, 60)} zorg") for n in range(15)]
    clean_rows = [(300 + n, generate_prose(300 + n, 20 + 2 * n)) for n in range(60)]
    labels = [
        (doc_id, int(doc_id >= 200), int(200 <= doc_id < 300))
        for doc_id, _ in spam_rows + toxic_rows + clean_rows
    ]
    docs_df = documents(
        spark, dropped_rows + retained_rows + spam_rows + toxic_rows + clean_rows
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    create_test_df(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    shutil.copy(f"{small_data}/benchmark.parquet", tmp_path)

    actual_df = corpus_pipeline.run(spark, str(tmp_path)).selectExpr(
        "doc_id", "n_tokens > 0", "decoded_sha256"
    )
    expected = [
        (doc_id, bool(text), sha256((text or "").encode()).hexdigest())
        for doc_id, text in retained_rows + clean_rows
    ]
    assert_rows_equal(actual_df, expected)


def test_failed_run_resumes_after_last_completed_stage(
    spark, tiny_data, tmp_path, monkeypatch
):
    def publish(
        first_filter: str, second_filter: str, corpus_folder: str = tiny_data
    ) -> dict[str, int]:
        stages = [
            (name, build_filter_stage(condition))
            for name, condition in (("first", first_filter), ("second", second_filter))
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.publish(spark, corpus_folder, str(tmp_path / "output"))

    def build_filter_stage(condition: str):
        return lambda _, docs_df, __: docs_df.filter(condition)

    failing_filter = "boolean(raise_error(string(doc_id)))"
    with pytest.raises(PySparkException):
        publish("doc_id BETWEEN 1 AND 10", failing_filter)
    assert publish(failing_filter, "doc_id > 7") == {"first": 10, "second": 3}

    pq.write_table(pa.table({"doc_id": [1]}), tmp_path / "documents.parquet")
    with pytest.raises(ValueError, match="holds the stages of"):
        publish(failing_filter, failing_filter, str(tmp_path))


@pytest.mark.parametrize(
    ("command", "table"), [("token-ids", "documents"), ("chat", "conversations")]
)
def test_cli_runs_single_operator(spark, tiny_data, tmp_path, command, table):
    main([command, tiny_data, str(tmp_path / "output")])
    output_table = pq.read_table(tmp_path / "output")
    input_table = pq.read_table(f"{tiny_data}/{table}.parquet")
    assert set(output_table[0].to_pylist()) == set(input_table[0].to_pylist())


def test_empty_corpus_produces_no_tokens(spark, tiny_data, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        schema = pq.read_schema(f"{tiny_data}/{table}.parquet")
        pq.write_table(pa.Table.from_pylist([], schema), tmp_path / f"{table}.parquet")
    assert read_corpus(spark, str(tmp_path), "documents").isEmpty()
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), [])
