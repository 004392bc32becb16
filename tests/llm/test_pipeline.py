from collections import Counter

import corpus_pipeline
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import create_df, sha256, read_parquet_rows, drop_null_ids
from tests.llm.test_line_dedup import reference_dedup
from tests.llm.test_mixing import reference_mix
from tests.llm.test_simhash import reference_clusters
from tidemart.session import materialize_as_parquet

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_pipeline_matches_reference_on_sample(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    sources = dict(read_parquet_rows(input_dir, "documents", "doc_id", "source"))
    docs = [
        doc
        for doc in read_parquet_rows(input_dir, "documents", "doc_id", "text")
        if any(map(str.isalpha, doc[1]))
    ]
    texts = {doc_id: text for doc_id, _, _, text in reference_dedup(docs)}
    deduped_ids = [
        doc_id
        for doc_id, _, component in reference_clusters(list(texts.items()))
        if doc_id == component
    ]
    _, mixed_ids = reference_mix(
        [(doc_id, texts[doc_id], sources[doc_id]) for doc_id in deduped_ids]
    )
    assert len(deduped_ids) < len(docs) and max(Counter(mixed_ids).values()) > 1
    result_df = corpus_pipeline.run(spark, input_dir).selectExpr(
        "doc_id", "decoded_sha256", "size(token_ids) = n_tokens"
    )
    assert_rows_equal(
        result_df, [(doc_id, sha256(texts[doc_id]), True) for doc_id in mixed_ids]
    )


def test_stages_handle_edge_cases_and_preserve_schema(spark, odd_docs):
    rows = [
        (*doc, ["en", None][i % 2], ["a", "b", None][i % 3], None)
        for i, doc in enumerate(odd_docs)
    ]
    rows += [(20, "twice", "en", "a", 5)] * 2
    docs_df = create_df(spark, rows, SCHEMA)
    stage_rows = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize_as_parquet(stage(spark, docs_df, ""))
        assert result_df.dtypes == docs_df.dtypes
        docs_df, stage_rows[name] = result_df, sorted(
            collect_rows(result_df.select("doc_id", "text"))
        )

    assert stage_rows["language_id"] == sorted(
        row[:2] for row in drop_null_ids(rows) if row[0] not in (0, 1, 2)
    )
    assert stage_rows["line_dedup"] == sorted(
        (doc_id, text)
        for doc_id, *_, text in reference_dedup(stage_rows["language_id"])
    )
    representative_ids = {
        component for *_, component in reference_clusters(stage_rows["line_dedup"])
    }
    assert [doc_id for doc_id, _ in stage_rows["simhash_near_dedup"]] == sorted(
        representative_ids
    )
    assert stage_rows["source_mix"] and set(stage_rows["source_mix"]) <= set(
        stage_rows["simhash_near_dedup"]
    )
    assert docs_df.filter("NOT n_chars <=> length(text)").isEmpty()
    tokenized_df = corpus_pipeline.tokenize(spark, docs_df, "").select(
        "doc_id", "decoded_sha256"
    )
    assert_rows_equal(
        tokenized_df,
        [(doc_id, sha256(text)) for doc_id, text in stage_rows["source_mix"]],
    )


def test_stages_handle_null_fields(spark):
    docs_df = create_df(spark, [(1, None, None, None, None)], SCHEMA)
    counts = {
        name: stage(spark, docs_df, "").count()
        for name, stage in corpus_pipeline.STAGES
    }
    assert counts == {
        "language_id": 0,
        "line_dedup": 1,
        "simhash_near_dedup": 1,
        "source_mix": 0,
        "byte_bpe": 1,
    }


def test_empty_input(spark, tmp_path):
    create_df(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), [])
