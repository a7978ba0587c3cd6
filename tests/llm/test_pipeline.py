"""Stage-level and end-to-end tests for the corpus pipeline."""

import hashlib
import struct

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, get_tokenizer_path
from tests.support import create_df, collect_sorted
from tillcast.llm.queries import read


def test_each_stage_transforms_previous_stage_output(spark, fleet_dir, tmp_path):
    stage_dfs = [read(spark, fleet_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], fleet_dir).write.parquet(str(tmp_path / name))
        stage_dfs.append(spark.read.parquet(str(tmp_path / name)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, stripped, deduped, mixed, tokens = (
        df.toPandas().set_index("doc_id") for df in stage_dfs
    )

    labels = read(spark, fleet_dir, "labels").toPandas()
    acceptance_rates = (
        labels["doc_id"].isin(filtered.index).groupby(labels["quality"]).mean()
    )
    assert (
        acceptance_rates[1] > 0.98
        and acceptance_rates[0] < 0.05
        and filtered.equals(raw.loc[filtered.index])
    )

    assert sorted(stripped.index) == sorted(filtered.index)
    assert (stripped["n_chars"] == stripped["text"].str.len()).all()
    assert stripped["n_chars"].sum() < filtered["n_chars"].sum()

    assert (
        not stripped["text"].is_unique
        and deduped["text"].is_unique
        and deduped.equals(stripped.loc[deduped.index])
    )
    assert set(mixed.index) < set(
        deduped.index
    ) and mixed.index.value_counts().max() in (2, 3)

    assert sorted(tokens.index) == sorted(mixed.index)
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path())
    for row in tokens.itertuples():
        ids = reference_tokenizer.encode(
            deduped["text"][row.Index], add_special_tokens=False
        ).ids
        decoded = reference_tokenizer.decode(ids, skip_special_tokens=False)
        assert (row.n_tokens, row.token_ids) == (
            len(ids),
            struct.pack(f"<{len(ids)}I", *ids),
        )
        assert row.ids_sha256 == hashlib.sha256(row.token_ids).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_full_run_preserves_extra_columns(spark, tmp_path, rows):
    extra_columns = {
        name: F.lit("mine")
        for name in (
            "score",
            "dropped",
            "kept_text",
            "document",
            "turn",
            "quota",
            "copies",
        )
    }
    create_documents_df(spark, rows).withColumns(extra_columns).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_df(spark, "doc_id bigint, quality int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert set(collect_sorted(result_df, *extra_columns)) == (
        {("mine",) * len(extra_columns)} if rows else set()
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    started_stages = []

    def make_drop_stage(doc_id: int):
        def stage(spark, docs, sf_dir):
            started_stages.append(doc_id)
            if started_stages == [0, 1]:
                raise InterruptedError
            return docs.where(F.col("doc_id") != doc_id)

        return f"without_{doc_id}", stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_drop_stage(0), make_drop_stage(1), make_drop_stage(2)],
    )
    create_documents_df(spark, [(n,) for n in range(4)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    args = ["--data", str(tmp_path), "--output", str(tmp_path / "out"), "--run-id"]
    with pytest.raises(InterruptedError):
        corpus_pipeline.main([*args, "monday"])
    corpus_pipeline.main([*args, "monday"])
    assert started_stages == [0, 1, 1, 2]
    corpus_pipeline.main([*args, "tuesday"])
    assert started_stages[4:] == [0, 1, 2]
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "out/without_2")), "doc_id"
    ) == [(3,)]
