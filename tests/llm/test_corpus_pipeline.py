from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from wakeline.llm.queries import default_tokenizer
from wakeline.sources.scratch import materialize

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_lines(*seeds):
    return "\n".join(generate_text(seed, 30) for seed in seeds)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input and each stage's output for a synthetic corpus with low-quality, duplicate and edge-case rows."""
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {100 + n: generate_lines(3 * n, 3 * n + 1, 3 * n + 2) for n in range(60)}
    texts |= {200 + n: generate_text(n).upper().replace(" ", "!!! ") for n in range(30)}
    texts |= {
        300: texts[100],
        301: f"{generate_lines(900)}\n{texts[101]}",
        302: generate_text(901, 900),
        303: generate_text(901, 900) + " kari",
    }
    rows = [
        (doc_id, text, "aa", "web" if doc_id % 10 else "zine", len(text))
        for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, int(doc_id < 200)) for doc_id in texts if doc_id < 300 and doc_id % 5
    ]
    table(spark, LABEL_SCHEMA, labels).write.parquet(f"{data_dir}/labels.parquet")

    results = [with_conflicting_columns(documents(spark, [*rows, *edge_case_rows()]))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(data_dir))))
    return results


def collect_injected_rows(df):
    return df.filter("doc_id >= 100").collect()


def test_all_stages_except_last_preserve_schema(stages):
    assert all(result.dtypes == stages[0].dtypes for result in stages[1:-1])


def test_quality_filter_drops_only_low_quality_documents(stages):
    assert {row.doc_id for row in collect_injected_rows(stages[1])} == {
        *range(100, 160),
        300,
        301,
        302,
        303,
    }


def test_removes_repeated_passages(stages):
    before, after = (
        {row.doc_id: (row.text, row.n_chars) for row in collect_injected_rows(result)}
        for result in stages[1:3]
    )
    del before[300]
    assert after == before | {301: (generate_lines(900), len(generate_lines(900)))}


def test_keeps_one_document_per_near_duplicate_cluster(stages):
    assert {row.doc_id for row in collect_injected_rows(stages[3])} == {
        *range(100, 160),
        301,
        302,
    }


def test_mixing_upsamples_whole_documents_from_small_source(stages):
    row_counts = Counter(collect_injected_rows(stages[4]))
    assert set(row_counts) <= set(collect_injected_rows(stages[3]))
    assert [count for row, count in row_counts.items() if row.source == "zine"] == [
        3
    ] * 6


def test_token_ids_decode_to_mixed_texts(spark, stages):
    decoded = stages[5].select(
        "doc_id", default_tokenizer(spark).decode("ids").cast("string")
    )
    assert Counter(map(tuple, decoded.collect())) == Counter(
        map(tuple, stages[4].select("doc_id", "text").collect())
    )


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.keep_good_documents, [1, 2, 3, 4, 5, 6, 7, 7, 7, None, -9]),
        (
            corpus_pipeline.remove_repeated_passages,
            [1, 2, 3, 4, 5, 6, 7, 7, 7, None, -9],
        ),
        (corpus_pipeline.keep_one_of_near_copies, [1, 4, 5, 6, 7, 7, None, -9]),
        (corpus_pipeline.mix_to_target_weights, [6, *[5, 7, 7, 7, None, -9] * 3]),
        (corpus_pipeline.tokenize, [1, 2, 3, 4, 5, 6, 7, 7, 7, None, -9]),
    ],
)
def test_each_stage_handles_edge_case_rows_with_only_positive_labels(
    spark, tmp_path, stage, kept
):
    table(spark, LABEL_SCHEMA, [(n, 1) for n in (1, 3, 4, 5, 7, None)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    extra_cols = dict.fromkeys(
        ["score", "predicted", "held_out", "removed_lines", "fingerprint", "ids"],
        lit("mine"),
    )
    result = stage(
        spark, documents(spark, edge_case_rows()).withColumns(extra_cols), str(tmp_path)
    )
    rows = result.collect()
    assert Counter(row.doc_id for row in rows) == Counter(kept)
    assert stage is corpus_pipeline.tokenize or {
        row[name] for row in rows for name in extra_cols
    } == {"mine"}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, LABEL_SCHEMA, []).write.parquet(f"{tmp_path}/labels.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == ["doc_id", "source", "ids", "n_tokens"] and result.isEmpty()
    )
