"""End-to-end pipeline tests. The corpus, "toxic" word and benchmark are synthetic."""

import random

import corpus_pipeline
from alertloom.llm.byte_bpe import RANK_FILE, ByteBpe, decode
from alertloom.llm.corpus import vocabulary_file
from tests.llm.corpora import (
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
    random_text,
)
from tests.llm.test_toxicity import random_text_with_inserts, make_labels_df


def write_tables(spark, data_dir, rows, labels, items):
    docs = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs.write.parquet(f"{data_dir}/documents.parquet")
    make_labels_df(spark, labels).write.parquet(f"{data_dir}/labels.parquet")
    benchmark_df = spark.createDataFrame(items, "item_id bigint, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return docs.columns


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(0)
    passage = random_text("passage")
    item = random_text("item", 30)
    labels = [(1000 + n, int(n % 4 == 0)) for n in range(400)]
    texts = {
        n: random_text_with_inserts(rng, *["blorg"] * label) for n, label in labels
    } | {
        100: f"blorg\n{passage}",
        101: f"{random_text(101)}\n{passage}",
        102: f"{passage}\n{random_text(102)}",
        103: passage,
        104: random_text(104, 100),
        105: random_text(104, 103),
        106: f"{random_text(106)} {item}",
    }
    columns = write_tables(
        spark, tmp_path, [*texts.items(), *make_edge_case_rows()], labels, [(1, item)]
    )
    tokens_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    dropped_ids_by_stage = [
        {100, *(n for n, label in labels if label)},
        {103},
        {105},
        {106},
    ]
    for (stage_name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_ids_by_stage
    ):
        texts = {n: text for n, text in texts.items() if n not in dropped_ids}
        stage_df = spark.read.parquet(f"{tmp_path}/out/{stage_name}")
        assert stage_df.columns == columns
        assert {row.doc_id for row in stage_df.where("doc_id >= 100").collect()} == set(
            texts
        )
        assert stage_df.where("NOT n_chars <=> length(text)").isEmpty()

    decoded_df = decode(tokens_df, ByteBpe.load(vocabulary_file(RANK_FILE)))
    expected = {*(texts | {102: random_text(102)}).items(), *make_edge_case_rows()}
    assert to_sorted_tuples(
        decoded_df.selectExpr("doc_id", "string(decoded)").collect()
    ) == to_sorted_tuples((doc_id, text or "") for doc_id, text in expected)


def test_handles_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
