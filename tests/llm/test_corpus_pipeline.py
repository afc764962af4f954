from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import assert_rows_equal
from tests.llm.corpora import make_documents_df, make_edge_case_rows, random_text


def write_tables(
    spark, data_dir, doc_rows: list[tuple], benchmark_rows: list[tuple]
) -> str:
    docs = make_documents_df(spark, doc_rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    spark.createDataFrame(benchmark_rows, "item_id long, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    labels_df = docs.filter("doc_id % 2 = 0").selectExpr(
        "doc_id", "int(text like '%idiot%') as toxic"
    )
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    # The toxic phrases are synthetic test data.
    texts = {n: random_text(100, n) for n in range(100)} | {
        n: f"{random_text(80, n)} stupid idiot scum" for n in range(100, 120)
    }
    passage = random_text(51, 500)
    benchmark_text = random_text(20, 501)
    texts |= {
        200: texts[1],
        201: texts[2] + " indeed",
        202: f"{passage} {random_text(90, 202)}",
        204: passage,
    }
    texts |= {
        203: f"{random_text(90, 203)}! {passage}",
        205: f"{random_text(50, 205)} {benchmark_text}",
    }
    data_dir = write_tables(
        spark, tmp_path, [*texts.items(), *make_edge_case_rows()], [(1, benchmark_text)]
    )
    dropped_ids_by_stage = [
        list(range(100, 120)),
        [200, 201, 901, None, 905],
        [204],
        [205],
    ]

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        input_df = docs
        docs = spark.read.parquet(f"{data_dir}/{name}")
        assert (
            docs.dtypes == input_df.dtypes
            and docs.count() == input_df.count() - len(dropped_ids)
        )
        assert_rows_equal(
            input_df.select("doc_id").exceptAll(docs.select("doc_id")),
            [(doc_id,) for doc_id in dropped_ids],
        )

    (changed_row,) = set(docs.collect()) - set(
        spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    )
    assert (
        changed_row.text == f"{random_text(90, 203)}! {passage.split()[0]}"
        and changed_row.n_chars == len(changed_row.text)
    )
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert packed_df.filter("piece = 0").count() == docs.count()


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
