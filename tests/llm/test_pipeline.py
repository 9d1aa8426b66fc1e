# The abusive texts in this file are synthetic test data.
import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stockstrata.llm import queries
from stockstrata.llm.stages import drop_boilerplate, run_stages, stage_yields
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    collect_by_id,
    replace_words,
    with_edge_cases,
    generate_text,
)
from tests.rows import get_physical_plan

BENCHMARK_ITEM = generate_text("item", 15)
TEXTS = {
    **{doc_id: generate_text(doc_id, 40) for doc_id in range(100)},
    **{
        doc_id: f"{generate_text(doc_id, 40)} you worthless idiot scum"
        for doc_id in range(100, 115)
    },
    **{
        doc_id: f"{generate_text(doc_id, 40)}\nAccept our cookies"
        for doc_id in range(120, 130)
    },
    130: "Accept our cookies\n",
    140: generate_text("copied", 200),
    141: generate_text("copied", 200),
    142: replace_words(generate_text("copied", 200), 1, 2),
    150: f"{generate_text('quoting', 20)} {BENCHMARK_ITEM}",
    160: None,
    161: "",
    162: generate_text("long", 100_000),
}
DROPPED_IDS_BY_STAGE = {
    "toxicity": range(100, 115),
    "line_dedup": [130],
    "near_dedup": [141, 142],
    "decontamination": [150],
}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": {
            "doc_id": list(TEXTS),
            "text": list(TEXTS.values()),
            "lang": [None if doc_id % 3 else "en" for doc_id in TEXTS],
            "source": [
                f"site {doc_id % 7}" if doc_id % 7 else None for doc_id in TEXTS
            ],
            "n_chars": [None if text is None else len(text) for text in TEXTS.values()],
        },
        "labels": {"doc_id": [1, 2, 101, 102], "toxic": [0, None, 1, 1]},
        "benchmark": {"item_id": [1], "text": [BENCHMARK_ITEM]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_reads_previous_stage_output(spark, corpus_dir, tmp_path):
    mixed_df = run_stages(spark, corpus_pipeline.STAGES, corpus_dir, str(tmp_path))
    remaining_ids = set(TEXTS)
    for stage_no, (name, dropped_ids) in enumerate(DROPPED_IDS_BY_STAGE.items(), 1):
        remaining_ids -= set(dropped_ids)
        docs = spark.read.parquet(str(tmp_path / f"{stage_no}-{name}"))
        assert (
            set(collect_by_id(docs)) == remaining_ids
            and docs.dtypes
            == spark.read.parquet(f"{corpus_dir}/documents.parquet").dtypes
        )
    expected_texts = {
        doc_id: generate_text(doc_id, 40) if 120 < doc_id < 130 else TEXTS[doc_id]
        for doc_id in remaining_ids
    }
    assert (
        collect_by_id(docs, "text") == expected_texts
        and docs.filter("NOT n_chars <=> length(text)").isEmpty()
    )
    copy_counts = collect_by_id(mixed_df.groupBy("doc_id").count())
    assert (
        set(copy_counts) <= remaining_ids - {160, 161}
        and max(copy_counts.values()) == 2
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_columns_of_edge_case_rows(spark, corpus_dir, name, stage):
    docs = with_edge_cases(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    result = stage(spark, docs, corpus_dir)
    rows = result.collect()
    assert result.columns == docs.columns
    assert {
        row[column]
        for row in rows
        for column in CLASHING_COLUMNS
        if column != "copy_no"
    } == {"own"}
    if name in DROPPED_IDS_BY_STAGE:
        assert sorted(row.doc_id for row in rows) == sorted(
            set(TEXTS) - set(DROPPED_IDS_BY_STAGE[name])
        )


def test_drop_boilerplate_scans_text_column_once(spark, corpus_dir, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    cleaned_df = drop_boilerplate(
        spark, spark.read.parquet(f"{corpus_dir}/documents.parquet"), corpus_dir
    )
    assert (
        sum(
            "ReadSchema" in line and "text:string" in line
            for line in get_physical_plan(cleaned_df).splitlines()
        )
        == 1
    )


def make_filter_stage(condition):
    return lambda spark, docs, data_dir: docs.filter(condition)


def test_failed_run_resumes_after_last_completed_stage(spark, corpus_dir, tmp_path):
    failing_stage = make_filter_stage("assert_true(doc_id < 161) IS NULL")
    with pytest.raises(Exception, match="is not true"):
        run_stages(
            spark,
            [("late", make_filter_stage("doc_id >= 150")), ("even", failing_stage)],
            corpus_dir,
            str(tmp_path),
        )
    assert [path.name for path in tmp_path.glob("[0-9]*")] == ["1-late"]

    retry_stages = [
        ("late", failing_stage),
        ("even", make_filter_stage("doc_id % 2 = 0")),
    ]
    with pytest.raises(FileExistsError):
        run_stages(spark, retry_stages, corpus_dir, str(tmp_path))
    assert set(
        collect_by_id(
            run_stages(spark, retry_stages, corpus_dir, str(tmp_path), resume=True)
        )
    ) == {150, 160, 162}
    with pytest.raises(FileExistsError):
        run_stages(
            spark,
            [("other", failing_stage), retry_stages[1]],
            corpus_dir,
            str(tmp_path),
            resume=True,
        )

    yields_df = (
        stage_yields(spark, retry_stages, corpus_dir, str(tmp_path))
        .filter("stage_no = 2")
        .drop("stage_no", "stage")
    )
    assert collect_by_id(yields_df) == {
        "site 3": (1, len(TEXTS[150])),
        "site 6": (1, 0),
        "site 1": (1, len(TEXTS[162])),
    }


def test_cli_prints_stage_yields_and_refuses_to_overwrite_output(
    spark, corpus_dir, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("quoting", make_filter_stage("doc_id = 150"))]
    )
    corpus_pipeline.main([corpus_dir, str(tmp_path)], spark)
    assert f"|1|quoting|1|{len(TEXTS[150])}|" in capsys.readouterr().out.replace(
        " ", ""
    )
    with pytest.raises(SystemExit):
        corpus_pipeline.main([corpus_dir, str(tmp_path)], spark)


def test_empty_tables(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{corpus_dir}/{name}.parquet").slice(0, 0),
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.benchmark_overlap,
            queries.BENCHMARK_OVERLAP_SQL,
            id="benchmark_overlap",
        ),
        pytest.param(
            queries.boilerplate_removal,
            queries.BOILERPLATE_REMOVAL_SQL,
            id="boilerplate_removal",
        ),
    ],
)
def test_queries_match_reference_sql(spark, data_root, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(
                str(data_root / "sf0.01" / f"{name}.parquet")
            ).create(name)
        expected = connection.sql(statement)
        result = query(spark, str(data_root / "sf0.01"))
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())
