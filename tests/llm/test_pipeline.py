import pytest

import corpus_pipeline
from quayside.frames import create_local_df
from quayside.llm import stages
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import assert_contiguous_packing
from tests.support import get_physical_plan, values

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CLEAN_DOC_IDS = range(90)


def table(spark, rows):
    rows = [(*row, None if row[1] is None else len(row[1])) for row in rows]
    return with_conflicting_columns(create_local_df(spark, rows, SCHEMA)).repartition(3)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, monkeypatch):
    languages = list(SYLLABLES) * 30
    rows = [
        (i, generate_text(i, 400, languages[i]), languages[i], "ab"[i % 4 == 0])
        for i in CLEAN_DOC_IDS
    ]
    rows += [
        (100, None, "north", "a"),
        (101, "αβγ δεζη θικλμ " * 30, None, "a"),
        (102, rows[0][1].replace(" ", "\n"), "north", None),
        (
            103,
            f"{generate_text(103, 300)} {generate_text(0, 120)} {generate_text(-104, 300)}",
            None,
            "a",
        ),
        (104, generate_text(3, 400)[: len(generate_text(3, 100))], "north", "a"),
        rows[5],
    ]
    documents_df = table(spark, rows)
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    results = [documents_df]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1], str(tmp_path)).write.parquet(str(tmp_path / name))
        results.append(spark.read.parquet(str(tmp_path / name)))
    _, filtered_df, deduplicated_df, trimmed_df, mixed_df, packed_df = results

    assert values(filtered_df, "doc_id") == sorted([*CLEAN_DOC_IDS, 5, 102, 103, 104])
    assert values(deduplicated_df, "doc_id") == [*CLEAN_DOC_IDS, 103, 104]
    texts = dict(trimmed_df.select("doc_id", "text").collect())
    assert [texts[doc_id] for doc_id in CLEAN_DOC_IDS] == [
        row[1] for row in rows[: len(CLEAN_DOC_IDS)]
    ]
    assert (
        texts[103] == f"{generate_text(103, 300)} {generate_text(-104, 300)}"
        and 104 not in texts
    )
    assert trimmed_df.where("n_chars != length(text)").isEmpty()
    assert 25 < mixed_df.count() < 65 and mixed_df.exceptAll(trimmed_df).isEmpty()
    assert values(packed_df.where("piece = 0"), "doc_id") == values(mixed_df, "doc_id")
    assert_contiguous_packing(packed_df.collect(), stages.SEQUENCE_TOKENS)

    shared_dir = tmp_path / "shared"
    monkeypatch.setattr(
        "quayside.tables.workspace.shared_folder", lambda _: str(shared_dir)
    )
    assert sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()) == sorted(
        packed_df.collect()
    )
    materialized_stages = [
        stage_dir.name.rpartition("-")[0] for stage_dir in shared_dir.iterdir()
    ]
    assert sorted(materialized_stages) == sorted(
        name for name, _ in corpus_pipeline.STAGES
    )


def test_drops_near_duplicates_without_broadcasting_retained_ids(spark):
    rows = [
        (doc_id, generate_text(doc_id // 2, 50), "north", "a") for doc_id in range(6)
    ]
    deduplicated_df = stages.drop_near_duplicates(spark, table(spark, rows), "")
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 2, 4]
    assert "Broadcast" not in get_physical_plan(deduplicated_df)


def test_removes_duplicate_lines_of_any_length(spark):
    shared_lines = "\n".join(
        generate_text(num_words, num_words) for num_words in (1, 2, 9, 19)
    )
    rows = [
        (doc_id, f"own{doc_id}\n{shared_lines}", "north", "a") for doc_id in range(2)
    ]
    trimmed_df = stages.cut_repeated_passages(spark, table(spark, rows), "")
    assert values(trimmed_df, "text") == [f"own0\n{shared_lines}", "own1"]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, name, stage):
    rows = [
        (doc_id, text, None, None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 100_000)])
    ]
    rows += [(50, generate_text(2, 99), "north", "a")] * 2 + [
        (None, generate_text(3, 99), "north", "a")
    ]
    rows += [(None,) * 4]
    documents_df = table(spark, rows)
    result_df = stage(spark, documents_df, "")
    result_rows = result_df.collect()
    assert result_rows and stage(spark, table(spark, []), "").collect() == []
    if stage is not stages.pack_sequences:
        assert result_df.dtypes == documents_df.dtypes
        assert all(
            row[column] == column
            for row in result_rows
            for column in CONFLICTING_COLUMNS
        )
