"""End-to-end tests for the corpus pipeline. The insults and email address are synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import collect_tuples
from tests.llm.corpus import DOCUMENTS, EDGE_CASE_TEXTS, generate_prose

CONFLICTING_COLUMNS = (
    "score",
    "kept",
    "id",
    "entities",
    "tokens",
    "rate",
    "copy",
    "domain",
    "quality",
    "start",
)


def run_pipeline(spark, folder, rows, labels):
    """Run the pipeline and return each stage's output DataFrame, keyed by stage name."""
    docs = pa.Table.from_pylist(rows, DOCUMENTS)
    for name in CONFLICTING_COLUMNS:
        docs = docs.append_column(name, pa.array(["own"] * len(rows), pa.string()))
    pq.write_table(docs, folder / "documents.parquet")
    label_schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    pq.write_table(
        pa.Table.from_pylist(labels, label_schema), folder / "labels.parquet"
    )

    packed_df = corpus_pipeline.run(spark, str(folder))
    output_dir = Path(packed_df.inputFiles()[0].removeprefix("file:")).parents[1]
    stages = {
        name: spark.read.parquet(str(output_dir / name))
        for name, _ in corpus_pipeline.STAGES
    }
    assert all(
        df.columns == docs.column_names
        for name, df in stages.items()
        if name != "packing"
    )
    return stages


def test_each_stage_processes_full_output_of_previous_stage(spark, tmp_path):
    langs = {doc_id: "de" if doc_id % 4 == 0 else "en" for doc_id in range(300)}
    texts = {
        doc_id: generate_prose(doc_id, lang=lang) for doc_id, lang in langs.items()
    }
    toxic_ids = {doc_id for doc_id in texts if doc_id % 10 == 3}
    texts |= {doc_id: texts[doc_id] + " grak zorp grak" for doc_id in toxic_ids}
    texts |= {2: texts[2] + " jo@example.com", 300: texts[0], 301: texts[1] + " again"}
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 400))
    rows = [
        {"doc_id": doc_id, "text": text, "lang": langs.get(doc_id)}
        for doc_id, text in texts.items()
    ]
    labels = [
        {"doc_id": doc_id, "quality": 1, "toxic": int(doc_id in toxic_ids)}
        for doc_id in range(200)
    ]
    stages = run_pipeline(
        spark, tmp_path, [*rows, rows[5], {"text": "no id"}], [*labels, {"doc_id": 400}]
    )

    def get_doc_ids(stage):
        return [doc_id for (doc_id,) in collect_tuples(stages[stage], "doc_id")]

    assert get_doc_ids("toxicity") == [None, *sorted([5, *texts.keys() - toxic_ids])]
    assert (
        get_doc_ids("near_duplicates")
        == get_doc_ids("personal_data")
        == [None, *sorted(texts.keys() - toxic_ids - {300, 301})]
    )
    changed_df = (
        stages["personal_data"]
        .drop("n_chars")
        .exceptAll(stages["near_duplicates"].drop("n_chars"))
    )
    assert [
        (doc_id, "example" in text)
        for doc_id, text in collect_tuples(changed_df, "doc_id", "text")
    ] == [(2, False)]

    sampled_ids = [doc_id for doc_id in get_doc_ids("mixing") if doc_id in langs]
    assert (
        len(set(sampled_ids)) == len(sampled_ids)
        and stages["mixing"].exceptAll(stages["personal_data"]).isEmpty()
    )
    assert (
        sum(langs[doc_id] == "de" for doc_id in sampled_ids) / len(sampled_ids) > 0.35
    )
    assert set(get_doc_ids("packing")) == set(get_doc_ids("mixing"))
    assert collect_tuples(stages["mixing"].select(*CONFLICTING_COLUMNS).distinct()) == [
        ("own",) * len(CONFLICTING_COLUMNS)
    ]


@pytest.mark.parametrize("rows", [[], [{}, {}]], ids=["no rows", "only nulls"])
def test_handles_empty_or_all_null_corpus(spark, tmp_path, rows):
    stages = run_pipeline(spark, tmp_path, rows, [])
    assert stages["personal_data"].count() == len(rows)
    assert stages["packing"].count() == stages["mixing"].count()
