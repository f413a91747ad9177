"""End-to-end tests for the corpus pipeline. The corpus, including its toxic text and email address, is synthetic."""

import pytest

import corpus_pipeline
from funnelyard.llm.frames import stored
from tests.llm.texts import generate_text
from tests.support import collect_sorted_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LEAKED_TEXT = generate_text(900, 30)


@pytest.fixture
def folder(table, tmp_path):
    def write_input_tables(docs_df):
        docs_df.write.parquet(f"{tmp_path}/documents.parquet")
        labels_df = table(
            [(doc_id, int(doc_id >= 100)) for doc_id in range(140)],
            "doc_id long, toxic int",
        )
        labels_df.write.parquet(f"{tmp_path}/labels.parquet")
        table([(1, LEAKED_TEXT)], "item_id long, text string").write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_input_tables


def test_each_stage_affects_only_its_target_rows(spark, table, folder, clashing):
    texts = {
        doc_id: generate_text(doc_id, 80) + " idiot moron idiot" * (doc_id >= 100)
        for doc_id in range(140)
    }
    texts |= {
        200: f"{generate_text(200, 80)} 1d10t m o r o n idiooot",
        201: texts[1],
        202: f"{texts[2]} more",
    }
    texts |= {
        203: f"{generate_text(203, 80)} {LEAKED_TEXT}",
        204: "Write to kim@mail.example.com",
    }
    texts |= {None: None, 206: generate_text(206, 30_000)}
    rows = [
        (doc_id, text, None, f"s{doc_id % 3}" if doc_id else None, text and len(text))
        for doc_id, text in texts.items()
    ]
    docs_df = clashing(table(rows + rows[:1], SCHEMA))
    data_dir = folder(docs_df)
    expected_dtypes = docs_df.dtypes
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, stored(stage(spark, docs_df, data_dir), name)
        dropped_ids[name] = [
            doc_id
            for (doc_id,) in collect_sorted_rows(
                input_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
            )
        ]
        assert docs_df.dtypes == expected_dtypes
    assert list(dropped_ids.values()) == [
        [*range(100, 140), 200],
        [0, 201, 202],
        [203],
        [],
    ]
    changed_rows = [
        row
        for row in collect_sorted_rows(docs_df, "doc_id", "text", "n_chars")
        if row[1] != texts[row[0]]
    ]
    assert changed_rows == [(204, "Write to [EMAIL]", 16)]

    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    words_in, words_out = (
        sum(len((text or "").split()) for (text,) in collect_sorted_rows(df, "text"))
        for df in (docs_df, mixed_df)
    )
    assert words_out == pytest.approx(words_in, abs=2)


def test_pipeline_handles_empty_corpus(spark, table, folder):
    assert corpus_pipeline.run(spark, folder(table([], SCHEMA))).count() == 0
