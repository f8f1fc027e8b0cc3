"""Test the effect of each corpus pipeline stage. The credential used here is fake."""

from collections import Counter

import corpus_pipeline
from tallyhouse.llm.queries import WORD_TOKENIZER
from tests.llm.corpus import documents, edge_case_rows, prose, with_conflicting_columns
from tests.llm.test_bpe import reference_token_ids


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (i, prose(i, 1000), "en", "web" if i % 5 else "books")
        for i in range(1000, 1150)
    ]
    dirty_rows = [
        (2000, prose(2000).replace(" ", "### ")),
        (2001, prose(1001, 1000)),
        (2002, prose(1002, 1000) + " with a new ending"),
        (2003, prose(2003) + " password = made-up-value", "en", "books"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*clean_rows, *dirty_rows, *edge_case_rows()])
    )
    columns, outputs = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        outputs.append(docs.collect())
    filtered, deduplicated, redacted, mixed, encoded = outputs

    def get_tracked_ids(rows):
        return sorted(row.doc_id for row in rows if row.doc_id in range(1000, 3000))

    assert get_tracked_ids(filtered) == [*range(1000, 1150), 2001, 2002, 2003]
    assert (
        get_tracked_ids(deduplicated)
        == get_tracked_ids(redacted)
        == [*range(1000, 1150), 2003]
    )
    [changed] = set(redacted) - set(deduplicated)
    assert changed.text.endswith("password = [SECRET]") and changed.n_chars == len(
        changed.text
    )
    before, after = (Counter(row.source for row in rows) for rows in (redacted, mixed))
    assert set(mixed) <= set(redacted)
    assert after["web"] < before["web"] and after["books"] > before["books"]
    assert Counter((row.doc_id, *row.token_ids) for row in encoded) == Counter(
        (row.doc_id, *reference_token_ids(WORD_TOKENIZER, row.text)) for row in mixed
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
