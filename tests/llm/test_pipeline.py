from collections import Counter, defaultdict
from pathlib import Path

import pytest

import corpus_pipeline
from panelcast.llm.corpus import read_corpus, materialize
from panelcast.sources.scratch import get_shared_folder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    decode_token_ids,
    documents,
    generate_text,
    with_clashing_columns,
)

FOOTER = "All pages of this site are checked for accuracy by our editors, most recently in week"


def write_corpus(spark, corpus_dir, rows, labels) -> str:
    with_clashing_columns(documents(spark, rows)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> list[list]:
    """Return the input rows, followed by the output rows of each pipeline stage."""
    rows = [
        *((doc_id, text, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        *(
            (n, f"{generate_text(n, 200)}\n{FOOTER} {n}", "en", "abbbccccc"[n % 9])
            for n in range(100, 190)
        ),
        (200, generate_text(100, 200)),
        # Same words with different line breaks, so only the document-level similarity join can match it.
        (201, generate_text(101, 200).replace(" the ", "\nthe ")),
        (202, generate_text(202, 6000), "en", "a"),
        *[(None, generate_text(203, 200), "en", "a")] * 2,
        *(
            (doc_id, "!! ".join(generate_text(doc_id, 200).split()))
            for doc_id in range(300, 315)
        ),
    ]
    labels = [
        *((doc_id, 1) for doc_id in range(100, 135)),
        *((doc_id, 0) for doc_id in range(300, 305)),
    ]
    corpus_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows, labels)
    stage_dfs = [read_corpus(spark, corpus_dir)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def test_each_filter_removes_only_expected_documents(outputs):
    id_counts = [Counter(row.doc_id for row in rows) for rows in outputs]
    assert set(id_counts[0] - id_counts[1]) == set(range(300, 315))
    assert set(id_counts[1] - id_counts[2]) == {0, 1, 2, 200}
    assert [row.doc_id for row in outputs[2] if FOOTER in row.text] == [100]
    # Document 5 has the same words as document 4, lowercased.
    assert id_counts[2] - id_counts[3] == {5: 1, 201: 1, None: 1}


def test_mix_resamples_documents_and_packing_preserves_all_tokens(outputs, encode):
    *_, deduped, mixed, packed = outputs
    assert set(mixed) < set(deduped) and max(Counter(mixed).values()) > 1
    token_counts = defaultdict(Counter)
    for piece in packed:
        token_counts[piece.doc_id].update(decode_token_ids(piece.ids))
    assert token_counts == {
        row.doc_id: Counter(encode(row.text) * copies)
        for row, copies in Counter(mixed).items()
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )


def test_cli_writes_full_sequences_and_retains_only_last_stage_output(
    spark, small_dir, tmp_path
):
    shared_dir = Path(get_shared_folder(spark))
    existing_paths = set(shared_dir.glob("*/*"))
    corpus_pipeline.main([small_dir, str(tmp_path / "sequences")])
    lengths = [
        len(decode_token_ids(row.ids))
        for row in spark.read.parquet(str(tmp_path / "sequences")).collect()
    ]
    assert max(lengths) == 4096 and sum(lengths) > 0.9 * 4096 * len(lengths)
    assert [path.name for path in set(shared_dir.glob("*/*")) - existing_paths] == [
        "best_fit_packing"
    ]
