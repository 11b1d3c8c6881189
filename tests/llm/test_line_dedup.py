import random
from collections import Counter

from panelcast.llm.line_dedup import cluster_lines, remove_duplicate_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TINY_BLOCK_SETTINGS,
    documents,
    replace_random_words,
    generate_text,
    find_similar_pairs,
    find_connected_components,
    ngrams,
    with_clashing_columns,
    words,
)
from tests.support.compare import collect_sorted_rows

BOILERPLATE_LINE = "This page may be copied freely for any purpose, provided that this notice of 2021 stays with it."


def brute_force_dedup_lines(texts) -> list[str | None]:
    doc_lines = [(text or "").split("\n") for text in texts]
    positions = [
        (doc, line_no)
        for doc, lines in enumerate(doc_lines)
        for line_no, line in enumerate(lines)
        if words(line)
    ]
    pairs = find_similar_pairs(
        [ngrams(doc_lines[doc][line_no], 5) for doc, line_no in positions], "0.8"
    )
    removed = {
        positions[node]
        for node, root in find_connected_components(
            range(len(positions)), pairs
        ).items()
        if node != root
    }
    deduped_lines = [
        [line for i, line in enumerate(lines) if (doc, i) not in removed]
        for doc, lines in enumerate(doc_lines)
    ]
    return [text and "\n".join(lines) for text, lines in zip(texts, deduped_lines)]


def test_line_dedup_matches_brute_force(spark, as_if_huge, configure):
    configure(TINY_BLOCK_SETTINGS)
    lines = [
        replace_random_words(generate_text(seed % 15, 50), seed % 3, seed)
        for seed in range(120)
    ]
    lines += [generate_text(seed, 9) for seed in range(20, 140)]
    lines += [
        BOILERPLATE_LINE.replace("2021", str(year)) for year in range(2000, 2030)
    ] + ["", " ", "ok", "OK"] * 5
    random.Random(0).shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)),
    ]
    docs_df = with_clashing_columns(documents(spark, enumerate(texts)))
    deduped_df = remove_duplicate_lines(docs_df)
    expected = [
        (doc_id, text, None if text is None else len(text))
        for doc_id, text in enumerate(brute_force_dedup_lines(texts))
    ]
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "n_chars") == expected
    assert deduped_df.dtypes == docs_df.dtypes
    assert Counter(deduped_df.drop("text", "n_chars").collect()) == Counter(
        docs_df.drop("text", "n_chars").collect()
    )


def test_transitively_similar_lines_form_one_cluster(spark):
    text = generate_text(3, 200)
    lines_df = cluster_lines(
        documents(spark, [(9 - step, text[15 * step :][:400]) for step in range(9)])
    )
    assert collect_sorted_rows(lines_df, "doc_id", "kept", "kept_doc_id") == [
        (doc_id, doc_id == 1, 1) for doc_id in range(1, 10)
    ]


def test_null_ids_rank_last_and_duplicate_rows_get_same_result(spark):
    long_text = "\n".join(
        [
            generate_text(4, 30_000),
            *["again"] * 20_000,
            replace_random_words(generate_text(4, 30_000), 50, 1),
            "the end",
        ]
    )
    docs_df = documents(
        spark,
        [
            (None, "shared\nmine"),
            (7, "shared"),
            (7, "shared"),
            (8, "shared"),
            (9, long_text),
        ],
    )
    expected = [
        (None, "mine"),
        (7, "shared"),
        (7, "shared"),
        (8, ""),
        (9, f"{generate_text(4, 30_000)}\nagain\nthe end"),
    ]
    assert (
        collect_sorted_rows(
            remove_duplicate_lines(docs_df.select("doc_id", "text")), "doc_id", "text"
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_lines(documents(spark, [])).collect() == []
