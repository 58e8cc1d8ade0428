import os.path
import random
from itertools import groupby

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    make_docs_df,
)
from txrisk.llm.line_dedup import remove_repeated_lines
from txrisk.llm.prefix_doubling import suffix_array


def test_suffix_array_matches_naive_sort(spark):
    rng, rows, suffixes = random.Random(7), [], []
    sequences = [rng.choices([3, 10, 200], k=rng.randrange(1, 15)) for _ in range(15)]
    for sequence in [*sequences, *sequences[:3], [3] * 16, [3] * 15 + [10], [3] * 8]:
        start = len(rows)
        rows += [
            (start + pos, start + len(sequence), symbol)
            for pos, symbol in enumerate(sequence)
        ]
        suffixes += [(sequence[pos:], start + pos) for pos in range(len(sequence))]
    suffixes.sort()
    actual = (
        suffix_array(make_docs_df(spark, rows, "at long, end long, symbol long"))
        .orderBy("rank")
        .collect()
    )
    prev_suffixes = [[], *(suffix for suffix, _ in suffixes)]
    expected = [
        (pos, len(os.path.commonprefix([suffix, prev])))
        for (suffix, pos), prev in zip(suffixes, prev_suffixes)
    ]
    assert [(row.at, row.lcp) for row in actual] == expected


def brute_force(rows, min_lines):
    """Deduplicate lines by enumerating runs of ``min_lines`` and ``min_lines + 1`` non-blank lines.

    Longer runs, including their blank lines, are covered by overlapping runs of ``min_lines + 1`` lines.
    """
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, removed = text.split("\n") if text else [], set()
        non_blank = [i for i, line in enumerate(lines) if line.strip()]
        for run in (
            non_blank[start : start + n]
            for n in (min_lines, min_lines + 1)
            for start in range(len(non_blank) - n + 1)
        ):
            if (content := tuple(lines[i] for i in run)) in seen:
                removed.update(range(run[0], run[-1] + 1))
            seen.add(content)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(lines)), removed.__contains__)
            if is_removed
        ]
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id, text] = (
            doc_id,
            deduped_text,
            len(lines),
            len(removed),
            [(run[0], run[-1] + 1) for run in runs],
        )
    return [results[row] for row in rows]


def outcome(result_df):
    return [
        (*row[:-1], list(map(tuple, row.removed_runs))) for row in result_df.collect()
    ]


@pytest.mark.parametrize("min_lines", [1, 3])
def test_line_dedup_matches_brute_force(spark, min_lines):
    rng = random.Random(8)
    lines = ["home", "Home", "home\r", "about", "é", "", " "]
    texts = [
        "\n".join(rng.choices([*lines, f"own {i}"], k=rng.randrange(12)))
        for i in range(60)
    ]
    long_text = "\n".join(
        f"line {i}" if i % 900 > 2 else lines[i % 900] for i in range(20_000)
    )
    duplicate_rows = [(70, "p\nq\nr\np\nq\nr")] * 2
    rows = [
        *enumerate([*texts, *texts[:5], "a\n" * 9, long_text]),
        *EDGE_CASE_ROWS,
        (None, texts[1]),
        *duplicate_rows,
    ]
    result_df = remove_repeated_lines(make_docs_df(spark, rows), min_lines)
    assert_same_rows(outcome(result_df), brute_force(rows, min_lines))
    assert "Python" not in result_df._jdf.queryExecution().toString()


def test_frequent_run_is_kept_only_in_first_document(spark, as_if_huge):
    rows = [
        (i, f"menu\n\nsearch\nstory {i % 30}\nend {i}" if i % 4 else "menu")
        for i in range(120)
    ]
    assert_same_rows(
        outcome(remove_repeated_lines(make_docs_df(spark, rows), 2)),
        brute_force(rows, 2),
    )
    assert_same_rows(
        outcome(remove_repeated_lines(make_docs_df(spark, rows))), brute_force(rows, 1)
    )


def test_deduplicates_single_frequent_line_and_long_paragraph(spark):
    paragraph = " ".join(f"word{i}" for i in range(60))
    rows = [(i, f"start {i}\nmenu\nend {i}") for i in range(40)]
    rows += [(40, f"before\n{paragraph}"), (41, f"{paragraph}\nafter"), (42, paragraph)]
    expected = [
        (*rows[0], 3, 0, []),
        *((i, f"start {i}\nend {i}", 3, 1, [(1, 2)]) for i in range(1, 40)),
    ]
    expected += [
        (*rows[40], 2, 0, []),
        (41, "after", 2, 1, [(0, 1)]),
        (42, "", 1, 1, [(0, 1)]),
    ]
    assert_same_rows(
        outcome(remove_repeated_lines(make_docs_df(spark, rows))), expected
    )


def test_blank_line_is_removed_only_inside_repeated_run(spark):
    rows = [(0, "a\n\nb"), (1, "a"), (2, "a\n\nb\nc"), (3, "b\n\na\nd")]
    expected = [
        (0, "a\n\nb", 3, 0, []),
        (1, "", 1, 1, [(0, 1)]),
        (2, "c", 4, 3, [(0, 3)]),
    ]
    expected.append((3, "\nd", 4, 2, [(0, 1), (2, 3)]))
    assert_same_rows(
        outcome(remove_repeated_lines(make_docs_df(spark, rows), 1)), expected
    )


def test_handles_empty_input_and_preserves_extra_columns(spark):
    docs_df = make_docs_df(spark, [*EDGE_CASE_ROWS, (1000, "one id")])
    assert remove_repeated_lines(docs_df.limit(0)).count() == 0
    assert_preserves_extra_columns(lambda df: remove_repeated_lines(df, 1), docs_df)
