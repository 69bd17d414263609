"""Tests that frequently repeated lines are kept in one document, even when they span several ranges."""

import random
from collections import defaultdict

import pytest

from orderstar.llm.line_dedup import (
    apply_bitmaps,
    drop_duplicate_lines,
    build_keep_bitmaps,
)
from tests.llm.corpora import assert_native_plan, documents, generate_text
from tests.support import LARGE_DATA_CONF, in_order, settings, collect_sorted_rows

BOILERPLATE = "This line is on almost every page"
TWENTY, NINETEEN = "é" * 19 + "😀", "😀" * 19


def edge_case_rows():
    rng = random.Random(1)
    variants = [
        BOILERPLATE,
        BOILERPLATE.upper(),
        f" \t{BOILERPLATE}\r",
        f"\u00a0{BOILERPLATE}",
        BOILERPLATE,
        BOILERPLATE,
    ]
    line_pool = [*variants * 20, TWENTY, TWENTY.upper(), NINETEEN, ""]
    line_pool += [generate_text(n, 6) for n in range(200)]
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randint(1, 9))))
        for n in range(-5, 200)
    ]
    return rows + [
        *[(200, None), (201, ""), (202, "\n\n"), (None, BOILERPLATE)],
        *[(203, "Only one document repeats this line")] * 3,
        *[(204, f"{BOILERPLATE}\nfirst"), (204, f"second\n{BOILERPLATE}")],
        *[(n, f"{TWENTY}\n{NINETEEN}") for n in (205, 206, 207)],
        (208, f"{BOILERPLATE}\nshort\n" * 20_000),
        (2**63 - 1, f"{BOILERPLATE}\n{BOILERPLATE}"),
    ]


def brute_force_dedup(rows, select_keep_id):
    def normalize(line):
        return line.encode().strip(b" \t\n\v\f\r").lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 20:
                doc_ids_by_line[normalize(line)].add(doc_id)
    keep_id_by_line = {
        line: select_keep_id(ids)
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if doc_id in (None, keep_id_by_line.get(normalize(line), doc_id))
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


@pytest.mark.parametrize("choose", [max, min])
def test_line_dedup_matches_brute_force(spark, choose):
    docs_df = documents(spark, edge_case_rows())
    with settings(spark, LARGE_DATA_CONF):
        deduped_df = apply_bitmaps(
            docs_df, build_keep_bitmaps(docs_df, keep_largest_id=choose is max)
        )
        assert collect_sorted_rows(deduped_df) == in_order(
            brute_force_dedup(edge_case_rows(), choose)
        )
    assert_native_plan(deduped_df)


def test_keep_bitmaps_are_run_length_encoded(spark):
    rows = [
        (1, f"{BOILERPLATE}\n{BOILERPLATE}\na\nb\nc\n{BOILERPLATE}"),
        (2, f"a\n{BOILERPLATE}\nb"),
        (3, BOILERPLATE),
    ]
    bitmaps_df = build_keep_bitmaps(documents(spark, rows))
    assert collect_sorted_rows(bitmaps_df, "identity.doc_id", "runs") == [
        (1, [0, 2, 3, 1, 0]),
        (2, [1, 1, 1]),
        (3, [1]),
    ]


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert apply_bitmaps(docs_df, build_keep_bitmaps(docs_df)).collect() == []


def test_drop_duplicate_lines_preserves_rows_and_other_columns(spark):
    boilerplate = "Subscribe to our weekly newsletter"
    rows = [
        (1, f"one\n{boilerplate}\ntwo", "a"),
        (2, boilerplate, None),
        (3, boilerplate, "c"),
        (4, None, "d"),
    ]
    docs_df = documents(spark, [*rows, rows[0], (None, boilerplate, "e")])
    deduped_df = drop_duplicate_lines(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "source") == [
        *[(None, boilerplate, "e"), (1, "one\ntwo", "a"), (1, "one\ntwo", "a")],
        *[(2, "", None), (3, boilerplate, "c"), (4, "", "d")],
    ]
    assert set(collect_sorted_rows(deduped_df, "row", "runs", "identity")) == {
        ("row", "runs", "identity")
    }
    assert_native_plan(deduped_df)
