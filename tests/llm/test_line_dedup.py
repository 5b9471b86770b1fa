"""Tests for line deduplication on hand-written cases."""

from commentlens.llm.line_dedup import drop_repeated_lines
from tests.llm.support import check_and_collect, documents, sort_rows

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def test_keeps_duplicate_line_only_in_first_document(spark):
    rows = [
        (1, "Shared line one\nshort\nShared line one"),
        (2, " \tSHARED LINE ONE\r\nshort\nonly in this one\nonly in this one\n"),
        (3, "shared line one"),
        (4, "Éclair au café\n123456789\n😀234567890"),
        (5, "éclair au café\n123456789\n😀234567890\n shared line one"),
    ]
    assert check_and_collect(
        drop_repeated_lines(documents(spark, rows)), *RESULT_COLUMNS
    ) == [
        (1, rows[0][1], 3, 0),
        (2, "short\nonly in this one\nonly in this one\n", 5, 1),
        (3, "", 1, 1),
        (4, rows[3][1], 3, 0),
        (5, "éclair au café\n123456789\n shared line one", 4, 1),
    ]


def test_threshold_counts_distinct_documents(spark):
    rows = [
        (1, "twice\ntwice\nthrice"),
        (2, "twice\nthrice"),
        (2, "twice\nthrice"),
        (3, "thrice"),
    ]
    result = drop_repeated_lines(documents(spark, rows), min_length=5, min_documents=3)
    assert check_and_collect(result, "doc_id", "text") == [
        rows[0],
        (2, "twice"),
        (2, "twice"),
        (3, ""),
    ]


def test_handles_nulls_duplicate_ids_and_long_text(spark):
    shared_line = "a line that many hold"
    unique_lines = [f"line number {i}" for i in range(100_000)]
    rows = [
        (None, shared_line),
        (1, None),
        (2, ""),
        (3, shared_line),
        (4, f"a\n{shared_line}"),
        (4, f"{shared_line}\nb"),
    ]
    rows += [
        (
            5,
            "\n".join(
                line
                for unique_line in unique_lines
                for line in (unique_line, shared_line)
            ),
        )
    ]
    docs_df = documents(spark, rows).selectExpr("*", "'replaced' AS N_LINES")
    assert check_and_collect(
        drop_repeated_lines(docs_df), *RESULT_COLUMNS
    ) == sort_rows(
        [
            (None, shared_line, 1, 0),
            (1, None, 1, 0),
            (2, "", 1, 0),
            (3, shared_line, 1, 0),
            (4, "a", 2, 1),
            (4, "b", 2, 1),
            (5, "\n".join(unique_lines), 200_000, 100_000),
        ]
    )
