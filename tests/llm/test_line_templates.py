"""Tests that recurring line templates are removed and all other content is preserved."""

import pytest

from metricloom.llm.line_templates import drop_recurring_lines
from tests.llm.texts import EDGE_CASE_ROWS, to_multiset, documents, generate_text

NAMES = "Ada Bo Cy Di Ed Flo".split()
TOPICS = "news art food sport law maps".split()


def boilerplate_lines(doc_id: int) -> list[str]:
    return [
        "All  rights reserved." if doc_id else " All rights\treserved.\r",
        f"Page {doc_id} of {doc_id}0",
        f"Posted by {NAMES[doc_id]} in the section {TOPICS[doc_id]} with no comments",
        f"Posted by our staff and last checked by {NAMES[-doc_id]} today",
    ]


def non_boilerplate_lines(doc_id: int) -> list[str]:
    """Return potential false positives: same-leaf, numeric, blank and infrequent lines."""
    same_leaf_line = "Posted by " + generate_text(doc_id, 8)
    rare_line = "Seen four times." if doc_id < 4 else "Seen twice."
    return [
        generate_text(doc_id, 30),
        same_leaf_line,
        f"{doc_id} {doc_id + 1}.5 {doc_id + 2}%",
        "",
        " ",
        rare_line,
    ]


@pytest.fixture(scope="module")
def pages():
    return [
        (
            k,
            "\n".join(
                non_boilerplate_lines(k)[:2]
                + boilerplate_lines(k)
                + non_boilerplate_lines(k)[2:]
            ),
        )
        for k in range(6)
    ]


def test_drops_template_lines_and_preserves_other_content(spark, pages):
    duplicate_rows = [(k, generate_text(77, 90)) for k in range(20, 30)]
    repeated_line_rows = [(30, "Again and again.\n" * 50)]
    long_text = generate_text(31, 100_000, line_words=20)
    unchanged_rows = [*duplicate_rows, *repeated_line_rows, *EDGE_CASE_ROWS]
    rows = [
        *pages,
        pages[0],
        *unchanged_rows,
        (31, long_text + "\nPage 1 of 2" * 5000),
        (32, "Page 1 of 2"),
    ]
    result_df = drop_recurring_lines(documents(spark, rows))
    expected = [(k, "\n".join(non_boilerplate_lines(k)), 4) for k in (0, *range(6))]
    expected += [(doc_id, text or "", 0) for doc_id, text in unchanged_rows]
    expected += [(31, long_text, 5000), (32, "", 1)]
    actual_df = result_df.select("doc_id", "text", "n_dropped_lines", "dropped", "key")
    assert to_multiset(actual_df) == to_multiset(
        (*row, "extra", "extra") for row in expected
    )


def test_keep_first_preserves_templates_in_first_document(spark, pages):
    result_df = drop_recurring_lines(
        documents(spark, [*pages, (9, pages[0][1])]), keep_first=True
    )
    expected = {0: 0, 9: 0} | dict.fromkeys(range(1, 6), 4)
    assert dict(result_df.select("doc_id", "n_dropped_lines").collect()) == expected
