"""Tests for line deduplication, checked against a brute-force pairwise comparison."""

import random

import duckdb
import pytest

from arpent.llm.line_dedup import drop_repeated_lines
from tests.llm.support import make_corpus, sort_rows, generate_prose, count_shuffles
from tests.support import get_executed_plan, collect_rows


def corrupt_line(line: str, rng: random.Random) -> str:
    """Apply up to three random single-character edits to the line."""
    for _ in range(rng.randint(0, 3)):
        pos = rng.choice(
            [0, len(line), rng.randint(0, len(line)), rng.randint(0, len(line))]
        )
        line = line[:pos] + rng.choice(["", "a", "b"]) + line[pos + rng.randint(0, 1) :]
    return line


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_drops_exactly_the_lines_within_edit_distance_of_earlier_line(spark, max_edits):
    rng = random.Random(max_edits)
    lengths = (1, 2, 5, 8, 16, 17, 27, 32, 48, 64)
    base_lines = ["".join(rng.choices("ab", k=length)) for length in lengths]
    lines = [corrupt_line(rng.choice(base_lines), rng) for _ in range(600)]
    near_duplicates_sql = """
        WITH lines AS (SELECT unnest($1) AS line, generate_subscripts($1, 1) - 1 AS number)
        SELECT DISTINCT later.number FROM lines AS later, lines AS earlier
        WHERE earlier.number < later.number AND '' NOT IN (later.line, earlier.line)
            AND levenshtein(later.line, earlier.line) <= $2
    """
    duplicate_indices = {
        i for (i,) in duckdb.execute(near_duplicates_sql, [lines, max_edits]).fetchall()
    }
    indices_by_doc = {
        start: range(start, start + 6) for start in range(0, len(lines), 6)
    }
    documents_df = make_corpus(
        spark,
        [
            (doc_id, "\n".join(lines[i] for i in indices_by_doc[doc_id]))
            for doc_id in indices_by_doc
        ],
    )
    actual = dict(
        collect_rows(
            drop_repeated_lines(documents_df, max_edits=max_edits), "doc_id", "text"
        )
    )
    expected_lines = {
        doc_id: [lines[i] for i in indices if i not in duplicate_indices]
        for doc_id, indices in indices_by_doc.items()
    }
    assert actual == {
        doc_id: "\n".join(doc_lines) for doc_id, doc_lines in expected_lines.items()
    }


def test_handles_edge_cases_without_python_udfs(spark):
    long_line = generate_prose(2, 20_000)
    rows = [
        (1, f"café 😀 open\n\n{long_line}"),
        (2, f"{long_line[:50_000]}#{long_line[50_000:]}\n \ncafe 😀 open\n"),
        (3, None),
        (4, ""),
        (5, "twice\ntwice"),
        (5, "twice\ntwice"),
        (None, "twice\nno id"),
        (6, "twice"),
    ]
    deduped_df = drop_repeated_lines(make_corpus(spark, rows))
    assert "Python" not in get_executed_plan(deduped_df)
    assert sort_rows(collect_rows(deduped_df)) == [
        (1, rows[0][1], 3, 0),
        (2, " \n", 4, 2),
        (3, "", 1, 0),
        (4, "", 1, 0),
        (5, "twice", 2, 1),
        (6, "", 1, 1),
        (None, "no id", 2, 1),
    ]


def test_keeps_duplicate_lines_shorter_than_min_chars(spark):
    documents_df = make_corpus(spark, [(1, "}\n}\nend\nend")])
    deduped_df = drop_repeated_lines(documents_df, max_edits=0, min_chars=3)
    assert collect_rows(deduped_df, "text") == [("}\n}\nend",)]


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(make_corpus(spark, [])).isEmpty()


def test_reassembly_shuffles_text_and_line_numbers_once_each(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deduped_df = drop_repeated_lines(
        make_corpus(spark, [(1, "one"), (None, "one\ntwo")]), max_edits=0
    )
    assert {row[:2] for row in deduped_df.collect()} == {(1, "one"), (None, "two")}
    assert count_shuffles(deduped_df) == 2
