"""Groups of equal texts against a dictionary."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from scorelake.llm.exact_dedup import drop_copies, mark_copies

SCHEMA = "doc_id long, text string, parts string"
ROWS = [
    *[(i, "often", "x") for i in range(40)],
    (100, "a", None), (101, "a ", "y"), (102, "A", "y"), (103, "a", "y"), (104, None, "y"), (105, "", "y"),
    (106, "long " * 30_000, "y"), (107, "long " * 30_000, "y"), (None, "a", "y"), (None, "alone", None), (108, "twice", "y"), (108, "twice", "y"),
]  # fmt: off


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_groups_match_dictionary(spark, keep):
    groups = defaultdict(list)
    for doc_id, text, _ in ROWS:
        groups[text or ""].append(doc_id)
    pick = min if keep == "smallest" else max
    out = mark_copies(spark.createDataFrame(ROWS, SCHEMA), keep).collect()
    assert len(out) == len(ROWS)
    stay = defaultdict(int)
    for row in out:
        text, marks = row["text"] or "", row["copies"]
        ids = [i for i in groups[text] if i is not None]
        assert marks["group_size"] == len(groups[text])
        assert marks["keep_id"] == (pick(ids) if ids else None)
        assert marks["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        stay[text] += marks["kept"]
        assert not marks["kept"] or row["doc_id"] == marks["keep_id"]
    assert stay == dict.fromkeys(groups, 1)


def test_drop_copies_keeps_columns_and_empty_tables(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    out = drop_copies(docs)
    assert out.columns == docs.columns
    assert out.count() == len({t or "" for _, t, _ in ROWS})
    assert drop_copies(docs.limit(0)).count() == 0


def test_sorts_without_python(spark):
    plan = mark_copies(spark.createDataFrame(ROWS, SCHEMA))._jdf.queryExecution().toString()
    assert "rangepartitioning" in plan and "Python" not in plan and "Arrow" not in plan
