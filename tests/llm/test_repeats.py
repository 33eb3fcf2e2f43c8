"""Repeated passages just under and just over the length that is removed. All texts are made up for the tests."""

from __future__ import annotations

import random

from ticklake.llm import repeats


def test_only_passages_of_the_threshold_length_go(spark):
    draw = random.Random(8)
    text = lambda n: "".join(draw.choices("abcdefghij klmnop", k=n))
    rows, want = [], {}
    for k, size in enumerate([399, 400, 401, 600]):
        passage = "<" + text(size - 2) + ">"
        for j in (0, 1):
            # The signs beside the passage differ, so that no longer string repeats.
            rows.append((2 * k + j, text(300) + "XY"[j] + passage + "VW"[j] + text(300)))
            want[2 * k + j] = size if size >= 400 else 0
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: sum(s.end - s.start for s in r.removed) for r in found} == want
