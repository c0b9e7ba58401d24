"""Spans of patterns and texts without them, against Python's own search, also in texts with very many matches."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from curvecast.llm.spans import blank_out, matches


def both(spark, texts):
    found = F.array_sort(F.concat(matches(F.col("text"), "word", 0, "[a-c]+x"), matches(F.col("text"), "tail", 1, "x[0-9]")))
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string").withColumn("found", found)
    return rows.select("id", "found", blank_out(F.col("text"), F.col("found"), lambda s: F.concat(F.lit("<"), s["kind"], F.lit(">")))
                       .alias("clean")).orderBy("id").collect()


def brute(text):
    spans = sorted((m.start(), rank, m.end(), kind) for rank, (kind, p) in enumerate((("word", "[a-c]+x"), ("tail", "x[0-9]"))) for m in re.finditer(p, text))
    at, out = 0, ""
    for start, _, end, kind in spans:
        if start >= at:
            out += text[at:start] + f"<{kind}>"
        at = max(at, end)
    return [(s, e, k) for s, _, e, k in spans], out + text[at:]


def test_spans_and_clean_text_match_a_direct_search(spark):
    rng = random.Random(3)
    texts = ["", "x1", "none", "abx1é𝄞bx"] + ["".join(rng.choices("abcx1é𝄞 ", k=n)) for n in (10, 500, 3000, 12000)]
    for text, row in zip(texts, both(spark, texts)):
        spans, clean = brute(text)
        assert [(s.start, s.end, s.kind) for s in row.found] == spans
        assert row.clean == clean


def test_very_many_matches_take_seconds(spark):
    begun = time.monotonic()
    row, = both(spark, ["some abx1 here. " * 25_000])
    taken = time.monotonic() - begun
    assert len(row.found) == 50_000
    right = row.clean == "some <word> here. " * 25_000
    assert right and taken < 60
