"""Terms found in made-up texts, compared with a search for one term after the other."""

from __future__ import annotations

import random
import re

import pytest

from pressoir.operators import vocabulary


@pytest.mark.parametrize("most", [7, 1000])
def test_whole_terms(spark, monkeypatch, most):
    monkeypatch.setattr(vocabulary, "MOST_TERMS", most)
    draw = random.Random(2)
    parts = ["lora", "saint", "-", " ", "é", "é", "1", "x", ", ", "\n", "_", "漢"]
    terms = sorted({"".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(40)})
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(200)]
    part = r"[^\W_]|[̀-ͯ]"  # letters, digits and the marks used here
    expected = {(i, t) for i, text in enumerate(texts) for t in terms
                if re.search(f"(?<!{part[:6]})(?<![̀-ͯ]){re.escape(t)}(?!{part})", text)}
    df = spark.createDataFrame([*enumerate(texts), (999, None)], "id long, text string")
    words = spark.createDataFrame([(t,) for t in [*terms, *terms, None, ""]], "t string")
    assert sorted(map(tuple, vocabulary.find_terms(df, "text", words).collect())) == sorted(expected)


def test_no_terms(spark):
    df = spark.createDataFrame([(1, "a")], "id long, text string")
    found = vocabulary.find_terms(df, "text", spark.createDataFrame([], "t string"))
    assert found.columns == ["id", "term"] and found.count() == 0
