"""The Spark ML pipeline of text features, against weights worked out by hand."""

from math import log

import pytest

from marquee.operators.text_features import text_features


@pytest.mark.parametrize("drop_empty", [False, True])
def test_weights_of_a_small_corpus(spark, drop_empty):
    texts = {1: "The cat  chased", 2: "cat dog dog", 3: "of the", 4: "zebra"}
    df = spark.createDataFrame(list(texts.items()), "id long, text string")
    model, out = text_features(df, "text", drop_empty=drop_empty)
    got = {r.id: (r.filtered, sorted(r.features.values)) for r in out.collect()}
    empty = [] if drop_empty else [""]
    once, twice = log(5 / 2), log(5 / 3)
    assert got[1][0] == ["cat", *empty, "chased"]
    assert got[1][1] == pytest.approx(sorted([twice, once] + [once] * len(empty)))
    assert got[2][1] == pytest.approx(sorted([twice, 2 * once]))
    assert got[3] == ([], []) and got[4][1] == pytest.approx([once])
    # The fitted model weights new rows without another fit.
    new = model.transform(spark.createDataFrame([(5, "dog zebra")], "id long, text string")).first()
    assert sorted(new.features.values) == pytest.approx([once, once])
