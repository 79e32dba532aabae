import math
from collections import Counter

import pytest

from districtflow.llm.mixing import mix_figures, mix_sources, mixing_exponent

SCHEMA = "doc_id long, text string, source string, position string"


@pytest.fixture
def docs(spark):
    sizes = {"a": 4000, "b": 1000, "c": 500, None: 500}
    rows = [(i, "one two three", s, "") for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    return spark.createDataFrame(rows, SCHEMA)


def shares(spark, values):
    return spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "source string, share double")


def test_repeats_follow_the_limit_and_no_row_is_lost(docs):
    mixed = mix_sources(docs, max_repeats=2.0).select("doc_id", "source", "pass", "position").toPandas()
    assert mixed.doc_id.nunique() == docs.count()
    repeats = {s: n / {"a": 4000, "b": 1000, "c": 500, None: 500}[s] for s, n in Counter(None if s != s else s for s in mixed.source).items()}
    # The largest source is eight times the least, which is repeated twice: exponent 2/3.
    assert repeats == pytest.approx({"a": 1, "b": 4 ** (1 / 3), "c": 2, None: 2}, rel=0.03)
    assert mixed.position.between(0, 1).all() and not mixed.duplicated(["doc_id", "pass"]).any()


def test_sources_are_spread_over_the_run(docs):
    mixed = mix_sources(docs).select("source", "position").toPandas()
    early = mixed[mixed.position < 0.5].source.value_counts() / mixed.source.value_counts()
    assert early.between(0.45, 0.55).all()


def test_exponent_for_a_target_entropy(spark):
    values = [0.7, 0.2, 0.1]

    def entropy(exponent):
        weights = [v ** exponent for v in values]
        return -sum(w / sum(weights) * math.log2(w / sum(weights)) for w in weights)

    found = mixing_exponent(shares(spark, values), max_repeats=math.inf, target_entropy=1.4)
    assert entropy(found) == pytest.approx(1.4, abs=1e-4)
    assert mix_figures(shares(spark, values), [0.5])[0]["entropy"] == pytest.approx(entropy(0.5))
    assert mixing_exponent(shares(spark, values), max_repeats=math.inf, target_entropy=9.0) == 0.0


def test_repeat_limit_holds_with_a_target_entropy_too(spark):
    # The least source has a thousandth of the largest: at most two repeats need an exponent of 1 - log(2) / log(1000).
    values = [0.999, 0.000999]
    least = 1 - math.log(2) / math.log(1000)
    assert mixing_exponent(shares(spark, values), target_entropy=0.9) == pytest.approx(least, abs=1e-5)
    assert mixing_exponent(shares(spark, values), target_entropy=0.0) == 1.0
    docs = spark.createDataFrame([(i, "many words here " * 100, "large", "") for i in range(50)] + [(99, "one", "small", "")], SCHEMA)
    assert mix_sources(docs, target_entropy=1.0).where("source = 'small'").count() <= 2


def test_odd_tables(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, None, "a", ""), (1, None, "a", ""), (None, "", None, "")]
    assert mix_sources(spark.createDataFrame(rows, SCHEMA)).count() >= 3
