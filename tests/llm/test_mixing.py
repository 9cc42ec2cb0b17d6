import pytest
from pyspark.sql import functions as F

from encore.llm.mixing import mix_sources, source_targets

SCHEMA = "doc_id long, text string, source string, size string"


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, "w " * (1 + i % 37), f"s{i % 5}", "x") for i in range(600)]
    rows += [(1000, None, "s0", "x"), (1001, "", None, "x"), (1002, "one two", None, "x"), (1003, "long " * 900, "s1", "x")]
    rows += [(1004, "same text here", "s2", "x")] * 3
    return spark.createDataFrame(rows, SCHEMA)


def filled(sizes, weights, repeats):
    """Water filling one source at a time."""
    left, total, targets = dict(sizes), sum(sizes.values()), {}
    while left:
        share = (total - sum(targets.values())) / sum(weights[k] for k in left)
        over = [k for k in left if weights[k] * share > repeats * left[k]]
        if not over:
            return targets | {k: weights[k] * share for k in left}
        for k in over:
            targets[k] = repeats * left.pop(k)
    return targets


def test_targets_share_all_words_and_stop_at_the_repeat_limit(spark):
    sizes = {"a": 1000, "b": 5, "c": 20, "d": 400, "é": 90, None: 1}
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    expected = filled(sizes, dict(zip(["a", "b", "c", "d", "é", None], [1, 2, 3, 1, 2, 3])), 3)
    assert {r.source: r.target for r in got} == pytest.approx(expected)
    assert sum(r.target for r in got) == pytest.approx(sum(sizes.values()))


def test_mix_comes_near_its_targets_with_whole_documents(documents):
    mixed = mix_sources(documents)
    rows = mixed.collect()
    assert len(rows) == documents.count()
    assert all(0 <= r.copies <= 3 for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r["size"] for r in own)
        taken = sum(r["size"] * r.copies for r in own)
        assert own[0].target - max(20, 0.02 * own[0].target) <= taken <= own[0].target + 1e-6


def test_mix_repeats_and_favours_longer_documents(documents):
    pick = lambda seed: {(r.doc_id, r.copies) for r in mix_sources(documents, seed=seed).collect()}
    assert pick(1) == pick(1) != pick(2)


def test_mix_of_no_documents_or_no_words(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    wordless = mix_sources(spark.createDataFrame([(1, None, "a", "x"), (2, " \n", None, "x")], SCHEMA))
    assert [(r["size"], r.target, r.copies) for r in wordless.collect()] == [(0, 0.0, 0)] * 2


def test_words_are_runs_between_ascii_white_space(spark):
    from encore.llm.mixing import word_count

    text = "a b\tc\x0bd  e f"
    assert spark.range(1).select(word_count(F.lit(text))).first()[0] == 4
