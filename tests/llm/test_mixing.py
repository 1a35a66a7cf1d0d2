import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from areajoin.llm.mixing import MixTarget, mix_sources
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import table

_RNG = random.Random(2)
SOURCES = ["web"] * 2400 + ["books"] * 500 + [None] * 100
ROWS = [(doc_id, source, _RNG.randint(1, 60)) for doc_id, source in enumerate(SOURCES)]
TOKENS_PER_SOURCE = {
    name: sum(tokens for _, source, tokens in ROWS if source == name)
    for name in set(SOURCES)
}


def mixed(spark, target, rows=ROWS, seed=0):
    return mix_sources(
        table(spark, rows, "doc_id long, source string, n int"),
        target,
        tokens=col("n"),
        seed=seed,
    )


def test_mixture_meets_target_entropy_and_source_budgets(any_session):
    mixture = mixed(any_session, MixTarget(entropy=0.9, max_epochs=10, budget=1.0))
    plan = {
        source: (weight, budget)
        for source, _, _, weight, budget in collect_rows(mixture.sources)
    }
    raw_weights = {
        source: tokens**mixture.exponent for source, tokens in TOKENS_PER_SOURCE.items()
    }
    assert -sum(
        weight * math.log(weight, 3) for weight, _ in plan.values()
    ) == pytest.approx(0.9, abs=1e-6)

    sampled_rows = collect_rows(mixture.documents)
    assert len({(doc_id, epoch) for doc_id, *_, epoch, _ in sampled_rows}) == len(
        sampled_rows
    )
    sample_counts = Counter(row[0] for row in sampled_rows)
    for name, (weight, budget) in plan.items():
        assert weight == pytest.approx(raw_weights[name] / sum(raw_weights.values()))
        assert budget == pytest.approx(
            weight * sum(TOKENS_PER_SOURCE.values()), abs=0.5
        )
        source_rows = [
            (tokens, position)
            for _, source, tokens, _, _, position in sampled_rows
            if source == name
        ]
        assert sum(tokens for tokens, _ in source_rows) == pytest.approx(budget, abs=30)
        assert sum(
            tokens for tokens, position in source_rows if position < 0.5
        ) == pytest.approx(budget / 2, rel=0.12)
        full_epochs = budget // TOKENS_PER_SOURCE[name]
        assert {
            sample_counts[doc_id] for doc_id, source, _ in ROWS if source == name
        } == {full_epochs, full_epochs + 1}


@pytest.mark.parametrize("entropy", [None, 1.0])
def test_max_epochs_takes_precedence_over_target_entropy(spark, entropy):
    sources = collect_rows(mixed(spark, MixTarget(entropy, max_epochs=2)).sources)
    assert 1.999 < max(budget / tokens for _, _, tokens, _, budget in sources) <= 2


def test_sampling_depends_on_seed_but_not_row_order(spark):
    target = MixTarget(entropy=0, budget=0.5)
    baseline, reordered, reseeded = (
        sorted(
            collect_rows(
                mixed(spark, target, rows, seed).documents.select("doc_id", "position")
            )
        )
        for rows, seed in ((ROWS, 0), (ROWS[::-1], 0), (ROWS, 1))
    )
    assert baseline == reordered != reseeded


def test_proportional_mix_at_full_budget_preserves_edge_case_rows(spark):
    rows = [
        (1, "a", "one two"),
        (1, "a", "one two"),
        (2, "a", None),
        (None, "", "word " * 100_000),
        (3, None, "x"),
    ]
    rows += [(doc_id, "a", "") for doc_id in range(10, 40)]
    docs_df = table(
        spark,
        [*rows, (4, "no tokens", " \n")],
        "doc_id long, source string, text string",
    )
    conflicting_df = docs_df.withColumns(
        {name: lit("mine") for name in ("key", "block", "epoch")}
    )
    sampled_df = mix_sources(conflicting_df, MixTarget(entropy=0)).documents
    assert sampled_df.columns == [
        "doc_id",
        "source",
        "text",
        "key",
        "block",
        "weight",
        "epoch",
        "position",
    ]
    assert_same_rows(
        collect_rows(sampled_df.drop("weight", "position")),
        [(*row, "mine", "mine", 0) for row in rows],
    )


@pytest.mark.parametrize("rows", [[], [(1, "only", 5)]], ids=["empty", "one source"])
def test_empty_or_single_source_input_is_unchanged(spark, rows):
    assert [
        row[:3] for row in collect_rows(mixed(spark, MixTarget(), rows).documents)
    ] == rows


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="budget"):
        MixTarget(max_epochs=2, budget=3)
