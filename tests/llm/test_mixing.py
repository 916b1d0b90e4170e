import random
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    split_on_ascii_whitespace,
    documents,
    generate_random_words,
)
from tests.support import (
    FORCE_SHUFFLE_CONF,
    get_query_plan,
    collect_sorted_rows,
    settings,
)
from tillhouse.llm.mixing import assign_cyclic_weights, plan_mix


def reference_source_budgets(sizes: dict, weights: dict, total: int) -> dict:
    """Allocate by weight, cap each source at three times its size, and redistribute the excess."""
    budgets = {name: total * weights[name] / sum(weights.values()) for name in weights}
    capped = {
        name: 3 * sizes[name] for name in weights if budgets[name] > 3 * sizes[name]
    }
    if not capped:
        return budgets
    uncapped_weights = {
        name: weight for name, weight in weights.items() if name not in capped
    }
    return capped | reference_source_budgets(
        sizes, uncapped_weights, total - sum(capped.values())
    )


def test_source_budgets_are_exact_regardless_of_partitioning(spark):
    rng = random.Random(0)
    doc_counts = {
        "B": 300,
        "a": 2,
        "b": 40,
        "empty": 0,
        "z": 90,
        "é": 9,
        "🛒": 25,
        None: 60,
    }
    sources = [name for name, count in doc_counts.items() for _ in range(count)]
    texts = [
        " \n".join(generate_random_words(rng, rng.randint(1, 40))) for _ in sources
    ]
    sources, texts = [*sources, "empty", *["z"] * len(EDGE_CASE_TEXTS)], [
        *texts,
        "",
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, texts, sources=sources)
    sizes = dict.fromkeys(doc_counts, 0)
    for source, text in zip(sources, texts):
        sizes[source] += len(split_on_ascii_whitespace(text))
    weights = {name: i % 3 + 1 for i, name in enumerate(doc_counts)}
    targets = reference_source_budgets(sizes, weights, sum(sizes.values()))

    with settings(spark, FORCE_SHUFFLE_CONF):
        mix = plan_mix(docs, assign_cyclic_weights(docs, (1, 2, 3)))
        shares = collect_sorted_rows(mix.shares())
        mixed_rows = collect_sorted_rows(mix.documents(), "doc_id", "epoch", "text")
    assert (
        collect_sorted_rows(plan_mix(docs.repartition(3), weights).shares()) == shares
    )
    assert "Python" not in get_query_plan(mix.documents())
    assert mix.documents().columns == [*docs.columns, "epoch"]

    words_by_source = Counter()
    words_by_doc = Counter()
    for doc_id, _, text in mixed_rows:
        words_by_doc[doc_id] += len(split_on_ascii_whitespace(text))
        assert text is None or texts[doc_id].startswith(text)
    for doc_id, size, source_size, target, sampled_words, source in shares:
        assert (size, source_size) == (
            len(split_on_ascii_whitespace(texts[doc_id])),
            sizes[source],
        )
        assert target == pytest.approx(targets[source])
        assert words_by_doc[doc_id] == sampled_words <= 3 * size
        words_by_source[source] += sampled_words
    assert words_by_source == {name: round(target) for name, target in targets.items()}
    assert sum(text != texts[doc_id] for doc_id, _, text in mixed_rows) <= len(
        doc_counts
    )


def test_truncates_duplicate_rows_and_long_text_and_skips_unweighted_sources(spark):
    sources = ["web"] * 4 + ["spam", None, "book"]
    docs = documents(
        spark, ["a b  c d e"] * 6 + [" w" * 300_000], ids=[None] * 7, sources=sources
    )
    mix = plan_mix(
        docs, {"web": 32, "spam": 0, "absent": 5, "book": 200_000}, total_words=200_032
    )
    row_counts = Counter(collect_sorted_rows(mix.documents(), "epoch", "text"))
    assert row_counts == {
        (1, "a b  c d e"): 4,
        (2, "a b  c"): 4,
        (1, " w" * 200_000): 1,
    }
