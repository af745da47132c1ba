import re
from collections import Counter, defaultdict

import pytest

from forecourt.llm import jobs, mixing
from forecourt.llm.mixing import mix_sources
from tests.llm.corpora import create_test_df, read_documents, words_of
from tests.support import get_physical_plan


def expected_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)
    }, {}
    while True:
        rate = (sizes.total() - sum(targets.values())) / sum(weights.values())
        capped = {
            source: 3 * sizes[source]
            for source in weights
            if rate * weights[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | {
                source: rate * weight for source, weight in weights.items()
            }
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_mix_meets_targets(allocations: list, docs: list) -> None:
    source_sizes = Counter()
    sampled_sizes = Counter()
    doc_sizes_by_source = defaultdict(Counter)
    for doc in docs:
        source_sizes[doc["source"]] += len(words_of(doc["text"]))
    targets = expected_targets(source_sizes)
    expected_sizes = Counter(
        (doc["doc_id"], len(words_of(doc["text"]))) for doc in docs
    )
    assert Counter((row.doc_id, row.size) for row in allocations) == expected_sizes
    for row in allocations:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        sampled_sizes[row.source] += row.taken
        doc_sizes_by_source[row.source][row.doc_id] += row.size
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(doc_sizes_by_source[source].values()) / 2
        )


def test_job_meets_targets_without_python_udfs_or_sorting(spark, medium):
    allocations_df = jobs.source_mix(spark, medium)
    assert allocations_df.schema[:5].toDDL().replace(" NOT NULL", "") == (
        "doc_id BIGINT,size BIGINT,source_size BIGINT,target DOUBLE,taken BIGINT"
    )
    assert not re.search("Python|Arrow|Sort", get_physical_plan(allocations_df))
    assert_mix_meets_targets(allocations_df.collect(), read_documents(medium))


def test_handles_dirty_rows_and_capped_sources(spark, untidy):
    small_sources_df = create_test_df(
        spark, [(9001, "a b c", None, "A", 5), (9002, None, None, "mute", None)]
    )
    docs = untidy.unionByName(small_sources_df, allowMissingColumns=True)
    mix = mix_sources(docs, (5, 2, 1))
    allocations = mix.accounts().collect()
    mixed_df = mix.documents()
    assert_mix_meets_targets(allocations, docs.collect())
    assert {(row.source, row.copies) for row in allocations} >= {("A", 3), ("mute", 0)}
    assert mixed_df.columns == docs.columns
    rows = mixed_df.collect()
    assert set(rows) <= set(docs.collect())
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in allocations for _ in range(row.copies)
    )


def test_samples_are_nested_and_independent_of_partitioning_and_bucket_width(
    spark, as_if_large, monkeypatch
):
    docs = spark.range(600).selectExpr(
        "id AS doc_id", "repeat('w ', int(id % 7)) AS text", "string(id % 3) AS source"
    )
    weights = {"0": 3, "1": 1}
    budgets = (0.1, 0.9)
    total = sum(doc_id % 7 for doc_id in range(600))
    mix = mix_sources(docs, weights, budgets)
    small, large = (sorted(mix.accounts(budget).collect()) for budget in budgets)
    assert all(
        small_row.copies <= large_row.copies
        for small_row, large_row in zip(small, large, strict=True)
    )
    for source, share in {"0": 0.75, "1": 0.25, "2": 0}.items():
        assert sum(row.taken for row in small if row.source == source) == pytest.approx(
            0.1 * total * share, abs=3
        )
    monkeypatch.setattr(mixing, "BUCKET_BITS", 5)
    assert (
        sorted(mix_sources(docs.repartition(3), weights, [0.9]).accounts().collect())
        == large
    )


def test_empty_input_returns_empty_mix(no_documents):
    mix = mix_sources(no_documents, (5, 2, 1))
    assert mix.accounts().isEmpty() and mix.documents().isEmpty()


def test_rejects_negative_weights(tidy):
    with pytest.raises(ValueError, match="negative"):
        mix_sources(tidy, {"web": -1})
