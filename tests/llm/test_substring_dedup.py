import math
import os.path
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import jobs, jobs_sql, substring_dedup
from forecourt.llm.arrays import concat_ranges
from forecourt.llm.substring_dedup import dedup_substrings
from forecourt.llm.suffix_tree import Subtree, group_prefixes
from forecourt.llm.text import Words
from tests.llm.corpora import create_test_df, words_of
from tests.support import assert_matches_sql


def brute_force_substring_dedup(docs: list, window: int) -> Counter:
    """Return a Counter of (doc_id, retained words, removed word positions) over all documents."""
    first_seen, results = {}, Counter()
    for doc in sorted(docs, key=lambda doc: (doc.doc_id is None, doc.doc_id)):
        words, rank, removed = (
            words_of(doc.text),
            math.inf if doc.doc_id is None else doc.doc_id,
            set(),
        )
        for start in range(len(words) - window + 1):
            if first_seen.setdefault(tuple(words[start : start + window]), rank) < rank:
                removed.update(range(start, start + window))
        results[
            doc.doc_id,
            tuple(word for i, word in enumerate(words) if i not in removed),
            frozenset(removed),
        ] += 1
    return results


def summary(rows: list) -> Counter:
    results = Counter()
    for row in rows:
        removed = frozenset(
            i for start, length in row.repeats for i in range(start, start + length)
        )
        assert (row.n_words, row.n_removed) == (
            len(words_of(row.text)) + len(removed),
            len(removed),
        )
        assert not any(start - 1 in removed for start, _ in row.repeats)
        results[row.doc_id, tuple(words_of(row.text)), removed] += 1
    return results


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"a ", b"b ", b"a\0 ", b"abcdefghi "]),
            min_size=3,
            max_size=3,
        )
    )
)
def test_adjacent_leaves_branch_at_longest_common_prefix(suffixes):
    labels = [b"".join(words) for words in suffixes]
    tree = Subtree.build(pa.array(labels, pa.large_binary()))
    ordered = sorted(labels)
    assert [labels[leaf] for leaf in tree.leaves] == ordered
    assert tree.branches.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *ordered], ordered)
    ]
    assert (
        len(set(zip(labels, tree.deep_nodes())))
        == len(set(labels))
        == len(set(tree.deep_nodes()))
    )


def test_job_matches_reference_sql(spark, medium):
    assert_matches_sql(
        jobs.repeated_passages(spark, medium), medium, jobs_sql.REPEATED_PASSAGES
    )


def test_dirty_rows_match_brute_force_and_preserve_columns_and_whitespace(
    spark, untidy
):
    passage = " ".join(map(str, range(13)))
    whitespace_rows = [
        (9000, passage, None, None, None),
        (9001, f" a\n\n{passage}  b\t{passage}", None, None, None),
    ]
    docs = untidy.unionByName(
        create_test_df(spark, whitespace_rows), allowMissingColumns=True
    )
    rows = dedup_substrings(docs.selectExpr("*", "'own' AS n_words")).collect()
    input_rows = docs.collect()
    assert summary(rows) == brute_force_substring_dedup(input_rows, 13)
    assert Counter(row[2:-3] for row in rows) == Counter(row[2:] for row in input_rows)
    assert {row[:-3] for row in rows if not row.n_removed} <= set(input_rows)
    assert [row.text for row in rows if row.doc_id == 9001] == [" a\n\nb\t"]


def test_handles_skewed_prefixes_and_high_frequency_windows(spark, as_if_large):
    rng = random.Random(10)
    texts = [
        " ".join(rng.choices(["a", "b", "ab", "A"], [12, 3, 1, 1], k=rng.randrange(60)))
        for _ in range(200)
    ]
    docs = create_test_df(
        spark, zip(rng.sample(range(200), 200), texts), "doc_id bigint, text string"
    )
    rows = dedup_substrings(docs, window=7, keep_spacing=False).collect()
    assert summary(rows) == brute_force_substring_dedup(docs.collect(), 7)
    assert all(row.text == " ".join(row.text.split()) for row in rows)


def test_skewed_prefixes_are_extended_until_groups_fit_size_limit(spark):
    rng = random.Random(13)
    texts = [
        " ".join(f"the {rng.randrange(10**6)}" for _ in range(50)) for _ in range(100)
    ]
    docs = create_test_df(
        spark, enumerate(texts), "doc bigint, text string"
    ).selectExpr("*", "0L AS variant")
    spans_df = docs.selectExpr(
        "doc",
        "variant",
        "array(0) AS starts",
        "array(96) AS lengths",
        "96L AS n_covered",
    )
    skewed = substring_dedup._find_skewed_prefixes(docs, spans_df, 200, 5)
    words = Words.of(pa.array(texts))
    groups = group_prefixes(
        words.hashes(),
        concat_ranges(words.offsets[:-1], words.counts - 4),
        5,
        skewed.index,
    )
    assert len(skewed) == 1
    assert max(Counter(groups).values()) <= 200


@pytest.mark.parametrize(
    ("tied_id", "other_ids"), [(None, []), (None, [3]), (7, [9]), (7, [9, 3])]
)
def test_passage_repeated_under_one_doc_id_is_balanced_across_shards(
    spark, monkeypatch, tied_id, other_ids
):
    passage = "one two three four five"
    schema = "doc_id bigint, text string"
    skewed_df = create_test_df(
        spark, [(tied_id, passage + " " * n_spaces) for n_spaces in range(800)], schema
    )
    docs = skewed_df.union(
        create_test_df(spark, [(doc_id, passage) for doc_id in other_ids], schema)
    )
    gather_spans = substring_dedup.gather_spans
    shard_sizes = []

    def spy_gather_spans(groups, *args):
        shard_sizes.extend(
            n
            for (n,) in groups.gather(
                lambda shard: pa.table({"n": [len(shard)]}), "n bigint"
            ).collect()
        )
        return gather_spans(groups, *args)

    monkeypatch.setattr(substring_dedup, "shard_count", lambda *_: 8)
    monkeypatch.setattr(substring_dedup, "gather_spans", spy_gather_spans)
    assert summary(
        dedup_substrings(docs, window=5).collect()
    ) == brute_force_substring_dedup(docs.collect(), 5)
    assert max(shard_sizes) < 150


def test_empty_input_returns_no_rows(no_documents):
    assert dedup_substrings(no_documents).collect() == []
