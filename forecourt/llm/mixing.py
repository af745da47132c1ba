"""Weighted source mixing by hash-threshold sampling, using only DataFrame operations.

Each document has a deterministic hash position. A source is repeated for a whole number of epochs, plus
a partial epoch of the documents whose position is below a threshold. The threshold comes from a histogram
of word counts by the position's leading bits, refining only the boundary bucket. Documents are never sorted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from forecourt.functions.columns import literal_array
from forecourt.llm.corpus import Corpus
from forecourt.llm.text import WORD_PATTERN
from forecourt.operators.joins import Lookup
from forecourt.operators.ordering import with_running_totals
from forecourt.session import create_local_df
from forecourt.storage import checkpoint

POSITION_BITS = 60
BUCKET_BITS = 12

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan that gives the number of copies of each document for each of the ``budgets``."""

    corpus: Corpus
    sizes: DataFrame
    quotas: Lookup
    budgets: Sequence[float]
    max_epochs: int
    seed: int

    def accounts(self, budget: float | None = None) -> DataFrame:
        """Return each row's word count (``size``), its source's size and ``target``, and words sampled (``taken``)."""
        return self._with_copies(self.sizes, budget).select(
            "doc_id",
            "size",
            coalesce("source_size", lit(0)).alias("source_size"),
            coalesce("target", lit(0.0)).alias("target"),
            (col("size") * col("copies")).alias("taken"),
            "source",
            "copies",
        )

    def documents(self, budget: float | None = None) -> DataFrame:
        """Return the mixed corpus, with each row unchanged and emitted once per sampled copy."""
        copies_df = self._with_copies(
            self.corpus.rows.withColumn("position", _hash_position(self.seed)), budget
        )
        return self.corpus.restore(
            copies_df.withColumn("copy", explode(array_repeat(lit(0), "copies")))
        )

    def _with_copies(self, df: DataFrame, budget: float | None) -> DataFrame:
        budget_idx = 0 if budget is None else self.budgets.index(budget)
        quotas = Lookup(
            self.quotas.table.filter(col("budget") == budget_idx), self.quotas.n_bytes
        )
        copies = coalesce(
            col("epochs") + (col("position") < col("threshold")).cast("int"), lit(0)
        )
        joined_df = quotas.attach_to(df, ["source"], "left", match_nulls=True)
        return joined_df.withColumn("copies", least(copies, lit(self.max_epochs)))


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> MixPlan:
    """Build a sampling plan that allocates each word budget across sources in proportion to ``weights``.

    A mapping assigns weights by source name and excludes unlisted sources. A sequence is assigned
    round-robin to the sources in code point order. Each budget is a fraction of the total words in
    ``docs``; the first is the default, and a smaller mix is a subset of every larger one. Each source is
    capped at ``max_epochs`` epochs, and any shortfall is redistributed to the others by weight. Documents
    are never split, so a source misses its target by at most half a document.

    A null source is treated as its own source and sorts last. Null or blank texts have size 0, and sources
    with no words are excluded. Rows with the same ID are sampled together, as are rows with a null ID and
    the same text. Empty input gives empty mixes. Other columns pass through unchanged.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or not budgets
        or min(*weight_values, *budgets) < 0
        or max_epochs < 1
    ):
        raise ValueError(
            "Give weights and budgets that are not negative, and at least one epoch"
        )
    corpus = Corpus(docs, text, key, source=source)
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("bigint")
    sizes_df = checkpoint(
        corpus.rows.select(
            "doc_id",
            "source",
            size.alias("size"),
            _hash_position(seed).alias("position"),
        )
    )
    sources_df = _with_source_weights(
        checkpoint(sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))),
        weights,
    )
    targets = posexplode(
        array(
            *(_target_word_count(sources_df, budget, max_epochs) for budget in budgets)
        )
    )
    targets_df = sources_df.filter("source_size > 0").select(
        "source", "source_size", targets.alias("budget", "target")
    )
    return MixPlan(
        corpus,
        sizes_df,
        _compute_quotas(sizes_df.filter("size > 0"), targets_df),
        list(budgets),
        max_epochs,
        seed,
    )


def _hash_position(seed: int) -> Column:
    doc_hash = xxhash64(lit(seed), "doc_id", when(col("doc_id").isNull(), col("text")))
    return shiftrightunsigned(doc_hash, 64 - POSITION_BITS)


def _with_source_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        records = [(name, float(weight)) for name, weight in weights.items()]
        lookup = Lookup.measure(
            create_local_df(
                sources_df.sparkSession, records, "source string, weight double"
            )
        )
        return checkpoint(
            lookup.attach_to(sources_df, ["source"], "left", match_nulls=True).fillna(
                {"weight": 0.0}
            )
        )
    ranked_df = with_running_totals(
        sources_df,
        {"place": [col("source").isNull(), col("source")]},
        sources_df.count(),
    )
    weight_idx = ((col("place") - 1) % len(weights)).cast("int")
    return checkpoint(
        ranked_df.withColumn(
            "weight", get(literal_array(weights, "double"), weight_idx)
        )
    )


def _target_word_count(sources_df: DataFrame, budget: float, max_epochs: int) -> Column:
    """Compute each source's target word count, raising the words per unit weight until no new source hits its cap."""
    cap = col("source_size").cast("double") * max_epochs
    rate = 0.0
    while True:
        is_capped = col("weight") * rate > cap
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        required_rate = (
            (budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if required_rate <= rate:
            return least(col("weight") * rate, cap)
        rate = required_rate


def _compute_quotas(sizes_df: DataFrame, targets_df: DataFrame) -> Lookup:
    """Convert each target into a number of full ``epochs`` and a hash ``threshold`` for the partial epoch.

    ``rest`` is the number of words still to sample, counted from the start of the boundary ``bucket``.
    """
    epochs = floor(col("target") / col("source_size")).cast("int")
    remainder = greatest(col("target") - epochs * col("source_size"), lit(0.0))
    boundaries = Lookup.measure(
        targets_df.withColumns({"epochs": epochs, "rest": remainder, "bucket": lit(0)})
    )
    position = col("position")
    n_words = col("words")
    for shift in range(POSITION_BITS, 0, -BUCKET_BITS):
        joined_df = boundaries.attach_to(sizes_df, ["source"], match_nulls=True)
        sub_bucket = shiftright(position, shift - BUCKET_BITS).alias("bucket")
        histogram_df = (
            joined_df.filter(shiftright(position, shift) == col("bucket"))
            .groupBy(*targets_df.columns, "epochs", "rest", sub_bucket)
            .agg(
                F.sum("size").alias("words"),
                F.min(position).alias("low"),
                F.max(position).alias("high"),
            )
        )
        preceding_words = (
            F.sum(n_words).over(
                Window.partitionBy("source", "budget").orderBy("bucket")
            )
            - n_words
        )
        remaining_df = histogram_df.withColumn("rest", col("rest") - preceding_words)
        boundaries = Lookup.measure(
            remaining_df.filter((col("rest") >= 0) & (col("rest") < n_words))
        )
        if boundaries.table.filter("low < high").isEmpty():
            break
    round_up = (2 * col("rest") >= n_words).cast("bigint")
    quotas_df = boundaries.table.select(
        *targets_df.columns, "epochs", (col("low") + round_up).alias("threshold")
    )
    return Lookup(quotas_df, boundaries.n_bytes)
