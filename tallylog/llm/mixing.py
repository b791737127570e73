"""Mix sources to target weights with exact word counts, using only built-in functions.

Each source gets a word budget and is repeated for as many full epochs as fit. To fill the remaining
budget, its documents are sorted by a random hash and selected until their cumulative size reaches
the budget, truncating the last document if necessary.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylog.llm.ranges import with_prefix_sums
from tallylog.operators.joins import materialize_lookup, join_lookup
from tallylog.scratch import materialize

_WHITESPACE_CHARS = r"\x20\x09-\x0D"


@dataclass(frozen=True)
class Recipe:
    """Configuration for how much of each source a mix contains.

    ``weights`` maps sources to weights; unlisted sources are excluded. A sequence of weights is
    assigned round-robin to the sources in code point order, nulls last. The mix has ``scale`` times
    as many words as the corpus. Each source is capped at ``max_epochs`` epochs, and any excess
    budget is redistributed to the other sources in proportion to their weights.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(*values, self.scale, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers may be negative"
            )


def plan(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Compute the words to sample per row: ``(doc_id, size, source_size, target, taken, source)``.

    A word is a run of characters other than ASCII whitespace; null and empty texts have none.
    ``taken`` includes repeats and sums to the source's ``target``, rounded to the nearest word.
    Null is treated as its own source, and duplicate rows as separate documents. The plan is
    deterministic regardless of partitioning, since only identical rows tie. Other columns are
    ignored. A text longer than its source's budget is truncated. Empty input gives empty output.
    """
    partial_epoch_words = _clamp_word_count(F.col("rest") - F.col("before"))
    sampled_words = (F.col("epochs") * F.col("size") + partial_epoch_words).alias(
        "taken"
    )
    return _with_offsets_and_budgets(docs, recipe).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source"
    )


def mix(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Build the corpus described by `plan`, with the columns of ``docs`` and one row per repeat.

    Rows with no sampled words are dropped. The document that exhausts a source's budget is
    truncated after the last budgeted word, and its ``n_chars`` is updated if that column exists.
    Only the cutoffs are joined to the documents, to avoid shuffling the texts.
    """
    # A source's cutoff is the last sort key that starts within the budget.
    within_budget = _with_offsets_and_budgets(docs, recipe).filter(
        F.col("before") <= F.col("rest")
    )
    remaining_words = (F.col("rest") - F.col("before")).alias("left")
    cutoff = F.max(F.struct(F.col("key").alias("cut"), remaining_words))
    cutoffs = within_budget.groupBy("source", "epochs").agg(cutoff.alias("last"))
    cutoffs = materialize_lookup(cutoffs.select("source", "epochs", "last.*"))
    keyed_docs = docs.filter(F.col("text").rlike(f"[^{_WHITESPACE_CHARS}]"))
    keyed_docs = keyed_docs.select(
        "source", _random_sort_key(recipe).alias("key"), F.struct("*").alias("doc")
    )
    joined = join_lookup(keyed_docs, cutoffs, ["source"])

    n_copies = (F.col("epochs") + (F.col("key") < F.col("cut")).cast("int")).cast("int")
    full_docs = joined.select(
        "doc", F.explode(F.array_repeat(F.lit(0), n_copies))
    ).select("doc.*")

    # The cutoff key matches one document, or duplicate rows that share the remaining budget.
    text = F.col("doc.text")
    cutoff_docs = joined.filter(F.col("key") == F.col("cut")).withColumn(
        "size", word_count(text)
    )
    cutoff_docs = with_prefix_sums(
        cutoff_docs, ["key"], {"before": "size"}, keys=["source"]
    )
    n_words = _clamp_word_count(F.col("left") - F.col("before"))
    truncated_docs = cutoff_docs.filter(n_words > 0).select(
        F.col("doc").withField("text", _truncate_words(text, n_words)).alias("doc")
    )
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        truncated_docs = truncated_docs.select(
            F.col("doc").withField("n_chars", length).alias("doc")
        )
    return full_docs.union(truncated_docs.select("doc.*"))


def word_count(text: Column) -> Column:
    return F.zeroifnull(F.regexp_count(text, F.lit(f"[^{_WHITESPACE_CHARS}]+"))).cast(
        "bigint"
    )


def _with_offsets_and_budgets(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Return each row's size, word offset within its source (``before``) and source budget."""
    size = word_count(F.col("text")).alias("size")
    sort_key = _random_sort_key(recipe).alias("key")
    doc_sizes = materialize(docs.select("doc_id", "source", size, sort_key))
    doc_offsets = with_prefix_sums(
        doc_sizes, ["key"], {"before": "size"}, keys=["source"]
    )
    return join_lookup(doc_offsets, _compute_budgets(doc_sizes, recipe), ["source"])


def _compute_budgets(doc_sizes: DataFrame, recipe: Recipe) -> DataFrame:
    """Compute each source's ``target``, split into full ``epochs`` and leftover words, ``rest``."""
    sources = _with_weights(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), recipe
    )
    cap = F.col("source_size") * float(recipe.max_epochs)
    sources = materialize(sources.withColumn("cap", cap))
    total_budget = recipe.scale * (sources.agg(F.sum("source_size")).first()[0] or 0)
    target = F.least("cap", F.col("weight") * _words_per_weight(sources, total_budget))
    budget = F.floor(F.col("target") + 0.5)
    size = F.greatest("source_size", F.lit(1))
    return sources.select("source", "source_size", target.alias("target")).withColumns(
        {"epochs": F.call_function("div", budget, size), "rest": budget % size}
    )


def _with_weights(sources: DataFrame, recipe: Recipe) -> DataFrame:
    if isinstance(recipe.weights, Mapping):
        source_weights = recipe.weights.items()
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(value))
            for name, value in source_weights
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    with_ones = sources.withColumn("one", F.lit(1))
    indexed_sources = with_prefix_sums(
        with_ones, [F.asc_nulls_last("source")], {"number": "one"}
    )
    weights = [float(value) for value in recipe.weights]
    weight = F.lit(weights)[F.col("number") % len(weights)]
    return indexed_sources.select(*sources.columns, weight.alias("weight"))


def _words_per_weight(sources: DataFrame, total_budget: float) -> float:
    """Return the words per unit of weight at which the capped targets sum to ``total_budget``.

    Sources saturate in order of cap-to-weight ratio. Each source gives a candidate rate, assuming
    all earlier sources are capped. No candidate exceeds the true rate and one equals it, so the
    result is their maximum.
    """
    active_sources = sources.filter(F.col("weight") > 0).withColumn(
        "fill", F.col("cap") / F.col("weight")
    )
    total_cap = active_sources.agg(F.sum("cap")).first()[0] or 0.0
    prefix_sums = with_prefix_sums(
        active_sources, [F.desc("fill")], {"caps": "cap", "weights": "weight"}
    )
    capped_words = total_cap - F.col("caps") - F.col("cap")
    candidate_rate = (total_budget - capped_words) / (
        F.col("weights") + F.col("weight")
    )
    return prefix_sums.agg(F.max(candidate_rate)).first()[0] or 0.0


def _random_sort_key(recipe: Recipe) -> Column:
    """Return a seeded pseudorandom sort key, with the id as a tiebreaker for hash collisions."""
    return F.struct(
        F.xxhash64(F.lit(recipe.seed), "doc_id", "text").alias("hash"), "doc_id"
    )


def _clamp_word_count(remaining_words: Column) -> Column:
    return F.greatest(F.least(remaining_words, F.col("size")), F.lit(0))


def _truncate_words(text: Column, max_words: Column) -> Column:
    words = F.split(text, f"(?<=[^{_WHITESPACE_CHARS}])(?=[{_WHITESPACE_CHARS}])")
    truncated = F.array_join(F.slice(words, 1, max_words.cast("int")), "")
    return F.when(max_words < F.col("size"), truncated).otherwise(text)
