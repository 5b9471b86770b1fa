"""Language-agnostic training of a toxicity lexicon from labelled documents.

Spark counts every word and stem in the examples and selects those most predictive of toxicity. Phrases that contain
a selected term but occur only in clean examples become exceptions. A logistic regression on the matches then fits
the term weights jointly, so a word gets no weight merely for co-occurring with toxic terms.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from commentlens.functions.measures import sum_columns
from commentlens.llm.folding import I_OR_L, TextNormaliser
from commentlens.llm.slices import slice_by_size
from commentlens.llm.toxicity import (
    STEM_WILDCARD,
    Lexicon,
    Match,
    Matcher,
    length_factor,
    sanitise_utf8,
)
from commentlens.scratch import materialize

MAX_EXAMPLES = 40_000
STEM_LENGTHS = range(3, 9)
# A term's minimum support (toxic examples containing it) and lift (its rate in toxic relative to clean examples).
MIN_TOXIC_EXAMPLES, MIN_LIFT = 2, 5
MIN_HARMLESS_USES = 3
SPARSITY, RIDGE, STEPS = 0.1, 0.003, 500
BYTES_AT_ONCE = 2**22


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = 5000,
) -> Lexicon:
    """Train a lexicon on the ``text`` of the documents whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    At most ``max_examples`` labelled ids are sampled by hash, which bounds both the broadcast labels and the match
    counts collected for the regression. The lexicon has at most ``max_terms`` terms and ``max_terms`` exceptions.
    Null labels are ignored, an id with conflicting labels is toxic, and duplicate texts count once. If either class
    has no examples, the lexicon is empty and flags nothing as toxic.
    """
    examples = materialize(
        _sample_examples(docs, labels, max_examples), "toxicity-examples"
    )
    n_toxic, n_clean = examples.agg(
        F.count_if("is_toxic"), F.count_if(~F.col("is_toxic"))
    ).first()
    if not (
        n_toxic
        and n_clean
        and (terms := _select_predictive_terms(examples, n_toxic, n_clean, max_terms))
    ):
        return Lexicon({})
    exceptions = _find_exception_phrases(examples, terms, max_terms)
    weights, bias = _fit_elastic_net(
        _build_match_features(examples, terms, exceptions)
        .orderBy("order")
        .limit(max_examples)
        .toArrow()
    )
    return Lexicon(
        {term: weight for term, weight in zip(terms, weights.tolist()) if weight > 0},
        exceptions,
        bias,
    )


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    def normalise(texts: pa.Array) -> pa.Array:
        normaliser = TextNormaliser()
        return pa.array([normaliser.fold(text.as_py()) for text in texts], pa.string())

    valid_labels = labels.filter(F.isnotnull("doc_id") & F.isnotnull("toxic"))
    by_id = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("is_toxic")
    )
    sample = docs.select("doc_id", "text").join(
        F.broadcast(by_id.orderBy(F.xxhash64("doc_id")).limit(limit)), "doc_id"
    )
    deduped = sample.select("text", "is_toxic").distinct()
    return deduped.select(
        F.arrow_udf(normalise, "string")(sanitise_utf8("text")).alias("folded"),
        "is_toxic",
    )


def _select_predictive_terms(
    examples: DataFrame, n_toxic: int, n_clean: int, limit: int
) -> list[str]:
    """Return the top words and stems, ranked by toxic example count times log lift."""
    partial_counts = examples.mapInArrow(
        _count_terms, "item string, toxic long, clean long"
    )
    term_counts = (
        partial_counts.filter("item <> ''")
        .groupBy("item")
        .agg(*sum_columns("toxic", "clean"))
    )
    lift = (F.col("toxic") / n_toxic) / ((F.col("clean") + 0.5) / n_clean)
    candidates = term_counts.filter(
        (F.col("toxic") >= MIN_TOXIC_EXAMPLES) & (lift >= MIN_LIFT)
    )
    return _prune_redundant_stems(
        _collect_top_items(candidates, F.col("toxic") * F.log(lift), limit)
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count toxic and clean examples per word and stem in each slice, stemming each distinct word only once."""
    for chunk in (
        chunk
        for batch in batches
        for chunk in slice_by_size(
            batch, pc.binary_length(batch["folded"]), BYTES_AT_ONCE
        )
    ):
        tokens = pc.split_pattern(
            pc.replace_substring(chunk["folded"], I_OR_L, "i"), " "
        )
        words, row_indices = (
            tokens.flatten().dictionary_encode(),
            pc.list_parent_indices(tokens).to_numpy(),
        )
        for word_forms in (
            words.dictionary,
            *(_stems(words.dictionary, length) for length in STEM_LENGTHS),
        ):
            terms = word_forms.dictionary_encode()
            pair_keys = (
                terms.indices.take(words.indices).to_numpy().astype(np.int64)
                * len(chunk)
                + row_indices
            )
            term_ids, example_ids = np.divmod(
                pc.unique(pair_keys).to_numpy(), len(chunk)
            )
            is_toxic = np.asarray(chunk["is_toxic"])[example_ids]
            counts = (
                np.bincount(term_ids[mask], minlength=len(terms.dictionary))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                [terms.dictionary, *counts], ["item", "toxic", "clean"]
            )


def _stems(words: pa.Array, length: int) -> pa.Array:
    """Return each word's first ``length`` characters plus a wildcard, or an empty string if the word is too short."""
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), STEM_WILDCARD, ""
    )
    return pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, "")


def _prune_redundant_stems(term_counts: list[Row]) -> list[str]:
    """Return the terms, dropping stems that match no more toxic examples than a more specific term they cover."""
    redundant = {
        (row.item[:length] + STEM_WILDCARD, row.toxic)
        for row in term_counts
        for length in _covering_stem_lengths(row.item)
    }
    return [row.item for row in term_counts if (row.item, row.toxic) not in redundant]


def _covering_stem_lengths(term: str) -> list[int]:
    max_length = (
        len(term) - len(STEM_WILDCARD) - 1
        if term.endswith(STEM_WILDCARD)
        else len(term)
    )
    return [length for length in STEM_LENGTHS if length <= max_length]


def _find_exception_phrases(
    examples: DataFrame, terms: Sequence[str], limit: int
) -> list[str]:
    """Return the match contexts that occur in several clean examples and no toxic ones."""

    def extract_contexts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(terms)
        for batch in batches:
            contexts = [
                sorted(
                    {
                        phrase
                        for match in matcher.matches(text)
                        for phrase in _get_match_contexts(text, match)
                    }
                )
                for text in batch.to_pylist()
            ]
            yield pa.array(contexts, pa.list_(pa.string()))

    phrase_counts = _count_examples_per_item(
        examples, F.arrow_udf(extract_contexts, "array<string>")("folded")
    )
    clean_phrases = phrase_counts.filter(
        (F.col("toxic") == 0) & (F.col("clean") >= MIN_HARMLESS_USES)
    )
    return [row.item for row in _collect_top_items(clean_phrases, "clean", limit)]


def _get_match_contexts(text: str, match: Match) -> list[str]:
    """Return the matched word and its left and right bigrams from normalised text."""
    start = match.start
    end = text.index(" ", match.end - 1)
    prev_start = max(text.rfind(" ", 0, start), 0)
    next_end = max(text.find(" ", end + 1), end)
    return [
        phrase.strip()
        for phrase in (text[start:end], text[prev_start:end], text[start:next_end])
    ]


def _count_examples_per_item(examples: DataFrame, distinct_items: Column) -> DataFrame:
    items = examples.select("is_toxic", F.explode(distinct_items).alias("item"))
    return items.groupBy("item").agg(
        F.count_if("is_toxic").alias("toxic"),
        F.count_if(~items.is_toxic).alias("clean"),
    )


def _collect_top_items(
    item_counts: DataFrame, score: Column | str, limit: int
) -> list[Row]:
    return item_counts.orderBy(F.desc(score), "item").limit(limit).collect()


def _build_match_features(
    examples: DataFrame, terms: Sequence[str], exceptions: Sequence[str]
) -> DataFrame:
    """Return each example's label and sparse ``matches`` features: (term index, match count times length factor)."""
    feature_type = pa.struct([("term", pa.int32()), ("amount", pa.float64())])

    def count_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(terms, exceptions)
        term_to_index = {term: index for index, term in enumerate(terms)}

        def extract_features(text: str) -> list[tuple[int, float]]:
            counts = Counter(
                term_to_index[match.term] for match in matcher.matches(text)
            )
            factor = length_factor(text)
            return [(index, count * factor) for index, count in counts.items()]

        for batch in batches:
            yield pa.array(
                [extract_features(text.as_py()) for text in batch],
                pa.list_(feature_type),
            )

    matches = F.arrow_udf(count_matches, "array<struct<term: int, amount: double>>")(
        "folded"
    )
    return examples.select(
        F.xxhash64("folded", "is_toxic").alias("order"),
        "is_toxic",
        matches.alias("matches"),
    )


def _fit_elastic_net(examples: pa.Table) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by accelerated projected gradient descent with an elastic net penalty."""
    labels = examples["is_toxic"].to_numpy()
    matches = examples["matches"].combine_chunks()
    # The bias is an extra column of ones whose weight is neither penalised nor constrained.
    rows = np.append(pc.list_parent_indices(matches), np.arange(len(labels)))
    columns = np.append(
        matches.flatten().field("term").to_numpy() + 1, np.zeros(len(labels), int)
    )
    values = np.append(matches.flatten().field("amount"), np.ones(len(labels)))
    is_term = np.arange(columns.max() + 1) > 0
    curvature = (
        np.bincount(columns, values * np.bincount(rows, values)[rows]) / 4 + RIDGE
    )

    weights = lookahead = np.zeros(len(is_term))
    for step in range(STEPS):
        errors = (
            1 + np.tanh(np.bincount(rows, values * lookahead[columns]) / 2)
        ) / 2 - labels
        gradient = np.bincount(columns, values * errors[rows]) + is_term * (
            SPARSITY + RIDGE * lookahead
        )
        new_weights = np.maximum(
            lookahead - gradient / curvature, np.where(is_term, 0, -np.inf)
        )
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return weights[1:], float(weights[0])
