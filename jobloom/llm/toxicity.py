"""Grades the severity of toxic text by cumulative-link ordinal regression (McCullagh, 1980).

Each text is scored as the weighted sum of log(1 + count) over its terms: its words and the stems
of its longer words. All grades share the same weights and differ only in an ordered threshold:
P(grade > k) = sigmoid(score - threshold[k]). Weights are sparse and non-negative, so padding an
insult with non-toxic text cannot lower the score.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, size, struct, when, xxhash64

from jobloom.llm.blocks import (
    BLOCK_ROWS,
    block_slices,
    lengths_to_offsets,
    run_offsets,
    whole_text,
    with_computed_columns,
)
from jobloom.llm.fitting import minimize, sample_by_hash
from jobloom.llm.words import PUNCTUATION_SPLIT_TABLE, find_words
from jobloom.sources.scratch import releasing_shuffles, materialize_as_parquet

# Maximum size of the training sample. All of its terms are candidate features, and only the L1
# penalty selects among them. Scoring covers every word of every text.
MAX_LABELLED_ROWS = 20_000
STEM_BYTES = 6
# Assumes a false negative (keeping a toxic text) costs twice as much as a false positive.
CUTOFF = 1 / 3
# Minimum occurrences of abusive terms for grades 2 and 3 when refining binary labels.
USES_FOR_HIGHER_GRADES = (5, 25)

_ABUSE_RATIO_THRESHOLD = 0.85
_L1_PENALTY = 0.5
_FILTER_BITS = 20
# Collect up to this many term counts to the driver, which saves a Spark job per optimizer step.
# Larger samples compute the same sums on the executors.
_COLLECTED_COUNTS = 10_000_000


class _TermCounts(NamedTuple):
    """Sparse COO matrix: term ``columns[i]`` occurs ``values[i]`` times in text ``rows[i]``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


class _Block(NamedTuple):
    """Sparse training rows: text t has label ``grades[t]`` and the next ``lengths[t]`` entries.

    Each entry is a term index in ``columns`` and its log(1 + count) in ``values``.
    """

    grades: np.ndarray
    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def only(self, wanted: np.ndarray) -> "_Block":
        """Return the same texts restricted to the ``wanted`` terms, which are reindexed."""
        entries = np.flatnonzero(wanted[self.columns])
        lengths = np.diff(np.searchsorted(entries, lengths_to_offsets(self.lengths)))
        columns = lengths_to_offsets(wanted)[self.columns[entries]]
        return _Block(self.grades, lengths, columns, self.values[entries])


# Applies a function to every block of the sample and sums the results.
_Aggregator = Callable[[Callable[[_Block], np.ndarray]], np.ndarray]


@dataclass(frozen=True)
class SeverityModel:
    """Sorted hashes of ``terms`` with their ``weights``, and ``thresholds`` between ``grades``."""

    terms: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each grade, with one row per text."""
        counts = _count_terms(texts, self.terms)
        contributions = self.weights[counts.columns] * np.log1p(counts.values)
        scores = np.bincount(counts.rows, contributions, len(texts))
        return np.diff(_sigmoid(_grade_bounds(self.thresholds) - scores[:, None]))


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    grade: str = "grade",
    refine: bool = False,
    max_rows: int = MAX_LABELLED_ROWS,
) -> SeverityModel:
    """Fit a model on ``docs`` joined to ``labels`` by ``doc_id``. A ``grade`` of 0 is non-toxic.

    With ``refine``, labels are treated as binary. Toxic texts are then graded 1 to 3 by how often
    they use terms that rarely occur in non-toxic texts.

    Labels with a null or without a matching document are ignored. Duplicate labels for a document
    or text are reduced to the highest grade. With fewer than two grades in the sample, the model
    always predicts the only grade, or 0 if the sample is empty.
    """
    doc_grades = labels.groupBy("doc_id").agg(
        F.max(col(grade).cast("int")).alias("grade")
    )
    sampled_labels = broadcast(sample_by_hash(doc_grades.dropna(), max_rows))
    labelled = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    deduped = labelled.groupBy(whole_text("text").alias("text")).agg(
        F.max("grade").alias("grade")
    )
    sample = materialize_as_parquet(deduped, "severity-sample")

    terms, is_abusive = _build_vocabulary(sample)
    vectors = _vectorize_texts(sample, terms, is_abusive)
    return _fit(terms, _refine_grades(vectors) if refine else vectors, is_abusive)


def score_severity(
    docs: DataFrame, model: SeverityModel, cutoff: float = CUTOFF
) -> DataFrame:
    """Add the expected ``severity``, most likely ``grade``, ``p_toxic`` and ``toxic`` columns.

    ``p_toxic`` is the probability of a grade above 0, and ``toxic`` is true when it is at least
    ``cutoff``. Ties go to the lowest grade. A null or empty text scores like any text without
    toxic terms. Requires no shuffle.
    """

    def score(texts: pa.Array) -> list[np.ndarray]:
        probabilities = model.probabilities(texts)
        p_toxic = probabilities[:, model.grades > 0].sum(axis=1)
        predicted_grades = model.grades[probabilities.argmax(axis=1)]
        return [
            probabilities @ model.grades,
            predicted_grades,
            p_toxic,
            p_toxic >= cutoff,
        ]

    schema = "severity double, grade int, p_toxic double, toxic boolean"
    return with_computed_columns(docs, whole_text("text"), schema, lambda: score)


def drop_toxic(
    docs: DataFrame, model: SeverityModel, cutoff: float = CUTOFF
) -> DataFrame:
    """Drop the rows that ``score_severity`` flags as toxic, leaving the rest unchanged."""
    wrapped = docs.select("text", struct("*").alias("row"))
    return score_severity(wrapped, model, cutoff).filter("not toxic").select("row.*")


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each term occurrence."""
    words = find_words(texts, PUNCTUATION_SPLIT_TABLE)
    text_ids = words.owners()
    is_long = words.lengths > STEM_BYTES
    starts = words.starts[is_long]
    stems = words._replace(starts=starts, lengths=np.full(len(starts), STEM_BYTES))
    return np.r_[text_ids, text_ids[is_long]], np.r_[words.hashes(), stems.hashes()]


def _count_terms(texts: pa.Array, terms: np.ndarray) -> _TermCounts:
    text_ids, hashes = _hash_terms(texts)
    prefix_filter = np.zeros(1 << _FILTER_BITS, bool)
    prefix_filter[terms >> 64 - _FILTER_BITS] = True
    candidates = np.flatnonzero(
        prefix_filter[(hashes >> 64 - _FILTER_BITS).view(np.int64)]
    )
    columns = np.minimum(np.searchsorted(terms, hashes[candidates]), len(terms) - 1)
    found = terms[columns] == hashes[candidates]
    keys, values = np.unique(
        text_ids[candidates[found]] << 32 | columns[found], return_counts=True
    )
    return _TermCounts(*np.divmod(keys, 1 << 32), values)


def _build_vocabulary(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted term hashes and a mask of the terms found almost only in toxic texts."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[rows] for batch in batches for rows in block_slices(batch["text"])
        ):
            text_ids, hashes = _hash_terms(block["text"])
            terms, term_ids = np.unique(hashes, return_inverse=True)
            keys = np.sort(term_ids << 32 | text_ids)
            term_ids, text_ids = np.divmod(keys[run_offsets(keys)[:-1]], 1 << 32)
            is_toxic = block["grade"].to_numpy()[text_ids] > 0
            counts = (
                np.bincount(x, minlength=len(terms))
                for x in (term_ids, term_ids[is_toxic])
            )
            yield pa.record_batch(
                [terms.view(np.int64), *counts], ["term", "texts", "toxic"]
            )

    is_abusive = F.sum("toxic") >= _ABUSE_RATIO_THRESHOLD * (F.sum("texts") + 1)
    freqs = sample.mapInArrow(
        count_document_frequencies, "term bigint, texts bigint, toxic bigint"
    )
    table = freqs.groupBy("term").agg(is_abusive.alias("is_abuse")).toArrow()
    terms = table["term"].to_numpy().view(np.uint64)
    order = np.argsort(terms)
    return terms[order], table["is_abuse"].to_numpy()[order]


def _vectorize_texts(
    sample: DataFrame, terms: np.ndarray, is_abusive: np.ndarray
) -> DataFrame:
    """Encode texts as term indices (``terms``), counts (``uses``) and abusive total (``abuse``)."""

    def vectorize(texts: pa.Array) -> list[pa.Array]:
        counts = _count_terms(texts, terms)
        offsets = lengths_to_offsets(np.bincount(counts.rows, minlength=len(texts)))
        lists = [
            pa.ListArray.from_arrays(offsets, array.astype(np.int32))
            for array in counts[1:]
        ]
        n_abusive = np.bincount(
            counts.rows, counts.values * is_abusive[counts.columns], len(texts)
        )
        return [*lists, pa.array(n_abusive.astype(np.int64))]

    schema = "terms array<int>, uses array<int>, abuse bigint"
    vectors = with_computed_columns(sample, col("text"), schema, lambda: vectorize)
    with_sort_key = vectors.withColumn("order", xxhash64("text")).drop("text")
    return materialize_as_parquet(with_sort_key, "severity-counts")


def _refine_grades(counted: DataFrame) -> DataFrame:
    increment = sum(
        (col("abuse") >= minimum).cast("int") for minimum in USES_FOR_HIGHER_GRADES
    )
    return counted.withColumn(
        "grade", when(col("grade") > 0, 1 + increment).otherwise(0)
    )


def _iter_blocks(table: pa.Table) -> Iterator[_Block]:
    for start in range(0, len(table), BLOCK_ROWS):
        chunk = table.slice(start, BLOCK_ROWS)
        terms, counts = (chunk[name].combine_chunks() for name in ("terms", "uses"))
        arrays = chunk["grade"], terms.value_lengths(), terms.flatten()
        yield _Block(
            *(array.to_numpy() for array in arrays),
            np.log1p(counts.flatten().to_numpy()),
        )


def _make_aggregator_factory(counted: DataFrame) -> Callable[[np.ndarray], _Aggregator]:
    """Return a function that builds a driver-side or executor-side aggregator for a term mask."""
    if counted.agg(F.sum(size("terms"))).first()[0] > _COLLECTED_COUNTS:
        return lambda wanted: partial(_aggregate_on_executors, counted, wanted)
    blocks = list(_iter_blocks(counted.toArrow().sort_by("order")))

    def make_driver_aggregator(wanted: np.ndarray) -> _Aggregator:
        filtered_blocks = (
            blocks if wanted.all() else [block.only(wanted) for block in blocks]
        )
        return lambda sums_of: sum(map(sums_of, filtered_blocks))

    return make_driver_aggregator


def _aggregate_on_executors(
    counted: DataFrame, wanted: np.ndarray, sums_of: Callable[[_Block], np.ndarray]
) -> np.ndarray:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (block for batch in batches for block in _iter_blocks(pa.table(batch)))
        sums = sum(sums_of(block.only(wanted)) for block in blocks)
        if np.ndim(sums):
            yield pa.record_batch([[sums.tobytes()]], ["sums"])

    partition_sums = counted.mapInArrow(sum_partition, "sums binary").rdd
    return partition_sums.map(lambda row: np.frombuffer(row.sums)).treeReduce(np.add)


def _fit(terms: np.ndarray, counted: DataFrame, active: np.ndarray) -> SeverityModel:
    """Fit by L1-penalized maximum likelihood over all ``terms``, using an active-set method.

    Most weights converge to 0, so optimization starts with only the ``active`` terms. Each round
    adds the terms whose negative gradient exceeds the penalty, until none remain.
    """
    grades = np.sort(counted.select("grade").distinct().toArrow()["grade"].to_numpy())
    if len(grades) < 2:
        return SeverityModel(terms[:0], np.empty(0), np.r_[grades, 0][:1], np.empty(0))
    make_aggregator = _make_aggregator_factory(counted)
    sum_all = make_aggregator(np.ones(len(terms), bool))
    weights = np.zeros(len(terms))
    thresholds = np.arange(1.0, len(grades))
    while True:
        fitted, thresholds = _optimize_parameters(
            make_aggregator(active), grades, weights[active], thresholds
        )
        weights[active] = fitted
        d_weight = sum_all(partial(_loss_and_gradient, grades, weights, thresholds))[
            len(grades) :
        ]
        newly_active = ~active & (d_weight + _L1_PENALTY < 0)
        if not newly_active.any():
            return SeverityModel(terms[active], fitted, grades, thresholds)
        active = active | newly_active


def _optimize_parameters(
    total: _Aggregator, grades: np.ndarray, weights: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Optimize the weights and thresholds, warm-starting from the given values.

    Each weight is the square of an unconstrained parameter, and each gap between thresholds is the
    exponential of one. This keeps the weights non-negative and the thresholds ordered.
    """
    n_terms = len(weights)

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        roots = params[:n_terms]
        first = params[n_terms]
        gaps = np.exp(params[n_terms + 1 :])
        return roots, gaps, np.cumsum(np.r_[first, gaps])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        roots, gaps, thresholds = unpack(params)
        sums = total(partial(_loss_and_gradient, grades, roots**2, thresholds))
        (loss,), d_threshold, d_weight = np.split(sums, [1, len(grades)])
        d_shift = np.cumsum(d_threshold[::-1])[::-1]
        gradient = np.r_[
            2 * roots * (d_weight + _L1_PENALTY), d_shift[0], d_shift[1:] * gaps
        ]
        return loss + _L1_PENALTY * (roots**2).sum(), gradient

    # The gradient with respect to a root vanishes at 0, so initialize the roots away from it.
    initial = np.r_[
        np.maximum(np.sqrt(weights), 0.3), thresholds[0], np.log(np.diff(thresholds))
    ]
    with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
        roots, _, thresholds = unpack(minimize(objective, initial))
    return roots**2, thresholds


def _loss_and_gradient(
    grades: np.ndarray, weights: np.ndarray, thresholds: np.ndarray, block: _Block
) -> np.ndarray:
    """Return the block's negative log-likelihood, then its threshold and weight gradients."""
    contributions = np.r_[weights.take(block.columns) * block.values, 0]
    scores = np.add.reduceat(contributions, lengths_to_offsets(block.lengths)[:-1])
    scores[block.lengths == 0] = 0
    ranks = np.searchsorted(grades, block.grades)
    bounds = _grade_bounds(thresholds)
    lower, upper = bounds[ranks], bounds[ranks + 1]
    cdf_lower = _sigmoid(lower - scores)
    cdf_upper = _sigmoid(upper - scores)
    # Factor cdf_upper - cdf_lower as a product for numerical stability when both are near 0 or 1.
    gap_factor = -np.expm1(lower - upper)
    loss = (
        np.logaddexp(0, scores - upper)
        + np.logaddexp(0, lower - scores)
        - np.log(gap_factor)
    )
    d_bounds = np.r_[cdf_lower + (1 / gap_factor - 1), cdf_upper - 1 / gap_factor]
    d_threshold = np.bincount(np.r_[ranks, ranks + 1], d_bounds, len(bounds))[1:-1]
    d_score = np.repeat(1 - cdf_upper - cdf_lower, block.lengths)
    d_weight = np.bincount(block.columns, d_score * block.values, len(weights))
    return np.r_[loss.sum(), d_threshold, d_weight]


def _grade_bounds(thresholds: np.ndarray) -> np.ndarray:
    return np.r_[-np.inf, thresholds, np.inf]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
