"""Article text extraction with a linear-chain conditional random field (CRF).

The CRF labels each of a page's leaf blocks as article text or boilerplate. A block's features
determine its emission score, and each pair of adjacent labels has a transition weight that depends
on how close the two blocks are in the DOM tree (Lafferty, McCallum and Pereira, 2001).
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_sort,
    inline,
    split,
    transform,
    xxhash64,
)

from jobloom.functions.basic import named_struct
from jobloom.llm.blocks import lengths_to_offsets, whole_text, with_computed_columns
from jobloom.llm.fitting import minimize, sample_by_hash
from jobloom.llm.page_blocks import NUM_EDGE_TYPES, Block, extract_blocks

# Limit the number of training pages, since their block features are collected to the driver.
MAX_LABELLED_PAGES = 2_000

_L2_PENALTY = 0.5
_MIN_FEATURE_USES = 2


@dataclass(frozen=True)
class LinearChainCRF:
    """Feature weights for the "article" label, plus ``transitions[edge][previous][label]``."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(self, blocks: Sequence[Block]) -> list[bool]:
        """Return the most likely labels using Viterbi decoding. Ties resolve to boilerplate."""
        weights = self.weights
        out_score = 0.0
        in_score = -np.inf
        backpointers = []
        for block in blocks:
            (out_to_out, out_to_in), (in_to_out, in_to_in) = self.transitions[
                block.edge
            ]
            emission = sum(
                [weights[name] for name in block.features if name in weights]
            )
            backpointers.append(
                (
                    in_score + in_to_out > out_score + out_to_out,
                    in_score + in_to_in > out_score + out_to_in,
                )
            )
            out_score, in_score = (
                max(out_score + out_to_out, in_score + in_to_out),
                max(out_score + out_to_in, in_score + in_to_in) + emission,
            )
        labels = [in_score > out_score]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[-2::-1]


def extract_main_text(pages: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add the article ``text`` extracted from each page's ``html``, and its length ``n_chars``.

    Character references are decoded, whitespace is collapsed within each block, and blocks are
    joined with newlines. Scripts, styles and comments are excluded. Null pages, empty pages and
    pages without an article yield an empty string. Pages may be of any length. No shuffle occurs.
    """

    def extract_article(page: str) -> str:
        blocks = extract_blocks(page)
        labelled_blocks = zip(blocks, model.decode(blocks), strict=True)
        return "\n".join(
            block.text for block, is_article in labelled_blocks if is_article
        )

    def extract_batch(batch: pa.Array) -> list[list]:
        texts = [extract_article(page) for page in batch.to_pylist()]
        return [texts, [len(text) for text in texts]]

    return with_computed_columns(
        pages, whole_text("html"), "text string, n_chars bigint", lambda: extract_batch
    )


def fit_block_crf(
    labelled_pages: DataFrame, max_pages: int = MAX_LABELLED_PAGES
) -> LinearChainCRF:
    """Fit a CRF on pages with ``html`` and the expected ``text``, one block per line.

    Rows with a null in either column are ignored. If no training rows remain, the model labels
    every block as boilerplate.
    """

    def featurize_batch(batch: pa.Array) -> list[list]:
        return [[list(map(vars, extract_blocks(page))) for page in batch.to_pylist()]]

    schema = "blocks array<struct<text: string, features: array<string>, edge: int>>"
    sample = sample_by_hash(labelled_pages.select("html", "text").dropna(), max_pages)
    sample = sample.repartition(
        labelled_pages.sparkSession.sparkContext.defaultParallelism
    )
    featurized = with_computed_columns(
        sample, whole_text("html"), schema, lambda: featurize_batch
    )

    def build_example(block: Column, position: Column) -> Column:
        label = array_contains("lines", block["text"])
        features = array_join(array_sort(block["features"]), " ")
        return named_struct(
            position=position, label=label, edge=block["edge"], features=features
        )

    examples = (
        featurized.withColumn("lines", split("text", "\n"))
        .select(
            xxhash64("html", "text").alias("page"),
            inline(transform("blocks", build_example)),
        )
        .distinct()
        .toArrow()
        .sort_by([("page", "ascending"), ("position", "ascending")])
    )
    columns = (
        examples[name].to_numpy().astype(int) for name in ("position", "label", "edge")
    )
    return _fit(*columns, examples["features"].to_pylist())


def _fit(
    positions: np.ndarray,
    labels: np.ndarray,
    edges: np.ndarray,
    features: Iterable[str],
) -> LinearChainCRF:
    """Maximise the conditional likelihood over the concatenated blocks of all pages."""
    feature_sets, set_indices = np.unique(
        np.array(features, object), return_inverse=True
    )
    feature_counts = Counter()
    for feature_set, n_blocks in zip(
        feature_sets, np.bincount(set_indices), strict=True
    ):
        feature_counts.update(dict.fromkeys(feature_set.split(), n_blocks))
    feature_names = sorted(
        name for name in feature_counts if feature_counts[name] >= _MIN_FEATURE_USES
    )
    feature_index = {name: index for index, name in enumerate(feature_names)}
    nonzero_coords = [
        (row, feature_index[name])
        for row, feature_set in enumerate(feature_sets)
        for name in feature_set.split()
        if name in feature_index
    ]
    rows, columns = np.array(nonzero_coords, int).reshape(-1, 2).T

    # Each page starts in the boilerplate state. Each step is vectorised across all pages.
    position_order = np.argsort(positions, kind="stable")
    steps = np.split(position_order, lengths_to_offsets(np.bincount(positions))[1:-1])
    observed = np.zeros((len(labels), 2, 2))
    observed[np.arange(len(labels)), np.roll(labels, 1) * (positions > 0), labels] = 1
    edge_one_hot = np.equal.outer(np.arange(NUM_EDGE_TYPES), edges).astype(float)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = params[len(feature_names) :].reshape(NUM_EDGE_TYPES, 2, 2)[edges]
        scores[:, :, 1] += np.bincount(rows, params[columns], len(feature_sets))[
            set_indices, None
        ]
        log_partition, expected = _forward_backward(scores, steps)
        error = expected - observed
        set_gradient = np.bincount(
            set_indices, error[:, 0, 1] + error[:, 1, 1], len(feature_sets)
        )
        edge_gradient = edge_one_hot @ error.reshape(-1, 4)
        gradient = np.r_[
            np.bincount(columns, set_gradient[rows], len(feature_names)),
            edge_gradient.ravel(),
        ]
        loss = (
            log_partition - np.vdot(scores, observed) + _L2_PENALTY * (params @ params)
        )
        return loss, gradient + 2 * _L2_PENALTY * params

    best_params = minimize(objective, np.zeros(len(feature_names) + 4 * NUM_EDGE_TYPES))
    weights = dict(
        zip(feature_names, best_params[: len(feature_names)].tolist(), strict=True)
    )
    return LinearChainCRF(
        weights,
        best_params[len(feature_names) :].reshape(NUM_EDGE_TYPES, 2, 2).tolist(),
    )


def _forward_backward(
    scores: np.ndarray, steps: list[np.ndarray]
) -> tuple[float, np.ndarray]:
    """Return the total log partition function and each block's (previous, label) marginals."""
    log_alpha, log_beta = np.zeros((2, len(scores), 2))
    log_alpha[steps[0], 1] = -np.inf
    for indices in steps[1:]:
        path_scores = log_alpha[indices - 1, :, None] + scores[indices - 1]
        log_alpha[indices] = np.logaddexp(path_scores[:, 0], path_scores[:, 1])
    for indices in reversed(steps[1:]):
        path_scores = scores[indices] + log_beta[indices, None, :]
        log_beta[indices - 1] = np.logaddexp(path_scores[:, :, 0], path_scores[:, :, 1])
    path_scores = log_alpha[:, :, None] + scores + log_beta[:, None, :]
    page_log_z = np.logaddexp(path_scores[steps[0], 0, 0], path_scores[steps[0], 0, 1])
    block_log_z = np.repeat(page_log_z, np.diff(np.r_[steps[0], len(scores)]))
    return page_log_z.sum(), np.exp(path_scores - block_log_z[:, None, None])
