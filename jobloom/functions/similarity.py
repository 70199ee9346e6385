"""Text similarity based on three-word shingles, using Jaccard similarity and MinHash LSH.

Shingles are stored as 64-bit hashes. For two 1,000-word postings, a hash collision occurs
about once in 10**13 comparisons.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array_intersect, arrow_udf, lower, size

from jobloom.functions.basic import let

# Texts with similarity s match in at least one LSH band with probability 1 - (1 - s**8)**24:
# 98.8% at 0.8, 99.95% at 0.85, and 0.2% at 0.3.
BANDS = 24
HASHES_PER_BAND = 8


def shingle_sketch(text: Column) -> Column:
    """Return a struct of the hashed ``shingles`` and MinHash ``bands`` of a non-null text.

    Text is lowercased and split on whitespace. Both arrays are empty for fewer than three words.
    """

    @arrow_udf("struct<shingles: array<bigint>, bands: array<bigint>>")
    def sketch_texts(texts: pa.Array) -> pa.Array:
        shingles, counts = _hash_shingles(texts)
        arrays = _to_list_array(shingles, counts), _to_list_array(
            _hash_bands(shingles, counts), (counts > 0) * BANDS
        )
        return pa.StructArray.from_arrays(arrays, ["shingles", "bands"])

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for each filter on its result.
    return sketch_texts.asNondeterministic()(lower(text))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity (intersection over union) of two non-empty sets."""
    intersection_size = size(array_intersect(left, right))
    return let(
        intersection_size,
        lambda overlap: overlap / (size(left) + size(right) - overlap),
    )


def _hash_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes, flattened in text order, and the shingle count per text."""
    word_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
    words = word_lists.flatten().dictionary_encode()
    text_indices = word_lists.value_parent_indices().to_numpy()
    vocab_hashes = pd.util.hash_array(
        words.dictionary.to_numpy(False), categorize=False
    )
    word_hashes = vocab_hashes[words.indices.to_numpy()]
    shingle_hashes = pd.util.hash_array(
        word_hashes[:-2] * 9 + word_hashes[1:-1] * 3 + word_hashes[2:]
    )
    same_text_mask = text_indices[:-2] == text_indices[2:]
    return shingle_hashes[same_text_mask], np.bincount(
        text_indices[2:][same_text_mask], minlength=len(texts)
    )


def _hash_bands(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the LSH band hashes, flattened in text order, skipping texts with no shingles."""
    hashes = shingles.astype(np.uint32)
    offsets = (np.cumsum(counts) - counts)[counts > 0]
    # Multiplying by an odd number permutes the hashes.
    odd_multipliers = np.random.PCG64(0).random_raw(
        (BANDS, HASHES_PER_BAND)
    ) | np.uint64(1)
    bands = np.zeros((BANDS, len(offsets)), np.uint64)
    for band, multipliers in zip(bands, odd_multipliers, strict=True):
        for multiplier in multipliers:
            min_hashes = np.minimum.reduceat(
                hashes * multiplier.astype(np.uint32), offsets
            )
            band += min_hashes.astype(np.uint64) * multiplier
    return bands.T.ravel()


def _to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values.view(np.int64))
