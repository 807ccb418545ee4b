"""Toxicity scoring with a string-kernel SVM trained on labelled sentences.

A sentence's toxicity is the maximum over its words. That makes training a multiple-instance problem
(Andrews et al., 2002): no word in a clean sentence may have a positive margin, and at least one
word in a toxic sentence must. A text is scored on its top-k word margins, so toxic words are not
diluted in long documents.

Words are lower-cased, non-letters are stripped, and spaced-out letters are joined. Inserted,
doubled and missing letters are handled by the kernel (:mod:`rxtract.llm.string_kernel`).
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from rxtract.llm.string_kernel import KernelSvm
from rxtract.llm.support.arrays import (
    iter_bounded_slices,
    list_array,
    concat_ranges,
    runs,
    sigmoid,
)
from rxtract.llm.support.columns import apply_batched_udf, release_memory
from rxtract.llm.support.labels import sample_labelled_documents
from rxtract.llm.support.words import WordCache, split_words, sanitize_utf8

THRESHOLD = 0.7

_SLICE_BYTES = 2 << 20
_FIT_SLICE_BYTES = 1 << 20
_MIN_SPACED_LETTERS = 3
_MINING_PASSES = 4
_MINED_WORDS = 30_000
_TOP_K_WORDS = 3
_STEM_LENGTHS = range(3, 9)
_NUM_AUGMENTATIONS = 4
_COST = 10.0
_WILSON_Z = 2.0


class Calibration(NamedTuple):
    """Platt scaling of a text's mean top-k margin, with weights decaying by ``decay`` per rank."""

    decay: float
    slope: float
    midpoint: float

    @classmethod
    def fit(cls, top_margins: np.ndarray, is_toxic: np.ndarray) -> "Calibration":
        """Minimise log loss by grid search, using the smoothed targets of Platt (1999)."""
        target = np.where(
            is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
        )

        def log_loss(calibration: Calibration) -> float:
            logits = calibration.logits(top_margins)
            return (np.logaddexp(0, logits) - target * logits).sum()

        grid = product(
            [0, 0.3, 0.6], np.geomspace(6, 24, 5), np.linspace(-0.8, 0.4, 25)
        )
        return min(map(cls._make, grid), key=log_loss)

    def logits(self, top_margins: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1 for each row of margins sorted in descending order."""
        weights = self.decay ** np.arange(_TOP_K_WORDS)
        return self.slope * (
            (top_margins * weights).sum(axis=1) / weights.sum() - self.midpoint
        )


_UNCALIBRATED = Calibration(decay=0, slope=10, midpoint=0)


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM and the calibration that maps its margins to a text-level probability."""

    svm: KernelSvm
    calibration: Calibration

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the full text; 0 if it is null or has no words."""
        return apply_batched_udf(
            self.score_batch, "double", text, slice_size=_SLICE_BYTES
        )

    def score_batch(self, texts: pa.Array) -> pa.Array:
        """Score an Arrow array of texts; see :meth:`score`."""
        words, text_idx = _words(texts)
        margins = self._margins(words.dictionary).to_numpy()[words.indices.to_numpy()]
        scores = np.zeros(len(texts))
        nonempty_idx, top_margins = _get_top_margins(margins, text_idx)
        scores[nonempty_idx] = sigmoid(self.calibration.logits(top_margins))
        return pa.array(scores)

    @cached_property
    def _margins(self) -> WordCache:
        return WordCache(lambda words: pa.array(self.svm.margins(words)))


class _TokenizedSample(NamedTuple):
    """The vocabulary, sentence and text index of each word occurrence in the labelled texts."""

    vocabulary: pa.Array
    word: np.ndarray
    sentence: np.ndarray
    text: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 20_000,
    max_bytes: int = 16 << 20,
    landmarks: int = 512,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a toxicity model on ``docs(doc_id, text)`` and ``labels(doc_id, label)``.

    A text may contain one or more sentences. All sentences in a clean text are labelled clean. In a
    toxic text, the sentences whose words are most strongly associated with toxic texts are labelled
    toxic, and the rest are excluded.

    The model is fitted on a uniform sample of at most ``max_documents`` labelled documents and
    ``max_bytes`` of text. Null ids and labels are ignored, conflicting labels resolve to 1, rows
    are deduplicated, and other columns are ignored. If no toxic text contains a word (e.g. for
    empty input), every text scores near 0.
    """
    texts, targets = sample_labelled_documents(docs, labels, max_documents, max_bytes)
    return fit_on_texts(texts, targets == 1, landmarks, np.random.default_rng(seed))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose ``text`` scores below the threshold, preserving all columns."""
    return docs.filter(model.score("text") < threshold)


def fit_on_texts(
    texts: pa.Array, is_toxic: np.ndarray, landmarks: int, rng: np.random.Generator
) -> ToxicityModel:
    """Fit a toxicity model on an in-memory sample; see :func:`fit_toxicity_model`."""
    if (
        not is_toxic.any()
        or not is_toxic[(sample := _tokenize_sample(texts)).text].any()
    ):
        return ToxicityModel(
            KernelSvm(pa.array([], pa.string()), np.zeros(0), -1.0), _UNCALIBRATED
        )
    release_memory()
    vocabulary = sample.vocabulary
    in_toxic_text = is_toxic[sample.text]
    toxic_counts, clean_counts = _count_document_frequencies(sample, is_toxic)
    word_scores = _score_word_toxicity(vocabulary, toxic_counts, clean_counts)
    release_memory()
    toxic_ids = np.unique(_select_toxic_words(sample, word_scores, in_toxic_text))
    toxic_ids = toxic_ids[np.argsort(-word_scores[toxic_ids], kind="stable")]
    toxic_words = vocabulary.take(toxic_ids)
    weights = np.sqrt(toxic_counts[toxic_ids])
    positives = [
        toxic_words,
        *[_insert_random_letter(toxic_words, rng) for _ in range(_NUM_AUGMENTATIONS)],
    ]
    positive_weights = np.r_[
        weights, np.tile(weights / (4 * _NUM_AUGMENTATIONS), _NUM_AUGMENTATIONS)
    ]

    # Hard negative mining: start with a few random clean words, then add the highest-margin ones.
    negatives = hard_negatives = rng.permutation(np.flatnonzero(clean_counts))[
        : 2 * landmarks
    ]
    margins = np.zeros(len(vocabulary), np.float32)
    candidates = np.arange(len(vocabulary))
    for _ in range(_MINING_PASSES):
        landmark_words = pa.concat_arrays(
            [toxic_words[: landmarks // 2], vocabulary.take(hard_negatives)]
        )
        svm = KernelSvm.fit(
            words=pa.concat_arrays([*positives, vocabulary.take(negatives)]),
            signs=np.r_[np.ones(len(positive_weights)), -np.ones(len(negatives))],
            costs=_COST * np.r_[positive_weights, np.sqrt(clean_counts[negatives])],
            landmarks=landmark_words[:landmarks],
        )
        margins[candidates] = svm.margins(vocabulary.take(candidates))
        candidates = np.argsort(-margins, kind="stable")[:_MINED_WORDS]
        hard_negatives = candidates[clean_counts[candidates] > 0][: 2 * landmarks]
        negatives = np.union1d(negatives, hard_negatives)

    nonempty_idx, top_margins = _get_top_margins(margins[sample.word], sample.text)
    return ToxicityModel(svm, Calibration.fit(top_margins, is_toxic[nonempty_idx]))


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return normalised words, followed by joined single-letter runs, and their text indices."""
    raw_words, text_idx = split_words(sanitize_utf8(texts))
    raw_words = raw_words.dictionary_encode()
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(raw_words.dictionary), r"[^\p{L}\p{M}]+", ""
    )
    codes = raw_words.indices.to_numpy()
    lengths = pc.utf8_length(normalised).to_numpy()[codes]

    letter_idx = np.flatnonzero(lengths == 1)
    starts, counts = runs(letter_idx - np.arange(len(letter_idx)), text_idx[letter_idx])
    starts = starts[counts >= _MIN_SPACED_LETTERS]
    counts = counts[counts >= _MIN_SPACED_LETTERS]
    joined = pc.binary_join(
        list_array(
            normalised.take(codes[letter_idx[concat_ranges(starts, counts)]]), counts
        ),
        "",
    )
    output_codes = np.r_[codes[lengths > 0], len(normalised) + np.arange(len(joined))]
    words = (
        pa.concat_arrays([normalised, joined]).dictionary_encode().take(output_codes)
    )
    return words, np.r_[text_idx[lengths > 0], text_idx[letter_idx[starts]]]


def _tokenize_sample(texts: pa.Array) -> _TokenizedSample:
    """Tokenize in chunks with int32 indices to save memory, as fitting shares a host with Spark."""
    words = []
    sentence_ids = []
    text_ids = []
    sentence_offset = 0
    for row_slice in iter_bounded_slices(texts, _FIT_SLICE_BYTES):
        sentences = pc.split_pattern_regex(
            sanitize_utf8(texts[row_slice]), r"[.!?]\s|\n"
        )
        encoded_words, sentence_idx = _words(sentences.flatten())
        text_idx = pc.list_parent_indices(sentences).to_numpy()
        words.append(encoded_words)
        sentence_ids.append((sentence_offset + sentence_idx).astype(np.int32))
        text_ids.append((row_slice.start + text_idx[sentence_idx]).astype(np.int32))
        sentence_offset += len(text_idx)
    words = pa.chunked_array(words).unify_dictionaries().combine_chunks()
    sentence_ids = np.concatenate(sentence_ids)
    text_ids = np.concatenate(text_ids)
    return _TokenizedSample(
        words.dictionary, words.indices.to_numpy(), sentence_ids, text_ids
    )


def _count_document_frequencies(
    sample: _TokenizedSample, is_toxic: np.ndarray
) -> list[np.ndarray]:
    """Return each word's document frequency in toxic texts and in clean texts."""
    pairs = np.column_stack([sample.word, sample.text])
    keys = pairs.view(np.int64).ravel()
    keys.sort()
    is_first = np.r_[True, keys[1:] != keys[:-1]]
    in_toxic_text = is_toxic[pairs[:, 1]]
    counts = np.zeros((2, len(sample.vocabulary)), np.int64)
    np.add.at(counts[0], pairs[:, 0][is_first & in_toxic_text], 1)
    np.add.at(counts[1], pairs[:, 0][is_first & ~in_toxic_text], 1)
    return list(counts)


def _score_word_toxicity(
    vocabulary: pa.Array, toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Score how strongly each word is associated with toxic texts.

    Individual word forms may be rare, so counts are also pooled by stem. The pooled score boosts
    only those forms that are not themselves common in clean texts.
    """
    scores = _wilson_lower_bound(toxic_counts, clean_counts)
    word_lengths = pc.utf8_length(vocabulary).to_numpy()
    upper_bound = 1 - _wilson_lower_bound(clean_counts, toxic_counts)
    for stem_length in _STEM_LENGTHS:
        word_ids = np.flatnonzero(word_lengths > stem_length)
        stems = pc.utf8_slice_codeunits(
            vocabulary.take(word_ids), 0, stem_length
        ).dictionary_encode()
        stem_ids = stems.indices.to_numpy()
        stem_scores = _wilson_lower_bound(
            *[
                np.bincount(stem_ids, counts[word_ids])
                for counts in (toxic_counts, clean_counts)
            ]
        )
        scores[word_ids] = np.clip(
            stem_scores[stem_ids], scores[word_ids], upper_bound[word_ids]
        )
    return scores


def _wilson_lower_bound(successes: np.ndarray, failures: np.ndarray) -> np.ndarray:
    """Return the lower bound of the Wilson score interval for the success rate."""
    total = np.maximum(successes + failures, 1)
    z = _WILSON_Z
    return (
        successes + z * z / 2 - z * np.sqrt(successes * failures / total + z * z / 4)
    ) / (total + z * z)


def _select_toxic_words(
    sample: _TokenizedSample, word_scores: np.ndarray, in_toxic_text: np.ndarray
) -> np.ndarray:
    """Return the id of the highest-scoring word in each sentence labelled toxic.

    A sentence in a toxic text is labelled toxic if it scores close to that text's maximum. Texts
    whose maximum is far below the median are treated as mislabelled and skipped.
    """
    word_ids, sentence_ids, text_ids = (values[in_toxic_text] for values in sample[1:])
    order = np.lexsort([word_ids, -word_scores[word_ids], sentence_ids])
    order = order[runs(sentence_ids[order])[0]]
    word_ids, (starts, sentence_counts) = word_ids[order], runs(text_ids[order])
    max_scores = np.maximum.reduceat(word_scores[word_ids], starts)
    thresholds = np.maximum(
        0.8 * np.repeat(max_scores, sentence_counts), 0.7 * np.median(max_scores)
    )
    return word_ids[word_scores[word_ids] >= thresholds]


def _insert_random_letter(words: pa.Array, rng: np.random.Generator) -> pa.Array:
    """Insert one random letter into each word, so the SVM learns how much variation to tolerate."""
    augmented = []
    for word in words.to_pylist():
        position = rng.integers(1, max(len(word), 2))
        letter = chr(rng.integers(26) + ord("a"))
        augmented.append(word[:position] + letter + word[position:])
    return pa.array(augmented, pa.string())


def _get_top_margins(
    margins: np.ndarray, text_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of texts with words and their top-k margins, floored and padded at -1."""
    nonempty_idx = np.unique(text_idx[runs(text_idx)[0]])
    candidates = np.flatnonzero(margins > -1)
    candidates = candidates[np.lexsort([-margins[candidates], text_idx[candidates]])]
    starts, counts = runs(text_idx[candidates])
    counts = np.minimum(counts, _TOP_K_WORDS)
    top_idx = candidates[concat_ranges(starts, counts)]
    ranks = concat_ranges(np.zeros_like(starts), counts)
    top_margins = np.full((len(nonempty_idx), _TOP_K_WORDS), -1.0)
    top_margins[np.searchsorted(nonempty_idx, text_idx[top_idx]), ranks] = margins[
        top_idx
    ]
    return nonempty_idx, top_margins
