"""A linear-chain conditional random field (CRF) that tags spans using word shape features (Lafferty et al., 2001).

Each line is one sequence. Words are represented only by their shape, such as ``Xxxxx`` or ``000-00-0000``, except for
a small set of cue words. Labels follow the BIO scheme: one O label, plus a B and an I label for each span kind.
"""

import re
import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airsift.llm.arrays import TimeMajorLayout, lengths_to_offsets, slices_by_size
from airsift.llm.text import WHITE_SPACE, Words, split_words

SEPARATORS = WHITE_SPACE + b'="'

# Context window: relative positions of the words whose features are used to predict a word's label.
CONTEXT_OFFSETS = (-2, -1, 0, 1)

OUTSIDE_LABEL = 0

_TRAILING_PUNCTUATION = ".,:;"
_SHAPES = bytes.maketrans(
    f"{string.ascii_letters}{string.digits}".encode(), b"x" * 26 + b"X" * 26 + b"0" * 10
)
_FEATURES_PER_WORD = 5
_WORDS_PER_BATCH = 200_000
_INVALID_TRANSITION_SCORE = -30.0

# Training cost added to span label scores on words whose gold label is O (softmax-margin; Gimpel and Smith, 2010).
# Spans are far rarer in a corpus than in the training set, so false positives must be rejected by a clear margin.
FALSE_POSITIVE_COST = 3.0


class Span(NamedTuple):
    """A labelled text range, in code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class _TokenizedLines:
    """A tokenized text block. ``numbers`` maps each word to its index in ``forms``: distinct shapes and cue words."""

    words: Words
    text_starts: np.ndarray
    lengths: np.ndarray
    forms: list[str]
    numbers: np.ndarray

    def neighbours(self, lines: slice, layout: TimeMajorLayout) -> list[np.ndarray]:
        """Return the form ids at each context offset for the words in ``lines``. An extra id pads line boundaries."""
        lengths = self.lengths[lines]
        pad_width = max(map(abs, CONTEXT_OFFSETS))
        first_word = self.lengths[: lines.start].sum()
        positions = np.arange(lengths.sum()) + np.repeat(
            pad_width * np.arange(1, len(lengths) + 1), lengths
        )
        padded = np.full(positions[-1] + pad_width + 1, len(self.forms))
        padded[positions] = self.numbers[first_word : first_word + len(positions)]
        positions = layout.arrange(positions)
        return [padded[positions + offset] for offset in CONTEXT_OFFSETS]


@dataclass(frozen=True)
class SpanTagger:
    """A CRF with ``weights[offset, label, feature]`` and ``transitions[label, next label]``. Feature 0 is unknown."""

    kinds: tuple[str, ...]
    cues: frozenset[str]
    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Return the spans in the most probable label sequence for each UTF-8 encoded text."""
        lines = _tokenize_lines(texts, self.cues)
        scores = self.weights[
            :, :, _lookup_feature_ids(lines.forms, self.cues, self.features)
        ].sum(axis=3)
        labels = [np.empty(0, np.intp)]
        for batch in slices_by_size(lines.lengths, _WORDS_PER_BATCH):
            layout = TimeMajorLayout(lines.lengths[batch])
            emissions = sum(
                table.take(form_ids, axis=1)
                for table, form_ids in zip(scores, lines.neighbours(batch, layout))
            )
            labels.append(viterbi(emissions, self.transitions, layout)[layout.places])
        return self._spans(lines, np.concatenate(labels))

    def _spans(self, lines: _TokenizedLines, labels: np.ndarray) -> list[list[Span]]:
        words, kind_ids = lines.words, (labels - 1) // 2
        is_inside = (
            (labels != OUTSIDE_LABEL)
            & (labels % 2 == 0)
            & (kind_ids == np.roll(kind_ids, 1))
        )
        is_inside[lengths_to_offsets(lines.lengths)[:-1]] = False
        first_words, last_words = (
            np.flatnonzero((labels != OUTSIDE_LABEL) & ~np.roll(is_inside, -shift))
            for shift in (0, 1)
        )
        spans = [[] for _ in words.counts]
        byte_offsets = lines.text_starts.tolist()
        for first, last, text_idx in zip(
            first_words,
            last_words,
            np.searchsorted(words.bounds, first_words, "right") - 1,
        ):
            content = words.data[words.starts[first] : words.ends[last]].rstrip(
                _TRAILING_PUNCTUATION.encode()
            )
            start = _count_code_points(
                words.data[byte_offsets[text_idx] : words.starts[first]]
            )
            start += spans[text_idx][-1].end if spans[text_idx] else 0
            if content:
                spans[text_idx].append(
                    Span(
                        self.kinds[kind_ids[first]],
                        start,
                        start + _count_code_points(content),
                    )
                )
                byte_offsets[text_idx] = words.starts[first] + len(content)
        return spans


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, layout: TimeMajorLayout
) -> np.ndarray:
    """Decode the best label path for a batch of sequences. Overwrites ``emissions[label, position]`` in place.

    Each sequence has an implicit O label before its start and after its end.
    """
    incoming_scores = transitions[OUTSIDE_LABEL][:, None]
    for step, next_width in zip(layout.steps, [*layout.widths[1:].tolist(), 0]):
        best_scores = emissions[:, step]
        best_scores += incoming_scores
        incoming_scores = (
            best_scores[:, None, :next_width] + transitions[:, :, None]
        ).max(axis=0)

    labels = np.empty(emissions.shape[1], np.intp)
    next_labels = np.full(layout.widths[0], OUTSIDE_LABEL)
    for step in reversed(layout.steps):
        active_labels = next_labels[: step.stop - step.start]
        labels[step] = active_labels[:] = (
            emissions[:, step] + transitions.take(active_labels, axis=1)
        ).argmax(axis=0)
    return labels


def marginals(
    emissions: np.ndarray, transitions: np.ndarray, layout: TimeMajorLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-position label marginals and expected transition counts with the forward-backward algorithm."""
    node_potentials = np.exp(emissions - emissions.max(axis=0))
    edge_potentials = np.exp(transitions)
    forward = np.empty_like(node_potentials)
    incoming = edge_potentials[OUTSIDE_LABEL][:, None]
    for step in layout.steps:
        belief = node_potentials[:, step] * incoming[:, : step.stop - step.start]
        forward[:, step] = belief / belief.sum(axis=0)
        incoming = edge_potentials.T @ forward[:, step]

    expected_counts = np.zeros_like(edge_potentials)
    posterior = forward * edge_potentials[:, [OUTSIDE_LABEL]]
    posterior /= posterior.sum(axis=0)
    is_last = np.ones(node_potentials.shape[1], bool)
    for step, prev_step in pairwise(reversed(layout.steps)):
        prev_active = slice(prev_step.start, prev_step.start + step.stop - step.start)
        ratio = posterior[:, step] / (edge_potentials.T @ forward[:, prev_active])
        expected_counts += forward[:, prev_active] @ ratio.T * edge_potentials
        posterior[:, prev_active], is_last[prev_active] = (
            forward[:, prev_active] * (edge_potentials @ ratio),
            False,
        )
    expected_counts[OUTSIDE_LABEL] += posterior[:, layout.steps[0]].sum(axis=1)
    expected_counts[:, OUTSIDE_LABEL] += posterior[:, is_last].sum(axis=1)
    return posterior, expected_counts


def train_tagger(
    examples: Sequence[tuple[str, Sequence[Span]]],
    cues: Iterable[str],
    steps: int = 60,
    l2_penalty: float = 0.1,
) -> SpanTagger:
    """Train a tagger on labelled texts by maximising the L2-regularised conditional likelihood with full-batch Adam."""
    cues, kinds = frozenset(cues), tuple(
        sorted({span.kind for _, spans in examples for span in spans})
    )
    lines = _tokenize_lines(
        pa.array([text.encode() for text, _ in examples], pa.large_binary()), cues
    )
    feature_names = sorted(
        {name for form in [*lines.forms, ""] for name in _extract_features(form, cues)}
    )
    features = {name: feature_id for feature_id, name in enumerate(feature_names, 1)}
    n_labels = 1 + 2 * len(kinds)
    parameters = np.zeros(
        n_labels * (n_labels + len(CONTEXT_OFFSETS) * (1 + len(feature_names)))
    )
    transitions = parameters[: n_labels * n_labels].reshape(n_labels, n_labels)
    weights = parameters[n_labels * n_labels :].reshape(
        len(CONTEXT_OFFSETS), n_labels, -1
    )
    if len(lines.numbers):
        grad_fn = _Gradient(
            lines,
            _gold_labels(lines, examples, kinds),
            _lookup_feature_ids(lines.forms, cues, features),
        )
        first_moment = second_moment = 0.0
        for step in range(1, steps + 1):
            grad = (
                grad_fn(weights, transitions + _transition_constraints(n_labels))
                + l2_penalty * parameters
            )
            first_moment = 0.8 * first_moment + 0.2 * grad
            second_moment = 0.9 * second_moment + 0.1 * grad**2
            lr = 0.4 * (1 - (step - 1) / steps)
            parameters -= (
                lr
                * first_moment
                / (1 - 0.8**step)
                / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-8)
            )
    return SpanTagger(
        kinds,
        cues,
        features,
        weights.astype("f4"),
        (transitions + _transition_constraints(n_labels)).astype("f4"),
    )


class _Gradient:
    """Gradient of the negative log-likelihood: expected minus observed counts for each transition and feature."""

    def __init__(
        self, lines: _TokenizedLines, labels: np.ndarray, form_features: np.ndarray
    ):
        self._layout = TimeMajorLayout(lines.lengths)
        self._form_features = form_features
        self._neighbours = lines.neighbours(slice(0, len(lines.lengths)), self._layout)
        self._labels = self._layout.arrange(labels)
        self._path = np.insert(labels, lengths_to_offsets(lines.lengths), OUTSIDE_LABEL)

    def __call__(self, weights: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        scores = weights[:, :, self._form_features].sum(axis=3)
        emissions = sum(
            table.take(form_ids, axis=1)
            for table, form_ids in zip(scores, self._neighbours)
        )
        emissions[OUTSIDE_LABEL] -= FALSE_POSITIVE_COST * (
            self._labels == OUTSIDE_LABEL
        )
        emission_grad, transition_grad = marginals(emissions, transitions, self._layout)
        emission_grad[self._labels, np.arange(len(self._labels))] -= 1
        np.subtract.at(transition_grad, (self._path[:-1], self._path[1:]), 1)
        form_grads = (
            np.bincount(form_ids, row, len(self._form_features))
            for form_ids in self._neighbours
            for row in emission_grad
        )
        feature_ids = self._form_features.reshape(-1)
        feature_grads = [
            np.bincount(feature_ids, row.repeat(_FEATURES_PER_WORD), weights.shape[2])
            for row in form_grads
        ]
        return np.concatenate([transition_grad.reshape(-1), *feature_grads])


def _transition_constraints(n_labels: int) -> np.ndarray:
    """Return penalties for invalid BIO transitions: an I label must follow a B or I label of the same kind."""
    labels = np.arange(n_labels)
    kind_ids = (labels - 1) // 2
    return _INVALID_TRANSITION_SCORE * (
        (labels != OUTSIDE_LABEL) & (labels % 2 == 0) & (kind_ids[:, None] != kind_ids)
    )


def _tokenize_lines(texts: pa.Array, cues: frozenset[str]) -> _TokenizedLines:
    words = split_words(texts, SEPARATORS)

    def slice_words(data: bytes) -> pa.Array:
        return Words(data, words.starts, words.ends, words.bounds).to_arrow()

    cue_forms = pa.array(
        [
            f"{cue}{suffix}".encode()
            for cue in cues
            for suffix in ("", *_TRAILING_PUNCTUATION)
        ],
        pa.large_binary(),
    )
    is_cue = pc.is_in(slice_words(words.data.lower()), cue_forms)
    forms = pc.if_else(
        is_cue, words.to_arrow(), slice_words(words.data.translate(_SHAPES))
    ).dictionary_encode()
    # Non-ASCII characters are not yet mapped to shapes; there are few enough distinct forms to convert them in a loop.
    normalized_forms = [
        _word_shape(form.decode(errors="replace"), cues)
        for form in forms.dictionary.to_pylist()
    ]
    distinct_forms = pa.array(normalized_forms, pa.large_string()).dictionary_encode()

    line_ends = np.searchsorted(
        words.starts, np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    )
    text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1] + 1
    form_ids = distinct_forms.indices.to_numpy()[forms.indices.to_numpy()]
    return _TokenizedLines(
        words,
        text_starts,
        np.diff(np.unique(line_ends)),
        distinct_forms.dictionary.to_pylist(),
        form_ids,
    )


def _match_cue_word(form: str, cues: frozenset[str]) -> str:
    word = form.rstrip(_TRAILING_PUNCTUATION).lower()
    return word if word in cues else ""


def _word_shape(form: str, cues: frozenset[str] = frozenset()) -> str:
    if _match_cue_word(form, cues):
        return form
    return "".join(
        "X" if c.isupper() else "x" if c.isalpha() else "0" if c.isdigit() else c
        for c in form
    )


def _extract_features(form: str, cues: frozenset[str]) -> tuple[str, ...]:
    """Return a form's features: short shape, character classes with length bucket, numeric shape, cue word and bias."""
    shape = _word_shape(form)
    short_shape = re.sub(r"(?s)(.)\1+", r"\1", shape)
    stripped_shape = shape.rstrip(_TRAILING_PUNCTUATION)
    char_classes = "".join(
        sorted(
            {character if character in "Xx0-_" else "?" for character in stripped_shape}
        )
    )
    return (
        f"outline {short_shape if len(short_shape) < 7 else 'varied'}",
        f"mix {char_classes} {min(len(stripped_shape).bit_length(), 6)}",
        f"digits {stripped_shape if '0' in stripped_shape and len(stripped_shape) < 15 else ''}",
        f"cue {_match_cue_word(form, cues)}",
        "any word",
    )


def _lookup_feature_ids(
    forms: list[str], cues: frozenset[str], features: dict[str, int]
) -> np.ndarray:
    return np.array(
        [
            [features.get(name, 0) for name in _extract_features(form, cues)]
            for form in [*forms, ""]
        ]
    )


def _gold_labels(
    lines: _TokenizedLines,
    examples: Sequence[tuple[str, Sequence[Span]]],
    kinds: tuple[str, ...],
) -> np.ndarray:
    labels = np.full(len(lines.numbers), OUTSIDE_LABEL)
    for (text, spans), offset in zip(examples, lines.text_starts):
        for kind, start, end in spans:
            first = np.searchsorted(
                lines.words.ends, offset + len(text[:start].encode()), "right"
            )
            stop = np.searchsorted(
                lines.words.starts, offset + len(text[:end].encode())
            )
            labels[first:stop] = (
                2 * kinds.index(kind) + 1 + (np.arange(first, stop) > first)
            )
    return labels


def _count_code_points(data: bytes) -> int:
    return len(data.decode(errors="replace"))
