"""PII detection and masking using regular expressions and a conditional random field (CRF).

Regexes detect e-mail addresses, IP addresses, card numbers and international phone numbers. The
CRF learns additional entity types from a small table of labelled texts. It uses word-shape and
context features, and runs Viterbi decoding on a whole batch at once. No shuffle is required.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.llm import arrays, frames
from furlong.llm.crf import Crf, Feature, Sequences
from furlong.llm.pii_patterns import find_pattern_spans
from furlong.llm.sampling import limit_by_chars
from furlong.llm.texts import Spans, Texts

MAX_EXAMPLES = 5000
MAX_TRAINING_CHARS = 4_000_000

# (kind, start, end), with offsets in code points.
Span = tuple[str, int, int]

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, certain: boolean>>"
_IS_DELIMITER = np.isin(np.arange(256), list(b"\"'()[]<>{},;=|"))
_IS_TRAILING_PUNCTUATION = np.isin(np.arange(256), list(b".:!?"))


def _char_shape(byte: int) -> int:
    character = chr(byte)
    if byte >= 0x80 or character.islower():
        return ord("x")
    return (
        ord("X") if character.isupper() else ord("d") if character.isdigit() else byte
    )


_CHAR_SHAPES = np.array([_char_shape(byte) for byte in range(256)], np.uint8)


def _tokenise(texts: Texts) -> Spans:
    """Split into words, with brackets, quotes, separators and trailing punctuation as tokens."""
    is_space = texts.is_space()
    is_delimiter = _IS_DELIMITER.take(texts.data)
    is_boundary = np.append(is_space | is_delimiter, True)
    is_boundary[texts.offsets] = True
    return texts.runs(
        ~is_space,
        is_delimiter | (_IS_TRAILING_PUNCTUATION.take(texts.data) & is_boundary[1:]),
    )


def _features(words: Texts) -> list[Feature]:
    """Build CRF features, including word shape (Xxxx-dd) and short shape (repeats collapsed)."""

    def hash_strings(strings: Texts) -> np.ndarray:
        return strings.hashes(strings.offsets[:-1], strings.offsets[1:])

    starts = words.offsets[:-1]
    shapes = _CHAR_SHAPES.take(words.data)
    initials = pc.utf8_slice_codeunits(words.to_arrow().cast(pa.string()), 0, 1)
    shapes[starts[arrays.numbers(pc.utf8_is_upper(initials))]] = ord("X")
    run_starts = np.append(arrays.changes(shapes), True)
    run_starts[words.offsets] = True
    run_starts = np.flatnonzero(run_starts)
    short_shapes = Texts(
        shapes[run_starts[:-1]], np.searchsorted(run_starts, words.offsets)
    )
    char_class_bits = sum(
        np.logical_or.reduceat(shapes == shape, starts) << bit
        for bit, shape in enumerate(b"xXd@.-_/")
    )
    word_hashes = hash_strings(words.lowered())
    short_shape_hashes = hash_strings(short_shapes)
    shape_hashes = hash_strings(Texts(shapes, words.offsets))
    return [
        Feature(char_class_bits << 8 | np.minimum(np.diff(words.offsets) // 4, 8)),
        Feature(char_class_bits << 8 | np.minimum(np.diff(short_shapes.offsets), 6)),
        Feature(words.hashes(starts, np.minimum(starts + 4, words.offsets[1:]))),
        *[Feature(shape_hashes, shift=shift) for shift in (-1, 0, 1)],
        *[Feature(short_shape_hashes, shift=shift) for shift in (-3, -1, 0, 1, 3)],
        *[Feature(word_hashes, shift=shift) for shift in (-2, -1, 0, 1)],
    ]


def _build_crf_inputs(texts: Texts, tokens: Spans) -> tuple[list[Feature], Sequences]:
    vocabulary, token_ids = texts.cut(tokens.starts, tokens.ends).distinct()
    sequences = Sequences(token_ids, len(vocabulary), texts.line_offsets(tokens.starts))
    return _features(Texts.of(vocabulary)), sequences


class Tagger:
    """A CRF tagger trained on texts with labelled spans. ``kinds`` is empty if there are no spans.

    Labels use BIO encoding: 0 is outside any span, ``2k + 1`` begins a span of kind ``k`` and
    ``2k + 2`` continues it. Spans can have any length. Ties between equally likely paths go to the
    path with no tags, then to the kind that sorts first.
    """

    def __init__(self, examples: Sequence[tuple[str, Sequence[Span]]]) -> None:
        texts = Texts.of(pa.array([text for text, _ in examples], pa.string()))
        tokens = _tokenise(texts)
        starts, ends, offsets = texts.in_code_points(tokens)
        entities = []
        for (_, spans), first, stop in zip(
            examples, offsets[:-1], offsets[1:], strict=True
        ):
            for kind, start, end in spans:
                span_tokens = np.flatnonzero(
                    (starts[first:stop] < end) & (ends[first:stop] > start)
                )
                entities += [(kind, first + span_tokens)] if len(span_tokens) else []
        self.kinds = sorted({kind for kind, _ in entities})
        if not self.kinds:
            return
        labels = np.zeros(len(starts), np.int64)
        for kind, span_tokens in entities:
            labels[span_tokens] = 2 * self.kinds.index(kind) + 2
            labels[span_tokens[0]] -= 1
        self.crf = Crf(
            *_build_crf_inputs(texts, tokens), labels, 2 * len(self.kinds) + 1, 0.1, 50
        )
        # BIO constraint: an I label can only follow a B or I label of the same kind.
        for inside_label in range(2, 2 * len(self.kinds) + 1, 2):
            self.crf.transitions[: inside_label - 1, inside_label] = -np.inf
            self.crf.transitions[inside_label + 1 :, inside_label] = -np.inf

    def tag(self, column: pa.Array) -> list[tuple[int, str, int, int]]:
        """Return (row, kind, start, end) for each span on the Viterbi path, in code points."""
        texts = Texts.of(column)
        tokens = _tokenise(texts)
        if not self.kinds or not len(tokens.starts):
            return []
        labels = self.crf.best_labels(*_build_crf_inputs(texts, tokens))
        first_tokens = np.flatnonzero(labels & 1)
        tagged_tokens = np.flatnonzero(labels)
        next_labels = np.append(labels, 0)[tagged_tokens + 1]
        last_tokens = tagged_tokens[(next_labels == 0) | (next_labels % 2 == 1)]
        starts, ends, offsets = texts.in_code_points(
            Spans(
                tokens.starts[first_tokens],
                tokens.ends[last_tokens],
                first_tokens.searchsorted(tokens.offsets),
            )
        )
        kinds = [self.kinds[label // 2] for label in labels[first_tokens]]
        return list(
            zip(
                arrays.parent_indices(offsets).tolist(),
                kinds,
                starts.tolist(),
                ends.tolist(),
            )
        )


def fit_tagger(
    labelled: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_chars: int = MAX_TRAINING_CHARS,
) -> Tagger:
    """Fit a tagger on ``text`` and ``spans``, an array of ``kind``, ``start`` and ``end`` structs.

    Trains on the full texts of at most ``max_examples`` distinct rows, and stops sampling once
    their total length reaches ``max_chars``. Null arrays and incomplete spans produce no labels.
    """
    valid_spans = F.filter(
        "spans", lambda span: span.kind.isNotNull() & (span.start < span.end)
    )
    rows = labelled.select(frames.text(), valid_spans.alias("spans")).distinct()
    sampled = (
        rows.withColumn("draw", F.xxhash64("text", "spans"))
        .orderBy("draw")
        .limit(max_examples)
    )
    training_rows = sorted(
        limit_by_chars(sampled, max_chars).collect(), key=lambda row: row.draw
    )
    return Tagger(
        [
            (row.text, [(span.kind, span.start, span.end) for span in row.spans or []])
            for row in training_rows
        ]
    )


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``spans``, each with ``kind``, ``start`` and ``end`` in code points, and ``certain``.

    All regex matches come first and are flagged ``certain``. Tagger predictions follow, ordered by
    kind and start, excluding those contained in a match. A null or empty text gets an empty array.
    """
    (field,) = frames.arrow_schema(f"spans {_SPANS_TYPE}")

    def detect_spans(texts: pa.Array) -> frames.Columns:
        matches = defaultdict(list)
        predictions = defaultdict(list)
        for row, *span in find_pattern_spans(texts):
            matches[row].append((*span, True))
        matched_intervals = {
            row: arrays.merge_intervals(*np.array([span[1:3] for span in spans]).T)
            for row, spans in matches.items()
        }
        for row, kind, start, end in sorted(tagger.tag(texts)):
            starts, ends = matched_intervals.get(row, ((), ()))
            n_preceding = np.searchsorted(starts, start, side="right")
            if not n_preceding or ends[n_preceding - 1] < end:
                predictions[row].append((kind, start, end, False))
        spans = [matches[row] + predictions[row] for row in range(len(texts))]
        return {"spans": pa.array(spans, field.type)}

    max_batch_bytes = frames.batch_bytes(docs.sparkSession) // 8
    return frames.with_fields(
        docs, detect_spans, [frames.text()], f"spans {_SPANS_TYPE}", max_batch_bytes
    )


def _mask_spans(texts: pa.Array, spans: pa.Array) -> frames.Columns:
    results = []
    for text, row_spans in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        parts, cursor = [], 0
        for span in sorted(
            row_spans or [], key=lambda span: (span["start"], -span["end"])
        ):
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"<{span['kind']}>"]
            cursor = max(cursor, span["end"])
        results.append("".join([*parts, text[cursor:]]))
    return {"masked_text": pa.array(results, pa.string())}


def mask_personal_data(tagged_docs: DataFrame) -> DataFrame:
    """Add ``masked_text``, replacing ``spans`` with ``<kind>``. Overlapping spans are merged."""
    return frames.with_fields(
        tagged_docs, _mask_spans, [frames.text(), "spans"], "masked_text string"
    )
