"""The array code that tasks run, against plain Python."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from furlong.llm import arrays
from furlong.llm.texts import Texts, anchored_segments, shingle_sets
from tests.llm import corpus

batches = st.lists(st.none() | st.text("aAb é\n\0\u3000", max_size=40), max_size=6)
no_deadline = settings(deadline=None, database=None)


def batch(texts: list) -> Texts:
    return Texts.of(pa.array(["skipped", *texts], pa.string())[1:])


@no_deadline
@given(batches)
def test_words_are_found_by_code_point(texts):
    starts, ends, offsets = batch(texts).in_code_points(batch(texts).words())
    for text, first, stop in zip(texts, offsets[:-1], offsets[1:], strict=True):
        assert [
            text[starts[at] : ends[at]] for at in range(first, stop)
        ] == corpus.words(text)


@no_deadline
@given(batches, st.integers(1, 5))
def test_fingerprints_of_shingles_overlap_as_the_shingles_do(texts, width):
    found = [
        set(each)
        for each in arrays.to_list_array(*shingle_sets(batch(texts), width)).to_pylist()
    ]
    wanted = [corpus.shingles(text, width) for text in texts]
    overlaps = [[len(a & b) for a in sets for b in sets] for sets in (found, wanted)]
    assert overlaps[0] == overlaps[1]


def test_long_words_that_differ_anywhere_have_different_fingerprints():
    changed = ["a" * at + "b" + "a" * (39 - at) for at in range(40)]
    texts = batch(
        [*changed, *["a" * size for size in range(41)], "a\0", "a" * 8 + "\0"]
    )
    assert len(set(texts.hashes(texts.offsets[:-1], texts.offsets[1:]))) == 83


@no_deadline
@given(
    st.lists(st.text("ab", max_size=60), max_size=5),
    st.integers(1, 9),
    st.integers(0, 8),
)
def test_segments_hold_every_window_once_under_one_key(texts, anchor, extra):
    data, length = "".join(texts), anchor + extra
    keys, (starts, ends, _) = anchored_segments(*batch(texts), length, anchor)
    key_of, seen = {}, []
    for key, start, end in zip(keys, starts, ends, strict=True):
        for at in range(start, end - length + 1):
            assert key_of.setdefault(data[at : at + length], key) == key
            seen.append(data[at : at + length])
    assert seen == [
        text[at:][:length] for text in texts for at in range(len(text) - length + 1)
    ]


def test_touching_spans_merge_within_a_text_only():
    spans = [[(2, 4), (0, 1), (1, 2)], None, [(0, 1), (2, 3)]]
    texts = batch(["abcd", "", "wxyz"])
    runs = texts.covered(
        pa.array(spans, pa.list_(pa.struct({"start": "int32", "end": "int32"})))
    )
    assert np.diff(runs.offsets).tolist() == [1, 0, 2]
    assert texts.without(runs).to_arrow().to_pylist() == [b"", b"", b"xz"]


@pytest.mark.parametrize("top", [5, 2**40])
def test_a_stable_order_does_not_depend_on_whether_its_keys_fit_in_a_word(top):
    first, second = np.random.default_rng(3).choice([0, 1, top], (2, 500))
    assert (
        arrays.stable_argsort(first, second).tolist()
        == np.lexsort((second, first)).tolist()
    )
