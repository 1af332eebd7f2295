"""Tests for BPE encoding and decoding against the Hugging Face ``tokenizers`` library."""

import json
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from furlong.llm import bpe
from tests.llm import corpus

EDGE_CASE_FRAGMENTS = [
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "'s",
        "'LL",
        "İ",
        "ΟΔΟΣ",
        "e\u0301",
    ],
    *[" ", "  ", "\n", "\xa0", "\x85", "\x1c", "\u2028", "\u200b"],
    *["aaaaaaa", "....", "12", "the", ","],
    *[" éß", " ς", " \u0345", " ª", " ʰ", " жи"],
]
edge_case_texts = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)
).map("".join)


def get_tokenizer_path(filename: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request) -> tuple[bpe.Vocabulary, Tokenizer]:
    return bpe.Vocabulary(get_tokenizer_path(request.param)), Tokenizer.from_file(
        str(get_tokenizer_path(request.param))
    )


def round_trip(tokenizer: Tokenizer, text: str | None) -> tuple[list[int], str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(edge_case_texts, min_size=1, max_size=5))
def test_encode_and_decode_match_reference_tokenizer(both, texts):
    vocabulary, reference = both
    (ids,) = vocabulary.encode(pa.array(texts, pa.string()))
    actual = list(zip(ids.to_pylist(), vocabulary.decode(ids).to_pylist(), strict=True))
    assert actual == [round_trip(reference, text) for text in texts]


def test_encodes_and_decodes_full_documents(spark, small_batches, both):
    vocabulary, reference = both
    rng = random.Random(10)
    generated = [
        corpus.generate_text(rng, 200, language)
        for language in list(corpus.SYLLABLES) * 5
    ]
    texts = dict(
        enumerate(
            [
                *generated,
                *corpus.EDGE_CASE_TEXTS,
                "a" * 30_001,
                corpus.generate_text(rng, 40_000),
            ]
        )
    )
    decoded = bpe.decode(
        bpe.encode(corpus.documents(spark, texts), vocabulary), vocabulary
    )
    single_pass = bpe.encode(
        corpus.documents(spark, texts), vocabulary, round_trip=True
    )
    expected = {doc_id: round_trip(reference, text) for doc_id, text in texts.items()}
    assert corpus.collect_by_id(decoded, "ids", "decoded") == expected
    assert corpus.collect_by_id(single_pass, "ids", "decoded") == expected


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(both):
    vocabulary, reference = both
    ids = pa.array(
        [None, [], [300, None, -1, 10**6, 400], [127, 64]], pa.list_(pa.int32())
    )
    expected = [
        reference.decode(valid_ids) for valid_ids in ([], [], [300, 400], [127, 64])
    ]
    assert vocabulary.decode(ids).to_pylist() == expected


@pytest.mark.parametrize(
    ("part", "change"),
    [
        ("pre_tokenizer", {"add_prefix_space": True}),
        ("model", {"dropout": 0.1}),
        ("model", {"merges": [["Ġt", "he"], ["Ġ", "t"], ["h", "e"]]}),
    ],
)
def test_rejects_unsupported_tokenizer_config(tmp_path, part, change):
    config = json.loads(
        get_tokenizer_path("byte_bpe_50k.json").read_text(encoding="utf-8")
    )
    config[part] |= change
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError):
        bpe.Vocabulary(tmp_path / "changed.json")
