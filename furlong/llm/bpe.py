"""Byte-pair encoding (BPE) using an inverted index of symbol pairs, and the matching decoder.

Each task concatenates the distinct words in a batch and indexes the positions of every mergeable
pair. It then processes the merge ranks present in ascending order, merging all occurrences of a
rank at once and adding the resulting pairs to the index. No shuffle is required.

Vocabularies are byte-level BPE files in the ``tokenizers`` format. That library is used only to
normalise and pre-tokenise the distinct words, because the output depends on its Unicode tables.
"""

import heapq
import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from furlong.llm import arrays, frames
from furlong.llm.frames import SLICE_BYTES, slice_by_bytes
from furlong.llm.texts import Texts

_REMOVED = -1

# A special token is stored as a word: this sentinel byte (never valid in UTF-8), then its id.
_SPECIAL = 0xFF

# The Latin, Greek and Cyrillic letters lie below this code point.
_ALPHABETS_END = 0x530

# Unicode whitespace characters outside the ASCII range.
_NON_ASCII_WHITESPACE = [
    char for char in map(chr, range(0x80, 0x3001)) if char.isspace()
]

# Pre-tokenising this text must give the same result whether it is processed whole or in chunks.
_PROBE_TEXT = "It's  a test:\n\n\t12 345,6\xa0 x-y (z).\r\n Über \xa0 straßenbahnhaltestellenschild !\n"


def byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise a code point above U+00FF."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


_CHAR_TO_BYTE = {ord(char): byte for byte, char in enumerate(byte_alphabet())}


def _as_bytes(token: str) -> bytes:
    return token.translate(_CHAR_TO_BYTE).encode("latin-1")


def _split_into_chunks(texts: Texts) -> tuple[Texts, np.ndarray]:
    """Split texts before each whitespace run, returning the chunks and their offsets per text."""
    is_space = texts.is_space()
    splits = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    multibyte = np.flatnonzero(texts.data[splits - 1] >= 0x80)
    suffixes = (
        texts.data[splits[multibyte] - 2].astype(int) << 8
        | texts.data[splits[multibyte] - 1]
    )
    in_run = np.isin(
        suffixes, [int.from_bytes(char.encode()[-2:]) for char in _NON_ASCII_WHITESPACE]
    )
    is_start = np.zeros(len(texts.data) + 1, bool)
    is_start[splits], is_start[splits[multibyte[in_run]]], is_start[texts.offsets] = (
        True,
        False,
        True,
    )
    bounds = np.flatnonzero(is_start)
    return Texts(texts.data, bounds), np.searchsorted(bounds, texts.offsets)


class Vocabulary:
    """BPE tokens and merge rules loaded from a file. Rejects configs it cannot apply exactly."""

    def __init__(self, path: str | Path) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        decoder = (config["decoder"] or {}).get("type")
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
        if (
            model["type"] != "BPE"
            or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
            or decoder not in (None, "ByteLevel")
            or any(model.get(option) for option in unsupported_options)
            or any(token[flag] for token in added_tokens for flag in unsupported_flags)
            or any(re.search(r"\s", token["content"]) for token in added_tokens)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        self._special = {token["content"]: token["id"] for token in added_tokens}
        splitter_config = config | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        self._splitting = json.dumps(splitter_config)
        self._read_alphabet(model)
        self._read_merges(model)
        self._read_spellings(model["vocab"], as_bytes=decoder == "ByteLevel")
        self._read_plain_words()
        pieces, _ = self._pieces(
            _split_into_chunks(Texts.of(pa.array([_PROBE_TEXT])))[0].to_arrow()
        )
        if pieces.to_pylist() != self._splitter()(_PROBE_TEXT):
            raise ValueError(f"{path} does not split texts into words at white space")

    def _read_plain_words(self) -> None:
        """Detect which lowercase letters the splitter preserves and if it keeps a leading space.

        Most chunks are a space followed by such letters, so a fast path can skip the splitter.
        """
        split = self._splitter()
        self._space = b" " if split(" a") == [b" a"] else b""
        lowercase = filter(str.islower, map(chr, range(_ALPHABETS_END)))
        preserved = [
            char
            for char in lowercase
            if split(f" a{char}") == [self._space + f"a{char}".encode()]
        ]
        self._plain_word = f"^ [{''.join(preserved)}]+$" if preserved else "^$"

    def _read_alphabet(self, model: dict) -> None:
        """Load the token id of each byte, in both its word-internal and word-final form."""
        suffixes = "", model.get("end_of_word_suffix") or ""
        ids = [
            [model["vocab"][char + suffix] for char in byte_alphabet()]
            for suffix in suffixes
        ]
        self._alphabet = np.array(ids, np.int32)

    def _read_merges(self, model: dict) -> None:
        vocab = model["vocab"]
        pairs = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._rules = np.array(rules, np.int64).reshape(-1, 3)
        left, right, merged = self._rules.T
        self._ranks = pd.Index(left << 32 | right)
        token_ranks = np.full(max(vocab.values()) + 1, -1)
        ranks = np.arange(len(rules))
        np.maximum.at(token_ranks, merged, ranks)
        if (
            not self._ranks.is_unique
            or (np.maximum(token_ranks[left], token_ranks[right]) >= ranks).any()
        ):
            raise ValueError(
                "every merge must be listed once, after the merges of its parts"
            )

    def _read_spellings(self, vocab: dict[str, int], as_bytes: bool) -> None:
        id_to_bytes = {
            token_id: _as_bytes(token) if as_bytes else token.encode()
            for token, token_id in vocab.items()
            if token not in self._special
        } | {token_id: token.encode() for token, token_id in self._special.items()}
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )
        self._separator = b"" if as_bytes else b" "

    def _splitter(self) -> Callable[[str], list[bytes]]:
        """Build a function that splits text into normalised words and special tokens."""
        tokenizer = Tokenizer.from_str(self._splitting)
        normalise = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        pre_tokenise = tokenizer.pre_tokenizer.pre_tokenize_str
        longest_first = sorted(self._special, key=len, reverse=True)
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        def split(text: str) -> list[bytes]:
            if not special_pattern.search(text):
                return [_as_bytes(word) for word, _ in pre_tokenise(normalise(text))]
            if text in self._special:
                return [b"%c%d" % (_SPECIAL, self._special[text])]
            return [
                piece
                for part in special_pattern.split(text)
                if part
                for piece in split(part)
            ]

        return split

    def _merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merge rules and return token ids and offsets. Words must be non-empty."""
        sentinel = len(symbols)
        symbols = np.append(symbols, np.int32(_REMOVED))
        next_pos = np.arange(1, sentinel + 2, dtype=np.int32)
        prev_pos = next_pos - 2
        next_pos[offsets[1:] - 1] = prev_pos[offsets[:-1]] = next_pos[sentinel] = (
            sentinel
        )
        occurrences: dict[int, list[np.ndarray]] = defaultdict(list)
        rank_heap: list[int] = []

        def index_pairs(positions: np.ndarray) -> None:
            pairs = (
                symbols[positions].astype(np.int64) << 32 | symbols[next_pos[positions]]
            )
            ranks = self._ranks.get_indexer(pairs)
            packed = np.sort((ranks << 32 | positions)[ranks >= 0])
            ranks = packed >> 32
            positions = packed.astype(np.int32)
            starts = np.flatnonzero(arrays.changes(ranks)).tolist()
            for rank, start, end in zip(
                ranks[starts].tolist(), starts, [*starts[1:], None]
            ):
                if rank not in occurrences:
                    heapq.heappush(rank_heap, rank)
                occurrences[rank].append(positions[start:end])

        for start in range(0, sentinel, SLICE_BYTES):
            index_pairs(np.arange(start, min(start + SLICE_BYTES, sentinel)))
        while rank_heap:
            rank = heapq.heappop(rank_heap)
            left, right, merged = self._rules[rank].tolist()
            left_pos = np.concatenate(occurrences.pop(rank), dtype=np.int64)
            left_pos = left_pos[
                (symbols[left_pos] == left) & (symbols[next_pos[left_pos]] == right)
            ]
            if not len(left_pos):
                continue
            if left == right:
                # Pairs overlap in a run of identical symbols, so merge every other pair.
                left_pos = np.unique(left_pos)
                is_run_start = np.append(True, next_pos[left_pos[:-1]] != left_pos[1:])
                left_pos = left_pos[
                    (np.arange(len(left_pos)) - arrays.run_start_indices(is_run_start))
                    % 2
                    == 0
                ]
            right_pos = next_pos[left_pos]
            successors = next_pos[right_pos]
            symbols[left_pos], symbols[right_pos] = merged, _REMOVED
            next_pos[left_pos], prev_pos[successors] = successors, left_pos
            index_pairs(np.concatenate([prev_pos[left_pos], left_pos]))
        remaining = np.flatnonzero(symbols != _REMOVED)
        return symbols[remaining], np.searchsorted(remaining, offsets)

    def _pieces(self, chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenise chunks, returning the words and their offsets per chunk."""
        is_plain = arrays.numbers(
            pc.match_substring_regex(chunks.cast(pa.string()), self._plain_word)
        )
        words = pc.binary_replace_slice(chunks.filter(is_plain), 0, 1, self._space)
        split = self._splitter()
        split_pieces = [
            split(chunk.decode()) for chunk in chunks.filter(~is_plain).to_pylist()
        ]
        plain_pieces = arrays.to_list_array(words, np.arange(len(words) + 1))
        all_pieces = pa.concat_arrays(
            [plain_pieces, pa.array(split_pieces, plain_pieces.type)]
        )
        order = (
            np.where(is_plain, is_plain.cumsum(), len(words) + (~is_plain).cumsum()) - 1
        )
        return arrays.flat(all_pieces.take(order))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word as token ids, treating special tokens as single-symbol words."""
        texts = Texts.of(words)
        starts = texts.offsets[:-1]
        is_special = texts.data[texts.offsets[:-1]] == _SPECIAL
        data, offsets = texts.cut(
            starts, np.where(is_special, starts + 1, texts.offsets[1:])
        )
        symbols = self._alphabet[0, data]
        last_pos = offsets[1:] - 1
        symbols[last_pos] = self._alphabet[1, data[last_pos]]
        symbols[last_pos[is_special]] = [
            int(word[1:]) for word in words.filter(is_special).to_pylist()
        ]
        return arrays.to_list_array(*self._merge(symbols, offsets))

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield batches of token id lists, one list per text. No special tokens are added."""
        chunks, offsets = _split_into_chunks(Texts.of(texts))
        chunks, chunk_indices = chunks.distinct()
        pieces, piece_offsets = self._pieces(chunks)
        words, word_indices = Texts.of(pieces).distinct()
        ids_by_chunk = _concat_parts(
            self._encode_words(words), word_indices, piece_offsets
        )
        for batch in slice_by_bytes(
            arrays.to_list_array(chunk_indices, offsets), texts, SLICE_BYTES
        ):
            yield _concat_parts(ids_by_chunk, *arrays.flat(batch))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode id lists to text, skipping null and unknown ids. A null list gives empty text."""
        values, offsets = arrays.flat(ids)
        flat_ids = values.fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self._spellings))
        tokens = self._spellings.take(pa.array(flat_ids, mask=is_unknown))
        if tokens.null_count:
            offsets = arrays.lengths_to_offsets(arrays.numbers(tokens.is_valid()))[
                offsets
            ]
            tokens = tokens.drop_null()
        texts = pc.binary_join(arrays.to_list_array(tokens, offsets), self._separator)
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def _concat_parts(
    parts: pa.Array, indices: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.Array:
    """Gather ``parts`` at ``indices`` and concatenate them within each ``offsets`` segment."""
    selected = parts.take(indices)
    return arrays.to_list_array(selected.values, selected.offsets.to_numpy()[offsets])


def encode(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenise documents, adding ``ids`` and ``n_tokens``. Null or empty text has no tokens.

    With ``round_trip``, also add the ``decoded`` column (see ``decode``) in the same pass.
    """

    def encode_batch(texts: pa.Array) -> Iterator[frames.Columns]:
        for ids in vocabulary.encode(texts):
            decoded = vocabulary.decode(ids) if round_trip else None
            yield {"ids": ids, "n_tokens": ids.value_lengths(), "decoded": decoded}

    schema = "ids array<int>, n_tokens long" + (
        ", decoded string" if round_trip else ""
    )
    max_bytes = frames.batch_bytes(docs.sparkSession)
    return frames.with_fields(docs, encode_batch, [frames.text()], schema, max_bytes)


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a new ``decoded`` column, keeping special tokens.

    If the vocabulary has no decoder, the raw tokens are joined with spaces. Null lists decode to
    empty text, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_batch(ids: pa.Array) -> frames.Columns:
        return {"decoded": vocabulary.decode(ids)}

    return frames.with_fields(
        rows, decode_batch, [F.col("ids").cast("array<int>")], "decoded string"
    )
