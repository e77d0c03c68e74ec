"""Word-by-word encoding with a byte-level BPE tokenizer from the `tokenizers` library.

These tokenizers never merge across the start of a whitespace run or across a letter-to-punctuation boundary.
Encoding segments split only at those boundaries therefore yields the same token ids as encoding the full text.
"""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from peerlift.llm.batches import (
    bounded_slices,
    byte_lengths,
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    concat_list_groups,
)

# Bytes that map to their own code point in a byte-level vocabulary. The rest map to code points from 256 upward.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]

BYTES_PER_CALL = 1 << 13
CACHED_WORDS = 1_000_000
CACHED_BYTES = 32 << 20


class ByteBpe:
    """Word encoder that also exposes the bytes of each token id as `pieces`."""

    def __init__(self, path: str) -> None:
        """Load a tokenizer file with truncation and padding disabled. Raise ValueError if it is unsupported."""
        config_json = Path(path).read_text(encoding="utf-8")
        _require_plain_byte_level(json.loads(config_json))
        self.tokenizer = Tokenizer.from_str(config_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pieces = _pieces(self.tokenizer)
        self.piece_lengths = byte_lengths(self.pieces)

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. Pieces cover a word's bytes exactly, so their lengths give word boundaries."""
        lengths = byte_lengths(words)
        id_chunks = [np.empty(0, np.int32)]
        for chunk in bounded_slices(lengths, BYTES_PER_CALL):
            word_list = words[chunk].to_numpy(zero_copy_only=False).tolist()
            (encoded,) = self.tokenizer.encode_batch_fast(
                [word_list], is_pretokenized=True, add_special_tokens=False
            )
            id_chunks.append(np.array(encoded.ids, np.int32))
        ids = np.concatenate(id_chunks)
        offsets = np.searchsorted(
            lengths_to_offsets(self.piece_lengths[ids]), lengths_to_offsets(lengths)
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


class CachingEncoder:
    """Text encoder that caches token ids per word and calls the tokenizer only on cache misses."""

    def __init__(self, bpe: ByteBpe) -> None:
        self.bpe = bpe
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.int32()))
        self.uses = np.empty(0, np.int64)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, treating null as empty."""
        data, text_offsets = flatten_bytes(texts)
        word_offsets = _word_offsets(data, text_offsets)
        n_cached = len(self.words)
        dict_encoded = pa.concat_arrays(
            [self.words, unflatten_bytes(data, word_offsets).view(pa.string())]
        ).dictionary_encode()
        indices = dict_encoded.indices[n_cached:]

        self.words = dict_encoded.dictionary
        self.ids = pa.concat_arrays(
            [self.ids, self.bpe.encode_words(self.words[n_cached:])]
        )
        self.uses = np.pad(self.uses, (0, len(self.words) - n_cached)) + np.bincount(
            indices, minlength=len(self.words)
        )
        encoded = concat_list_groups(
            self.ids.take(indices), np.searchsorted(word_offsets, text_offsets)
        )
        while len(self.words) > CACHED_WORDS or self.words.nbytes > CACHED_BYTES:
            self._forget_rare_words()
        return encoded

    def _forget_rare_words(self) -> None:
        retained = np.sort(
            np.argsort(-self.uses, kind="stable")[: len(self.words) * 3 // 4]
        )
        self.words, self.ids, self.uses = (
            self.words.take(retained),
            self.ids.take(retained),
            self.uses[retained],
        )


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: text boundaries, and each space or newline that follows a non-whitespace character."""
    spaces = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    prev_bytes = data[spaces - 1]
    maybe_multibyte_space = (prev_bytes >= 0x80) & np.isin(
        data[spaces - 2], WIDE_SPACE_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[(prev_bytes > ord(" ")) & ~maybe_multibyte_space]] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _byte_alphabet() -> dict[str, int]:
    non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    return {chr(byte): byte for byte in PRINTABLE_BYTES} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def _pieces(tokenizer: Tokenizer) -> pa.Array:
    alphabet = _byte_alphabet()
    pieces = {
        token_id: token.content.encode()
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items():
        if token_id not in pieces:
            pieces[token_id] = bytes(alphabet[char] for char in token)
    return pa.array(
        [pieces.get(token_id, b"") for token_id in range(max(pieces) + 1)], pa.binary()
    )


def _require_plain_byte_level(config: dict) -> None:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    is_supported = (
        model.get("type") == "BPE"
        and not any(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and _byte_alphabet().keys() <= model["vocab"].keys()
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(
            re.fullmatch(r"<\S+>", token["content"])
            and not token["rstrip"]
            and not token["single_word"]
            for token in config.get("added_tokens", [])
        )
    )
    if not is_supported:
        raise ValueError(
            "Only a byte-level BPE tokenizer without a normalizer can be applied word by word"
        )
