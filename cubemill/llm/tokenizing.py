"""Encode text to token ids with the ``tokenizers`` library, caching results per distinct word."""

import json
import re
import string
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cubemill.llm.tasks import WordCache

_SPACES = string.whitespace.encode()
_LETTERS = string.ascii_letters.encode()
_NOT_LETTERS = _SPACES + (string.digits + string.punctuation).encode()
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_NON_SPACE_BYTES = bytes(
    byte for byte in range(33, 256) if byte not in _SPACE_LEAD_BYTES
)

# Byte-level tokenizers map printable bytes to themselves and the remaining bytes to consecutive
# code points starting at U+0100.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = {byte: 256 + i for i, byte in enumerate(_UNPRINTABLE_BYTES)}
_ENCODED_SPACE = " ".translate(_BYTE_TO_UNICODE)


def id_type(vocab_size: int) -> str:
    """Return the type code for uint16 if all token ids fit, otherwise for uint32."""
    return "H" if vocab_size <= 2**16 else "I"


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode`` without special tokens, packed into bytes.

    The library spends most of its time tracking offsets and re-encoding repeated words. For plain
    byte-level tokenizers, texts are therefore pre-tokenized into words whose ids are cached. Other
    tokenizers, and texts containing added tokens, fall back to the library for the full text.
    """

    def __init__(self, definition: str, type_code: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._type_code = type_code
        self._merge = self._tokenizer.model.tokenize
        config = json.loads(definition)
        self._is_plain = _is_plain_byte_level(config)
        added_tokens = (re.escape(token["content"]) for token in config["added_tokens"])
        self._added_token = re.compile("|".join(added_tokens) or "(?!)")
        self._known = WordCache(self._encode_word)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids for each text. Texts must not be null."""
        skip_split = np.array(
            [self._must_stay_whole(text) for text in texts.to_pylist()], bool
        )
        words = _pretokenize(texts, skip_split)
        dict_array = words.flatten().dictionary_encode()
        distinct_words = dict_array.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(list(map(self._known.__getitem__, distinct_words)), pa.binary())
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids.take(dict_array.indices)), b""
        )

    def _must_stay_whole(self, text: str) -> bool:
        return not self._is_plain or self._added_token.search(text) is not None

    def _encode_word(self, word: str) -> bytes:
        """Encode a word, skipping pre-tokenization for letters with an optional leading space."""
        if word.removeprefix(" ").isalpha() and not self._must_stay_whole(word):
            ids = [token.id for token in self._merge(_to_byte_level(word))]
        else:
            ids = self._tokenizer.encode_batch_fast([word], add_special_tokens=False)[
                0
            ].ids
        return array(self._type_code, ids).tobytes()


def _pretokenize(texts: pa.Array, skip_split: np.ndarray) -> pa.ListArray:
    """Split texts at boundaries where a byte-level tokenizer always starts a new token.

    Boundaries fall before whitespace followed by a visible character, and after a run of letters.
    Only those detectable from single bytes are used, since missing one just yields a longer word.
    """
    data = b"".join(texts.cast("binary").to_pylist())
    lengths = pc.binary_length(texts).to_numpy()
    text_offsets = np.append(0, np.cumsum(lengths))

    def match_bytes(byte_set: bytes) -> np.ndarray:
        return np.frombuffer(
            data.translate(bytes(byte in byte_set for byte in range(256))), bool
        )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = match_bytes(_SPACES)[:-1] & match_bytes(_NON_SPACE_BYTES)[1:]
    # Ignore matches on a text's last byte, where the lookahead crosses into the next text.
    is_boundary[text_offsets - 1] = False
    is_boundary[1:-1] |= match_bytes(_LETTERS)[:-1] & match_bytes(_NOT_LETTERS)[1:]
    is_boundary[:-1] &= np.repeat(~skip_split, lengths)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(np.searchsorted(word_offsets, text_offsets), words)


def _to_byte_level(word: str) -> str:
    if word.isascii():
        return word.replace(" ", _ENCODED_SPACE)
    return word.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["model"].get("dropout")
    )
