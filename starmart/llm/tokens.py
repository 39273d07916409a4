"""Encodes whole texts as token ids, using a vocabulary file from the ``tokenizers`` library."""

from functools import lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starmart.llm.arrays import to_list_array, sizes_to_offsets
from starmart.llm.words import WordCache, concat_utf8

_WORDS_PER_ENCODING = 64
_SPACING_PROBE = " It's one  text,\tof 12 words;\r\n\nnot\vone\fword - twelve texts. "


class Encoder:
    """Encodes texts without special tokens, truncation or padding.

    If the tokenizer drops whitespace, a word gets the same ids regardless of context. Each distinct
    word is then encoded once and cached, which is several times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        words = _detach_punctuation(pa.array([_SPACING_PROBE]))[0].as_py().split()
        per_word_ids = np.concatenate([self._encode_text(word) for word in words])
        drops_whitespace = np.array_equal(
            per_word_ids, self._encode_text(_SPACING_PROBE)
        )
        self._memo = WordCache(self._encode_words) if drops_whitespace else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._memo is None:
            ids = [self._encode_text(text) for text in texts.to_pylist()]
            return np.concatenate(ids), np.array([len(token_ids) for token_ids in ids])
        ids, word_counts = self._memo.for_words_of(_detach_punctuation(texts))
        token_offsets = sizes_to_offsets(pc.list_value_length(ids).to_numpy())
        return ids.flatten().to_numpy(), np.diff(
            token_offsets[sizes_to_offsets(word_counts)]
        )

    def _encode_text(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, self._id_type
        )

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Encode words in joined batches to amortise call overhead, then map tokens back to words by offset."""
        word_starts = sizes_to_offsets(np.fromiter(map(len, words), np.int64) + 1)
        ids, token_starts = [], [word_starts[:0]]
        for start in range(0, len(words), _WORDS_PER_ENCODING):
            joined = " ".join(words[start : start + _WORDS_PER_ENCODING])
            encoding = self._tokenizer.encode(joined, add_special_tokens=False)
            ids += encoding.ids
            token_starts.append(
                np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
                + word_starts[start]
            )
        word_idx = (
            np.searchsorted(word_starts, np.concatenate(token_starts), "right") - 1
        )
        return to_list_array(
            np.array(ids, self._id_type), np.bincount(word_idx, minlength=len(words))
        )


def _detach_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a lowercase letter and a comma or full stop, which leaves far fewer distinct words."""
    content, offsets = concat_utf8(texts)
    data = np.frombuffer(content, np.uint8)
    punct_idx = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    punct_idx = punct_idx[
        (data[punct_idx - 1] >= ord("a")) & (data[punct_idx - 1] <= ord("z"))
    ]
    offsets = (offsets + np.searchsorted(punct_idx, offsets)).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.insert(data, punct_idx, ord(" "))),
    ]
    return pa.Array.from_buffers(pa.string(), len(texts), buffers)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the per-process encoder for a tokenizer's JSON definition, so successive tasks reuse its word cache."""
    return Encoder(definition)
