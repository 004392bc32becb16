"""Turning columns of text into token ids with a file of the tokenizers library."""

from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tidemart.llm.batches import gather_and_concat_lists, list_array, offsets

REMEMBERED_WORDS = 1_000_000
WORDS_PER_CALL = 500

_ID_LISTS = pa.list_(pa.int32())
# Printable Latin-1 characters, which keep their size in bytes when they are composed or put in lower case.
_LATIN1_WORD_PATTERN = "^[!-~¡-ÿ]*$"


@dataclass(frozen=True)
class Encoder:
    """A tokenizer that travels with the tasks. It adds no special tokens, and neither pads nor truncates.

    `by_word` gives the same ids several times faster if the tokenizer cuts at white space and drops it.
    """

    definition: str
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str, by_word: bool = False) -> "Encoder":
        return cls(Path(path).read_text("utf-8"), by_word)

    @property
    def greatest_id(self) -> int:
        return max(_load_tokenizer(self.definition).get_vocab().values())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each of a column of UTF-8 texts."""
        strings = [text.decode(errors="replace") for text in texts.to_pylist()]
        if not self.by_word:
            return pa.array(
                [
                    _encode_text(_load_tokenizer(self.definition), text)
                    for text in strings
                ],
                _ID_LISTS,
            )
        split = pc.ascii_split_whitespace(pa.array(strings, pa.string()))
        words = split.flatten().dictionary_encode()
        return gather_and_concat_lists(
            _get_word_cache(self.definition).ids_of(words.dictionary),
            words.indices,
            split.offsets.to_numpy(),
        )


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


class _WordCache:
    """The ids of the first words that a worker has met. Words that it has no room for are encoded each time."""

    def __init__(self, definition: str):
        self.tokenizer = _load_tokenizer(definition)
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], _ID_LISTS)
        vocabulary = self.tokenizer.get_vocab()
        word_end = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.token_sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.token_sizes[list(vocabulary.values())] = [
            len(token.removesuffix(word_end or "")) for token in vocabulary
        ]

    def ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        asked_at = pc.index_in(self.words, distinct_words)
        places = [asked_at.drop_null().to_numpy()]
        ids = [self.ids.filter(asked_at.is_valid())]
        unknown = np.delete(np.arange(len(distinct_words)), places[0])
        plain = pc.match_substring_regex(
            distinct_words.take(unknown), _LATIN1_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        for group, encode in (
            (unknown[plain], self._encode_plain),
            (unknown[~plain], self._encode),
        ):
            for start in range(0, len(group), WORDS_PER_CALL):
                places.append(group[start : start + WORDS_PER_CALL])
                ids.append(encode(distinct_words.take(places[-1])))

        if len(self.words) < REMEMBERED_WORDS:
            self.words = pa.concat_arrays(
                [self.words, *map(distinct_words.take, places[1:])]
            )
            self.ids = pa.concat_arrays([self.ids, *ids[1:]])
        return pa.concat_arrays(ids).take(
            np.argsort(np.concatenate(places), kind="stable")
        )

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Encode the words as one text, at half the cost, if the sizes of the tokens show where each word ends."""
        ids = np.array(
            _encode_text(self.tokenizer, " ".join(words.to_pylist())), np.int32
        )
        token_starts = offsets(self.token_sizes[ids])
        word_starts = offsets(pc.binary_length(words).to_numpy())
        bounds = np.searchsorted(token_starts, word_starts)
        if bounds[-1] == len(ids) and np.array_equal(token_starts[bounds], word_starts):
            return list_array(ids, bounds)
        return self._encode(words)

    def _encode(self, words: pa.Array) -> pa.ListArray:
        encoded = self.tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(words))
        return list_array(np.array(encoded.ids, np.int32), offsets(counts))


_get_word_cache = lru_cache(maxsize=1)(_WordCache)
