"""Encode texts as token ids with a pretrained tokenizer."""

import os
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from eventfold.errors import SpecError
from eventfold.llm.batches import (
    from_binary,
    offsets,
    concat_ranges,
    split_words,
    to_binary,
)

MAX_CACHE_BYTES = 48 << 20
_TEXTS_PER_CALL = 256
# Gather token ids for this many words at a time, so the working set fits in the CPU cache.
_WORDS_PER_GATHER = 1 << 14
# Latin, Greek and Cyrillic letters, which normalization never composes with each other.
_LETTERS = [letter for letter in map(chr, range(0x500)) if letter.isalpha()]
_PUNCTUATION = ".,;:!?)#$%&*"
_PROBE_TEXT = " Two  words\tit's\n\nÉté ΣΟΦΟΣ 2024. \r" + " ".join(
    f"end{m}{m}s" for m in _PUNCTUATION
)


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file under `TOKENIZER_DIR`."""
    if "TOKENIZER_DIR" not in os.environ:
        raise SpecError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes full texts without the tokenizer's special tokens and appends an EOS id to each.

    If the tokenizer uses an end-of-word suffix, drops whitespace and splits letters from
    punctuation, each distinct word is encoded once and cached, which is several times faster. A
    probe text checks for this behavior; other tokenizers fall back to encoding full texts.
    """

    def __init__(self, tokenizer_path: str, eos_id: int) -> None:
        self._tokenizer = Tokenizer.from_file(str(tokenizer_path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = eos_id
        self.n_ids = max(eos_id, *self._tokenizer.get_vocab().values()) + 1
        self.id_type = "<u2" if self.n_ids <= 2**16 else "<u4"

        self._words = None
        if getattr(self._tokenizer.model, "end_of_word_suffix", None):
            added_tokens = self._tokenizer.get_added_tokens_decoder().values()
            probe = pa.array(
                [" ".join([_PROBE_TEXT, *(token.content for token in added_tokens)])]
            )
            word_cache = _WordCache(self._tokenizer, self.id_type)
            expected_ids, _ = _ids(self._tokenizer, probe, self.id_type)
            if np.array_equal(word_cache.encode(probe)[0], expected_ids):
                self._words = word_cache

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._words:
            ids, lengths = self._words.encode(texts)
        else:
            ids, lengths = _ids(self._tokenizer, texts, self.id_type)
        return np.insert(ids, offsets(lengths)[1:], self._end_id), lengths + 1


class _WordCache:
    """Encodes texts word by word, caching the token ids of recently seen words."""

    def __init__(self, tokenizer: Tokenizer, id_type: str) -> None:
        self._tokenizer = tokenizer
        self._id_type = id_type
        self._model_alone = Tokenizer(tokenizer.model)
        self._model_alone.pre_tokenizer = CharDelimiterSplit(" ")
        self._spellings = _normalized_letters(tokenizer)
        vocabulary = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [i for token, i in vocabulary.items() if token.endswith(suffix)]
        ] = True
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(_separate_punctuation(texts))
        starts, lengths = self._recall(words.distinct)
        cached_ids, starts = self._ids.take(concat_ranges(starts, lengths)), offsets(
            lengths
        )
        chunks = np.split(
            words.codes, range(_WORDS_PER_GATHER, len(words.codes), _WORDS_PER_GATHER)
        )
        ids = [
            cached_ids.take(concat_ranges(starts.take(codes), lengths.take(codes)))
            for codes in chunks
        ]
        bounds = offsets(lengths.take(words.codes))[offsets(words.lengths)]
        return np.concatenate(ids), np.diff(bounds)

    def _forget(self) -> None:
        self._words = pa.chunked_array([], pa.string())
        self._ids, self._bounds = np.zeros(0, self._id_type), np.zeros(1, np.int64)

    def _recall(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct word's cache offset and token count, encoding any cache misses."""
        if (
            self._words.nbytes + self._ids.nbytes + self._bounds.nbytes
            > MAX_CACHE_BYTES
        ):
            self._forget()
        input_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_idx >= 0)
        slots = np.full(len(words), -1)
        slots[input_idx[hits]] = hits

        misses = np.flatnonzero(slots < 0)
        remainders = pc.utf8_ltrim(
            words.take(misses), "".join(map(chr, self._spellings))
        )
        is_alpha = pc.binary_length(remainders).to_numpy() == 0
        alpha = words.take(misses[is_alpha])
        non_alpha = words.take(misses[~is_alpha])
        misses = np.concatenate([misses[is_alpha], misses[~is_alpha]])
        slots[misses] = len(self._words) + np.arange(len(misses))
        ids, lengths = zip(
            self._plain_ids(alpha), _ids(self._tokenizer, non_alpha, self._id_type)
        )
        self._words = pa.chunked_array([*self._words.chunks, alpha, non_alpha])
        self._bounds = np.append(
            self._bounds, len(self._ids) + np.concatenate(lengths).cumsum()
        )
        self._ids = np.concatenate([self._ids, *ids])
        return self._bounds[slots], self._bounds[slots + 1] - self._bounds[slots]

    def _plain_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode joined batches of alphabetic words with the bare model; split at word ends."""
        joined = (
            " ".join(batch)
            for batch in _batch_texts(words.to_numpy(zero_copy_only=False))
        )
        normalized = pa.array(
            [text.translate(self._spellings) for text in joined], pa.string()
        )
        ids, _ = _ids(self._model_alone, normalized, self._id_type, per_call=1)
        return ids, np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)


def _normalized_letters(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each letter that does not split a word to the normalized form the model receives."""
    char_map = {}
    suffixes = ("", tokenizer.model.end_of_word_suffix)
    for letter in _LETTERS if tokenizer.normalizer and tokenizer.pre_tokenizer else []:
        normalized = tokenizer.normalizer.normalize_str(f"a{letter}a")
        (word, _), *rest = tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ids = [
            tokenizer.token_to_id(symbol + suffix)
            for symbol in word
            for suffix in suffixes
        ]
        if (
            not rest
            and len(word) > 2
            and word[0] == word[-1] == "a"
            and None not in ids
        ):
            char_map[ord(letter)] = word[1:-1]
    return char_map


def _batch_texts(texts: pa.Array | np.ndarray, size: int = _TEXTS_PER_CALL) -> list:
    return [texts[start : start + size] for start in range(0, len(texts), size)]


def _ids(
    tokenizer: Tokenizer, texts: pa.Array, id_type: str, per_call: int = _TEXTS_PER_CALL
) -> tuple[np.ndarray, np.ndarray]:
    # Disable tokenizer parallelism by default because each Spark task gets one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    arrays = [
        np.array(encoding.ids, id_type)
        for batch in _batch_texts(texts, per_call)
        for encoding in tokenizer.encode_batch_fast(
            batch.to_pylist(), add_special_tokens=False
        )
    ]
    return np.concatenate([np.zeros(0, id_type), *arrays]), np.array(
        [*map(len, arrays)], np.int64
    )


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between an ASCII letter and a following punctuation mark."""
    is_punct = bytes(chr(byte) in _PUNCTUATION for byte in range(256))
    is_letter = np.array([chr(byte) in ascii_letters for byte in range(256)])
    data, lengths = from_binary(texts, "u1")
    positions = np.flatnonzero(
        np.frombuffer(data[1:].tobytes().translate(is_punct), bool)
    )
    positions = positions[is_letter[data[positions]]] + 1
    n_inserted = np.diff(np.searchsorted(positions, offsets(lengths)))
    return to_binary(np.insert(data, positions, ord(" ")), lengths + n_inserted).view(
        pa.string()
    )
