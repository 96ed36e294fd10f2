"""Batch tokenization using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from tillroll.llm.batches import lengths_to_offsets, release_memory, split_words

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_WORDS_PER_CALL = 256
_WORDS_PER_COPY = 1 << 16
_TEXTS_PER_CALL = 16
_KNOWN_BYTES = 16 << 20
# Letters whose normalisation is context-independent and yields only letters. Others, such as a
# dotted capital I, may end in a combining mark, which forms one word with the punctuation after it.
_SAFE_LETTER_PATTERN = "[a-zß-öø-ÿα-ωа-я]"


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer that is shipped to executors, and its end-of-document token id.

    Set ``word_based`` for a tokenizer that lowercases, drops whitespace, splits letters from
    punctuation and uses an end-of-word suffix. Each task then encodes only words missing from its
    cache, which produces the same ids several times faster.
    """

    definition: str
    end_id: int
    word_based: bool = False

    @classmethod
    def load(
        cls, name: str, end_id: int, folder: str | None = None, word_based: bool = False
    ) -> Vocabulary:
        """Load the tokenizer file ``name`` from ``folder``, which defaults to $TOKENIZER_DIR."""
        path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
        with open(path, encoding="utf-8") as file:
            return cls(file.read(), end_id, word_based)


class Encoder:
    """A tokenizer built from a ``Vocabulary`` for use within a Spark task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.vocabulary = vocabulary
        self.tokenizer = Tokenizer.from_str(vocabulary.definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if vocabulary.word_based:
            self._prepare_for_words()

    def _prepare_for_words(self) -> None:
        tokenizer = self.tokenizer
        vocab = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[[vocab[token] for token in vocab if token.endswith(suffix)]] = (
            True
        )
        self._known, self._known_ids = pa.array([], pa.string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

        # Normalising and pre-tokenizing take half the runtime, so precompute them per safe letter.
        self._merger = Tokenizer(tokenizer.model)
        self._merger.pre_tokenizer = WhitespaceSplit()
        self._spellings = {ord(" "): " "}
        for letter in re.findall(_SAFE_LETTER_PATTERN, "".join(map(chr, range(0x500)))):
            pieces = tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(letter)
            )
            self._spellings[ord(letter)] = "".join(piece for piece, _ in pieces)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids, with ``end_id`` after each text, and the per-text offsets."""
        if self.vocabulary.word_based:
            return self._encode_by_word(texts)
        id_lists = self._encode_texts(texts.fill_null(""))
        offsets = id_lists.offsets.to_numpy()
        ids = np.insert(
            id_lists.flatten().to_numpy(), offsets[1:], self.vocabulary.end_id
        )
        return ids.astype("<u4", copy=False), offsets + np.arange(len(offsets))

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts from their distinct words, treating ``end_id`` as an extra word.

        Ids are copied in batches to avoid holding a second full copy in memory.
        """
        words, word_offsets = split_words(texts)
        release_memory()
        id_lists = self._encode_words(words.dictionary)
        indices = np.insert(words.indices.to_numpy(), word_offsets[1:], len(id_lists))
        id_lists = pa.concat_arrays(
            [id_lists, pa.array([[self.vocabulary.end_id]], id_lists.type)]
        )
        release_memory()

        text_starts = word_offsets[:-1] + np.arange(len(texts))
        lengths = id_lists.value_lengths().to_numpy()
        offsets = lengths_to_offsets(
            np.add.reduceat(lengths[indices], text_starts, dtype=lengths.dtype)
        )
        ids = np.empty(offsets[-1], "<u4")
        write_offset = 0
        for start in range(0, len(indices), _WORDS_PER_COPY):
            batch = (
                id_lists.take(indices[start : start + _WORDS_PER_COPY])
                .flatten()
                .to_numpy()
            )
            ids[write_offset : write_offset + len(batch)] = batch
            write_offset += len(batch)
        return ids, offsets

    def _encode_texts(self, texts: pa.Array) -> pa.ListArray:
        chunks = []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts.slice(start, _TEXTS_PER_CALL).to_pylist()
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(chunks)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words via deduplicated parts, so 'Word', 'word' and 'word,' share one lookup."""
        lowercased = pc.ascii_lower(words)
        is_safe = _is_known_letters_only(pc.ascii_rtrim(lowercased, string.punctuation))
        punct_separated = pc.replace_substring_regex(lowercased, "[[:punct:]]+", r" \0")
        parts, offsets = split_words(pc.if_else(is_safe, punct_separated, words))
        id_lists = self._look_up(parts.dictionary.cast(pa.string())).take(parts.indices)
        return pa.ListArray.from_arrays(id_lists.offsets.take(offsets), id_lists.values)

    def _look_up(self, parts: pa.Array) -> pa.ListArray:
        """Return token ids for distinct word parts, encoding any cache misses.

        The cache is size-limited and never evicts, as the first parts seen include the common ones.
        """
        indices = pc.index_in(parts, self._known).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(indices < 0)
        is_safe = _is_known_letters_only(parts.take(misses)).to_numpy(
            zero_copy_only=False
        )
        safe_rows = misses[is_safe]
        fallback_rows = misses[~is_safe]
        chunks = [self._known_ids]
        for rows, encode in (
            (safe_rows, self._encode_letters),
            (fallback_rows, self._encode_any),
        ):
            uncached_parts = parts.take(rows)
            for start in range(0, len(uncached_parts), _WORDS_PER_CALL):
                batch = uncached_parts.slice(start, _WORDS_PER_CALL)
                chunks.append(encode(batch.to_numpy(zero_copy_only=False).tolist()))

        new_rows = np.concatenate([safe_rows, fallback_rows])
        indices[new_rows] = len(self._known) + np.arange(len(new_rows))
        keys = pa.concat_arrays([self._known, parts.take(new_rows)])
        ids = pa.concat_arrays(chunks)
        if keys.nbytes + ids.nbytes <= _KNOWN_BYTES:
            self._known, self._known_ids = keys, ids
        return ids.take(indices)

    def _encode_letters(self, words: list[str]) -> pa.ListArray:
        """Encode safe-letter words as a single text, then split the ids at end-of-word tokens."""
        text = " ".join(words).translate(self._spellings)
        (encoding,) = self._merger.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(encoding.ids, np.uint32)
        end_offsets = np.flatnonzero(self._ends_word[ids]) + 1
        if len(end_offsets) != len(words):
            return self._encode_any(words)
        return pa.ListArray.from_arrays(np.append(0, end_offsets), ids)

    def _encode_any(self, words: list[str]) -> pa.ListArray:
        encoding = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts), np.array(encoding.ids, np.uint32)
        )


def _is_known_letters_only(words: pa.Array) -> pa.Array:
    return pc.match_substring_regex(words, f"^{_SAFE_LETTER_PATTERN}+$")
