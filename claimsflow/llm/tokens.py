"""Turning texts into token ids with a vocabulary of the ``tokenizers`` library."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from claimsflow.llm.batches import iter_values

_REMEMBERED_BYTES = 40 << 20
_WORDS_PER_CALL = 500
# A word to put between others, so that the ids of one long text can be told apart again.
_SEPARATOR = "~"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's definition, which travels with the tasks, and the id that ends a document.

    Set ``by_word`` only if the tokenizer drops ASCII white space and no token spans it. Each
    distinct word is then encoded once, which gives the same ids several times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, by_word: bool = False
    ) -> "Vocabulary":
        """Read a ``tokenizer.json``. Only the machine that starts the job needs the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)

    def id_type(self) -> np.dtype:
        """The narrowest little-endian type that holds every id."""
        parsed = json.loads(self.definition)
        listed = parsed["model"]["vocab"]
        ids = listed.values() if isinstance(listed, dict) else range(len(listed))
        highest = max(
            self.end_id, max(ids), *(token["id"] for token in parsed["added_tokens"])
        )
        return np.dtype("<u2" if highest < 2**16 else "<u4")


class Encoder:
    """A tokenizer, with the words that it has met. Ids are packed as ``id_type``."""

    def __init__(self, vocabulary: Vocabulary):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = vocabulary.id_type()
        self._end = np.array(vocabulary.end_id, self.id_type).tobytes()
        self._by_word = vocabulary.by_word
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        """The packed ids of each whole text, followed by the end id and no other special token."""
        if not self._by_word:
            return [
                self._ids(text).tobytes() + self._end for text in iter_values(texts)
            ]
        split = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = split.values.dictionary_encode()
        parts = self._look_up(words.dictionary).take(words.indices)
        joined = pc.binary_join(pa.ListArray.from_arrays(split.offsets, parts), b"")
        return [packed + self._end for packed in iter_values(joined)]

    def _look_up(self, distinct: pa.StringArray) -> pa.BinaryArray:
        """The packed ids of each word. The first words met are remembered, as they are frequent."""
        wanted = pc.index_in(self._words, distinct)
        known = np.flatnonzero(wanted.is_valid())
        slots = np.full(len(distinct), -1)
        slots[wanted.drop_null().to_numpy()] = known
        new = distinct.filter(slots < 0)
        slots[slots < 0] = np.arange(len(new)) + len(self._words)
        calls = range(0, len(new), _WORDS_PER_CALL)
        learned = (self._encode_words(new.slice(at, _WORDS_PER_CALL)) for at in calls)
        word_ids = pa.concat_arrays([self._word_ids, *learned])
        if self._words.nbytes + word_ids.nbytes < _REMEMBERED_BYTES:
            self._words, self._word_ids = pa.concat_arrays([self._words, new]), word_ids
        return word_ids.take(slots)

    def _encode_words(self, words: pa.StringArray) -> pa.BinaryArray:
        """One call for all words, or one each if they can't be told apart by their fences."""
        words = words.to_numpy(zero_copy_only=False)
        ids = self._ids(f" {_SEPARATOR} ".join(words))
        fence = self._ids(_SEPARATOR)
        fences = np.flatnonzero(np.isin(ids, fence))
        if len(fence) != 1 or len(fences) != len(words) - 1:
            return pa.array([self._ids(word).tobytes() for word in words], pa.binary())
        bounds = np.concatenate([[-1], fences, [len(ids)]]) - np.arange(-1, len(words))
        offsets = (bounds * self.id_type.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.delete(ids, fences))]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, self.id_type)
