"""Token ids of whole texts, with each distinct word encoded once per worker.

The tokenizer's split pattern never joins a character to the white space that follows it,
so a text whose words stand between single spaces or line feeds has exactly the ids of its
words, each taken with the white space before it. Texts with other runs of white space are
encoded whole. Nor does it join letters to the punctuation after them: a word of letters that
ends in punctuation has the ids of its stem, then those of its ending.
"""

from __future__ import annotations

import os
import string
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewscope.llm.text import ragged, vocabulary_of

# Words a worker remembers before it starts anew; memory only, never the result.
MEMORY_WORDS = 1_000_000
LETTERS = string.ascii_letters + "".join(c for c in map(chr, range(0xC0, 0x100)) if c.isalpha())


class TextEncoder:
    """Encodes slices of texts with a byte-level BPE file of the tokenizers library."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocab = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocab.values()) + 1, bool)  # ids whose text begins with a space or line feed
        self.opens[[i for token, i in vocab.items() if token[0] in "ĠĊ"]] = True
        self._forget()

    def _forget(self) -> None:
        self.slot = {"": 0}  # the first slot has no ids; an ending is kept with a space before it, which no word has
        self.flat = np.zeros(1 << 16, np.uint32)
        self.used = 0
        self.start = np.zeros(1 << 14, np.int64)
        self.count = np.zeros(1 << 14, np.int32)

    def _whole(self, text: str) -> np.ndarray:
        (found,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)  # without offsets, which nothing reads
        return np.array(found.ids, np.uint32)

    def _learn(self, words: list[str]) -> None:
        for k in range(0, len(words), 2000):
            part = words[k : k + 2000]
            ids = self._whole((" " + " ".join(part)).replace(" \n", "\n"))
            cuts = np.flatnonzero(self.opens[ids])
            if len(cuts) == len(part):
                self._keep(part, ids, cuts)
            else:
                self._learn_each(part, [w if w[:1] == "\n" else " " + w for w in part])

    def _learn_each(self, names: list[str], units: list[str]) -> None:
        each = [e.ids for e in self.tokenizer.encode_batch(units, add_special_tokens=False)]
        self._keep(names, np.array([i for e in each for i in e], np.uint32), np.cumsum([0, *map(len, each)])[:-1])

    def _keep(self, names: list[str], ids: np.ndarray, cuts: np.ndarray) -> None:
        first = len(self.slot)
        self.slot.update(zip(names, range(first, first + len(names))))
        while len(self.slot) > len(self.start):
            self.start, self.count = np.resize(self.start, 2 * len(self.start)), np.resize(self.count, 2 * len(self.count))
        while self.used + len(ids) > len(self.flat):
            self.flat = np.resize(self.flat, 2 * len(self.flat))
        self.flat[self.used : self.used + len(ids)] = ids
        self.start[first : first + len(names)] = cuts + self.used
        self.count[first : first + len(names)] = np.diff(np.append(cuts, len(ids)))
        self.used += len(ids)

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids of distinct words one after another, number of ids of each, whether only its whole text settles it)."""
        if len(self.slot) > MEMORY_WORDS:
            self._forget()
        stem, ending = pc.utf8_rtrim(words, string.punctuation), pc.utf8_ltrim(words, LETTERS)
        sizes = [pc.binary_length(x).to_numpy(zero_copy_only=False) for x in (stem, ending, words)]
        split = pa.array((sizes[0] > 0) & (sizes[1] > 0) & (sizes[0] + sizes[1] == sizes[2]))
        stems = pc.if_else(split, stem, words).dictionary_encode()
        endings = pc.if_else(split, ending, pa.scalar("", ending.type)).dictionary_encode()

        bare = pc.replace_substring_regex(stems.dictionary, r"\A\n", "")
        odd = pc.or_(pc.equal(bare, ""), pc.not_equal(bare, pc.utf8_trim_whitespace(bare))).to_numpy(zero_copy_only=False)
        names = stems.dictionary.to_numpy(zero_copy_only=False).tolist()
        slots = np.fromiter(map(self.slot.get, names, repeat(-1)), np.int64, len(names))
        new = np.flatnonzero((slots < 0) & ~odd)
        slots[new] = len(self.slot) + np.arange(len(new))
        slots[odd] = 0
        self._learn([names[k] for k in new.tolist()])
        names = [e and " " + e for e in endings.dictionary.to_pylist()]
        new_endings = [e for e in names if e not in self.slot]
        if new_endings:
            self._learn_each(new_endings, [e[1:] for e in new_endings])
        ends = np.array([self.slot[e] for e in names], np.int64)

        codes = stems.indices.to_numpy(zero_copy_only=False)
        parts = np.column_stack([slots[codes], ends[endings.indices.to_numpy(zero_copy_only=False)]])
        count = self.count[parts].astype(np.int64)
        return self.flat[ragged(self.start[parts].ravel(), count.ravel())], count.sum(axis=1), odd[codes]

    def encode(self, texts: pa.Array, end_id: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """(all ids, number of ids of each text); every text is closed by ``end_id``."""
        n = len(texts)
        if not n:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        feed, nothing = pa.scalar("\n", pa.large_string()), pa.scalar("", pa.large_string())
        marked = pc.replace_substring(pc.binary_join_element_wise(feed, texts, nothing), "\n", " \n")
        lists = pc.split_pattern(marked, " ")
        sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        coded = lists.flatten().dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False)
        known, n_ids, odd = self._look_up(coded.dictionary)
        # The piece before the leading mark is always empty and is left out.
        inner = np.ones(len(codes), bool)
        begins = np.cumsum(sizes) - sizes
        inner[begins] = False
        doc = np.repeat(np.arange(n), sizes)[inner]
        codes = codes[inner]
        whole = np.unique(doc[odd[codes]])  # texts that the words alone do not settle
        if len(whole):
            keep = ~np.isin(doc, whole)
            doc, codes = doc[keep], codes[keep]
        count = n_ids[codes]
        lengths = np.bincount(doc, weights=count, minlength=n).astype(np.int64)
        ids = known[ragged((np.cumsum(n_ids) - n_ids)[codes], count)]
        if len(whole):
            parts, at = [], 0
            ends = np.cumsum(lengths)
            for d in whole.tolist():
                parts.append(ids[at : ends[d]])
                at = ends[d]
                parts.append(np.concatenate([[end_id], self._whole(texts[d].as_py())]).astype(np.uint32))
                lengths[d] = len(parts[-1])
            ids = np.concatenate([*parts, ids[at:]])
        # Each text now begins with the mark's line feed: moved to its end, it becomes the end id.
        ids[np.cumsum(lengths) - lengths] = end_id
        return np.roll(ids, -1), lengths


def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file."""
    return vocabulary_of(TextEncoder, path)
