"""Encode text to token ids with a ``tokenizers`` file, tokenizing each distinct word only once."""

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallylog.llm import arrays

# An encoder stops adding to its word cache once the cache reaches this size.
MEMO_BYTES = 48 * 2**20

_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
_WORD_BYTES_PER_BATCH = 2**16
_MAX_CACHED_WORD_LENGTH = 64
# Control characters, space, and the UTF-8 lead bytes of other Unicode whitespace.
_WHITESPACE_LEAD_BYTES = arrays.byte_lookup_table(
    bytes(range(33)) + b"\xc2\xe1\xe2\xe3"
)


class Encoder:
    """Equivalent of ``Tokenizer.encode(text, add_special_tokens=False)`` for arrays of texts.

    A byte-level BPE never merges across the boundaries of its pre-tokenizer regex. Texts are
    therefore split where that regex is guaranteed to split, and only uncached words are sent to
    the tokenizer. Other tokenizer types receive whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._may_cut = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        words, word_counts = arrays.split_before(texts, self._sure_cuts(texts))
        distinct_words, inverse_indices = arrays.distinct(words)
        ids = self._ids_of(distinct_words).take(inverse_indices)
        return ids.flatten().to_numpy(), arrays.segment_sums(
            ids.value_lengths().to_numpy(), word_counts
        )

    def _sure_cuts(self, texts: pa.Array) -> np.ndarray:
        data = arrays.utf8_bytes(texts)
        split_mask = np.zeros(len(data), bool)
        if not self._may_cut:
            return split_mask
        # A run of letters ends at any non-letter ASCII character.
        is_letter = (data | 32) - ord("a") < 26
        split_mask[1:] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
        # A space attaches to the next word, unless it is followed by more whitespace.
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        offsets = arrays.lengths_to_offsets(arrays.byte_lengths(texts))
        is_text_start = np.zeros(len(data) + 1, bool)
        is_text_start[offsets] = True
        split_mask[
            spaces[
                ~_WHITESPACE_LEAD_BYTES[data[spaces + 1]] & ~is_text_start[spaces + 1]
            ]
        ] = True
        # Added tokens are extracted before the regex runs, so don't split texts that contain one.
        for token in self._added_tokens:
            for text_idx in np.flatnonzero(pc.match_substring(texts, token)):
                split_mask[offsets[text_idx] : offsets[text_idx + 1]] = False
        return split_mask

    def _ids_of(self, words: pa.Array) -> pa.Array:
        # Look up cached words in the input, rather than the reverse, for a smaller hash table.
        input_indices = arrays.lookup_indices(self._words, words)
        cache_hits = np.flatnonzero(input_indices < len(words))
        cache_misses = np.setdiff1d(
            np.arange(len(words)), input_indices[cache_hits], assume_unique=True
        )
        new_words = words.take(cache_misses)
        sizes = arrays.byte_lengths(new_words)
        new_ids = [pa.array([], _TOKEN_IDS_TYPE)]
        for chunk in arrays.chunk_slices(sizes, _WORD_BYTES_PER_BATCH):
            texts = new_words[chunk].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            new_ids.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        new_ids = pa.concat_arrays(new_ids)
        all_ids = pa.concat_arrays([self._ids.take(cache_hits), new_ids])

        if self._words.nbytes + self._ids.nbytes < MEMO_BYTES:
            is_cacheable = sizes <= _MAX_CACHED_WORD_LENGTH
            self._words = pa.concat_arrays(
                [self._words, new_words.filter(is_cacheable)]
            )
            self._ids = pa.concat_arrays([self._ids, new_ids.filter(is_cacheable)])
        return all_ids.take(
            np.argsort(np.concatenate([input_indices[cache_hits], cache_misses]))
        )


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> Encoder:
    """Return one encoder per Python worker, so that the worker's tasks share its word cache."""
    # Spark gives a task one core, so the tokenizer shouldn't start a thread for every core it sees.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(tokenizer_json)
