"""Batched byte-pair encoding with end-of-word suffixes (Sennrich, Haddow and Birch, 2016).

The distinct words in a few megabytes of text are stored as one flat array of symbols. Each merge
round looks up new pairs in the sorted pair keys, finds each word's lowest-ranked pair and merges
all its occurrences in that word. Finished words are removed from the array. Token ids and decoded
text match the output of the ``tokenizers`` library for the same file.
"""

import json
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from terracetalk.llm.batches import (
    SPACE,
    code_points,
    find_sorted,
    map_texts,
    lengths_to_offsets,
)

NO_MERGE = np.iinfo(np.int32).max
# Code points below the combining marks are stable across Unicode versions and already in NFC.
_NON_LATIN_PATTERN = r"[^\x00-\x{2FF}]"
_BLANK, _LETTER, _NUMBER, _OTHER = range(4)
_CHAR_CLASS_PATTERN = regex.compile(r"(\s)|(\p{L})|(\p{N})|(.)")
_SLOT_BITS = 19
_COLLISION_SLOT = -1

# Settings that a tokenizer file must have for this codec to reproduce its output.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


@dataclass(frozen=True)
class MergeTable:
    """Sorted pair ``keys``, their ``ranks`` plus a ``NO_MERGE`` sentinel, and merged ids by rank."""

    keys: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank by hash, falling back to binary search on collisions."""
        pair_keys = left.astype(np.int64) << 32 | right
        hash_table, keys = self._index
        indices = hash_table[_hash_to_slot(pair_keys)]
        collisions = np.flatnonzero(indices == _COLLISION_SLOT)
        indices[collisions] = find_sorted(self.keys, pair_keys[collisions])
        return np.where(
            keys[indices] == pair_keys, self.ranks[indices], np.int32(NO_MERGE)
        )

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray]:
        """The key index for each hash slot, and the keys plus a sentinel for empty slots."""
        slots = _hash_to_slot(self.keys)
        hash_table = np.full(1 << _SLOT_BITS, len(self.keys), np.int32)
        hash_table[slots] = np.arange(len(slots))
        occupied_slots, counts = np.unique(slots, return_counts=True)
        hash_table[occupied_slots[counts > 1]] = _COLLISION_SLOT
        return hash_table, np.append(self.keys, -1)

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Merge concatenated ``symbols`` into token ids per word. Words must be non-empty."""
        ranks = np.append(self.rank_of(symbols[:-1], symbols[1:]), np.int32(NO_MERGE))
        words = np.arange(len(lengths))
        finished_words = []
        finished_ids = []
        while len(words):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            is_done = min_ranks == NO_MERGE
            min_ranks = np.repeat(min_ranks, lengths)
            keep_mask = min_ranks != NO_MERGE
            finished_words.append(words[is_done])
            finished_ids.append(_to_list_array(lengths[is_done], symbols[~keep_mask]))

            pairs = _select_non_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == min_ranks))
            )
            symbols[pairs] = self.merged[ranks[pairs]]
            is_merged = np.zeros(len(symbols), bool)
            is_merged[pairs], keep_mask[pairs + 1] = True, False
            lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int32)[~is_done]
            keep_indices = np.flatnonzero(keep_mask)
            words = words[~is_done]
            symbols = symbols[keep_indices]
            ranks = ranks[keep_indices]
            is_merged = is_merged[keep_indices]
            changed = np.flatnonzero(is_merged[:-1] | is_merged[1:])
            ranks[changed] = self.rank_of(symbols[changed], symbols[changed + 1])
        if not finished_ids:
            return _to_list_array(lengths, symbols)
        return pa.concat_arrays(finished_ids).take(
            np.argsort(np.concatenate(finished_words))
        )


@dataclass(frozen=True)
class Codec:
    """BPE encoder and decoder for Arrow arrays. Create one with :func:`load_codec`."""

    tokens: pa.Array
    special_ids: dict[str, int]
    byte_ids: np.ndarray
    final_byte_ids: np.ndarray
    merges: MergeTable
    normalizer: normalizers.Normalizer
    splitter: pre_tokenizers.PreTokenizer

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode ``texts``. Words never span whitespace, so each distinct segment is encoded once."""
        segments = pc.ascii_split_whitespace(texts)
        distinct = segments.flatten().dictionary_encode()
        words = self._split(distinct.dictionary)
        vocabulary = words.flatten().dictionary_encode()
        ids_by_word = self._encode_words(vocabulary.dictionary).take(vocabulary.indices)
        return _concat_by_group(
            _concat_by_group(ids_by_word, words).take(distinct.indices), segments
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode ``ids`` to space-separated tokens, skipping null and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_known = (flat_ids >= 0) & (flat_ids < len(self.tokens))
        offsets = lengths_to_offsets(is_known)[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        return pc.binary_join(
            _to_list_array(np.diff(offsets), self.tokens.take(flat_ids[is_known])), " "
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def _split(self, segments: pa.Array) -> pa.ListArray:
        """Split each segment into normalised words and special tokens."""
        special_pattern = "|".join(
            map(regex.escape, sorted(self.special_ids, key=len, reverse=True))
        )
        needs_fallback = pc.match_substring_regex(
            segments, "|".join(filter(None, [_NON_LATIN_PATTERN, special_pattern]))
        )
        needs_fallback = needs_fallback.to_numpy(zero_copy_only=False)
        fallback_words = [
            self._split_any(text, special_pattern)
            for text in segments.filter(needs_fallback).to_pylist()
        ]
        has_apostrophe = pc.match_substring(segments, "'").to_numpy(
            zero_copy_only=False
        )
        strategy = np.where(needs_fallback, 2, has_apostrophe).astype(np.uint8)
        words = [
            _split_by_char_class(segments.filter(strategy == 0)),
            _split_latin(segments.filter(strategy == 1)),
            pa.array(fallback_words, pa.list_(pa.string())),
        ]
        return pa.concat_arrays(words).take(
            np.argsort(np.argsort(strategy, kind="stable"))
        )

    def _split_any(self, segment: str, special_pattern: str) -> list[str]:
        """Split a segment with the ``tokenizers`` library, so that its own Unicode tables apply."""
        words = []
        for part in (
            regex.split(f"({special_pattern})", segment)
            if special_pattern
            else [segment]
        ):
            if part in self.special_ids:
                words.append(part)
            else:
                pre_tokens = self.splitter.pre_tokenize_str(
                    self.normalizer.normalize_str(part)
                )
                words += [word for word, _ in pre_tokens]
        return words

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        lengths = pc.binary_length(words).to_numpy()
        word_bytes = pc.binary_join(_to_list_array(np.array([len(words)]), words), "")[
            0
        ].as_buffer()
        word_bytes = np.frombuffer(word_bytes, np.uint8)
        symbols = self.byte_ids[word_bytes]
        ends = lengths_to_offsets(lengths)[1:] - 1
        symbols[ends] = self.final_byte_ids[word_bytes[ends]]
        ids = self.merges.apply(symbols, lengths)
        special_indices = pc.index_in(words, pa.array(self.special_ids, pa.string()))
        special_id_lists = pa.array(
            [[token_id] for token_id in self.special_ids.values()], ids.type
        )
        indices = pc.coalesce(
            pc.add(special_indices, len(words)), pa.array(np.arange(len(words)))
        )
        return pa.concat_arrays([ids, special_id_lists]).take(indices)


def load_codec(path: str | Path) -> Codec:
    """Load a ``tokenizers`` file: lowercasing byte-level BPE, end-of-word suffix, no decoder.

    The file is only needed on the driver. Its truncation and padding settings are ignored.
    """
    content = Path(path).read_text(encoding="utf-8")
    config = json.loads(content)
    if not _is_supported(config):
        raise ValueError(f"{path} is not a lower-casing byte-level BPE with word ends")
    vocabulary = config["model"]["vocab"]
    word_suffix = config["model"]["end_of_word_suffix"]
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    id_to_token = {
        token_id: token
        for token, token_id in chain(vocabulary.items(), special_ids.items())
    }
    alphabet = _byte_alphabet()
    return Codec(
        tokens=pa.array(
            [id_to_token[token_id] for token_id in range(len(id_to_token))]
        ),
        special_ids=special_ids,
        byte_ids=np.array([vocabulary[char] for char in alphabet], np.int32),
        final_byte_ids=np.array(
            [vocabulary[char + word_suffix] for char in alphabet], np.int32
        ),
        merges=_build_merge_table(config["model"]["merges"], vocabulary),
        normalizer=Tokenizer.from_str(content).normalizer,
        splitter=pre_tokenizers.Split(Regex(_WORD_PATTERN), "removed", invert=True),
    )


def with_token_ids(documents: DataFrame, codec: Codec) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full ``text``, empty if the text is null.

    Rows are encoded independently, regardless of other columns; an existing ``ids`` is replaced.
    """
    return documents.withColumn("ids", map_texts(codec.encode, "array<int>"))


def with_decoded_text(rows: DataFrame, codec: Codec) -> DataFrame:
    """Add or replace ``decoded`` with the text of each row's ``ids``, empty if ``ids`` is null."""

    def decode(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    return rows.withColumn("decoded", F.arrow_udf(decode, "string")("ids"))


def with_round_trip(documents: DataFrame, codec: Codec) -> DataFrame:
    """Add or replace ``tokens``, a struct of ``ids`` and ``decoded`` text computed in one pass."""
    tokens_col = map_texts(codec.round_trip, "struct<ids: array<int>, decoded: string>")
    return documents.withColumn("tokens", tokens_col)


def _is_supported(config: dict) -> bool:
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        model["type"] == "BPE"
        and bool(model.get("end_of_word_suffix"))
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and config["decoder"] is None
        and not any(
            token["normalized"] or token["single_word"] for token in added_tokens
        )
        and all(
            regex.fullmatch(r"<\S*\p{L}\S*>", token["content"])
            for token in added_tokens
        )
    )


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    substitutes = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [c if c.isprintable() and c != " " else next(substitutes) for c in chars]


def _build_merge_table(
    merges: list[list[str] | str], vocabulary: dict[str, int]
) -> MergeTable:
    pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in merges]
    triples = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
    left, right, merged = np.array(triples, np.int64).reshape(-1, 3).T
    # Merging all occurrences of a pair at once is only correct if no merge enables an earlier one.
    ranks = np.arange(len(merged))
    creation_ranks = np.full(max(vocabulary.values()) + 1, -1)
    np.maximum.at(creation_ranks, merged, ranks)
    if (np.maximum(creation_ranks[left], creation_ranks[right]) > ranks).any():
        raise ValueError("a merge uses a token that a later merge makes")
    keys = left << 32 | right
    key_order = np.argsort(keys)
    ranks_by_key = np.append(key_order, NO_MERGE).astype(np.int32)
    return MergeTable(keys[key_order], ranks_by_key, merged.astype(np.int32))


def _to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), values)


def _concat_by_group(parts: pa.ListArray, groups: pa.ListArray) -> pa.ListArray:
    """Concatenate ``parts``, one per flattened element of ``groups``, into one list per group."""
    return pa.ListArray.from_arrays(parts.offsets.take(groups.offsets), parts.values)


def _hash_to_slot(keys: np.ndarray) -> np.ndarray:
    """Map ``keys`` to slots by Fibonacci hashing: the top bits of a wrapping multiplication."""
    hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


def _lower_text(segments: pa.Array) -> str:
    """Concatenate all segments into one lowercase string, with a space after each."""
    delimited = pc.binary_join_element_wise(segments.cast(pa.string()), "", " ")
    return (
        pc.binary_join(_to_list_array(np.array([len(delimited)]), delimited), "")[0]
        .as_py()
        .lower()
    )


@cache
def _latin_char_classes() -> np.ndarray:
    """Return the character class of each lowercased Latin code point. A few lie above U+02FF."""
    chars = "".join(map(chr, range(0x300))).lower()
    classes = np.zeros(ord(max(chars)) + 1, np.uint8)
    classes[code_points(chars)] = [
        _CHAR_CLASS_PATTERN.match(char).lastindex - 1 for char in chars
    ]
    return classes


def _split_by_char_class(segments: pa.Array) -> pa.ListArray:
    """Split apostrophe-free segments into single numerals, letter runs and other-symbol runs."""
    text = _lower_text(segments)
    points = code_points(text)
    classes = _latin_char_classes()[points]
    starts = np.flatnonzero(
        (np.diff(classes, prepend=np.uint8(_BLANK)) != 0) | (classes == _NUMBER)
    )
    encoded = np.frombuffer(text.encode(), np.uint8)
    char_offsets = np.flatnonzero(encoded & 0xC0 != 0x80)
    offsets = np.append(char_offsets[starts], len(encoded)).astype(np.int32)
    runs = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(encoded)
    )
    is_word = classes[starts] != _BLANK
    ends = np.searchsorted(starts[is_word], np.flatnonzero(points == SPACE))
    return _to_list_array(np.diff(ends, prepend=0), runs.filter(is_word))


def _split_latin(segments: pa.Array) -> pa.ListArray:
    """Split all segments into words in a single regex pass."""
    matches = pa.array(
        regex.findall(f"{_WORD_PATTERN}| ", _lower_text(segments)), pa.string()
    )
    is_end = pc.equal(matches, " ").to_numpy(zero_copy_only=False)
    return _to_list_array(
        np.diff(np.flatnonzero(is_end), prepend=-1) - 1, matches.filter(~is_end)
    )


def _select_non_overlapping_pairs(pairs: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of consecutive positions (as in ``aaaa``), from the first."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(pairs, prepend=-2) == 1, 0, pairs)
    )
    return pairs[(pairs - run_starts) % 2 == 0]
