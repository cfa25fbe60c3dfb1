"""Fuzzy hash keys from the binary Golay code, based on Berkovich and El-Qawasmeh (2000).

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of the 4,096
codewords, its nearest codeword. Decoding a word and its 23 neighbours gives one or six nearby
codewords. Two words within distance 2 share one: the nearest codeword of an intermediate word.

A 64-bit fingerprint is split into three segments. If two fingerprints differ in at most three bits,
then by the pigeonhole principle one of the following holds, each with its own key family:

- One segment is equal and the next, wrapping around, differs in at most two bits. The key combines
  the equal segment with a nearby codeword of the next.
- Every segment differs in exactly one bit. In each pair of segments, one has even parity, and its
  nearest codeword is among the other's nearby codewords. The key is one codeword per segment.

This yields about 48 keys of at least 33 bits. Among random fingerprints, about one pair in ten
million becomes a candidate for comparison.
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
CHECK_BITS = 11
INDEX_BITS = WORD_BITS - CHECK_BITS
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
# The bit offset and width of each fingerprint segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
GUARANTEED_DISTANCE = 3
MAX_NEARBY_CODEWORDS = 6
ABSENT = -1


def syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial (zero for a codeword)."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ ((words >> (shift + CHECK_BITS)) & 1) * (GENERATOR << shift)
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the XOR masks that yield its nearby codewords, nearest first."""
    bits = [1 << position for position in range(WORD_BITS)]
    error_patterns = np.array(
        [sum(subset) for weight in range(4) for subset in combinations(bits, weight)]
    )
    error_by_syndrome = error_patterns[np.argsort(syndromes(error_patterns))]
    flip_masks = np.array([0, *bits])
    words = np.arange(1 << CHECK_BITS)[:, None]
    table = np.full((len(words), MAX_NEARBY_CODEWORDS), ABSENT)
    for row, corrections in zip(
        table, (flip_masks ^ error_by_syndrome[syndromes(words ^ flip_masks)]).tolist()
    ):
        distinct = list(dict.fromkeys(corrections))
        row[: len(distinct)] = distinct
    return table


_CORRECTIONS = _build_correction_table()


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return a row of nearby codeword indices per word, nearest first, padded with ``ABSENT``."""
    corrections = _CORRECTIONS[syndromes(words)]
    return np.where(
        corrections == ABSENT, ABSENT, (words[:, None] ^ corrections) >> CHECK_BITS
    )


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all keys for the int64 ``fingerprints`` and the source row index of each key."""
    segments = [
        (fingerprints >> offset) & ((1 << width) - 1) for offset, width in SEGMENTS
    ]
    nearby = [nearby_codewords(segment) for segment in segments]
    families = [
        _equal_segment_keys(index, segment, nearby[(index + 1) % len(SEGMENTS)])
        for index, segment in enumerate(segments)
    ]
    keys, rows = zip(*families, _one_bit_each_keys(segments, nearby))
    return np.concatenate(keys), np.concatenate(rows)


def _equal_segment_keys(
    family: int, segment: np.ndarray, nearby: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    rows, cols = np.nonzero(nearby != ABSENT)
    return (family << 3 * INDEX_BITS) | (segment[rows] << INDEX_BITS) | nearby[
        rows, cols
    ], rows


def _one_bit_each_keys(
    segments: list[np.ndarray], nearby: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    odd_parity = [np.bitwise_count(segment) % 2 == 1 for segment in segments]
    nearest_mask = np.arange(MAX_NEARBY_CODEWORDS) == 0
    first_mask, second_mask, third_mask = (
        np.where(is_odd[:, None], codewords != ABSENT, nearest_mask)
        for is_odd, codewords in zip(odd_parity, nearby)
    )
    rows, *cols_by_segment = np.nonzero(
        first_mask[:, :, None, None]
        & second_mask[:, None, :, None]
        & third_mask[:, None, None, :]
    )
    # All three parities flip together, so both fingerprints have the same relative parities.
    keys = (
        len(SEGMENTS)
        + 2 * (odd_parity[0] == odd_parity[1])
        + (odd_parity[0] == odd_parity[2])
    )[rows]
    for codewords, cols in zip(nearby, cols_by_segment):
        keys = (keys << INDEX_BITS) | codewords[rows, cols]
    return keys, rows
