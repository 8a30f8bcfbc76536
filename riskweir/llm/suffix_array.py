"""Suffix array construction with the DC3 algorithm (Kärkkäinen, Sanders and Burkhardt, 2006)."""

import numpy as np

# Three symbols or ranks must fit in one 64-bit sort key.
MAX_SYMBOLS = 2**21 - 2


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix start positions of a positive integer sequence, in lexicographic order."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.concatenate([symbols, [0, 0, 0]], dtype=np.int64)
    base = int(text.max()) + 1
    if max(base, size) > MAX_SYMBOLS:
        raise ValueError(f"at most {MAX_SYMBOLS} symbols can be sorted at once")

    # Sort the triples at positions 1 and 2 modulo 3. The mod-1 group ends with a padded triple,
    # which separates it from the mod-2 group when recursing on their concatenated ranks.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triples = ((text[:-2] * base + text[1:-1]) * base + text[2:])[sample]
    order = _argsort(triples, base**3)
    triple_ranks = np.empty_like(order)
    triple_ranks[order] = np.cumsum(np.diff(triples[order], prepend=-1) != 0)
    if triple_ranks[order[-1]] < len(triple_ranks):
        order = build_suffix_array(triple_ranks)
    sample = sample[order]
    rank = np.zeros_like(text)
    rank[sample] = np.arange(1, len(sample) + 1)

    # To compare a mod-0 suffix with a sampled one, advance one or two symbols until both have ranks.
    num_ranks = len(sample) + 1
    pair_keys = text[:-1] * num_ranks + rank[1:]
    triple_keys = text[:-2] * (base * num_ranks) + pair_keys[1:]
    mod0_suffixes = 3 * _argsort(pair_keys[:size:3], base * num_ranks)
    sample = sample[1:] if size % 3 == 1 else sample
    is_mod1 = sample % 3 == 1
    insert_positions = sum(
        np.searchsorted(keys[np.compress(mask, sample)], keys[mod0_suffixes])
        for keys, mask in ((pair_keys, is_mod1), (triple_keys, ~is_mod1))
    )
    return np.insert(sample, insert_positions, mod0_suffixes)


def _argsort(keys: np.ndarray, upper_bound: int) -> np.ndarray:
    """Return the indices that sort ``keys``, which must be less than ``upper_bound``.

    When the indices fit, packing them into the low bits is much faster than ``np.argsort``.
    """
    index_bits = len(keys).bit_length()
    if upper_bound << index_bits > 2**63:
        return np.argsort(keys)
    return np.sort(keys << index_bits | np.arange(len(keys))) & (2**index_bits - 1)
