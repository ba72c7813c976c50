"""Length-limited canonical Huffman coding for arrays of ids.

Code lengths come from the package-merge algorithm (Larmore and Hirschberg, 1990), which is optimal
under the limit. The limit bounds the size of the decoding table, which yields one id per lookup.
"""

import numpy as np

# A code must fit in a 32-bit window that begins at the byte containing its first bit.
MAX_CODE_BITS = 25


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return optimal code lengths of at most ``max_bits`` bits for positive symbol counts."""
    n_symbols = len(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or n_symbols > 1 << max_bits:
        raise ValueError(
            f"{n_symbols} ids cannot have codes of at most {max_bits} bits"
        )
    if n_symbols < 2:
        return np.ones(n_symbols, np.int64)

    order = np.argsort(counts, kind="stable")
    leaves = np.asarray(counts, np.int64)[order]
    merged = leaves
    leaf_masks = [np.ones(n_symbols, bool)]
    for _ in range(max_bits - 1):
        packages = merged[:-1:2] + merged[1::2]
        candidates = np.concatenate([leaves, packages])
        merge_order = np.argsort(candidates, kind="stable")
        merged = candidates[merge_order]
        leaf_masks.append(merge_order < n_symbols)

    lengths = np.zeros(n_symbols, np.int64)
    n_selected = 2 * n_symbols - 2
    for is_leaf in reversed(leaf_masks):
        n_selected_leaves = int(is_leaf[:n_selected].sum())
        lengths[order[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code, with codes assigned in order of length and then id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids = np.asarray(ids, np.int64)[order]
        lengths = np.asarray(lengths, np.int64)[order]
        self._width = int(lengths.max(initial=1))
        entry_counts = 1 << (self._width - lengths)
        self._table_ids = np.repeat(ids.astype(np.uint32), entry_counts)
        self._table_lengths = np.repeat(lengths.astype(np.uint8), entry_counts)

        self._lengths = np.zeros(ids.max(initial=0) + 1, np.uint8)
        self._lengths[ids] = lengths
        self._left_aligned = np.zeros(len(self._lengths), np.uint64)
        table_offsets = (np.cumsum(entry_counts) - entry_counts).astype(np.uint64)
        self._left_aligned[ids] = table_offsets << np.uint64(64 - self._width)

    def encode(
        self, ids: np.ndarray, run_sizes: np.ndarray
    ) -> tuple[bytes, np.ndarray]:
        """Encode consecutive runs of ids, returning the bytes and the bit offset of each code.

        Runs must be non-empty, and each starts on a byte boundary. Bits are written MSB first.
        """
        lengths = self._lengths[ids].astype(np.int64)
        run_ends = np.cumsum(run_sizes)
        lengths[run_ends - 1] += -np.add.reduceat(lengths, run_ends - run_sizes) % 8
        bit_offsets = np.cumsum(lengths) - lengths

        # A code spans at most two consecutive 32-bit words.
        word_indices = bit_offsets >> 5
        word_starts = np.flatnonzero(np.diff(word_indices, prepend=-1))
        shifted = self._left_aligned[ids] >> (bit_offsets & 31).astype(np.uint64)
        merged = np.bitwise_or.reduceat(shifted, word_starts)
        used_words = word_indices[word_starts]
        stream = np.zeros(word_indices[-1] + 2, np.uint32)
        stream[used_words] = merged >> np.uint64(32)
        stream[used_words + 1] |= merged.astype(np.uint32)
        return stream.astype(">u4").tobytes()[: lengths.sum() // 8], bit_offsets

    def decode(
        self, data: bytes, bit_offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode and concatenate the blocks that start at ``bit_offsets`` and hold ``sizes`` ids.

        Blocks are independent, so each step decodes the next id of every block in one lookup.
        """
        windows = np.ndarray(len(data) + 1, ">u4", data + bytes(4), strides=1).astype(
            np.uint32
        )
        ids = np.empty(sizes.sum(), np.uint32)
        order = np.argsort(-sizes, kind="stable")
        cursors = bit_offsets[order].astype(np.int64)
        id_offsets = (np.cumsum(sizes) - sizes)[order]
        active_counts = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)))
        for step, n_active in enumerate(active_counts):
            pos = cursors[:n_active]
            table_indices = (windows[pos >> 3] << (pos & 7).astype(np.uint32)) >> (
                32 - self._width
            )
            ids[id_offsets[:n_active] + step] = self._table_ids[table_indices]
            pos += self._table_lengths[table_indices]
        return ids
