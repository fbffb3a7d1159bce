"""Content-defined chunking of texts, and fixed-depth suffix sorting of the resulting pieces.

A *window* is a substring of the target length. Its *anchor* (minimizer) is a shorter substring
determined only by the window's bytes. A *piece* is a run of consecutive windows sharing an anchor.
"""

from __future__ import annotations

import numpy as np

from learnframe.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    hash_strings,
    sliding_uint64,
    run_start_mask,
)

MAX_ANCHOR_POSITIONS = 64
WINDOW_BATCH_SIZE = 1 << 16
# A 64-bit sort key fits three positions, or one position and five bytes.
POSITION_BITS = 21
POSITION_MASK = (1 << POSITION_BITS) - 1
INITIAL_SORT_DEPTH = 5


def num_anchor_positions(length: int) -> int:
    """Return the number of anchor start positions per window: a power of two, up to 2/3 of ``length``."""
    return min(MAX_ANCHOR_POSITIONS, 1 << (max(1, 2 * length // 3).bit_length() - 1))


def anchored_pieces(
    length: int, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the text index, anchor hash and packed metadata (see :func:`note`) of every piece."""
    anchor_length = length - num_anchor_positions(length) + 1
    changes, anchors = _find_anchor_changes(data, length, anchor_length)
    text_starts = offsets[:-1][np.diff(offsets) >= length]
    starts = np.sort(np.concatenate([changes, text_starts]), kind="stable")
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(data)), offsets[text_indices + 1] - length + 1
    )
    starts, ends, text_indices = (
        values[ends > starts] for values in (starts, ends, text_indices)
    )
    anchors = anchors[np.searchsorted(changes, starts, "right") - 1]
    hashes = hash_strings(data, anchors, np.full(len(anchors), anchor_length))
    return (
        text_indices,
        hashes,
        note(starts - offsets[text_indices], ends - starts, anchors - starts),
    )


def note(
    start: np.ndarray, num_windows: np.ndarray, anchor_offset: np.ndarray | int = 0
) -> np.ndarray:
    """Pack a run's start position in its text, window count and anchor byte offset into one integer."""
    return start << 16 | num_windows << 8 | anchor_offset


def unpack_metadata(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return packed >> 16, packed >> 8 & 0xFF, packed & 0xFF


def first_occurrence_mask(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the positions that start the first occurrence of a window.

    Uses bucket-pointer refinement (Schürmann and Stoye, 2007), stopped at depth ``length``.
    Suffixes are first bucketed by their leading bytes, and each points to its bucket's index in the
    suffix array. Each bucket is then sorted by the pointers of the suffixes ``depth`` bytes ahead.
    The next refinement uses the updated pointers, so the depth doubles. Singleton buckets and
    suffixes too short for the next depth are dropped from later iterations.
    """
    if len(data) > POSITION_MASK:
        raise ValueError(f"cannot sort {len(data)} suffixes at once")
    suffixes = np.arange(len(data))
    suffix_lengths = (np.repeat(offsets[1:], np.diff(offsets)) - suffixes).astype(
        np.int32
    )
    pointers = np.zeros(len(data), np.int64)
    depth = min(INITIAL_SORT_DEPTH, length)
    suffixes = suffixes[suffix_lengths >= depth]
    keys = (sliding_uint64(data) & LOW_BYTE_MASKS[depth]).view(np.int64)[suffixes]
    while True:
        sorted_keys = np.sort(keys << POSITION_BITS | suffixes)
        suffixes = sorted_keys & POSITION_MASK
        is_bucket_start = run_start_mask(sorted_keys >> POSITION_BITS)
        if depth == length:
            break
        buckets = pointers[suffixes]
        pointers[suffixes] = (
            buckets
            + _bucket_start_indices(is_bucket_start)
            - _bucket_start_indices(run_start_mask(buckets))
        )
        step = min(depth, length - depth)
        depth += step
        is_singleton = is_bucket_start & np.roll(is_bucket_start, -1)
        suffixes = suffixes[~is_singleton & (suffix_lengths[suffixes] >= depth)]
        keys = pointers[suffixes] << POSITION_BITS | pointers[suffixes + step]
    is_first = suffix_lengths >= length
    is_first[suffixes[~is_bucket_start]] = False
    return is_first


def _bucket_start_indices(is_bucket_start: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(is_bucket_start)) * is_bucket_start)


def _find_anchor_changes(
    data: np.ndarray, length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows whose anchor differs from the previous window's, and those anchors' positions.

    An anchor starts at the position whose leading bytes have the lowest hash; ties go to the leftmost.
    """
    prefixes = sliding_uint64(data)
    num_positions = num_anchor_positions(length)
    num_windows = len(data) - length + 1
    changes = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.int64)]
    previous_anchor = -1
    for start in range(0, num_windows, WINDOW_BATCH_SIZE):
        end = min(start + WINDOW_BATCH_SIZE, num_windows) + num_positions - 1
        hashes = (
            (prefixes[start:end] & LOW_BYTE_MASKS[min(anchor_length, 8)]) * GOLDEN_GAMMA
        ).view(np.int64)
        min_keys = hashes & ~POSITION_MASK | np.arange(end - start)
        for level in range(num_positions.bit_length() - 1):
            min_keys = np.minimum(min_keys[: -(1 << level)], min_keys[1 << level :])
        batch_anchors = (min_keys & POSITION_MASK) + start
        batch_changes = np.flatnonzero(
            np.diff(batch_anchors, prepend=previous_anchor) != 0
        )
        changes.append(batch_changes + start)
        anchors.append(batch_anchors[batch_changes])
        previous_anchor = batch_anchors[-1]
    return np.concatenate(changes), np.concatenate(anchors)
