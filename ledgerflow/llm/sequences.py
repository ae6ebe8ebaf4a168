"""Texts laid side by side, so that numpy steps through many of them at once."""

from __future__ import annotations

import heapq

import numpy as np


class Lanes:
    """Places every token of a batch of texts at a step of a lane.

    Texts follow one another within a lane; lanes are about equally long. ``step`` and
    ``lane`` are the places of the tokens in reading order; ``first`` marks, by step and lane,
    where a text begins.
    """

    def __init__(self, lengths: np.ndarray, most: int):
        total, longest = int(lengths.sum()), int(lengths.max(initial=1))
        width = max(1, min(most, total // max(1, longest)))
        ends = [(0, lane) for lane in range(width)]
        start, lane = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for i in np.argsort(-lengths, kind="stable").tolist():
            start[i], lane[i] = end, own = heapq.heappop(ends)
            heapq.heappush(ends, (end + int(lengths[i]), own))
        self.shape = (max(end for end, _ in ends), width)
        offsets = np.cumsum(lengths) - lengths
        self.step = np.arange(total) + np.repeat(start - offsets, lengths)
        self.lane = np.repeat(lane, lengths)
        self.first = np.zeros(self.shape, bool)
        full = lengths > 0
        self.first[start[full], lane[full]] = True

    def lay(self, values: np.ndarray, empty: float = 0) -> np.ndarray:
        """``values`` of the tokens as an array of steps by lanes."""
        out = np.full(self.shape, empty, values.dtype)
        out[self.step, self.lane] = values
        return out

    def read(self, laid: np.ndarray) -> np.ndarray:
        """The reverse of ``lay``."""
        return laid[self.step, self.lane]


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum of each text's values."""
    return np.diff(np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))[np.concatenate(([0], np.cumsum(lengths)))])
