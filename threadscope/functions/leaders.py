"""The best few rows of many groups, kept while a task reads its rows batch by batch."""

from __future__ import annotations

import numpy as np


class Leaders:
    """The ids with the lowest keys of each group so far; equal keys go to the smaller id.

    `worst` stands for an empty place and must be above every key. Memory is groups x most, whatever is added.
    """

    def __init__(self, groups: int, most: int, worst: float | int):
        self.worst = worst
        self.keys = np.full((groups, most), worst)
        self.ids = np.zeros((groups, most), np.int64)

    @property
    def limits(self) -> np.ndarray:
        """The key that a new row of each group must not exceed."""
        return self.keys[:, -1]

    def add(self, group: np.ndarray, keys: np.ndarray, ids: np.ndarray) -> None:
        """Take in rows; a group may occur many times."""
        in_reach = keys <= self.limits[group]
        group, keys, ids = group[in_reach], keys[in_reach], ids[in_reach]
        touched, most = np.unique(group), self.keys.shape[1]
        group = np.concatenate([group, np.repeat(touched, most)])
        keys = np.concatenate([keys, self.keys[touched].ravel()])
        ids = np.concatenate([ids, self.ids[touched].ravel()])
        order = np.lexsort((ids, keys, group))
        group = group[order]
        rank = np.arange(len(group)) - np.searchsorted(group, group)
        top = rank < most
        self.keys[group[top], rank[top]], self.ids[group[top], rank[top]] = keys[order][top], ids[order][top]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(group, id, key) of all places that are taken."""
        group, at = np.nonzero(self.keys != self.worst)
        return group, self.ids[group, at], self.keys[group, at]
