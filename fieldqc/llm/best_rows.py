"""The best rows of many groups, kept in bounded memory while a task reads its input."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Rows held before all but the best are let go.
HELD_ROWS = 1 << 20


class BestRows:
    """The ``k`` highest scores of each group, equal scores by ascending id.

    ``floor`` holds each group's lowest score that can still enter, so callers
    can skip work that stays below it. Null ids come last among equal scores.
    """

    def __init__(self, groups: int, k: int, id_type: pa.DataType, least: int):
        self.k = k
        self.floor = np.full(groups, least, np.int64)
        self.rows = pa.table({"group": pa.array([], pa.int64()), "score": pa.array([], pa.int64()), "id": pa.array([], id_type)})
        self._new: list[pa.Table] = []
        self._held = 0

    def add(self, group: np.ndarray, score: np.ndarray, ids: pa.Array, row: np.ndarray) -> None:
        """Offer ``ids[row]`` with these scores to these groups."""
        enters = score >= self.floor[group]
        if enters.any():
            self._new.append(pa.table({"group": pa.array(group[enters], pa.int64()), "score": pa.array(score[enters], pa.int64()),
                                       "id": ids.take(pa.array(row[enters]))}))
            self._held += int(enters.sum())
            if self._held > HELD_ROWS:
                self.cut()

    def cut(self) -> pa.Table:
        """Keep only the best rows, raise the floors, and return what is kept."""
        if self._new:
            rows = pa.concat_tables([self.rows, *self._new]).sort_by([("group", "ascending"), ("score", "descending"), ("id", "ascending")])
            group = rows["group"].to_numpy()
            place = np.arange(len(group)) - np.searchsorted(group, group)
            self.rows = rows.filter(pa.array(place < self.k)).combine_chunks()
            last = place == self.k - 1
            self.floor[group[last]] = rows["score"].to_numpy()[last]
            self._new, self._held = [], 0
        return self.rows
