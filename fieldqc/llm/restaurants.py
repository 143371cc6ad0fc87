"""Seating in the restaurants of a Pitman-Yor process, and a model of spelling built from them.

A restaurant stands for a context, its customers for what was seen there, and
each table for one draw from the parent restaurant. With a discount of one
half the number of ways to seat customers at tables has a closed form, so the
number of tables of a dish can be drawn at once, whatever its count.
"""

from __future__ import annotations

import numpy as np

DISCOUNT = 0.5
STRENGTH = 1.0
# A byte, or the end of a word; the latter also stands for the start as a context.
SYMBOLS, STOP = 257, 256


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x >= 1, to about 1e-9."""
    y = x + 5
    series = (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4))


def seat(customers: np.ndarray, pull: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Draw how many tables each dish has, given its customers and the restaurant's pull towards new tables.

    ``pull`` is (strength + discount * tables of the restaurant) times the
    dish's probability in the parent. The chance of t tables among c customers
    is proportional to (2c-t-1)! / ((t-1)! (c-t)!) * (4 * pull)^t. Draws come
    from a Poisson distribution with the same peak and are accepted by the
    ratio of the two, which makes them exact.
    """
    tables = np.minimum(customers, 1)
    todo = np.flatnonzero((customers > 1) & (pull > 0))
    c, a = customers[todo].astype(float), pull[todo]
    b = 2 * c - 1 + 4 * a
    peak = np.clip((8 * a * c) / (b + np.sqrt(np.maximum(b * b - 16 * a * c, 0))), 1, c)
    # At the peak the rate equals the number of tables; below one table it is that of the first step.
    rate = np.where(peak > 1, peak, 2 * a)

    def excess(t: np.ndarray, c: np.ndarray, a: np.ndarray, rate: np.ndarray) -> np.ndarray:
        return _log_gamma(2 * c - t) - _log_gamma(c - t + 1) + t * np.log(4 * a / rate)

    top = excess(np.minimum(np.ceil(peak), c), c, a, rate)
    while len(todo):
        t = 1.0 + rng.poisson(rate)
        fits = t <= c
        chance = excess(np.where(fits, t, 1), c, a, rate) - top
        taken = fits & (np.log1p(-rng.random(len(t))) <= chance)
        tables[todo[taken]] = t[taken].astype(np.int64)
        left = ~taken
        todo, c, a, rate, top = todo[left], c[left], a[left], rate[left], top[left]
    return tables


def _predict(customers: np.ndarray, tables: np.ndarray, parent: np.ndarray) -> np.ndarray:
    """Probability of every dish (last axis) in every restaurant, shared with the parent by the tables."""
    all_tables, everyone = tables.sum(axis=-1, keepdims=True), customers.sum(axis=-1, keepdims=True)
    return (customers - DISCOUNT * tables + (STRENGTH + DISCOUNT * all_tables) * parent) / (STRENGTH + everyone)


class Spelling:
    """Restaurants for the last two bytes, which share parents for the last byte, which share one for no context.

    There are at most 257 * 257 contexts of two bytes, so the model is small
    whatever the corpus.
    """

    def __init__(self) -> None:
        self.contexts = np.zeros(0, np.int64)
        self.rows = np.full((SYMBOLS, SYMBOLS), 1 / SYMBOLS)
        self.row_of = np.tile(np.arange(SYMBOLS, dtype=np.int32), SYMBOLS)
        self._tables = [np.zeros(1, np.int64), np.zeros((SYMBOLS, 1), np.int64), np.zeros(SYMBOLS * SYMBOLS, np.int64)]
        self._parents = [np.full(SYMBOLS, 1 / SYMBOLS), np.full((SYMBOLS, SYMBOLS), 1 / SYMBOLS)]

    def resample(self, cells: np.ndarray, counts: np.ndarray, rng: np.random.Generator) -> None:
        """Seat the customers of all restaurants anew, from the longest contexts down to their parents.

        ``cells`` number a context and a byte, as in ``cells_of``. Dishes of a
        restaurant are drawn together, given its number of tables before.
        """
        context, byte = np.divmod(cells, SYMBOLS)
        contexts, row = np.unique(context, return_inverse=True)
        last = contexts % SYMBOLS
        customers = np.zeros((len(contexts), SYMBOLS), np.int64)
        customers[row, byte] = counts
        all_tables, of_last, of_none = self._tables[2][contexts][:, None], self._tables[1], self._tables[0]

        def seated(people: np.ndarray, before: np.ndarray, parent: np.ndarray) -> np.ndarray:
            pull = np.broadcast_to((STRENGTH + DISCOUNT * before) * parent, people.shape)
            return seat(people.ravel(), pull.ravel(), rng).reshape(people.shape)

        two = seated(customers, all_tables, self._parents[1][last])
        one_customers = np.zeros((SYMBOLS, SYMBOLS), np.int64)
        np.add.at(one_customers, last, two)
        one = seated(one_customers, of_last, self._parents[0])
        none_customers = one.sum(axis=0)
        uniform = np.full(SYMBOLS, 1 / SYMBOLS)
        none = seated(none_customers, of_none, uniform)

        self._parents[0] = _predict(none_customers, none, uniform)
        self._parents[1] = _predict(one_customers, one, self._parents[0])
        self._tables[0], self._tables[1] = none.sum(keepdims=True), one.sum(axis=1, keepdims=True)
        self._tables[2] = np.zeros(SYMBOLS * SYMBOLS, np.int64)
        self._tables[2][contexts] = two.sum(axis=1)
        # Contexts never seen use their parent.
        self.rows = np.concatenate([self._parents[1], _predict(customers, two, self._parents[1][last])])
        self.row_of = np.tile(np.arange(SYMBOLS, dtype=np.int32), SYMBOLS)
        self.row_of[contexts] = SYMBOLS + np.arange(len(contexts), dtype=np.int32)

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """What tasks need: a row for every context, and the log probabilities of the rows."""
        return self.row_of, np.log(self.rows).astype(np.float32)


def number_cells(symbols: np.ndarray) -> np.ndarray:
    """Context and symbol as one number, for sequences that each close with STOP."""
    last = np.concatenate([[STOP], symbols[:-1]])
    before = np.where(last == STOP, STOP, np.concatenate([[STOP], last[:-1]]))
    return (before * SYMBOLS + last) * SYMBOLS + symbols


def cells_of(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For words given as joined bytes and lengths: context and byte of every letter and word end as one number, and where each word starts."""
    symbols = np.full(len(data) + len(sizes), STOP, np.int64)
    symbols[np.arange(len(data)) + np.repeat(np.arange(len(sizes)), sizes)] = data
    starts = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]]).astype(np.int64)
    return number_cells(symbols), starts


def log_spelling(table: tuple[np.ndarray, np.ndarray], cells: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Log probability of every word's letters and end."""
    row_of, logs = table
    context, byte = np.divmod(cells, SYMBOLS)
    return np.add.reduceat(logs[row_of[context], byte].astype(float), starts)
