"""Results for the pieces of texts, each distinct piece worked out once per worker."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

#: Distinct pieces that a table holds at most (about 200 bytes each) unless told otherwise; then it starts anew.
KEPT_PIECES = 700_000


class PieceMemo(dict):
    """A table from pieces to results that works out what it doesn't hold yet."""

    def __init__(self, work_out: Callable, start: dict | None = None, most: int = KEPT_PIECES) -> None:
        super().__init__(start or {})
        self._work_out = work_out
        self._start = start or {}
        self._most = most + len(self._start)

    def __missing__(self, piece: str):
        result = self[piece] = self._work_out(piece)
        return result

    def make_room(self) -> None:
        """Start anew if the table is full."""
        if len(self) > self._most:
            self.clear()
            self.update(self._start)

    def results(self, pieces: Iterable[str]) -> Iterator:
        """The results of a text's pieces, in order."""
        self.make_room()
        return map(self.__getitem__, pieces)
