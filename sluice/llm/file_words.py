"""A file-backed array of 64-bit words that fetches pages on demand."""

from collections.abc import Callable
from copy import copy

import numpy as np

WORD_DTYPE = np.dtype("<u8")
_PAGE_WORDS = 512
# On remote storage a request costs more than a few extra pages, so nearby reads are coalesced.
_MAX_GAP_PAGES = 8


class FileWords:
    """A lazy array of ``n_words`` words at byte ``offset``, read via ``read_at(count, offset)``.

    Slicing returns a view without any I/O. Indexing with an integer or an array returns the words
    at those indices. All views share a page cache, so accessing a cached page triggers no read.
    """

    def __init__(self, read_at: Callable[[int, int], bytes], offset: int, n_words: int):
        self._read_at = read_at
        self._offset = offset
        self._places = range(n_words)
        self._words = np.empty(n_words, WORD_DTYPE)
        self._is_fetched = np.zeros(-(-n_words // _PAGE_WORDS), bool)

    def __len__(self) -> int:
        return len(self._places)

    def __getitem__(self, where: slice | int | np.ndarray) -> "FileWords | np.ndarray":
        if isinstance(where, slice):
            view = copy(self)
            view._places = self._places[where]
            return view
        indices = self._places.start + self._places.step * np.asarray(where).astype(
            np.int64
        )
        pages = np.unique(indices // _PAGE_WORDS)
        pages = pages[~self._is_fetched[pages]]
        for page_group in np.split(
            pages, np.flatnonzero(np.diff(pages) > _MAX_GAP_PAGES) + 1
        ):
            if len(page_group):
                self._fetch(int(page_group[0]), int(page_group[-1]) + 1)
        return self._words[indices]

    def _fetch(self, first_page: int, stop_page: int) -> None:
        words = self._words[first_page * _PAGE_WORDS : stop_page * _PAGE_WORDS]
        offset = self._offset + first_page * _PAGE_WORDS * WORD_DTYPE.itemsize
        content = self._read_at(words.nbytes, offset)
        if len(content) != words.nbytes:
            raise ValueError(f"The file ends before byte {offset + words.nbytes}")
        words[:] = np.frombuffer(content, WORD_DTYPE)
        self._is_fetched[first_page:stop_page] = True


def find_floor_indices(
    sorted_words: FileWords | np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return the index of the last word <= each value, using a vectorized binary search.

    Every value must be greater than or equal to the first word.
    """
    indices = np.zeros(len(values), np.int64)
    size = len(sorted_words)
    while size > 1:
        half = size // 2
        indices += half * (sorted_words[indices + half] <= values)
        size -= half
    return indices
