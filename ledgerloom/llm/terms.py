"""Terms of texts: runs of ASCII letters and digits and of all characters
beyond ASCII, with A-Z in lower case."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ledgerloom.llm.words import Words, buffers, split

#: Each byte as it stands in a term, or a space if it stands between terms.
_IN_TERMS = np.full(256, 32, dtype=np.uint8)
for _first, _last in ((48, 57), (97, 122), (128, 255)):
    _IN_TERMS[_first : _last + 1] = np.arange(_first, _last + 1)
_IN_TERMS[65:91] = np.arange(97, 123)


def split_terms(texts: pa.Array) -> Words:
    """Find the terms of every text.  Places in ``data`` are those in the text."""
    data, offsets = buffers(texts)
    plain = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(_IN_TERMS[data])])
    return split(plain, lower=False)


def free_name(columns: list[str], name: str) -> str:
    """``name``, with underscores in front until no column is called that."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name = "_" + name
    return name
