"""Helpers shared by the text operators: Arrow text columns as bytes, blocks of texts, worker state."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa

# Long texts are cut into pieces of this many bytes where features are counted, so the
# arrays a task holds stay small whatever the length of one text.
PIECE_BYTES = 1 << 17


def as_bytes(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of each text; nulls stay None."""
    return column.cast(pa.large_binary()).to_pylist()


def pieces(texts: list[bytes], piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Join texts into blocks: ``(bytes, piece starts, text number of each piece)``.

    A block holds about ``piece_bytes`` bytes.  A longer text becomes several pieces, cut at
    fixed lengths, so what is counted depends on the text alone.  Empty texts have no piece.
    """
    parts: list[bytes] = []
    owners: list[int] = []
    held = 0
    for number, text in enumerate(texts):
        for start in range(0, len(text), piece_bytes):
            part = text[start : start + piece_bytes]
            if held and held + len(part) > piece_bytes:
                yield _block(parts, owners)
                parts, owners, held = [], [], 0
            parts.append(part)
            owners.append(number)
            held += len(part)
    if parts:
        yield _block(parts, owners)


def _block(parts: list[bytes], owners: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum(lengths) - lengths, np.array(owners)


def worker_state(name: str, make: Callable[[], Any]) -> Any:
    """A value made once per worker process and kept for its later tasks.

    Task functions travel by value, so their module globals start anew in every task; a
    module object of its own in ``sys.modules`` lasts as long as the worker process.
    """
    held = sys.modules.setdefault("tessera_worker_state", types.ModuleType("tessera_worker_state"))
    if not hasattr(held, name):
        setattr(held, name, make())
    return getattr(held, name)
