"""Shared tokenizer utilities for reading vocabulary files and splitting texts into dictionary-encoded pre-tokens."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from wellpanel.llm.kernels import iter_batch_slices

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokens are deduplicated within each slice of this size, so each is encoded once per slice.
TOKENIZER_SLICE_BYTES = 2 * 2**20

# Vocabularies are broadcast, so their size is capped. Published vocabularies are a few megabytes.
_MAX_FILE_BYTES = 64 * 2**20


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"Name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(folder, name)


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file as bytes. The file only needs to exist on the driver."""
    if (size := os.path.getsize(path)) > _MAX_FILE_BYTES:
        raise ValueError(
            f"{path} has {size} bytes; a vocabulary may have {_MAX_FILE_BYTES}"
        )
    return Path(path).read_bytes()


def pre_tokenize(
    texts: pa.Array, find_starts: Callable[[bytes, np.ndarray], np.ndarray]
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the pre-tokens of all texts as dictionary-encoded bytes, and the offsets delimiting each text's pre-tokens.

    ``find_starts`` takes concatenated UTF-8 texts and their boundary offsets, and returns each pre-token's start offset.
    """
    pre_tokens, counts = [], [[0]]
    for row_slice in iter_batch_slices(texts):
        encoded = texts[row_slice].cast(pa.binary()).to_pylist()
        data = b"".join(encoded)
        bounds = np.cumsum([0, *map(len, encoded)])
        offsets = np.append(find_starts(data, bounds), len(data))
        buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
        pre_tokens.append(pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers))
        counts.append(np.diff(np.searchsorted(offsets, bounds)))
    return pa.concat_arrays(pre_tokens).dictionary_encode(), np.cumsum(
        np.concatenate(counts)
    )
