"""Utilities for loading tokenizers and encoding individual words."""

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from metricloom.llm.batches import to_binary_array, to_list_array, sizes_to_offsets

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Token ids are passed as packed bytes, since Spark copies binary in bulk but arrays element by element.
TOKEN_ID_DTYPE = np.dtype("<i4")
WORDS_PER_CALL = 256


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], filename)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled. Executors need no access to the file."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def batch_words(words: Sequence[bytes]) -> Iterator[Sequence[bytes]]:
    """Split words into batches sized for a single tokenizer call."""
    return (
        words[start : start + WORDS_PER_CALL]
        for start in range(0, len(words), WORDS_PER_CALL)
    )


def encode_words(tokenizer: Tokenizer, words: Sequence[bytes]) -> pa.Array:
    """Encode each word independently and return its token ids as packed bytes."""
    ids = [np.empty(0, TOKEN_ID_DTYPE)]
    token_counts = [np.empty(0, np.int64)]
    for batch in batch_words(words):
        texts = [word.decode(errors="replace") for word in batch]
        encoding = tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, TOKEN_ID_DTYPE))
        token_counts.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
        )
    return to_binary_array(
        np.concatenate(ids),
        sizes_to_offsets(np.concatenate(token_counts)) * TOKEN_ID_DTYPE.itemsize,
    )


def id_lists(packed: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Unpack token ids into integer lists, split at the given byte offsets."""
    return to_list_array(
        packed.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize
    )
