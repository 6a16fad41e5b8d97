"""Word and byte tokenization, as SQL expressions and as executor-side arrays covering a whole batch."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gradewright.functions.sql import literal
from gradewright.llm.arrays import (
    build_binary_array,
    flatten_binary_array,
    counts_to_offsets,
)

# Matches words delimited by ASCII whitespace.
NON_WHITESPACE = r"[^\x20\x09-\x0D]+"
# Matches words delimited by non-alphanumeric ASCII characters. The text must already be lowercased.
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: str) -> str:
    """Lowercase A-Z only. Unlike ``str.lower``, this always preserves character offsets."""
    return text.encode().lower().decode()


def extract_terms(text: str) -> list[str]:
    """Return the alphanumeric words in a text, with A-Z lowercased."""
    return re.findall(ALPHANUMERIC, lower_ascii(text))


def extract_terms_sql(text: str) -> str:
    """Return a SQL expression equivalent to ``extract_terms``."""
    lowercased = (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
    return f"regexp_extract_all({lowercased}, {literal(ALPHANUMERIC)}, 0)"


class Bytes:
    """Concatenated bytes of a batch of texts, where text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, texts: pa.Array):
        self.codes, self.offsets = flatten_binary_array(texts)
        self.hashes = self.codes

    def join(self, selection: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Concatenate the selected bytes into binary values, with ``counts[i]`` bytes in value ``i``."""
        return build_binary_array(self.codes[selection], counts_to_offsets(counts))


class Words:
    """Dictionary-encoded words of a batch of texts, where text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``.

    Codes are indices into ``vocabulary`` and are only valid within this batch.
    """

    def __init__(self, texts: pa.Array, pattern: str = NON_WHITESPACE):
        data, text_offsets = flatten_binary_array(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        is_word_byte = np.array(
            [re.fullmatch(pattern, chr(byte)) is not None for byte in range(256)]
        )
        boundaries = np.flatnonzero(np.diff(is_word_byte[data], prepend=False))
        words_and_delimiters = build_binary_array(
            data, np.append(boundaries, len(data))
        )
        encoded = words_and_delimiters.take(
            np.arange(0, len(boundaries), 2)
        ).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.offsets = np.searchsorted(boundaries, text_offsets) // 2

    @classmethod
    def terms(cls, texts: pa.Array) -> "Words":
        """Tokenize texts using the same rules as ``extract_terms``."""
        return cls(pc.ascii_lower(texts), ALPHANUMERIC)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit word hash for each entry in ``codes``. Hashes are stable across batches."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(False)), np.uint64
        )[self.codes]

    def join(self, selection: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the selected words into space-separated binary values, with ``counts[i]`` words in value ``i``."""
        words = self.vocabulary.take(self.codes[selection])
        return pc.binary_join(
            pa.LargeListArray.from_arrays(counts_to_offsets(counts), words), b" "
        )
