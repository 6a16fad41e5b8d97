"""Encode text as token ids on executors using the ``tokenizers`` library.

Many tokenizers ignore case and whitespace and never merge a word with trailing punctuation. For these, a text's ids
are the concatenation of its words' ids, so encodings can be cached per word, which is several times faster.
"""

from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gradewright.llm.arrays import build_binary_array, flatten_binary_array
from gradewright.llm.symbols import Words

# Cache token ids for up to this many short words (about 100 MB). Other words are encoded on demand.
_MAX_CACHED_WORDS = 690_000
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 200

_PROBE_TEXT = " It's  in NewYork,\tat 10 000.5 ft.\r\n\nNaïve IDEAS, e.g., of\x0bthe\x0c東京 hyperunpronounceabilities... ! "


def encode_full_texts(
    texts: pa.Array, tokenizer: Tokenizer, dtype: np.dtype
) -> list[bytes]:
    """Encode each text in full and return its token ids packed as bytes."""
    return [
        np.array(
            tokenizer.encode(text.as_py(), add_special_tokens=False).ids, dtype
        ).tobytes()
        for text in texts
    ]


def supports_word_encoding(tokenizer: Tokenizer) -> bool:
    """Check whether ``encode_by_words`` matches ``encode_full_texts`` on probes that exercise all its assumptions."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probes = pa.array([_PROBE_TEXT, *added_tokens, *map(str.upper, added_tokens)])
    dtype = np.dtype("<u4")
    return encode_by_words(probes, tokenizer, dtype, {}) == encode_full_texts(
        probes, tokenizer, dtype
    )


def encode_by_words(
    texts: pa.Array, tokenizer: Tokenizer, dtype: np.dtype, cache: dict[bytes, bytes]
) -> list[bytes]:
    """Encode each text word by word and return its packed token ids, reading and updating ``cache`` in place."""
    words = Words(_separate_punctuation(texts))
    vocabulary = words.vocabulary.view(pa.string())
    normalized = pc.if_else(
        pc.utf8_is_alpha(vocabulary), pc.ascii_lower(vocabulary), vocabulary
    ).dictionary_encode()
    unique_words = normalized.dictionary.view(pa.binary()).to_numpy(False)
    ids = list(map(cache.get, unique_words))
    cache_misses = [code for code, cached_ids in enumerate(ids) if cached_ids is None]
    new_entries = _encode_new_words(
        unique_words[cache_misses].tolist(), tokenizer, dtype
    )
    for code in cache_misses:
        ids[code] = new_entries[unique_words[code]]
    if len(cache) + len(new_entries) <= _MAX_CACHED_WORDS:
        cache.update(
            entry
            for entry in new_entries.items()
            if len(entry[0]) <= _MAX_CACHED_WORD_LENGTH
        )
    data, offsets = flatten_binary_array(
        pa.array(ids, pa.large_binary()).take(normalized.indices.take(words.codes))
    )
    return [
        data[start:end].tobytes()
        for start, end in pairwise(offsets[words.offsets].tolist())
    ]


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a lowercase ASCII letter and a following period or comma."""
    data, offsets = flatten_binary_array(texts)
    punct_indices = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    split_points = punct_indices[
        (data[punct_indices - 1] >= ord("a")) & (data[punct_indices - 1] <= ord("z"))
    ]
    return build_binary_array(
        np.insert(data, split_points, ord(" ")),
        offsets + np.searchsorted(split_points, offsets),
    )


def _encode_new_words(
    words: list[bytes], tokenizer: Tokenizer, dtype: np.dtype
) -> dict[bytes, bytes]:
    """Map each word to its packed token ids. Lowercase ASCII words can skip normalization and pre-tokenization."""
    tokenize = tokenizer.model.tokenize
    ids = {}
    non_alpha_words = []
    for word in words:
        if word.isalpha():
            ids[word] = np.array(
                [token.id for token in tokenize(word.decode())], dtype
            ).tobytes()
        else:
            non_alpha_words.append(word)
    for batch in batched(non_alpha_words, _WORDS_PER_CALL):
        encoding = tokenizer.encode(
            [word.decode() for word in batch],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        packed = np.array(encoding.ids, dtype).tobytes()
        offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            * dtype.itemsize
        )
        ids.update(
            zip(batch, (packed[start:end] for start, end in pairwise(offsets.tolist())))
        )
    return ids
