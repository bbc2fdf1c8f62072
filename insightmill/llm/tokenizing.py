"""Token ids of batches of texts, for use inside tasks."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE

from insightmill.llm.spans import chunk_texts

MEMO_WORDS = 1_200_000
CACHE_BYTES = 48 << 20

_WORDS_PER_CALL = 256
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_PROBE_TEXT = "One  two,\tthree.\nIt's 45\r\n\x0b\x0cof them ́e <b>Été "


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """By id, how many bytes of text a token stands for, if the tokenizer spells every byte as one character."""
    spells_bytes = (
        tokenizer.pre_tokenizer
        and tokenizer.pre_tokenizer.pre_tokenize_str("é")[0][0] == "Ã©"
    )
    if not spells_bytes or not isinstance(tokenizer.model, BPE):
        return None
    if tokenizer.model.unk_token or tokenizer.model.continuing_subword_prefix:
        return None
    suffix = tokenizer.model.end_of_word_suffix or ""
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = [
        len(token.removesuffix(suffix)) for token in vocabulary
    ]
    return lengths


class TextEncoder:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A tokenizer that drops white space encodes every word on its own. For such a one, each distinct word is encoded
    once and then looked up, which is several times faster. The memo starts anew when it is full.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(self._tokenizer)
        self._forget()
        probe = pa.array([_PROBE_TEXT])
        self._drops_space = self._word_by_word(probe).equals(self._whole(probe))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text."""
        return self._word_by_word(texts) if self._drops_space else self._whole(texts)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        parts = []
        for slab in chunk_texts(texts):
            encodings = self._tokenizer.encode_batch_fast(
                texts[slab].to_pylist(), add_special_tokens=False
            )
            parts.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(parts)

    def _word_ends(self, line: str, ids: np.ndarray, count: int) -> np.ndarray | None:
        """Where each of a line's words ends among its ids, if the tokens' lengths account for every byte of them."""
        normalizer = self._tokenizer.normalizer
        data = np.frombuffer(
            f"{normalizer.normalize_str(line) if normalizer else line} ".encode(),
            np.uint8,
        )
        spaces = np.flatnonzero(data == ord(" "))
        covered = np.append(0, np.cumsum(self._token_bytes[ids]))
        if len(spaces) != count or covered[-1] != len(data) - count:
            return None
        return covered.searchsorted(spaces - np.arange(count))

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encoding the words as one line takes half the time, but needs ``_word_ends`` to tell them apart again."""
        ends = None
        if self._token_bytes is not None:
            (encoding,) = self._tokenizer.encode_batch_fast(
                [line := " ".join(words)], add_special_tokens=False
            )
            ends = self._word_ends(
                line, ids := np.array(encoding.ids, np.uint32), len(words)
            )
        if ends is None:
            encoding = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids = encoding.ids
            ends = np.searchsorted(encoding.word_ids, np.arange(len(words)), "right")
        return pa.ListArray.from_arrays(
            np.append(0, ends).astype(np.int32), pa.array(ids, pa.uint32())
        )

    def _word_by_word(self, texts: pa.Array) -> pa.ListArray:
        if (
            len(self._words) > MEMO_WORDS
            or self._words.nbytes + self._ids.nbytes > CACHE_BYTES
        ):
            self._forget()
        split = pc.ascii_split_whitespace(texts.cast(pa.string()))
        coded = split.flatten().dictionary_encode()

        # The memo is held against the few distinct words of these texts, so no large hash table is ever built.
        matches = pc.index_in(self._words, coded.dictionary)
        places = np.full(len(coded.dictionary), -1)
        places[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
        new = coded.dictionary.filter(places < 0)
        places[places < 0] = len(self._words) + np.arange(len(new))
        calls = (
            new.slice(start, _WORDS_PER_CALL).to_pylist()
            for start in range(0, len(new), _WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._encode_words, calls)])
        self._words = pa.concat_arrays([self._words, new])
        by_word = self._ids.take(places).take(coded.indices)
        return pa.ListArray.from_arrays(
            by_word.offsets.take(split.offsets), by_word.values
        )
