"""A word-level BPE vocabulary in the JSON format of the ``tokenizers`` library.

The library is used only for the file's normalizer and pre-tokenizer, because their Unicode tables are part of the
format's semantics and differ from Python's.
"""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallymill.llm.batches import (
    to_list_array,
    concatenate_lists,
    filter_lists,
    list_lengths,
    factorize,
    lengths_to_offsets,
)
from tallymill.llm.bpe.merges import MergeRules

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


class Vocabulary:
    """Encodes single words and decodes ids. Raises ``ValueError`` for a tokenizer that does not work word by word."""

    def __init__(self, description: str):
        config = json.loads(description)
        model = config["model"]
        added_tokens = config["added_tokens"]
        if (
            model["type"] != "BPE"
            or config["decoder"]
            or any(model.get(name) for name in _UNSUPPORTED_OPTIONS)
        ):
            raise ValueError(
                f"Only BPE without a decoder and without {', '.join(_UNSUPPORTED_OPTIONS)} is supported"
            )
        if any(
            token["normalized"]
            or token["single_word"]
            or re.search(r"\s", token["content"])
            for token in added_tokens
        ):
            raise ValueError(
                "Added tokens must be matched as written and hold no white space"
            )
        tokenizer = Tokenizer.from_str(description)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        if not self._pre_tokenizer or self._pieces(
            " a \t\n\x0b\x0c\rb "
        ) != self._pieces("a") + self._pieces("b"):
            raise ValueError("The tokenizer must split at white space and drop it")

        token_to_id = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        self._added = {token["content"]: token["id"] for token in added_tokens}
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, sorted(self._added, reverse=True))) or '(?!)'})"
        )
        id_to_token = {
            token_id: token for token, token_id in (token_to_id | self._added).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeRules(
            [
                (token_to_id[left], token_to_id[right], token_to_id[left + right])
                for left, right in pairs
            ]
        )
        # Map code points to ids for non-final and word-final positions. Unknown and out-of-range code points get -1.
        max_code_point = max(
            ord(token[0]) for token in token_to_id if token[1:] in ("", word_suffix)
        )
        self._symbols = np.array(
            [
                [
                    token_to_id.get(chr(code_point) + suffix, -1)
                    for code_point in range(max_code_point + 1)
                ]
                + [-1]
                for suffix in ("", word_suffix)
            ],
            np.int32,
        )

    def _pieces(self, text: str) -> list[str]:
        normalized = self._normalizer.normalize_str(text) if self._normalizer else text
        return [piece for piece, _ in self._pre_tokenizer.pre_tokenize_str(normalized)]

    def _encode_plain(self, texts: list[str]) -> pa.ListArray:
        pre_tokenized = [self._pieces(text) for text in texts]
        codes, unique_pieces = factorize(
            pa.array(
                [piece for pieces in pre_tokenized for piece in pieces], pa.string()
            )
        )
        lengths = pc.utf8_length(unique_pieces).to_numpy()
        code_points = np.frombuffer(
            "".join(unique_pieces.to_numpy(zero_copy_only=False)).encode("utf-32-le"),
            "<u4",
        )
        symbols = self._symbols[0].take(code_points, mode="clip")
        last_indices = lengths_to_offsets(lengths)[1:] - 1
        symbols[last_indices] = self._symbols[1].take(
            code_points[last_indices], mode="clip"
        )
        merged = self._merges.apply(
            filter_lists(to_list_array(lengths, symbols), symbols >= 0)
        )
        return concatenate_lists(
            merged.take(codes), [len(pieces) for pieces in pre_tokenized]
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each raw word to token ids using the merge rules."""
        parts_per_word = [
            self._added_pattern.split(word)
            for word in words.to_numpy(zero_copy_only=False)
        ]
        all_parts = pa.array(
            [*self._added, *(part for parts in parts_per_word for part in parts)],
            pa.string(),
        )
        codes, unique_parts = factorize(all_parts)
        added_ids = pa.array(
            [[token_id] for token_id in self._added.values()], pa.list_(pa.int32())
        )
        ids = pa.concat_arrays(
            [
                added_ids,
                self._encode_plain(
                    unique_parts[len(added_ids) :].to_numpy(zero_copy_only=False)
                ),
            ]
        )
        return concatenate_lists(
            ids.take(codes[len(added_ids) :]), [len(parts) for parts in parts_per_word]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to space-separated tokens. Null and unknown ids are skipped."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        token_lists = to_list_array(list_lengths(ids), tokens)
        return pc.binary_join(
            filter_lists(token_lists, tokens.is_valid().to_numpy(zero_copy_only=False)),
            " ",
        )
