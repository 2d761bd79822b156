"""Byte-level BPE vocabularies loaded from public tokenizer files."""

import base64
import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np

from kerbstone.llm.kernels.ragged import Ragged

NO_MERGE = np.iinfo(np.int64).max
# Bytes that tokenizer.json stores unescaped. The others map, in order, to code points starting at U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token ids to bytes, together with the BPE merge rules.

    Pairs are packed as ``left << 32 | right`` and merges as ``priority << 32 | merged id``, so the smallest
    merge is applied first. With ``whole_pieces``, a pre-token that is already in the vocabulary skips merging.
    """

    tokens: Ragged
    byte_ids: np.ndarray
    pairs: np.ndarray
    merges: np.ndarray
    whole_pieces: bool

    @classmethod
    def from_ranks(cls, path: str) -> "Vocabulary":
        """Load a file with one base64 token and its rank per line.

        Any two tokens whose concatenation is also a token can merge, lowest rank first.
        """
        lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
        token_to_id = {base64.b64decode(token): int(rank) for token, rank in lines}
        splits = [
            (token[:i], token[i:], rank)
            for token, rank in token_to_id.items()
            for i in range(1, len(token))
        ]
        return cls._of(
            token_to_id,
            [
                split
                for split in splits
                if split[0] in token_to_id and split[1] in token_to_id
            ],
            whole_pieces=True,
        )

    @classmethod
    def from_tokenizer_json(cls, path: str) -> "Vocabulary":
        """Load a byte-level ``tokenizer.json``. Special tokens can be decoded, but are encoded as ordinary text."""
        tokenizer = json.loads(Path(path).read_bytes())
        model = tokenizer["model"]
        pre_tokenizer = tokenizer["pre_tokenizer"] or {}
        split_config = (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("add_prefix_space"),
            pre_tokenizer.get("use_regex", True),
        )
        if (
            model["type"] != "BPE"
            or tokenizer["normalizer"]
            or split_config != ("ByteLevel", False, True)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        byte_decoder = dict(
            enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), start=0x100)
        )
        token_bytes = {
            token: token.translate(byte_decoder).encode("latin-1")
            for token in model["vocab"]
        }
        token_to_id = {
            added["content"].encode(): added["id"]
            for added in tokenizer["added_tokens"]
        }
        token_to_id |= {
            token_bytes[token]: token_id for token, token_id in model["vocab"].items()
        }
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merges = [
            (token_bytes[left], token_bytes[right], priority)
            for priority, (left, right) in enumerate(pairs)
        ]
        return cls._of(
            token_to_id, merges, whole_pieces=bool(model.get("ignore_merges"))
        )

    @classmethod
    def _of(
        cls,
        token_to_id: dict[bytes, int],
        merges: list[tuple[bytes, bytes, int]],
        whole_pieces: bool,
    ) -> "Vocabulary":
        id_to_token = [b""] * (max(token_to_id.values()) + 1)
        for token, token_id in token_to_id.items():
            id_to_token[token_id] = token
        return cls(
            Ragged.of_lengths(
                np.frombuffer(b"".join(id_to_token), np.uint8),
                np.array([*map(len, id_to_token)]),
            ),
            np.array([token_to_id[bytes([byte])] for byte in range(256)], np.int64),
            np.array(
                [
                    token_to_id[left] << 32 | token_to_id[right]
                    for left, right, _ in merges
                ],
                np.int64,
            ),
            np.array(
                [
                    priority << 32 | token_to_id[left + right]
                    for left, right, priority in merges
                ],
                np.int64,
            ),
            whole_pieces,
        )

    def decode(self, ids: Ragged) -> Ragged:
        if ids.values.max(initial=0) >= len(self.tokens.lengths):
            raise ValueError(f"Id {ids.values.max()} is not in the vocabulary")
        token_bytes = self.tokens.take(ids.values)
        return Ragged(token_bytes.values, token_bytes.bounds[ids.bounds])
