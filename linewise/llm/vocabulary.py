"""Load a byte-level BPE tokenizer from a ``tokenizers`` JSON file."""

import json
import os
from dataclasses import dataclass
from pathlib import Path
from typing import Self

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# In the file, printable bytes map to themselves and the rest to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
BYTE_TO_UNICODE = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def _is_plain_byte_bpe(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and all(char in model["vocab"] for char in BYTE_TO_UNICODE)
        and not any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in _UNSUPPORTED_ADDED_TOKEN_OPTIONS
        )
    )


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, with tokens encoded using ``BYTE_TO_UNICODE``.

    Attributes:
        ids: The id of each token.
        merges: The token pairs to merge, highest priority first.
        added: The id of each added token, a string that is always encoded as a single token.
    """

    ids: dict[str, int]
    merges: list[tuple[str, str]]
    added: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a local tokenizer file, by default ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

        Raises:
            ValueError: If the tokenizer is not plain byte-level BPE, or modifies text before
                pre-tokenization.
        """
        tokenizer_path = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        config = json.loads(tokenizer_path.read_bytes())
        if not _is_plain_byte_bpe(config):
            raise ValueError(
                f"{tokenizer_path} is not a plain byte-level BPE tokenizer"
            )
        model = config["model"]
        return cls(
            model["vocab"],
            [
                tuple(pair.split(" ") if isinstance(pair, str) else pair)
                for pair in model["merges"]
            ],
            {
                token["content"].encode(): token["id"]
                for token in config["added_tokens"]
            },
        )
