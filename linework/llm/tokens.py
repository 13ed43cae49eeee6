"""Fast token ids for byte-level BPE vocabularies in the ``tokenizers`` JSON format."""

from __future__ import annotations

import json
import re
from functools import cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The split pattern of byte-level BPE vocabularies of this family.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The split pattern runs out of stack on white space much longer than this.
_LONG_BLANK = re.compile(r"\s{50000}")


def _byte_of_char() -> dict[str, int]:
    """The vocabulary file writes visible bytes as themselves, the others as characters from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenEncoder:
    """Texts to token ids; a text is cut at the vocabulary's added tokens, which have ids of their own."""

    def __init__(self, vocabulary_json: str) -> None:
        file = json.loads(vocabulary_json)
        self._json = vocabulary_json
        vocabulary = file["model"]["vocab"]
        # Ids must rise in merge order, as the encoder takes them for priorities.
        ids = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in file["model"]["merges"]]
        if ids != sorted(ids):
            raise ValueError("the vocabulary's ids do not follow its merges")
        added = file.get("added_tokens", [])
        special = {t["content"]: t["id"] for t in added}
        if any(t.get(k) for t in added for k in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that depend on the text around them are not supported")
        if any(a != b and b.startswith(a) for a in special for b in special):
            raise ValueError("added tokens that begin with each other are not supported")
        of_char = _byte_of_char()
        ranks = {bytes(of_char[c] for c in t): i for t, i in vocabulary.items() if t not in special}
        self.size = max(*vocabulary.values(), *special.values()) + 1
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self._coder = tiktoken.Encoding("corpus", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian integers of ``dtype``."""
        if _LONG_BLANK.search(text):
            return np.array(self._plain.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()
        return self._coder.encode_to_numpy(text, allowed_special="all").astype(self.dtype).tobytes()

    @cached_property
    def _plain(self) -> Tokenizer:
        """A slower encoder that takes any text."""
        return Tokenizer.from_str(self._json)
