"""Token ids of texts, word by word where the tokenizer allows it.

Encoding is the dearest step of any job that counts or packs tokens, and most
words of a corpus come again and again.  A tokenizer that drops white space and
splits by ``SPLIT`` never joins what a space parts, so a text's ids are those of
its words in turn, and words seen before are looked up.  Other tokenizers encode
whole texts."""

from __future__ import annotations

import json
import re
from hashlib import sha256
from itertools import islice
from struct import pack

# The split pattern of word-level tokenizers whose letters, digits and marks are encoded apart.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZERS = ["NFC", "Replace", "Lowercase"]
# Letters whose lower case is one letter and that no normal form changes, single digits, and marks but for the apostrophe.
LETTERS, DIGITS, MARKS = "A-Za-zÀ-ÖØ-öø-įı-ſ", "0-9", r"!-&(-/:-@\[-`{-~"
PARTS = re.compile(rf"[{LETTERS}]+|[{DIGITS}]|[{MARKS}]+")
PLAIN = re.compile(rf"[{LETTERS}{DIGITS}{MARKS}]+")
KEPT_WORDS = 250_000
LONGEST_KEPT = 40  # characters of a kept word, so that all of them stay within some 80 MB


def _splits_by_words(definition: dict) -> bool:
    steps = (definition.get("normalizer") or {}).get("normalizers") or []
    first = ((definition.get("pre_tokenizer") or {}).get("pretokenizers") or [{}])[0]
    return ([s["type"] for s in steps] == NORMALIZERS and first.get("pattern") == {"Regex": SPLIT}
            and first.get("invert") is True and definition.get("model", {}).get("type") == "BPE"
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"]
                        for t in definition.get("added_tokens", [])))


def _packed(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


class _Kept(dict):
    """Answers by ``answer``, kept for the next time.  Of too many, the half that came
    first stays, which holds the frequent ones; long keys are never kept."""

    def __init__(self, answer, most: int):
        self.answer, self.most = answer, most

    def __missing__(self, key: str) -> bytes:
        value, keep = self.answer(key)
        if keep and len(key) <= LONGEST_KEPT:
            if len(self) >= self.most:
                for late in list(islice(self, self.most // 2, None)):
                    del self[late]
            self[key] = value
        return value


class TokenEncoder:
    """Token ids of texts as little-endian unsigned 32-bit numbers, as the ``tokenizers``
    library gives them for ``definition`` without added special tokens.  Up to
    ``kept_words`` parts of words are remembered, and half as many whole ones."""

    def __init__(self, definition: str, kept_words: int = KEPT_WORDS):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parsed = json.loads(definition)
        self.by_words = _splits_by_words(parsed)
        self.special = re.compile("|".join(re.escape(t["content"]) for t in parsed.get("added_tokens", [])) or "(?!)")
        self.byte_letters = ByteLevel(add_prefix_space=False, use_regex=False)
        self.model = self.tokenizer.model
        self.parts = _Kept(self._part, kept_words)
        self.words = _Kept(self._word, kept_words // 2)

    def encode(self, text: str) -> bytes:
        if not self.by_words:
            return self._whole(text)
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))

    def _word(self, word: str) -> tuple[bytes, bool]:
        """The ids of what stands between spaces; kept from its second time on."""
        if not PLAIN.fullmatch(word) or self.special.search(word):
            return self._whole(word), True
        parts = PARTS.findall(word.lower())
        seen = all(map(self.parts.__contains__, parts))
        return b"".join(map(self.parts.__getitem__, parts)), seen

    def _part(self, part: str) -> tuple[bytes, bool]:
        """The ids of letters, a digit or marks, which the tokenizer takes for one word."""
        text = part if part.isascii() else self.byte_letters.pre_tokenize_str(part)[0][0]
        return _packed([token.id for token in self.model.tokenize(text)]), True

    def _whole(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)


class PieceEncoder:
    """Token ids of texts by a ``sentencepiece`` model, in the same form."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)

    def encode(self, text: str) -> bytes:
        return _packed(self.processor.encode(text, add_bos=False, add_eos=False))


_encoders: dict[tuple[str, bytes, int], TokenEncoder | PieceEncoder] = {}  # for the tasks that a Python worker runs in turn


def encoder_for(file_name: str, content: bytes, kept_words: int = KEPT_WORDS) -> TokenEncoder | PieceEncoder:
    """The encoder that a tokenizer file defines: sentencepiece for ``.model``, else tokenizers.
    A worker keeps the last one with the words that it has seen."""
    key = (file_name, sha256(content).digest(), kept_words)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(content) if file_name.endswith(".model") else TokenEncoder(content.decode("utf-8"), kept_words)
    return _encoders[key]
