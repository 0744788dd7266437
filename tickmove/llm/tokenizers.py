"""Token ids as the library of a tokenizer file gives them.

Special strings inside a text are recognised as each library does by default, no
begin or end token is added, and nothing is truncated.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import sentencepiece
import tiktoken
import tokenizers

#: The split pattern of byte-level BPE: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A single space between two other characters always starts a token of its own match,
#: so a text may be cut before it without changing any id.
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
#: Characters of a long text that are encoded at a time.
PIECE_CHARS = 1 << 16

#: White space longer than this is encoded by the tokenizer's own library, since the fast one's pattern search gives up on it.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % PIECE_CHARS)

Encode = Callable[[list[str]], list[Sequence[int]]]


def safe_pieces(text: str, chars: int = PIECE_CHARS) -> Iterator[str]:
    """The text in order, cut at the first safe place after every ``chars`` characters."""
    start = 0
    while len(text) - start > chars and (cut := SAFE_CUT.search(text, start + chars)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def around_long_space(text: str, special: tuple[str, ...] = ()) -> Iterator[tuple[str, bool]]:
    """The text in order as (part, whether it is long white space), cut where no token can cross.

    The last white-space sign before other text may open the next token, so it goes with
    that text; before one of the ``special`` strings it can't.
    """
    start = 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) or special and text.startswith(special, run.end()) else run.end() - 1
        yield text[start:run.start()], False
        yield text[run.start():end], True
        start = end
    yield text[start:], False


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write bytes with: visible Latin-1 as itself, the rest from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


def _as_ranks(spec: dict) -> tiktoken.Encoding | None:
    """The same vocabulary for tiktoken, several times faster; None if the file isn't plain byte-level BPE."""
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    plain = (model["type"] == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
             and not split.get("add_prefix_space") and not spec.get("normalizer") and not model.get("ignore_merges"))
    if not plain:
        return None
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    ids = [model["vocab"][a + b] for a, b in merges]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    if ids != sorted(set(ids)) or len(ids) + 256 + len(special) != len(model["vocab"].keys() | special.keys()):
        return None
    letters = _byte_letters()
    ranks = {bytes(map(letters.__getitem__, token)): i for token, i in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=4)
def encoder(tokenizer_file: str, plain: bool = False) -> Encode:
    """A function from texts to their ids, loaded once for each worker process. ``plain`` reads special strings as any other text."""
    if tokenizer_file.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=tokenizer_file).encode
    with open(tokenizer_file, encoding="utf-8") as f:
        fast = _as_ranks(json.load(f))
    slow = tokenizers.Tokenizer.from_file(tokenizer_file)
    slow.encode_special_tokens = plain

    def by_library(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in slow.encode_batch_fast(texts, add_special_tokens=False)]

    if fast is None:
        return by_library
    special = () if plain else tuple(fast.special_tokens_set)

    def one(text: str) -> list[int]:
        return fast.encode_ordinary(text) if plain else fast.encode(text, allowed_special="all")

    def long(text: str) -> Iterator[int]:
        for part, space in around_long_space(text, special):
            for piece in [part] if space else safe_pieces(part):
                yield from by_library([piece])[0] if space else one(piece)

    return lambda texts: [list(long(text)) if len(text) > PIECE_CHARS else one(text) for text in texts]


def token_bytes(tokenizer_file: str) -> list[bytes]:
    """The bytes that each id of a byte-level ``.json`` vocabulary or of a ``.model`` stands for."""
    if tokenizer_file.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file)
        return [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("\u2581", " ").encode()
                for i in range(model.get_piece_size())]
    letters, vocabulary = _byte_letters(), tokenizers.Tokenizer.from_file(tokenizer_file).get_vocab()
    out = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        out[i] = bytes(map(letters.__getitem__, token)) if all(c in letters for c in token) else token.encode()
    return out
