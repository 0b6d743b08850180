"""The pieces of a SentencePiece BPE model, and the units that a text falls into."""

from __future__ import annotations

import re
from functools import lru_cache

import sentencepiece

SPACE = "▁"
_UNIT = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class Vocabulary:
    """Pieces by text, with their ids and scores.

    No piece may hold a space mark after another character, so a text can be
    worked on unit by unit: a run of space marks and the word behind it. Models
    for which this does not hold are refused.
    """

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.processor.get_piece_size()
        plain = [
            i
            for i in range(size)
            if not (
                self.processor.is_control(i)
                or self.processor.is_unknown(i)
                or self.processor.is_byte(i)
                or self.processor.is_unused(i)
            )
        ]
        self.ids = {self.processor.id_to_piece(i): i for i in plain}
        self.scores = {i: self.processor.get_score(i) for i in plain}
        self.byte_ids = [self.processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.size = size
        crossing = [p for p in self.ids if SPACE in p.lstrip(SPACE)]
        if crossing or not all(self.processor.is_byte(i) for i in self.byte_ids):
            raise ValueError("the model must have byte pieces, and spaces only in front of words")

    def units(self, text: str) -> list[str]:
        """Split a text, normalised as the model asks, into its units."""
        text = self.processor.normalize(text)
        if f"{SPACE}{SPACE}" in text or not text.startswith(SPACE) or text.endswith(SPACE):
            return _UNIT.findall(text)
        return [SPACE + word for word in text[1:].split(SPACE)]


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Vocabulary:
    """The vocabulary of a model file's content, loaded once in each Python process."""
    return Vocabulary(model)
