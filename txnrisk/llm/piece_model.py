"""SentencePiece model parsing and single-pass tokenization with an Aho-Corasick automaton."""

import math
import re
from array import array
from collections.abc import Iterator
from itertools import groupby, pairwise

import ahocorasick
from sentencepiece import SentencePieceProcessor

from txnrisk.llm.batches import BoundedCache

SPACE_MARKER = "▁"

_REMEMBERED_WORDS = 800_000
_MAX_CACHED_PAIRS = 1_000_000

# Field numbers and enum values from the SentencePiece model protobuf.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE, _MODEL_TYPE, _ADDS_SPACE = 3, 3, 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _USER_DEFINED = 1, 4

# Pre-tokenization patterns: split before spaces and before punctuation that follows a letter, before spaces
# only, or not at all. The first pattern that splits none of the model's pieces is used.
_WORD_PATTERNS = (
    r" *[^ ][^ ,.]*(?:(?<![a-z])[,.][^ ,.]*)*| +",
    r" *[^ ]+| +",
    r"(?s).+",
)


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message."""
    stream = iter(message)

    def read_varint(first_byte: int) -> int:
        return (
            first_byte
            if first_byte < 128
            else first_byte - 128 + (read_varint(next(stream)) << 7)
        )

    for first_byte in stream:
        field, wire_type = divmod(read_varint(first_byte), 8)
        value = (
            read_varint(next(stream))
            if wire_type in (0, 2)
            else {1: 8, 5: 4}[wire_type]
        )
        yield field, (
            value
            if wire_type == 0
            else bytes(byte for _, byte in zip(range(value), stream))
        )


class PieceModel:
    """Vocabulary of a unigram or BPE model, with the space marker replaced by a plain space."""

    def __init__(self, content: bytes):
        self.processor = SentencePieceProcessor(model_proto=content)
        fields = list(_parse_protobuf_fields(content))
        trainer, normalizer = (
            dict(_parse_protobuf_fields(dict(fields).get(field, b"")))
            for field in (_TRAINER, _NORMALIZER)
        )
        if trainer.get(_MODEL_TYPE, _UNIGRAM) not in (_UNIGRAM, _BPE):
            raise ValueError("Only unigram and BPE models have pieces to search for")
        self.is_bpe = trainer.get(_MODEL_TYPE) == _BPE
        self.adds_space = bool(normalizer.get(_ADDS_SPACE, True))
        types = [
            dict(_parse_protobuf_fields(piece)).get(_PIECE_TYPE, _NORMAL)
            for field, piece in fields
            if field == _PIECE
        ]
        self.pieces = [
            self.processor.id_to_piece(piece_id).replace(SPACE_MARKER, " ")
            for piece_id in range(len(types))
        ]
        self.ids = {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if types[piece_id] == _NORMAL
        }
        self.symbols = {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if types[piece_id] == _USER_DEFINED
        }
        self.scores = {
            piece: self.processor.get_score(piece_id)
            for piece, piece_id in self.ids.items()
        }

    def surface(self, piece_id: int) -> bytes:
        """Return the bytes that a piece id decodes to."""
        if self.processor.is_byte(piece_id):
            return bytes.fromhex(self.pieces[piece_id][3:5])
        is_special = self.processor.is_control(piece_id) or self.processor.is_unknown(
            piece_id
        )
        return (
            self.processor.decode([piece_id]) if is_special else self.pieces[piece_id]
        ).encode()


class PieceEncoder:
    """Encoder that reproduces SentencePiece ids by finding the best path through the lattice of matching pieces.

    For a unigram model, a path's score is the sum of its piece scores. BPE scores are merge ranks, whose sum is
    meaningless, so transitions are validated instead: a transition is valid only if running BPE on the characters
    of its two pieces yields the same two pieces. Exactly one path is valid, and it is the BPE encoding.
    """

    def __init__(self, content: bytes):
        self._model = model = PieceModel(content)
        self._automaton = ahocorasick.Automaton()
        for piece, piece_id in model.ids.items():
            self._automaton.add_word(
                piece,
                (piece_id, len(piece), 0.0 if model.is_bpe else model.scores[piece]),
            )
        self._automaton.make_automaton()
        self._start = len(model.pieces)
        self._texts = [*model.pieces, ""]
        self._alphabet = {piece for piece in model.ids if len(piece) == 1}
        self._byte_ids = [
            model.processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._falls_back = all(map(model.processor.is_byte, self._byte_ids))
        splitters = (re.compile(pattern).findall for pattern in _WORD_PATTERNS)
        self._split = next(
            split
            for split in splitters
            if all(len(split(piece)) == 1 for piece in model.ids)
        )
        self._symbols = re.compile(
            f"({'|'.join(map(re.escape, sorted(model.symbols, key=len, reverse=True)))})"
        )
        self._words = BoundedCache(self._encode_word, _REMEMBERED_WORDS)
        self._open_steps = BoundedCache(self._is_open, _MAX_CACHED_PAIRS)

    def encode(self, text: str) -> bytes:
        """Encode text and return its token ids as packed 32-bit integers."""
        text = self._model.processor.normalize(text).replace(SPACE_MARKER, " ")
        symbols, ids = self._model.symbols, []
        for part in self._symbols.split(text) if symbols else [text]:
            ids += (
                [array("i", [symbols[part]])]
                if part in symbols
                else map(self._words.__getitem__, self._split(part))
            )
        return b"".join(ids)

    def _encode_word(self, word: str) -> bytes:
        if self._alphabet.issuperset(word):
            return self._best_path(word).tobytes()
        ids = array("i")
        for in_alphabet, characters in groupby(word, self._alphabet.__contains__):
            run = "".join(characters)
            if in_alphabet:
                ids += self._best_path(run)
            elif self._falls_back:
                ids.extend(self._byte_ids[byte] for byte in run.encode())
            else:
                ids.append(self._model.processor.unk_id())
        return ids.tobytes()

    def _best_path(self, word: str) -> array:
        """Run a Viterbi search. At each position, the automaton's output links list every piece that ends there."""
        # Index -1 (the last element) is a sentinel for the start of the word.
        best_scores = [-math.inf] * len(word) + [0.0]
        last_ids = [self._start] * (len(word) + 1)
        is_unigram = not self._model.is_bpe
        valid_transitions = self._open_steps
        vocab_size = self._start
        for end, (piece_id, length, score) in self._automaton.iter(word):
            path_score = best_scores[end - length] + score
            if path_score > best_scores[end] and (
                is_unigram
                or valid_transitions[last_ids[end - length] * vocab_size + piece_id]
            ):
                best_scores[end], last_ids[end] = path_score, piece_id
        ids, end = array("i"), len(word) - 1
        while end >= 0:
            ids.append(last_ids[end])
            end -= len(self._texts[last_ids[end]])
        return ids[::-1]

    def _is_open(self, transition: int) -> bool:
        pieces = [self._texts[piece_id] for piece_id in divmod(transition, self._start)]
        parts = list("".join(pieces))
        scores = self._model.scores
        while len(parts) > 1:
            ranks = [
                scores.get(left + right, -math.inf) for left, right in pairwise(parts)
            ]
            merge_index = ranks.index(max(ranks))
            if ranks[merge_index] == -math.inf:
                break
            parts[merge_index : merge_index + 2] = [
                parts[merge_index] + parts[merge_index + 1]
            ]
        return parts == list(filter(None, pieces))
