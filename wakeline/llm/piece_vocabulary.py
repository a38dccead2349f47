"""An array-backed SentencePiece vocabulary for vectorized lookups over chunks of text."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import sentencepiece

from wakeline.llm.batches import lengths_to_offsets, concat_ranges

_SPACE_MARK = "▁"
# Low enough that byte fallback is used only when no piece covers a character.
_BYTE_WEIGHT = -1e4
# Flattens the head of the Zipf-Mandelbrot distribution used to approximate BPE probabilities.
_RANK_SHIFT = 10


@dataclass(frozen=True)
class Trie:
    """A byte trie that stores each state's children as a slice of one flat array.

    State 0 is both the root and the dead state.
    """

    pieces: np.ndarray
    lowest: np.ndarray
    widths: np.ndarray
    bases: np.ndarray
    children: np.ndarray

    @classmethod
    def of(cls, piece_to_id: dict[bytes, int]) -> "Trie":
        edges: list[dict[int, int]] = [{}]
        pieces = [-1]
        for piece, piece_id in piece_to_id.items():
            state = 0
            for byte in piece:
                state = edges[state].setdefault(byte, len(edges))
                if state == len(edges):
                    edges.append({})
                    pieces.append(-1)
            pieces[state] = piece_id
        spans = [range(min(out, default=0), max(out, default=-1) + 1) for out in edges]
        children = [
            out.get(byte, 0)
            for out, span in zip(edges, spans)
            for byte in (*span, None)
        ]
        widths = np.array([len(span) for span in spans], np.uint16)
        min_bytes = np.array([span.start for span in spans], np.uint8)
        bases = lengths_to_offsets(widths + 1)[:-1]
        return cls(
            np.array(pieces, np.int32), min_bytes, widths, bases, np.array(children)
        )

    def step(self, states: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Advance each state by one byte.

        Out-of-range bytes wrap around or exceed the state's slice, and clamp to its 0 sentinel.
        """
        child_offsets = np.minimum(data - self.lowest[states], self.widths[states])
        return self.children[self.bases[states] + child_offsets]


@dataclass(frozen=True)
class Vocabulary:
    """SentencePiece pieces stored as UTF-8 with literal spaces. Control pieces are empty."""

    spellings: np.ndarray
    offsets: np.ndarray
    log_probabilities: np.ndarray
    is_byte: np.ndarray
    trie: Trie
    # Whether a byte pair occurs within any piece, indexed by first * 256 + second.
    joins: np.ndarray
    adds_space: bool

    @classmethod
    def load(cls, model_file: str) -> "Vocabulary":
        """Load a SentencePiece model. Byte fallback is required so that any text can be encoded.

        Unigram scores are log probabilities. BPE scores are only merge ranks, so BPE pieces are
        assigned probabilities that decrease with their rank in the vocabulary.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = list(range(model.get_piece_size()))
        is_byte = np.array(model.is_byte(ids))
        if is_byte.sum() != 256:
            raise ValueError(f"{model_file} has no byte fallback")
        special_masks = [
            model.is_control(ids),
            model.is_unknown(ids),
            model.is_unused(ids),
        ]
        is_text = ~np.any([is_byte, *special_masks], axis=0)
        piece_bytes = [
            (
                bytes([int(name[1:-1], 16)])
                if byte
                else name.replace(_SPACE_MARK, " ").encode() * text
            )
            for name, byte, text in zip(
                model.id_to_piece(ids), is_byte, is_text.tolist()
            )
        ]
        scores = np.array(model.get_score(ids))
        if (scores == scores.round()).all():
            zipf_weights = 1 / (np.cumsum(is_text) + _RANK_SHIFT)
            scores = np.log(zipf_weights / zipf_weights[is_text].sum())

        byte_pair_mask = np.zeros(2**16, bool)
        byte_pair_mask[
            [a << 8 | b for piece in piece_bytes for a, b in pairwise(piece)]
        ] = True
        # Text pieces come last so they override byte fallback pieces with the same bytes.
        usable_ids = [
            *np.flatnonzero(is_byte).tolist(),
            *np.flatnonzero(is_text).tolist(),
        ]
        return cls(
            spellings=np.frombuffer(b"".join(piece_bytes), np.uint8),
            offsets=lengths_to_offsets([len(piece) for piece in piece_bytes]),
            log_probabilities=scores,
            is_byte=is_byte,
            trie=Trie.of({piece_bytes[piece_id]: piece_id for piece_id in usable_ids}),
            joins=byte_pair_mask,
            adds_space=model.normalize("a").startswith(_SPACE_MARK),
        )

    def log_weights(self, sharpness: float) -> np.ndarray:
        return np.where(self.is_byte, _BYTE_WEIGHT, sharpness * self.log_probabilities)

    def spell(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode rows of piece ids into text bytes and row offsets."""
        lengths = np.diff(self.offsets)[ids]
        data = self.spellings[concat_ranges(self.offsets[ids], lengths)]
        offsets = lengths_to_offsets(lengths)[offsets]
        if not self.adds_space:
            return data, offsets
        prefixed = (np.diff(offsets) > 0) & (
            np.append(data, np.uint8(0))[offsets[:-1]] == ord(" ")
        )
        return np.delete(data, offsets[:-1][prefixed]), offsets - lengths_to_offsets(
            prefixed
        )
