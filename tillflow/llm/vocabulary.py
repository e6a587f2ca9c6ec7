"""A SentencePiece vocabulary, and texts cut into the units that its pieces stay within.

Texts are handled as UTF-8 bytes. A space stands for the mark that begins a
word in the vocabulary, and each text gets a space in front, as SentencePiece
does. The tokens of a text are the pieces whose scores have the largest sum;
of equal sums, the one with the longest last piece wins. A character without
a piece becomes one token for each of its bytes.

No piece goes from a letter to a following space, so a text can be cut before
each run of spaces. Texts repeat such units a lot, and every distinct unit of
a chunk is worked on only once. Long units, as in texts without spaces, are
also cut between two characters that follow one another in no piece.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from sentencepiece import SentencePieceProcessor

from tillflow.llm import words as W

WORD_MARK = "▁"
# What a character without a piece scores below the worst piece.
UNKNOWN_PENALTY = 10.0
# Files made by merging pairs hold ranks instead of log probabilities. Zipf's law with this
# offset turns a rank into one; the offset keeps a split from ever beating the whole piece.
RANK_OFFSET = 1_000
SPACE = 32
# Units of more bytes are cut between characters as well.
LONG_UNIT = 64


@dataclass
class Vocabulary:
    """Pieces as bytes, with their token ids and scores; the token ids of single bytes."""

    pieces: list[bytes]
    ids: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray
    alone: np.ndarray  # ASCII characters that no longer piece holds: a text can be cut around them
    pairs: np.ndarray  # characters that follow one another in a piece, two in a number, sorted

    @property
    def unknown_score(self) -> float:
        return float(self.scores.min()) - UNKNOWN_PENALTY


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file that has a token for every byte."""
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    byte_ids = np.array([i for i in ids if model.is_byte(i)], np.int32)
    if len(byte_ids) != 256:
        raise ValueError(f"{path} has no token for every byte")
    usable = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
                                     or model.is_unused(i))]
    pieces = [model.id_to_piece(i).replace(WORD_MARK, " ").encode() for i in usable]
    if any(b" " in p.lstrip(b" ") for p in pieces):
        raise ValueError(f"{path} has pieces that go on after a space")
    if max(map(len, pieces)) > 255:
        raise ValueError(f"{path} has pieces of over 255 bytes")
    scores = np.array([model.get_score(i) for i in usable])
    ranks = np.minimum(-scores, len(scores))  # some files give pieces of last resort a far lower score
    if (ranks == np.round(ranks)).all() and ranks.min() >= 0:
        scores = -np.log(RANK_OFFSET + ranks)
    scores = np.round(scores * 2 ** 20) / 2 ** 20  # so that sums are exact, and equal ones are found equal
    alone = np.ones(256, bool)
    alone[128:] = alone[SPACE] = False
    for piece in pieces:
        if len(piece) > 1:
            alone[list(piece)] = False
    texts = {a + b for piece in pieces for text in [piece.decode()] for a, b in zip(text, text[1:])}
    codes = np.frombuffer("".join(sorted(texts)).encode("utf-32-le"), np.uint32).astype(np.uint64).reshape(-1, 2)
    pairs = np.sort(codes[:, 0] << np.uint64(32) | codes[:, 1])
    return Vocabulary(pieces, np.array(usable, np.int32), scores, byte_ids, alone, pairs)


@dataclass
class Units:
    """The units of a chunk of texts: the distinct ones as bytes, and which of them each text is made of."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    which: np.ndarray  # the distinct unit at each place
    first: np.ndarray  # index in ``which`` where each text begins; one more entry closes the last text


def _inner_cuts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    # Where long units can be cut between characters that no piece joins.
    long = np.flatnonzero(ends - starts > LONG_UNIT)
    cuts = [np.zeros(0, np.int64)]
    for start, end in zip(starts[long].tolist(), ends[long].tolist()):
        part = data[start:end]
        at = np.flatnonzero(char_lengths(part))
        codes = np.frombuffer(part.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.uint64)
        found = codes[:-1] << np.uint64(32) | codes[1:]
        place = np.minimum(np.searchsorted(pairs, found), len(pairs) - 1)
        cuts.append(start + at[1:][pairs[place] != found])
    return np.concatenate(cuts)


def units(chunk: W.Chunk, vocabulary: Vocabulary) -> Units:
    """Cut the texts of a chunk into units; an empty text has none."""
    filled = np.diff(chunk.offsets) > 0
    data = np.insert(chunk.data, chunk.offsets[:-1][filled], SPACE)
    offsets = chunk.offsets + np.concatenate([[0], np.cumsum(filled)])
    cut = vocabulary.alone[data]
    begins = (data == SPACE) | cut
    begins[1:] &= (data[:-1] != SPACE) | cut[1:]
    begins[1:] |= cut[:-1]
    begins[offsets[:-1][filled]] = True
    starts = np.flatnonzero(begins)
    cuts = _inner_cuts(data, starts, np.append(starts[1:], len(data)), vocabulary.pairs)
    if len(cuts):
        starts = np.sort(np.append(starts, cuts))
    ends = np.append(starts[1:], len(data))
    spans = W.Spans(starts, ends, np.searchsorted(starts, offsets))
    _, found, which = np.unique(W.hashes(W.Chunk(0, 0, data, offsets), spans), return_index=True, return_inverse=True)
    return Units(data, starts[found], ends[found], which, spans.first)


def char_lengths(data: np.ndarray) -> np.ndarray:
    """Bytes of the character that begins at each byte, and 0 at bytes that continue one."""
    return np.select([data < 0x80, data < 0xC0, data < 0xE0, data < 0xF0], [1, 0, 2, 3], 4)
