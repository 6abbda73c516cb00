"""SentencePiece encoding and decoding, using an Aho-Corasick automaton and Viterbi search.

The automaton scans a text once, a character at a time. Its output links list the pieces that end
at each position, and each of those is a candidate for that position's best score.

In a unigram model, scores are log-probabilities and the best path is the encoding. In a BPE model,
scores only rank the merges, so a piece may follow another only if applying the merges to their
concatenation reproduces the pair. Exactly one path satisfies this constraint, and it is the BPE
encoding (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023), so the ids match those
the model was trained with.

Texts are first split into segments at boundaries that no piece can span. Each worker caches the
encoding of every distinct segment.
"""

import math
import os
from array import array
from collections import defaultdict, deque
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from blotter.llm.memory import release_memory
from blotter.llm.texts import (
    Ragged,
    Texts,
    iter_chunk_slices,
    text_bytes,
    with_struct_fields,
)

# An encoder clears its cache once the cached segments exceed this many bytes.
_REMEMBERED_BYTES = 10 << 20
_ROOT = 0


class Vocabulary:
    """A SentencePiece vocabulary and the Aho-Corasick automaton that matches its pieces.

    Args:
        pieces: Maps each piece, written with plain spaces, to its id and score.
        byte_ids: Ids of the 256 byte-fallback tokens, used for characters that no piece covers.
        by_merges: Whether this is a BPE model.
        leading_space: Whether to prepend a space when encoding and strip it when decoding.
    """

    def __init__(
        self,
        pieces: Mapping[str, tuple[int, float]],
        byte_ids: Sequence[int],
        by_merges: bool = False,
        leading_space: bool = True,
    ):
        self.ids = {piece: token_id for piece, (token_id, _) in pieces.items()}
        self.scores = {piece: score for piece, (_, score) in pieces.items()}
        self.byte_ids = byte_ids
        self.by_merges = by_merges
        self.leading_space = leading_space
        self.unknown_score = min(self.scores.values(), default=0.0) - 10

        bytes_by_id = {token_id: piece.encode() for piece, token_id in self.ids.items()}
        # A text can be split between two bytes only at a character boundary that no piece spans.
        self.may_cut = np.tile(np.arange(256) >> 6 != 2, (256, 1))
        for left, right in {
            pair for piece in bytes_by_id.values() for pair in pairwise(piece)
        }:
            self.may_cut[left, right] = False
        bytes_by_id |= {
            token_id: bytes([byte]) for byte, token_id in enumerate(byte_ids)
        }
        token_bytes = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)
        ]
        self.spellings = Ragged.of_sizes(
            np.frombuffer(b"".join(token_bytes), "u1"), [*map(len, token_bytes)]
        )
        self._build_automaton()

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a unigram or BPE model. It must be lossless, with byte fallback and no normalization."""
        model = sentencepiece_model_pb2.ModelProto.FromString(Path(path).read_bytes())
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        if normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces:
            raise ValueError(
                f"{path} normalises texts, so they could not be decoded exactly"
            )
        if not trainer.byte_fallback or trainer.treat_whitespace_as_suffix:
            raise ValueError(
                f"{path} must have byte fallback, and put spaces before words"
            )
        ids = {entry.piece: token_id for token_id, entry in enumerate(model.pieces)}
        pieces = {
            entry.piece.replace("▁", " "): (ids[entry.piece], entry.score)
            for entry in model.pieces
            if entry.type == entry.NORMAL
        }
        byte_ids = [ids[f"<0x{byte:02X}>"] for byte in range(256)]
        return cls(
            pieces,
            byte_ids,
            trainer.model_type == trainer.BPE,
            normalizer.add_dummy_prefix,
        )

    def _build_automaton(self) -> None:
        """Build the ``children``, ``failure`` link and ``matches`` of each trie state.

        The failure link points to the longest proper suffix that is also a state. A match holds the
        longest piece ending at the state, its length and score, and an output link to the next
        shorter match.
        """
        self.children, piece_by_state = [{}], {}
        for piece in self.ids:
            state = _ROOT
            for character in piece:
                state = self.children[state].setdefault(character, len(self.children))
                if state == len(self.children):
                    self.children.append({})
            piece_by_state[state] = (piece, len(piece), self.scores[piece])

        self.failure, self.matches = [_ROOT] * len(self.children), [None] * len(
            self.children
        )
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for character, state in self.children[parent].items():
                suffix = self.failure[parent]
                while suffix and character not in self.children[suffix]:
                    suffix = self.failure[suffix]
                if parent:
                    self.failure[state] = self.children[suffix].get(character, _ROOT)
                output_link = self.matches[self.failure[state]]
                self.matches[state] = (
                    (*piece_by_state[state], output_link)
                    if state in piece_by_state
                    else output_link
                )
                queue.append(state)

    def decode(self, ids: Ragged) -> list[bytes]:
        """Decode each row of ids to bytes, skipping control and out-of-range ids."""
        empty_id = len(self.spellings) - 1
        valid_ids = np.where(
            (ids.values >= 0) & (ids.values < empty_id), ids.values, empty_id
        )
        token_bytes = self.spellings.take(valid_ids)
        texts = Texts(token_bytes.values.tobytes(), token_bytes.bounds[ids.bounds])
        return [
            text.removeprefix(b" ") if self.leading_space else text for text in texts
        ]


class Encoder:
    """Encodes texts with a vocabulary, keeping a bounded cache of encoded segments."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        # The cache uses flat arrays, which take a fraction of the memory of a dict keyed by segment.
        self._parts = pa.array([], pa.large_binary())
        self._ids = Ragged.of_sizes(np.zeros(0, np.int32), [])
        self._may_follow: dict[str, dict[str, bool]] = defaultdict(dict)

    def encode(self, texts: Texts) -> Ragged:
        """Return the token ids of each text."""
        data = np.frombuffer(texts.data, np.uint8)
        bounds = texts.bounds
        if self.vocabulary.leading_space:
            is_nonempty = np.diff(bounds) > 0
            data = np.insert(data, bounds[:-1][is_nonempty], ord(" "))
            bounds = bounds + np.append(0, is_nonempty.cumsum())
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.vocabulary.may_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[bounds] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()

        cache_indices = self._remember(segments.dictionary)
        ids = self._ids.take(cache_indices).take(segments.indices.to_numpy())
        return Ragged(ids.values, ids.bounds[np.searchsorted(offsets, bounds)])

    def _remember(self, segments: pa.Array) -> np.ndarray:
        """Encode any of these distinct segments not yet cached, and return the cache index of each."""
        if self._parts.total_values_length > _REMEMBERED_BYTES:
            self._forget()
        segment_indices = pc.index_in(self._parts, segments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(segments), -1)
        cache_indices[segment_indices[segment_indices >= 0]] = np.flatnonzero(
            segment_indices >= 0
        )

        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[pc.sort_indices(segments.take(misses)).to_numpy()]
        cache_indices[misses] = len(self._parts) + np.arange(len(misses))
        ids, ends = array("i"), array("q")
        for path in self._search(segments.take(misses).to_pylist()):
            ids.extend(path)
            ends.append(len(self._ids.values) + len(ids))
        self._parts = pa.concat_arrays([self._parts, segments.take(misses)])
        self._ids = Ragged(
            np.append(self._ids.values, ids), np.append(self._ids.bounds, ends)
        )
        return cache_indices

    def _search(self, segments: list[bytes]) -> Iterator[array]:
        """Yield each segment's Viterbi path, reusing the prefix shared with the previous segment."""
        previous_text = ""
        states = [_ROOT]
        best_scores = [0.0]
        best_pieces = [""]
        for segment in segments:
            text = segment.decode(errors="surrogateescape")
            prefix_len = len(os.path.commonprefix((previous_text, text)))
            del (
                states[prefix_len + 1 :],
                best_scores[prefix_len + 1 :],
                best_pieces[prefix_len + 1 :],
            )
            self._advance(text[prefix_len:], states, best_scores, best_pieces)
            previous_text = text
            yield self._trace_back(text, best_pieces)

    def _advance(
        self,
        text: str,
        states: list[int],
        best_scores: list[float],
        best_pieces: list[str],
    ) -> None:
        """Append the automaton state, best score and best-scoring piece for each character.

        An empty piece marks a character encoded with byte fallback.
        """
        vocabulary = self.vocabulary
        children, state = vocabulary.children, states[-1]
        for character in text:
            while state and character not in children[state]:
                state = vocabulary.failure[state]
            state = children[state].get(character, _ROOT)
            best_score = (
                -math.inf
                if character in vocabulary.ids
                else best_scores[-1] + vocabulary.unknown_score
            )
            best_piece, match = "", vocabulary.matches[state]
            while match:
                piece, length, score, match = match
                if vocabulary.by_merges:
                    is_valid_after = self._may_follow[piece]
                    previous_piece = best_pieces[-length]
                    if previous_piece not in is_valid_after:
                        is_valid_after[previous_piece] = self._survive_merging(
                            previous_piece, piece
                        )
                    if not is_valid_after[previous_piece]:
                        continue
                    # At most one valid BPE piece can end here, so skip the remaining matches.
                    match = None
                if best_scores[-length] + score > best_score:
                    best_score = best_scores[-length] + score
                    best_piece = piece
            states.append(state)
            best_scores.append(best_score)
            best_pieces.append(best_piece)

    def _trace_back(self, text: str, best_pieces: list[str]) -> array:
        """Return the token ids along the best path as 32-bit integers."""
        ids, end = array("i"), len(text)
        while end:
            if piece := best_pieces[end]:
                ids.append(self.vocabulary.ids[piece])
            else:
                char_bytes = text[end - 1].encode(errors="surrogateescape")
                ids.extend(
                    self.vocabulary.byte_ids[byte] for byte in reversed(char_bytes)
                )
            end -= len(piece) or 1
        return ids[::-1]

    def _survive_merging(self, previous_piece: str, piece: str) -> bool:
        """Return whether BPE merges (best rank, then leftmost) rebuild this pair from its characters."""
        get_rank = self.vocabulary.scores.get
        symbols = list(previous_piece + piece)
        while len(symbols) > 1:
            ranks = [
                get_rank(left + right, -math.inf) for left, right in pairwise(symbols)
            ]
            i = ranks.index(max(ranks))
            if ranks[i] == -math.inf:
                break
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols == ([previous_piece, piece] if previous_piece else [piece])


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each row's full text, adding ``token_ids``, ``n_tokens`` and ``round_trip`` columns.

    ``round_trip`` is true if decoding the ids reproduces the text. A null or empty text has no ids.
    U+2581, which SentencePiece itself treats as a space, is preserved through byte fallback. Runs
    as a single scan with no shuffle.
    """
    # Python workers reuse broadcast values across tasks, which preserves the encoder's cache.
    encoder_broadcast = docs.sparkSession.sparkContext.broadcast(Encoder(vocabulary))

    @F.arrow_udf("token_ids array<int>, n_tokens long, round_trip boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_broadcast.value
        for batch in batches:
            for chunk in iter_chunk_slices(pc.binary_length(batch)):
                ids = encoder.encode(texts := Texts.of(batch[chunk]))
                decoded_texts = encoder.vocabulary.decode(ids)
                round_trip = [
                    text == decoded for text, decoded in zip(texts, decoded_texts)
                ]
                columns = {
                    "token_ids": ids.to_lists(),
                    "n_tokens": ids.sizes,
                    "round_trip": round_trip,
                }
                yield pa.record_batch(columns).to_struct_array()
        release_memory()

    return with_struct_fields(docs, encode(text_bytes()))


def decode_texts(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``text`` column.

    A null list decodes to an empty string. Null, control and unknown ids are skipped, and invalid
    UTF-8 is replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = pc.list_value_length(batch).fill_null(0)
            for chunk in iter_chunk_slices(sizes):
                values = batch[chunk].flatten().fill_null(-1).to_numpy()
                texts = vocabulary.decode(
                    Ragged.of_sizes(values, sizes[chunk].to_numpy())
                )
                yield pa.array([text.decode(errors="replace") for text in texts])

    return rows.withColumn("text", decode("token_ids"))
