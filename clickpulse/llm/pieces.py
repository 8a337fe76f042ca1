"""SentencePiece encoding and decoding by suffix-array matching.

The distinct words of a batch are joined to one text, and its suffixes are sorted. Two
binary searches then give every place of a piece. Each place is an edge of a graph over
the text; the edges are sorted by position and relaxed from left to right. Of the pieces
that end at a position, byte-pair encoding allows exactly one: the one that stays apart
from the piece before it when merges are applied in order of rank.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.repeats import small_batches

SPACE = "▁"
#: Words whose pieces a task remembers between batches.
REMEMBERED = 600_000
_UNIT = re.compile(f"{SPACE}?[^{SPACE}]+|{SPACE}+(?={SPACE})|{SPACE}")
#: Words of more characters are relaxed edge by edge; shorter ones together, position by position.
LONG_WORD = 300
#: Pairs of neighbouring edges of long words that are judged at once.
_PAIRS_AT_ONCE = 1 << 20
_NEVER = 1 << 40
#: Slots for pairs of pieces whose border has been judged; a power of two.
_JUDGED = 1 << 20


class PieceModel:
    """A byte-pair model with byte fallback, read from a SentencePiece model file."""

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.text = [model.id_to_piece(i) for i in range(size)]
        self.raw = [bytes([int(t[3:5], 16)]) if model.is_byte(i) else t.encode() for i, t in enumerate(self.text)]
        self.first_byte = next(i for i in range(size) if model.is_byte(i))
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.spaces = {len(self.text[i]): i for i in plain if not self.text[i].strip(SPACE)}
        self.ids = {self.text[i]: i for i in plain if self.text[i] == SPACE or self.text[i].strip(SPACE)}
        self.unknown = size
        self.rank = {i: -model.get_score(i) for i in self.ids.values()}
        self._merges()
        self._search_keys()
        self.known: dict[str, bytes] = {}
        self._pairs, self._apart = np.full(_JUDGED, -1), np.zeros(_JUDGED, bool)

    def _last_merge(self, piece: str) -> tuple[int, int] | None:
        """The two pieces that become this one in the last merge."""
        parts, last = list(piece), None
        while len(parts) > 1:
            ranks = [self.rank.get(self.ids.get(a + b), _NEVER) for a, b in zip(parts, parts[1:])]
            at = ranks.index(min(ranks))
            if ranks[at] == _NEVER:
                return None
            last = self.ids.get(parts[at]), self.ids.get(parts[at + 1])
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return last

    def _merges(self) -> None:
        """Tables of mergeable pairs, and of the pieces at each piece's edges while it is being merged."""
        pairs = [(self.ids[p[:k]] << 32 | self.ids[p[k:]], self.rank[i]) for p, i in self.ids.items() for k in range(1, len(p))
                 if p[:k] in self.ids and p[k:] in self.ids]
        keys, ranks = np.array([k for k, _ in pairs], np.int64), np.array([r for _, r in pairs])
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], ranks[order]
        split = {i: self._last_merge(p) for p, i in self.ids.items()}
        depth = max(map(len, self.ids))  # a merge adds a character at least
        # Piece, rank of its own merge, and rank of the merge that takes it up.
        self.edges = []
        for side in (1, 0):
            pieces = np.full((depth, self.unknown + 1), -1, np.int64)
            made, taken = np.full(pieces.shape, -1.0), np.full(pieces.shape, float(_NEVER))
            for i in [*split, self.unknown]:
                piece, until = i, float(_NEVER)
                for k in range(depth):
                    parts = split.get(piece)
                    pieces[k, i], taken[k, i] = piece, until
                    if not parts:
                        break
                    made[k, i] = until = self.rank[piece]
                    piece = parts[side]
            self.edges.append((pieces, made, taken))

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Like :meth:`_judge`, which is only asked about pairs that have no slot."""
        pair = left << 32 | right
        slot = (left * 40503 ^ right) & (_JUDGED - 1)
        apart = self._apart[slot]
        new = np.flatnonzero(self._pairs[slot] != pair)
        if len(new):
            fresh, back = np.unique(pair[new], return_inverse=True)
            judged = self._judge(fresh >> 32, fresh & 0xFFFFFFFF)
            apart[new] = judged[back]
            slot = ((fresh >> 32) * 40503 ^ (fresh & 0xFFFFFFFF)) & (_JUDGED - 1)
            self._pairs[slot], self._apart[slot] = fresh, judged
            # Two pairs can share a slot; the one written last has it, so its verdict must be there too.
            self._apart[slot] = judged[np.searchsorted(fresh, self._pairs[slot])]
        return apart

    def _judge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether no merge joins the pieces across their border; of equal merges the left one is first."""
        apart = np.ones(len(left), bool)
        (ends, ends_made, ends_taken), (starts, starts_made, starts_taken) = self.edges
        for i in range(len(ends)):
            if not (a_here := ends[i, left] >= 0).any():
                break
            for j in range(len(starts)):
                rows = np.flatnonzero(apart & a_here & (starts[j, right] >= 0))
                if not len(rows):
                    break
                a, b = left[rows], right[rows]
                keys = ends[i, a] << 32 | starts[j, b]
                at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
                rank = np.where(self.pair_keys[at] == keys, self.pair_ranks[at], _NEVER)
                together = (ends_made[i, a] < starts_taken[j, b]) & (starts_made[j, b] < ends_taken[i, a])
                apart[rows[together & (rank < ends_taken[i, a]) & (rank <= starts_taken[j, b]) & (rank < _NEVER)]] = False
        return apart

    def _search_keys(self) -> None:
        raw = [p.encode() for p in self.ids]
        self.piece_ids, self.sizes = np.array(list(self.ids.values())), np.array([len(p) for p in raw])
        self.width = -(-int(self.sizes.max()) // 8)
        self.low = [np.array([int.from_bytes(p[8 * k:8 * k + 8].ljust(8, b"\0")) for p in raw], np.uint64) for k in range(self.width)]
        self.high = [np.array([int.from_bytes(p[8 * k:8 * k + 8].ljust(8, b"\xff")) for p in raw], np.uint64) for k in range(self.width)]

    def matches(self, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, size and id of every piece in the text, by binary search over its sorted suffixes."""
        padded = np.concatenate([raw, np.zeros(8 * self.width, np.uint8)])
        key = np.zeros(len(raw) + 8 * (self.width - 1), np.uint64)
        for k in range(8):
            key = key << np.uint64(8) | padded[k:k + len(key)]
        suffixes = np.argsort(key[:len(raw)])
        ordered = key[suffixes]
        first = np.searchsorted(ordered, self.low[0])
        count = np.searchsorted(ordered, self.high[0], "right") - first
        piece = np.repeat(np.arange(len(count)), count)
        place = suffixes[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]
        for k in range(1, self.width):
            rest = key[place + 8 * k]
            fits = (self.sizes[piece] <= 8 * k) | ((rest >= self.low[k][piece]) & (rest <= self.high[k][piece]))
            piece, place = piece[fits], place[fits]
        return place, self.sizes[piece], self.piece_ids[piece]

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        encoded = [w.encode("utf-8", "surrogatepass") for w in words]
        ends = np.cumsum([len(w) + 1 for w in encoded])
        raw = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
        begins = ends - np.array([len(w) + 1 for w in encoded])
        start, size, piece = self.matches(raw)
        # A character that is no piece is an edge of its own.
        heads = np.flatnonzero((raw & 0xC0) != 0x80)
        width = np.zeros(len(raw), np.int64)
        width[heads] = np.diff(np.append(heads, len(raw)))
        missing = width > 0
        missing[start[size == width[start]]] = False
        missing[ends - 1] = False
        missing = np.flatnonzero(missing)
        start = np.concatenate([start, missing])
        size = np.concatenate([size, width[missing]])
        piece = np.concatenate([piece, np.full(len(missing), self.unknown)])
        trace = self._trace_long if len(words[0]) > LONG_WORD else self._trace_short
        yield from self._spelled(raw, len(words), *trace(begins, ends - 1, start, size, piece))

    def _trace_short(self, begins: np.ndarray, ends: np.ndarray, start: np.ndarray, size: np.ndarray, piece: np.ndarray) -> tuple:
        """Word, piece, start and end of every edge on the words' paths, all words at once."""
        length = int(ends[-1]) + 1
        offset = (np.arange(length) - np.repeat(begins, ends + 1 - begins))[start]
        order = np.argsort(offset, kind="stable")
        start, size, piece, offset = start[order], size[order], piece[order], offset[order]
        last, before = np.full(length + 1, -1), np.zeros(length + 1, np.int64)
        bounds = np.append(np.flatnonzero(np.diff(offset, prepend=-1)), len(offset))
        for a, b in zip(bounds, bounds[1:]):
            here, previous = np.arange(a, b), last[start[a:b]]
            if offset[a]:
                here = here[previous >= 0]
                here = here[self.stay_apart(last[start[here]], piece[here])]
            last[start[here] + size[here]] = piece[here]
            before[start[here] + size[here]] = start[here]
        # Walk back from the end of every word.
        word, at, steps = np.arange(len(begins)), ends, []
        while len(word):
            steps.append((word, last[at], before[at], at))
            at = before[at]
            left = at > begins[word]
            word, at = word[left], at[left]
        word, piece, start, end = (np.concatenate(column) for column in zip(*steps))
        order = np.lexsort((start, word))
        return word[order], piece[order], start[order], end[order]

    def _trace_long(self, begins: np.ndarray, ends: np.ndarray, start: np.ndarray, size: np.ndarray, piece: np.ndarray) -> tuple:
        """The same for long words: neighbouring edges are judged in blocks, then followed one by one."""
        order = np.argsort(start, kind="stable")
        start, piece, end = start[order], piece[order], (start + size)[order]
        by_end = np.argsort(end, kind="stable")
        first = np.searchsorted(end[by_end], start)
        count = np.searchsorted(end[by_end], start, "right") - first
        # Place of an edge among those that end where it ends.
        place = np.empty(len(end), np.int64)
        place[by_end] = np.arange(len(end)) - np.searchsorted(end[by_end], end[by_end])
        place, opening = place.tolist(), np.isin(start, begins)
        reached = [-1] * (int(ends[-1]) + 1)
        block = np.cumsum(count) // _PAIRS_AT_ONCE
        bounds = np.append(np.flatnonzero(np.diff(block, prepend=-1)), len(block))
        for a, b in zip(bounds, bounds[1:]):
            own = count[a:b]
            base = np.cumsum(own) - own
            previous = by_end[np.repeat(first[a:b] - base, own) + np.arange(own.sum())]
            apart = self.stay_apart(piece[previous], np.repeat(piece[a:b], own)).tobytes()
            edges = zip(range(a, b), opening[a:b].tolist(), start[a:b].tolist(), end[a:b].tolist(), base.tolist())
            for edge, opens, begin, stop, pairs in edges:
                if opens or ((left := reached[begin]) >= 0 and apart[pairs + place[left]]):
                    reached[stop] = edge
        path, word, begun = [], [], start.tolist()
        for w, (begin, at) in enumerate(zip(begins.tolist(), ends.tolist())):
            steps = []
            while at > begin:
                steps.append(reached[at])
                at = begun[reached[at]]
            path += reversed(steps)
            word += [w] * len(steps)
        return np.array(word), piece[path], start[path], end[path]

    def _spelled(self, raw: np.ndarray, words: int, word: np.ndarray, piece: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[bytes]:
        """The ids of each word, from its path."""
        # A character that is no piece becomes its bytes.
        count = np.where(piece == self.unknown, end - start, 1)
        row = np.repeat(np.arange(len(piece)), count)
        ids = piece[row]
        spelled = np.flatnonzero(ids == self.unknown)
        inside = np.arange(len(row)) - (np.cumsum(count) - count)[row]
        ids[spelled] = self.first_byte + raw[start[row[spelled]] + inside[spelled]]
        joined = ids.astype(np.int32).tobytes()
        bounds = np.concatenate([[0], 4 * np.cumsum(np.bincount(word, count, words))]).astype(int).tolist()
        for a, b in zip(bounds, bounds[1:]):
            yield joined[a:b]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of each text."""
        units = [_UNIT.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        fresh = list({u for own in units for u in own if u not in self.known})
        if len(self.known) + len(fresh) > REMEMBERED:
            self.known.clear()
            fresh = list({u for own in units for u in own})
        runs = [u for u in fresh if u[-1] == SPACE]
        words = [u for u in fresh if u[-1] != SPACE]
        for group in ([w for w in words if len(w) <= LONG_WORD], [w for w in words if len(w) > LONG_WORD]):
            self.known.update(zip(group, self._encode_words(group)) if group else ())
        self.known.update((run, self._encode_spaces(len(run))) for run in runs)
        return [np.frombuffer(self._joined(own), np.int32) for own in units]

    def _encode_spaces(self, count: int) -> bytes:
        ids = []
        while count:
            taken = max(n for n in self.spaces if n <= count)
            ids.append(self.spaces[taken])
            count -= taken
        return np.array(ids, np.int32).tobytes()

    def _joined(self, units: list[str]) -> bytes:
        """A run of spaces takes in the space before a word if that stays a piece of its own."""
        single = np.int32(self.spaces[1]).tobytes()
        parts: list[bytes] = []
        run = 0
        for unit in units:
            if unit[-1] == SPACE:
                run += len(unit)
                continue
            ids = self.known[unit]
            if run:
                if unit[0] == SPACE and ids[:4] == single:
                    run, ids = run + 1, ids[4:]
                parts.append(self._encode_spaces(run))
                run = 0
            parts.append(ids)
        return b"".join([*parts, self._encode_spaces(run)])

    def decode(self, ids: np.ndarray) -> str:
        raw = b"".join(map(self.raw.__getitem__, ids.tolist()))
        return raw.decode("utf-8", "replace").replace(SPACE, " ")[1:]


@cache
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def encoded_documents(docs: DataFrame, model: str) -> DataFrame:
    """Encode every whole text, and decode it again.

    Returns per row ``doc_id``, ``ids`` and ``decoded``. A null text has null results, an empty
    one no ids. Other columns are ignored; repeated rows are encoded alike. The model
    writes a space as U+2581, so that character comes back as a space.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model)
        for batch in batches:
            for part in small_batches(batch, 200):
                texts = part.column("text").to_pylist()
                ids = pieces.encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([None if t is None else i for t, i in zip(texts, ids)], pa.list_(pa.int32())),
                     pa.array([None if t is None else pieces.decode(i) for t, i in zip(texts, ids)])],
                    names=["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded string")
