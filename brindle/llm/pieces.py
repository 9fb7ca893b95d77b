"""SentencePiece encoding and decoding as a shortest path.

The model's pieces form a weighted transducer: reading a piece's characters
leads to that piece's state, and an arc between two pieces costs nothing if
the model's merges leave them apart, and infinitely much if they would have
joined across the border.  Characters without a piece are written as bytes.
Composed with a text, only the model's own segmentation has a finite cost.

No piece reaches from a word into the blanks behind it, so distinct words are
encoded on their own, many at once: in each step every word tries its next arc.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brindle.llm.text import in_parts

SPACE = "▁"
NORMAL, BYTE = 1, 6
# Bytes of text that are cut into words at once, and of distinct words whose ids are
# kept for the texts that follow in a batch.
PART, KNOWN = 2 << 20, 4 << 20
# Words of more characters are encoded one by one, as the others would wait for them.
LONG = 500
# Arcs whose cost is kept for long words, for all pieces together.
BORDERS = 1_000_000


def _cut_into_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts with the blanks before them, and how many come before
    each text and after the last."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    # One byte for each blank, so that words can be cut by comparing bytes.
    begun = pc.replace_substring_regex(pc.replace_substring(texts, SPACE, " "), r"\A(?s:(.))", r" \1")
    text_ends = np.frombuffer(begun.buffers()[1], np.int64)[begun.offset:][:len(begun) + 1]
    data = np.frombuffer(begun.buffers()[2] or b"", np.uint8)[:text_ends[-1]]
    blank, line = data == ord(" "), data == ord("\n")
    cut = line.copy()
    cut[1:] |= line[:-1] | blank[1:] & ~blank[:-1]
    cut[text_ends[:-1][np.diff(text_ends) > 0]] = True
    starts = np.flatnonzero(cut)
    offsets = np.append(starts, len(data))
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), begun.buffers()[2])
    return words.dictionary_encode(), np.searchsorted(starts, text_ends)


class _Numbers:
    """A fixed map from integers to integers of 0 or more, for whole arrays."""

    def __init__(self, entries: dict[int, int]):
        self.keys = np.array(sorted(entries), np.int64)
        self.values = np.array([entries[k] for k in self.keys.tolist()], np.int32)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The values; -1 where there is none."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], -1)


class PieceModel:
    """Pieces of a SentencePiece BPE model with byte fallback.

    Texts aren't changed before encoding but for blanks, which become
    ``SPACE``, and one more ``SPACE`` in front.  Models that normalise further
    are refused."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules, trained = model.normalizer_spec, model.trainer_spec
        if (trained.model_type != trained.BPE or not trained.byte_fallback or rules.precompiled_charsmap
                or rules.remove_extra_whitespaces or not rules.add_dummy_prefix):
            raise ValueError(f"{path}: not a BPE model with byte fallback and unchanged text")
        self.ids = {p.piece: k for k, p in enumerate(model.pieces) if p.type == NORMAL}
        self.scores = {p.piece: p.score for p in model.pieces if p.type == NORMAL}
        self.byte_ids = [0] * 256
        self.bytes = [b""] * len(model.pieces)
        for k, p in enumerate(model.pieces):
            if p.type == BYTE:
                self.byte_ids[int(p.piece[3:5], 16)] = k
                self.bytes[k] = bytes([int(p.piece[3:5], 16)])
            elif p.type == NORMAL:
                self.bytes[k] = p.piece.replace(SPACE, " ").encode()
        # By the next four characters, or by three if no piece has those four: the
        # lengths of the pieces that may follow, longest first.
        lengths = defaultdict(set)
        for piece in self.ids:
            if len(piece) > 2:
                lengths[piece[:4]].add(len(piece))
        self.lengths = {
            start: (*sorted(found | {n for n in (2, 3) if start[:n] in self.ids}, reverse=True), 1)
            for start, found in lengths.items()}
        self._number_arcs()
        self.tag = uuid.uuid4().hex
        self.forget()

    def _number_arcs(self) -> None:
        """Tables for encoding many words at once.

        Symbols are the pieces that merges can make and all single characters in
        them; the last symbol is any other character."""
        halves = {piece: self.merged(piece, 2) for piece in self.ids if len(piece) > 1}
        made = sorted((p for p, h in halves.items() if len(h) == 2), key=self.scores.get, reverse=True)
        symbols = [*made, *sorted({c for piece in self.ids for c in piece})]
        numbers = {symbol: k for k, symbol in enumerate(symbols)}
        self.other = len(symbols)
        self.written = np.array([*(self.ids.get(symbol, -1) for symbol in symbols), -1], np.int32)
        self.sizes = np.array([*map(len, symbols), 1], np.int64)
        # When a symbol is merged, and from what; single characters are there from the start.
        ranks = np.unique([-self.scores[p] for p in made], return_inverse=True)[1]
        self.ranks = np.concatenate([ranks, np.full(len(symbols) + 1 - len(made), -1)]).astype(np.int64)
        pairs = np.array([[numbers.get(half, -1) for half in halves[p]] for p in made], np.int64).reshape(-1, 2)
        self.halves = np.concatenate([pairs, np.full((len(symbols) + 1 - len(made), 2), -1)])
        self.joined = _Numbers({a * (self.other + 1) + b: int(r) for (a, b), r in zip(pairs.tolist(), ranks)})
        # Merges can be undone one after another only if each has its own score and comes
        # after those of its halves.  Words that hold other pieces are encoded one by one.
        late = (np.bincount(ranks, minlength=1)[ranks] > 1) | (self.ranks[pairs].max(1, initial=-1) >= ranks)
        unordered: list[str] = []
        for piece in sorted((made[k] for k in np.flatnonzero(late)), key=len):
            if not any(u in piece for u in unordered):
                unordered.append(piece)
        self.unordered = "|".join(map(re.escape, unordered)) if len(unordered) <= 1000 else ""
        self.all_ordered = not unordered
        # The symbols' beginnings as a tree, and the longest symbol that each begins with.
        nodes, longest, steps = {"": 0}, [-1], {}
        self.shorter = np.full(len(symbols) + 1, -1, np.int64)
        for symbol in sorted(symbols):
            for end in range(1, len(symbol) + 1):
                if symbol[:end] not in nodes:
                    steps[nodes[symbol[:end - 1]] << 21 | ord(symbol[end - 1])] = nodes[symbol[:end]] = len(nodes)
                    longest.append(numbers.get(symbol[:end], longest[nodes[symbol[:end - 1]]]))
            self.shorter[numbers[symbol]] = longest[nodes[symbol[:-1]]]
        self.steps, self.longest = _Numbers(steps), np.array(longest, np.int64)

    def forget(self) -> None:
        self.borders: dict[str, dict[str, bool]] = defaultdict(dict)
        self.n_borders = 0

    def __reduce__(self):
        return _restored, ({k: v for k, v in self.__dict__.items() if k not in ("borders", "n_borders")},)

    def merged(self, text: str, least: int = 1) -> list[str]:
        """Join neighbours by falling score, the leftmost first, until none is a piece
        or ``least`` parts are left."""
        parts, scores = list(text), self.scores
        while len(parts) > least:
            best, at = None, -1
            for k in range(len(parts) - 1):
                score = scores.get(parts[k] + parts[k + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, k
            if best is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stays_apart(self, left: str, right: str) -> bool:
        """Whether the arc from ``left`` to ``right`` has a finite cost."""
        return self.merged(left + right) == ([left, right] if left else [right])

    def path(self, text: str) -> list[str]:
        """The pieces on the path of finite cost through ``text``.

        Longest pieces are tried first.  Only one finite path leads to any
        position, so a position from which none goes on is never tried again."""
        ids, lengths, size = self.ids, self.lengths, len(text)
        pieces, at, dead = [""], 0, set()
        while at < size:
            last = pieces[-1]
            arcs = self.borders[last]
            for length in lengths.get(text[at:at + 4]) or lengths.get(text[at:at + 3], (2, 1)):
                piece = text[at:at + length]
                if piece in ids or length == 1:
                    apart = arcs.get(piece)
                    if apart is None:
                        apart = arcs[piece] = self.stays_apart(last, piece)
                        self.n_borders += 1
                    if apart and at + len(piece) not in dead:
                        pieces.append(piece)
                        at += len(piece)
                        break
            else:
                dead.add(at)
                at -= len(pieces.pop())
        return pieces[1:]

    def _apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``stays_apart`` for many pairs of symbols.

        Going back from the whole pieces, the later merge of the two at the border is
        undone each time.  What then meets there must not have been merged earlier."""
        apart = np.ones(len(left), bool)
        rows, limit = np.arange(len(left)), np.full(len(left), self.other + 1)
        while len(rows):
            joined = self.joined.get(left * (self.other + 1) + right)
            crossed = (joined >= 0) & (joined < limit)
            apart[rows[crossed]] = False
            of_left, of_right = self.ranks[left], self.ranks[right]
            undo_left = of_left > of_right
            limit = np.where(undo_left, of_left, of_right + 1)
            left, right = np.where(undo_left, self.halves[left, 1], left), np.where(undo_left, right, self.halves[right, 0])
            on = ~crossed & (np.maximum(of_left, of_right) >= 0)
            rows, left, right, limit = rows[on], left[on], right[on], limit[on]
        return apart

    def _longest_at(self, points: np.ndarray, at: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The longest symbol that begins at each place and ends with its word."""
        found = np.full(len(at), self.other)
        rows, nodes = np.arange(len(at)), np.zeros(len(at), np.int64)
        while len(rows):
            nodes = self.steps.get(nodes << 21 | points[at]).astype(np.int64)
            on = nodes >= 0
            rows, nodes, at, ends = rows[on], nodes[on], at[on] + 1, ends[on]
            found[rows] = self.longest[nodes]
            on = at < ends
            rows, nodes, at, ends = rows[on], nodes[on], at[on], ends[on]
        return found

    def _paths(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The path of finite cost through each word, as in ``path``: the places of
        the pieces' last characters, and the pieces' symbols there."""
        ending, dead = np.full(len(points), -1, np.int32), np.zeros(len(points), bool)
        first, at, stop = starts, starts, ends
        symbol = self._longest_at(points, at, stop)
        while len(at):
            end = at + self.sizes[symbol]
            fits = ~dead[end - 1]
            border = np.flatnonzero(fits & (at > first))
            fits[border] = self._apart(ending[at[border] - 1].astype(np.int64), symbol[border])
            ending[end[fits] - 1] = symbol[fits]
            at = np.where(fits, end, at)
            symbol = np.where(fits, -1, self.shorter[symbol])
            back = np.flatnonzero(~fits & (symbol < 0))
            dead[at[back] - 1] = True
            symbol[back] = ending[at[back] - 1]
            at[back] -= self.sizes[symbol[back]]
            on = at < stop
            first, at, stop, symbol, fits = first[on], at[on], stop[on], symbol[on], fits[on]
            symbol[fits] = self._longest_at(points, at[fits], stop[fits])
        last, at = np.zeros(len(points), bool), ends
        while len(at):
            last[at - 1] = True
            at = at - self.sizes[ending[at - 1]]
            on = at > starts
            at, starts = at[on], starts[on]
        places = np.flatnonzero(last)
        return places, ending[places]

    def _encoded_words(self, words: pa.Array) -> pa.Array:
        """The piece ids of each word."""
        lengths = pc.utf8_length(words).to_numpy()
        alone = lengths > LONG
        if not self.all_ordered:
            alone |= pc.match_substring_regex(words, self.unordered).to_numpy(zero_copy_only=False)
        together = words.filter(pa.array(~alone))
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(together)], together), pa.scalar("", together.type))[0].as_py()
        points = np.frombuffer(joined.encode("utf-32-le"), np.int32)
        ends = np.cumsum(lengths[~alone], dtype=np.int64)
        places, symbols = self._paths(points, ends - lengths[~alone], ends)
        ids = self.written[symbols]
        as_bytes = np.flatnonzero(ids < 0)
        spelled = [chr(c).encode() for c in points[places[as_bytes]].tolist()]
        counts = np.ones(len(ids), np.int64)
        counts[as_bytes] = [*map(len, spelled)]
        unwritten = np.repeat(ids < 0, counts)
        ids = np.repeat(ids, counts)
        ids[unwritten] = np.array(self.byte_ids, np.int32)[np.frombuffer(b"".join(spelled), np.uint8)]
        word_ends = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(places, np.concatenate([[0], ends]))]
        found = pa.LargeListArray.from_arrays(word_ends, pa.array(ids, pa.int32()))
        if not alone.any():
            return found
        one_by_one = pa.array([self._encoded_alone(w) for w in words.filter(pa.array(alone)).to_pylist()], found.type)
        order = np.where(alone, len(found) + np.cumsum(alone), np.cumsum(~alone)) - 1
        return pa.concat_arrays([found, one_by_one]).take(pa.array(order))

    def _encoded_alone(self, word: str) -> list[int]:
        if self.n_borders > BORDERS:
            self.forget()
        return [k for piece in self.path(word)
                for k in ([self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in piece.encode()])]

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of piece ids for each text; an empty one for NULL and empty texts.

        Texts are taken in parts, and each part adds its new words to the known ones,
        so that a large batch needs little more memory than its texts and ids."""
        known, lists = pa.array([], pa.large_string()), pa.array([], pa.large_list(pa.int32()))
        # Room for the blank put before each text and for blanks written as three bytes;
        # what stays unused takes no memory.
        found = np.empty(3 * ((pc.sum(pc.binary_length(texts)).as_py() or 0) + len(texts)), np.int32)
        ends = [np.zeros(1, np.int32)]
        for part in in_parts(texts, PART):
            words, text_ends = _cut_into_words(part)
            at = pc.index_in(words.dictionary, known)
            new = words.dictionary.filter(at.is_null())
            at = pc.coalesce(at, pa.array(len(known) + np.cumsum(at.is_null()) - 1, pa.int32()))
            known = pa.concat_arrays([known, new])
            lists = pa.concat_arrays([lists, self._encoded_words(pc.replace_substring(new, " ", SPACE))])
            ids, begin = lists.take(at.take(words.indices)), ends[-1][-1]
            ends.append((begin + ids.offsets.to_numpy()[text_ends[1:]]).astype(np.int32))
            found[begin:begin + len(ids.values)] = ids.values
            if known.nbytes > KNOWN:
                known, lists = words.dictionary, lists.take(at)
        ends = np.concatenate(ends)
        return pa.ListArray.from_arrays(ends, found[:ends[-1]])

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


#: Models of this worker process by tag: its tasks share what they remember.
_MODELS: dict[str, PieceModel] = {}


def _restored(state: dict) -> PieceModel:
    if state["tag"] not in _MODELS:
        _MODELS.clear()
        model = _MODELS[state["tag"]] = object.__new__(PieceModel)
        model.__dict__.update(state)
        model.forget()
    return _MODELS[state["tag"]]


def piece_ids(text: Column, model: PieceModel) -> Column:
    """The ids of the text's pieces; an empty array for NULL and empty texts."""
    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encoded(texts: pa.Array) -> pa.Array:
        return model.encode(texts)

    return encoded(text)


def piece_text(ids: Column, model: PieceModel) -> Column:
    """The text that the ids stand for.

    It equals the encoded text, unless that held ``SPACE`` itself, which comes
    back as a blank.  NULL and empty arrays give an empty text."""
    @F.arrow_udf(T.StringType())
    def decoded(lists: pa.Array) -> pa.Array:
        return pa.array(["" if not x.is_valid else model.decode(x.values.to_numpy()) for x in lists], pa.string())

    return decoded(ids)
