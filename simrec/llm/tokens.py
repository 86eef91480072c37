"""Token ids by content-defined chunk reuse, and text back from ids.

Encoding is slow, and corpora repeat themselves.  Texts are therefore cut into
short chunks where a rolling hash of the bytes before a gap between words says
so.  Equal passages are cut alike wherever they stand, so a chunk shared by
many documents is encoded once by each Python worker and reused from then on.
The hash finds a known chunk and its bytes confirm it; a text with a chunk that
only shares another one's hash is encoded whole.

Token ids of two neighbouring chunks are only right if the tokenizer sees
nothing across their join.  Each kind of join (the characters on both sides) is
tried once: if encoding across it disagrees with the two halves, the chunks
there are merged and encoded again, until every join agrees.

No rows are shuffled: texts stay in the task that reads them.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from simrec.llm.texts import mixed, slices, small_batches

#: Chunks kept by a worker; when they are full the memory starts afresh, which costs time but no result.
MOST_KEPT = 200_000

_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_LETTERS = b"a b c d e f g h i j k l m n o p q r s t u v w x y z"
_LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)


def _kinds() -> np.ndarray:
    """0 for white space, 1 for bytes of words, 2 for punctuation; chunks hold one kind.

    The apostrophe counts as a word's, for tokenizers keep endings like 'll whole.
    """
    kinds = np.full(256, 2, dtype=np.uint8)
    for b in range(256):
        if b >= 128 or bytes([b]).isalnum() or b == ord("'"):
            kinds[b] = 1
        elif b == 32 or 9 <= b <= 13:
            kinds[b] = 0
    return kinds


_KINDS = _kinds()


class ChunkEncoder:
    """Encodes many texts at once, each distinct chunk only once."""

    def __init__(self, tokenizer, cut_bits: int = 0):
        self.tokenizer = tokenizer
        self.mask = np.uint64((1 << cut_bits) - 1)
        self.joins: dict[int, bool] = {}
        self.powers = [np.zeros(0, dtype=np.uint64)] * 2
        self.added = [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]
        self.caseless = self._encode([_LETTERS.upper()]) == self._encode([_LETTERS])
        size = tokenizer.get_vocab_size(with_added_tokens=True)
        self.names = pa.array([tokenizer.id_to_token(i) or "" for i in range(size)], pa.string())
        self.joined = json.loads(tokenizer.to_str())["decoder"] is None
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.zeros(1 << 16, dtype=np.uint32)
        self.ends = np.zeros(1 << 14, dtype=np.int64)
        self.bytes = np.zeros(1 << 18, dtype=np.uint8)
        self.byte_ends = np.zeros(1 << 14, dtype=np.int64)

    def _encode(self, texts: list[bytes]) -> list[list[int]]:
        found = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [e.ids for e in found]

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids in one array, and the offsets at which each text's ids begin and end."""
        # Added tokens are found in the raw text before any splitting, so such texts stay in one piece.
        whole = {i for i, t in enumerate(texts) if any(a in t for a in self.added)}
        ids, offsets, unsure = self._by_chunks([b"" if i in whole else t for i, t in enumerate(texts)])
        whole = sorted(whole.union(unsure))
        if not whole:
            return ids, offsets
        parts = np.split(ids, offsets[1:-1])
        for i, found in zip(whole, self._encode([texts[i] for i in whole]), strict=True):
            parts[i] = np.array(found, dtype=np.uint32)
        return np.concatenate(parts), np.concatenate(([0], np.cumsum([len(p) for p in parts])))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The texts of many id lists, special tokens included."""
        if self.joined:  # without a decoder of its own a tokenizer joins the names of the tokens
            return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), self.names.take(pa.array(ids))), " ")
        lists = [ids[a:b].tolist() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
        return pa.array(self.tokenizer.decode_batch(lists, skip_special_tokens=False), pa.string())

    def _by_chunks(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """Token ids, offsets, and the texts with a chunk whose hash stands for another chunk."""
        raw = b"\n".join(texts) + b"\n"
        data = np.frombuffer(raw, dtype=np.uint8)
        ends_of_texts = np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts)))
        starts, ends, hashes = self._chunks(raw, data, ends_of_texts)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > MOST_KEPT:
            self._forget()
        letters = _LOWER[data] if self.caseless else data
        places = self._places(raw, letters, distinct, starts[first], ends[first])[which]
        unsure = np.unique(np.searchsorted(ends_of_texts, starts[self._differ(letters, starts, ends, places)], side="right"))
        # Copy each chunk's ids to its place in the text order.
        from_ = np.where(places > 0, self.ends[places - 1], 0)
        sizes = self.ends[places] - from_
        ids_end = np.cumsum(sizes)
        total = int(ids_end[-1]) if len(ids_end) else 0
        ids = self.ids[np.repeat(from_ - (ids_end - sizes), sizes) + np.arange(total)]
        upto = np.searchsorted(starts, ends_of_texts)
        return ids, np.concatenate(([0], np.concatenate(([0], ids_end))[upto])), unsure.tolist()

    def _differ(self, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The chunks whose bytes are not those kept at their places."""
        kept = np.where(places > 0, self.byte_ends[places - 1], 0)
        sizes = ends - starts
        wrong = self.byte_ends[places] - kept != sizes
        sizes = np.where(wrong, 0, sizes)
        step = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        other = letters[np.repeat(starts, sizes) + step] != self.bytes[np.repeat(kept, sizes) + step]
        if other.any():
            wrong[np.repeat(np.arange(len(sizes)), sizes)[other]] = True
        return np.flatnonzero(wrong)

    def _chunks(self, raw: bytes, data: np.ndarray, ends_of_texts: np.ndarray):
        """Start, end and hash of every chunk, white space around it left out."""
        kind = _KINDS[data]
        starts = np.concatenate(([0], np.flatnonzero(kind[1:] != kind[:-1]) + 1))
        ends = np.concatenate((starts[1:], [len(data)]))
        ink = kind[starts] > 0
        starts, ends = starts[ink], ends[ink]
        with np.errstate(over="ignore"):
            if len(data) > len(self.powers[0]):
                self.powers = [np.multiply.accumulate(np.full(len(data), x, dtype=np.uint64)) for x in (_STEP, _BACK)]
            power, back = self.powers
            sums = np.zeros(len(data) + 1, dtype=np.uint64)
            np.cumsum((_LOWER[data] if self.caseless else data) * power[:len(data)], out=sums[1:])
            if len(starts) > 1:
                cut = self._agree(raw, data, ends[:-1], starts[1:])
                if self.mask:
                    cut &= (mixed((sums[ends] - sums[starts]) * back[starts])[:-1] & self.mask) == 0
                text_of = np.searchsorted(starts, ends_of_texts[:-1])
                cut[text_of[(text_of > 0) & (text_of < len(starts))] - 1] = True
                keep = np.flatnonzero(cut)
                starts = starts[np.concatenate(([0], keep + 1))]
                ends = ends[np.concatenate((keep, [len(ends) - 1]))]
            return starts, ends, mixed((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))

    def _agree(self, raw: bytes, data: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether encoding across each join gives the ids of its two halves."""
        apart = (right > left).astype(np.uint64)
        before, after = data[left - 1], data[right]
        kinds = apart << np.uint64(16) | before.astype(np.uint64) << np.uint64(8) | after
        plain = (before < 128) & (after < 128)
        seen = np.flatnonzero(np.bincount(kinds[plain].astype(np.int64), minlength=1 << 17))
        table = np.zeros(1 << 17, dtype=bool)
        table[seen] = self._tried([(int(k), bytes([k >> 8 & 255]), bytes([k & 255]), k >> 16) for k in seen])
        agree = table[kinds]
        other = np.flatnonzero(~plain)
        if len(other):
            left, right, apart = left[other], right[other], apart[other]
            last = left - 1
            for _ in range(3):
                last = last - ((data[last] & 0xC0) == 0x80)
            size = 1 + (data[right] >= 0xC0) + (data[right] >= 0xE0) + (data[right] >= 0xF0)
            # A code point takes 21 bits at most, so a pair fits one number.
            kinds = apart << np.uint64(42) | _packed(data, last, left - last) << np.uint64(21) | _packed(data, right, size)
            distinct, first, which = np.unique(kinds, return_index=True, return_inverse=True)
            agree[other] = self._tried([
                (k + (1 << 20), raw[last[i]:left[i]], raw[right[i]:right[i] + int(size[i])], apart[i])
                for k, i in zip(distinct.tolist(), first.tolist(), strict=True)])[which]
        return agree

    def _tried(self, joins: list[tuple[int, bytes, bytes, int]]) -> np.ndarray:
        """Look joins up, encoding across those that are new."""
        new = [j for j in joins if j[0] not in self.joins]
        found = self._encode([t for _, a, b, apart in new for t in (a + b" " * int(apart) + b, a, b)])
        for i, join in enumerate(new):
            self.joins[join[0]] = found[3 * i] == found[3 * i + 1] + found[3 * i + 2]
        return np.fromiter((self.joins[j[0]] for j in joins), bool, len(joins))

    def _places(self, raw: bytes, letters: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where the ids of each distinct chunk are kept; new chunks are encoded now."""
        known = self.known
        places = np.fromiter(map(known.get, hashes.tolist(), repeat(-1)), np.int64, len(hashes))
        new = np.flatnonzero(places < 0)
        if len(new):
            found = self._encode([raw[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)])
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            n, used = len(known), int(self.ends[len(known) - 1]) if known else 0
            self.ends = _room(self.ends, n + len(new))
            self.ids = _room(self.ids, used + int(sizes.sum()))
            self.ends[n:n + len(new)] = used + np.cumsum(sizes)
            self.ids[used:used + int(sizes.sum())] = np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))
            sizes, held = ends[new] - starts[new], int(self.byte_ends[n - 1]) if known else 0
            self.byte_ends = _room(self.byte_ends, n + len(new))
            self.bytes = _room(self.bytes, held + int(sizes.sum()))
            self.byte_ends[n:n + len(new)] = held + np.cumsum(sizes)
            at = np.repeat(starts[new] - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))
            self.bytes[held:held + len(at)] = letters[at]
            places[new] = np.arange(n, n + len(new))
            known.update(zip(hashes[new].tolist(), places[new].tolist(), strict=True))
        return places


def _packed(data: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The code point of the character of ``size`` bytes at each place."""
    out = (data[at] & np.array([0, 0x7F, 0x1F, 0x0F, 0x07], dtype=np.uint8)[size]).astype(np.uint64)
    for i in range(1, 4):
        more = i < size
        out[more] = out[more] << np.uint64(6) | (data[at[more] + i] & np.uint8(0x3F))
    return out


def _room(a: np.ndarray, size: int) -> np.ndarray:
    if size <= len(a):
        return a
    return np.concatenate((a, np.zeros(max(size, 2 * len(a)) - len(a), dtype=a.dtype)))


_ENCODERS: dict[tuple[str, int], ChunkEncoder] = {}


def encoder(content: str, cut_bits: int) -> ChunkEncoder:
    """This worker's encoder for a tokenizer file's content, kept between tasks."""
    key = (hashlib.sha256(content.encode()).hexdigest(), cut_bits)
    if key not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_str(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _ENCODERS[key] = ChunkEncoder(tokenizer, cut_bits)
    return _ENCODERS[key]


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: bool = True,
                 digests: bool = False, cut_bits: int = 0) -> DataFrame:
    """Encode every whole text and decode it again.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the machine that starts
    the job; its content travels with the tasks.  Returns the columns of
    ``docs`` but for the text, and ``n_tokens``; with ``ids`` also
    ``token_ids`` and the ``decoded`` text; with ``digests`` also their SHA-256
    (ids as little-endian unsigned 32-bit integers).  A null or empty text has
    no tokens and decodes to the empty text; other columns pass as they are,
    nulls and repeated rows included.  Columns named like the new ones are replaced.
    """
    small_batches(docs)
    with open(tokenizer_file, encoding="utf-8") as f:
        content = f.read()
    extra = ["n_tokens long"]
    extra += ["token_ids array<int>", "decoded string"] if ids else []
    extra += ["ids_sha256 string", "decoded_sha256 string"] if digests else []
    kept = [c for c in docs.columns if c != text and c not in {e.split()[0] for e in extra}]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in kept] + extra)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = encoder(content, cut_bits)
        for batch in batches:
            column = batch.column(batch.schema.names.index(text))
            for start, end in slices(column):
                part = batch.slice(start, end - start)
                texts = column.slice(start, end - start).cast(pa.large_binary()).fill_null(b"").to_pylist()
                found, offsets = worker.encode(texts)
                decoded = worker.decode(found, offsets)
                out = [part.column(part.schema.names.index(c)) for c in kept]
                out.append(pa.array(np.diff(offsets), pa.int64()))
                if ids:
                    out.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found.astype(np.int32))))
                    out.append(decoded)
                if digests:
                    raw = memoryview(found.astype("<u4").tobytes())
                    spans = zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
                    out.append(pa.array([hashlib.sha256(raw[4 * a:4 * b]).hexdigest() for a, b in spans], pa.string()))
                    out.append(pa.array([hashlib.sha256(t.as_buffer()).hexdigest() for t in decoded], pa.string()))
                yield pa.RecordBatch.from_arrays(out, names=kept + [e.split()[0] for e in extra])

    return docs.select(*kept, text).mapInArrow(run, schema)
