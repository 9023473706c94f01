"""Byte-level BPE by prefix dynamic programming.

Every prefix of a piece has exactly one correct encoding, and so one correct
last token.  Storing that token for each prefix gives the encoding of the whole
piece by walking back from its end.  Only the prefixes that this walk asks for are
looked at.  Appending bytes only adds entries, and after an edit the table is
recomputed just until it falls in step with the old one.  Many words begin alike, so
the last tokens of short prefixes are remembered from piece to piece.

Two tokens may stand side by side if the merges that built them would not have
joined across their border first.  An encoding is correct if all its
neighbours may, so one look at the previous prefix's token decides.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import lakepipe
from lakepipe.session import ship_package

# How text is split before merging: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

# What a worker remembers at a time: ids of pieces, in about as many bytes, and pairs of tokens.
REMEMBERED_BYTES = 48 << 20
REMEMBERED_PAIRS = 300_000

# Prefixes of up to this many bytes are looked at once for all pieces that begin with them.
SHARED_PREFIX_BYTES = 32
REMEMBERED_PREFIXES = 200_000

# Rows whose ids and decoded bytes are held together.
ROWS_AT_A_TIME = 500

# A dictionary entry with its two objects takes about this much beside their contents.
_ENTRY_BYTES = 200


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a ``.tiktoken`` file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class _Neighbours(dict):
    """Whether merging leaves two tokens as neighbours, found out when first asked."""

    def __init__(self, stay_apart: Callable[[int, int], bool]):
        super().__init__()
        self._stay_apart = stay_apart

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= REMEMBERED_PAIRS:
            self.clear()
        known = self[pair] = self._stay_apart(*pair)
        return known


class _LastTokens(dict):
    """The last token of short prefixes, found out when first asked."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self._token_of, self._may_adjoin = vocabulary.reachable.get, vocabulary.may_adjoin
        self._longest, self._token_bytes = vocabulary.longest, vocabulary.token_bytes

    def __missing__(self, prefix: bytes) -> int:
        token_of = self._token_of
        for start in range(max(0, len(prefix) - self._longest), len(prefix)):
            token = token_of(prefix[start:])
            if token is not None and (not start or self._may_adjoin[self[prefix[:start]], token]):
                if len(self) >= REMEMBERED_PREFIXES:
                    self.clear()
                self[prefix] = token
                return token
        raise ValueError("the vocabulary lacks a single byte of the text")

    def ids(self, piece: bytes) -> list[int]:
        """The encoding of a whole short piece."""
        out = []
        while piece:
            out.append(self[piece])
            piece = piece[:-len(self._token_bytes[out[-1]])]
        return out[::-1]


class Vocabulary:
    """Ranks with the last merge of every token that merging can reach."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._halves: dict[int, tuple[int, int]] = {}
        self.may_adjoin = _Neighbours(self._stay_apart)
        # In rank order, each token's halves are already known when its turn comes.
        self.reachable = {token: rank for token, rank in ranks.items() if len(token) == 1}
        self.shared_bytes = 0  # a prefix may get another last token until all tokens are known
        for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
            if len(token) > 1:
                parts = PrefixTable(self, token).ids()
                if len(parts) == 2:
                    self._halves[rank] = (parts[0], parts[1])
                    self.reachable[token] = rank
        self.may_adjoin.clear()
        self.last_tokens, self.shared_bytes = _LastTokens(self), SHARED_PREFIX_BYTES

    def encode(self, piece: bytes) -> list[int]:
        """The ids of a piece that is encoded once and not changed later."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        return self.last_tokens.ids(piece) if len(piece) <= self.shared_bytes else PrefixTable(self, piece).ids()

    def _stay_apart(self, left: int, right: int) -> bool:
        # Undo the two tokens' merges, latest first, watching the pair at the border.  A merge
        # across it wins if it ranks before the merge undone last; on a tie the leftmost wins.
        before = float("inf")
        while True:
            across = self.reachable.get(self.token_bytes[left] + self.token_bytes[right])
            if across is not None and across < before:
                return False
            split_left, split_right = self._halves.get(left), self._halves.get(right)
            if split_left and (left > right or not split_right):
                before, left = left, split_left[1]
            elif split_right:
                before, right = right + 1, split_right[0]
            else:
                return True


def _unknown(count: int) -> array:
    """Entries of prefixes that were not looked at yet, four bytes each."""
    return array("i", [-1]) * count


class PrefixTable:
    """A piece of text with the last token of each prefix looked at so far."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self._vocabulary, self.data = vocabulary, data
        self._last = _unknown(len(data) + 1)  # by length of the prefix

    def _last_token(self, length: int) -> int:
        """The last token of a prefix: the one that may follow the last token before it."""
        last, shared_bytes = self._last, self._vocabulary.shared_bytes
        if last[length] >= 0:
            return last[length]
        if length <= shared_bytes:
            last[length] = self._vocabulary.last_tokens[self.data[:length]]
            return last[length]
        token_of, may_adjoin = self._vocabulary.reachable.get, self._vocabulary.may_adjoin
        data, longest = self.data, self._vocabulary.longest
        open_prefixes = [(length, max(0, length - longest))]
        while open_prefixes:
            end, first = open_prefixes.pop()
            for start in range(first, end):
                token = token_of(data[start:end])
                if token is None:
                    continue
                if 0 < start <= shared_bytes and last[start] < 0:
                    last[start] = self._vocabulary.last_tokens[data[:start]]
                if start and last[start] < 0:
                    open_prefixes += (end, start), (start, max(0, start - longest))
                    break
                if not start or may_adjoin[last[start], token]:
                    last[end] = token
                    break
            else:
                raise ValueError("the vocabulary lacks a single byte of the text")
        return last[length]

    def append(self, data: bytes) -> None:
        """Add bytes at the end; earlier entries stay as they are."""
        self.data += data
        self._last += _unknown(len(data))

    def replace(self, start: int, end: int, data: bytes) -> None:
        """Put ``data`` in place of the bytes from ``start`` to ``end``."""
        old = PrefixTable(self._vocabulary, self.data)
        old._last = self._last
        shift = len(data) - (end - start)
        self.data = self.data[:start] + data + self.data[end:]
        self._last = old._last[:start + 1] + _unknown(len(self.data) - start)
        same = 0
        for length in range(start + len(data) + 1, len(self.data) + 1):
            same = same + 1 if self._last_token(length) == old._last_token(length - shift) else 0
            if same >= self._vocabulary.longest:
                self._last[length:] = old._last[length - shift:]
                break

    def ids(self) -> list[int]:
        """The encoding of the whole piece."""
        out, end = [], len(self.data)
        while end:
            out.append(self._last_token(end))
            end -= len(self._vocabulary.token_bytes[out[-1]])
        return out[::-1]


class _PieceIds(dict):
    """Packed ids (little-endian unsigned 32-bit) by piece, encoded on a miss."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self._vocabulary, self._held = vocabulary, 0

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode("utf-8")
        packed = array("I", self._vocabulary.encode(data)).tobytes()
        size = len(data) + len(packed) + _ENTRY_BYTES
        if self._held + size > REMEMBERED_BYTES:
            self.clear()
            self._held = 0
        if size <= REMEMBERED_BYTES:
            self[piece] = packed
            self._held += size
        return packed


class Encoder:
    """Texts to packed ids and back."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.vocabulary = Vocabulary(ranks)
        self._pieces = regex.compile(pattern).findall
        self._ids = _PieceIds(self.vocabulary)

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self._ids.__getitem__, self._pieces(text or "")))

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.vocabulary.token_bytes.__getitem__, _little_endian(packed)))


_encoders: dict[tuple[str, str], Encoder] = {}


def _encoder(digest: str, ranks: dict[bytes, int], pattern: str) -> Encoder:
    """One encoder a worker process, so that later tasks find the pieces of earlier ones."""
    if (digest, pattern) not in _encoders:
        _encoders.clear()
        _encoders[digest, pattern] = Encoder(ranks, pattern)
    return _encoders[digest, pattern]


def _little_endian(packed: bytes) -> array:
    ids = array("I")
    ids.frombytes(packed)
    return ids


def encode_documents(docs: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id, ids, decoded`` for every row: the text's token ids, packed in 4 bytes each, and the bytes
    that they stand for.

    NULL counts as empty and gives no ids.  The ranks are read on the driver
    and broadcast; their size is the vocabulary's.  Both ways run in one pass, so a task keeps
    one vocabulary.
    """
    ship_package(docs.sparkSession, lakepipe)
    ranks = read_ranks(ranks_file)
    digest = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(digest, shared.value, pattern)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_A_TIME):
                part = batch.slice(start, ROWS_AT_A_TIME)
                ids = [encoder.encode(text.as_py()) for text in part.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.binary())],
                    ["doc_id", "ids", "decoded"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, ids binary, decoded binary")


def round_trip_digests(docs: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token counts with digests of the ids and of the bytes decoded from them."""
    return encode_documents(docs, ranks_file, pattern).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
