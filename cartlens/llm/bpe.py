"""Byte-pair encoding and decoding of whole corpora.

Texts are cut into pieces at white space; each distinct piece is encoded once
per batch.  The distinct pieces of a batch of texts are laid out as one chain
of symbols with an index from each mergeable pair to all its positions.
Merges are applied in ascending rank, each to every position of its pair at
once, and only the lists of pairs next to a merged position are updated.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.corpus import documents

TOKENIZER_FILE = "word_bpe_49k.json"
ROWS_OUT = 1000  # encoded documents handed on at once
STOP, GONE = -1, -2  # chain entries that are no symbols: between words, merged into the left one
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
SPACES = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")
# Arrow and Python also cut at the control characters 1C-1F, which are no white space here.
SPLIT_BY_HAND = r"[\x1c-\x1f]|<\|"


def read_tokenizer(path: str) -> dict:
    """Vocabulary, merges and special tokens of a tokenizer file, read once on the Spark driver."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
    return {
        "vocab": spec["model"]["vocab"],
        "merges": merges,
        "suffix": spec["model"].get("end_of_word_suffix") or "",
        "special": {t["content"]: t["id"] for t in spec["added_tokens"]},
    }


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies use for each byte.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(spare)) for b in range(256)]


class PairEncoder:
    """Encodes and decodes texts with the merges of one tokenizer."""

    def __init__(self, spec: dict):
        vocab, suffix = spec["vocab"], spec["suffix"]
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.final = np.array([vocab[c + suffix] for c in letters], np.int64)
        self.merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in spec["merges"]]
        keys = np.array([(a << 32) | b for a, b, _ in self.merges], np.int64)
        self.pair_ranks = np.argsort(keys)
        self.pair_keys = keys[self.pair_ranks]
        self.special = spec["special"]
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        names = {i: t for t, i in (vocab | self.special).items()}
        ordered = [names.get(i, "") for i in range(max(names) + 1)]
        self.tokens = pa.array(ordered, pa.large_string())
        self.decimals = pa.array(map(str, range(len(ordered))), pa.large_string())
        self.pattern = regex.compile(WORD_PATTERN)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols, -1 where the pair never merges."""
        keys = np.where((left >= 0) & (right >= 0), (left << 32) | right, -1)
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], -1)

    def merge_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words and the offsets of each word's ids."""
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([len(w) for w in words], dtype=np.int64)
        symbols = self.inner[data]
        symbols[ends - 1] = self.final[data[ends - 1]]
        # One chain for all words, with a stop after each word and before the first.
        stops = np.concatenate(([0], ends)) + np.arange(len(words) + 1)
        symbol = np.full(len(data) + len(words) + 1, STOP, np.int64)
        inside = np.ones(len(symbol), bool)
        inside[stops] = False
        symbol[inside] = symbols
        # The index: for each rank, all positions of its pair's left symbol.
        index: dict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def add(places: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
            ranks = self.ranks_of(left, right)
            known = ranks >= 0
            places, ranks = places[known], ranks[known]
            if not len(ranks):
                return
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for lo, hi in zip(cuts, cuts[1:]):
                rank = int(ranks[lo])
                if rank not in index:
                    heapq.heappush(active, rank)
                index[rank].append(places[lo:hi])

        add(np.arange(len(symbol) - 1), symbol[:-1], symbol[1:])
        after, before = np.arange(1, len(symbol) + 1), np.arange(-1, len(symbol) - 1)
        while active:
            rank = heapq.heappop(active)
            lists = index.pop(rank)
            left, right, new = self.merges[rank]
            p = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            q = after[p]
            live = (symbol[p] == left) & (symbol[q] == right)  # else an earlier merge took a symbol
            p, q = p[live], q[live]
            if left == right and len(p) > 1:  # in a run of equal symbols every second pair merges
                chained = np.concatenate(([False], q[:-1] == p[1:]))
                run_start = np.maximum.accumulate(np.where(chained, 0, np.arange(len(p))))
                even = (np.arange(len(p)) - run_start) % 2 == 0
                p, q = p[even], q[even]
            if not len(p):
                continue
            r = after[q]
            symbol[p], symbol[q] = new, GONE
            after[p], before[r] = r, p
            o = before[p]
            places = np.concatenate((o, p))
            add(places, symbol[places], symbol[np.concatenate((p, r))])
        kept = symbol[symbol != GONE]
        stops = np.flatnonzero(kept == STOP)
        return kept[kept != STOP], stops - np.arange(len(stops))

    def words_of(self, piece: str) -> list[str]:
        """The lower-case words, digits and punctuation runs of a piece without white space."""
        if piece in self.special:
            return [piece]
        if not piece.isascii():  # sigma has one lower-case form, also at the end of a word
            piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ")
        piece = piece.lower()
        return [piece] if piece.isalpha() else self.pattern.findall(piece)

    def encode_pieces(self, pieces: list[str]) -> pa.ListArray:
        """Token ids of each piece."""
        parts = list(map(self.words_of, pieces))
        words = list(chain.from_iterable(parts))
        ids, bounds = self.merge_words([w.encode() for w in words])
        if any(token in pieces for token in self.special):
            lists = [[self.special[w]] if w in self.special else ids[a:b] for w, a, b in zip(words, bounds, bounds[1:])]
            ids, bounds = np.concatenate(lists), np.concatenate(([0], np.cumsum([len(i) for i in lists])))
        ends = np.cumsum([0, *map(len, parts)])
        return pa.ListArray.from_arrays(pa.array(bounds[ends], pa.int32()), pa.array(ids, pa.int32()))

    def split(self, text: str) -> list[str]:
        """Pieces of a text that may hold special tokens or control characters."""
        parts = self.special_split.split(text) if self.special_split else [text]
        cut = ([part] if part in self.special else filter(None, SPACES.split(part)) for part in parts)
        return list(chain.from_iterable(cut))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text; special tokens written in a text keep their ids."""
        texts = texts.cast(pa.string()).fill_null("")
        lists = pc.utf8_split_whitespace(texts)
        pieces, counts = lists.flatten(), np.array(pc.list_value_length(lists))
        edges = pc.equal(pc.binary_length(pieces), 0)
        if pc.any(edges).as_py():  # white space at a text's ends leaves empty pieces
            filled = pc.invert(edges).to_numpy(zero_copy_only=False)
            counts = np.diff(np.concatenate(([0], np.cumsum(filled)))[np.concatenate(([0], np.cumsum(counts)))])
            pieces = pieces.filter(pa.array(filled))
        bounds = np.concatenate(([0], np.cumsum(counts)))
        special = np.flatnonzero(pc.match_substring_regex(texts, SPLIT_BY_HAND).to_numpy(zero_copy_only=False))
        if len(special):
            runs, last = [], 0
            for i in special.tolist():
                own = pa.array(self.split(texts[i].as_py()), pa.string())
                runs += [pieces.slice(last, bounds[i] - last), own]
                last, counts[i] = int(bounds[i + 1]), len(own)
            pieces = pa.concat_arrays([*runs, pieces.slice(last)])
            bounds = np.concatenate(([0], np.cumsum(counts)))
        distinct = pieces.dictionary_encode()
        ids = self.encode_pieces(distinct.dictionary.to_pylist()).take(distinct.indices)
        ends = np.concatenate(([0], np.cumsum(pc.list_value_length(ids).to_numpy())))
        return pa.ListArray.from_arrays(pa.array(ends[bounds], pa.int32()), ids.flatten())

    def joined(self, ids: pa.ListArray, names: pa.Array) -> pa.Array:
        """The names of each list's ids, joined by one space."""
        starts = ids.offsets.to_numpy() - ids.offsets[0].as_py() if len(ids) else np.zeros(1, np.int32)
        named = pa.LargeListArray.from_arrays(pa.array(starts, pa.int64()), names.take(ids.flatten()))
        return pc.binary_join(named, pa.scalar(" ", names.type))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens of each list of ids, joined by one space; special tokens are kept."""
        return self.joined(ids, self.tokens)


def _shared_encoder(spark: SparkSession, tokenizer: str):
    spec = spark.sparkContext.broadcast(read_tokenizer(tokenizer))
    held: list[PairEncoder] = []

    def encoder() -> PairEncoder:
        if not held:
            held.append(PairEncoder(spec.value))
        return held[0]

    return encoder


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_tokens, ids) for every document; null and empty texts have no tokens."""
    encoder = _shared_encoder(docs.sparkSession, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = encoder().encode(batch.column(1))
            whole = pa.RecordBatch.from_arrays(
                [batch.column(0), pc.list_value_length(ids).cast(pa.int64()), ids], ["doc_id", "n_tokens", "ids"]
            )
            yield from (whole.slice(start, ROWS_OUT) for start in range(0, whole.num_rows, ROWS_OUT))

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, text) from (doc_id, ids); null ids give an empty text."""
    encoder = _shared_encoder(encoded.sparkSession, tokenizer)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = encoder().decode(batch.column(1)).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], ["doc_id", "text"])

    return encoded.select("doc_id", F.coalesce("ids", F.array().cast("array<int>"))).mapInArrow(
        decode, "doc_id long, text string"
    )


def encoding_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token count and SHA-256 of the ids and of the decoded text, per document.

    Encodes and decodes in one pass, so the ids of long texts never leave
    their task.
    """
    encoder = _shared_encoder(docs.sparkSession, tokenizer)

    def sha256(texts: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(t.as_buffer()).hexdigest() for t in texts], pa.string())

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bpe = encoder()
            every = bpe.encode(batch.column(1))
            for start in range(0, batch.num_rows, ROWS_OUT):
                ids = every.slice(start, ROWS_OUT)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, ROWS_OUT),
                        pc.list_value_length(ids).cast(pa.int64()),
                        sha256(bpe.joined(ids, bpe.decimals)),
                        sha256(bpe.decode(ids)),
                    ],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def run_encoding_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode all documents."""
    return encoding_digests(documents(spark, root), default_tokenizer())
