"""Language identification with a small convolutional network over bytes.

The network reads windows of a fixed number of bytes.  Filters of several
widths slide over a window, each filter keeps its largest answer, and a
softmax over these gives the language.  It is fitted in numpy on a bounded
sample of labelled documents; a text's score is the mean over all its windows.

A filter of width 4 is the sum of two answers to byte pairs, so applying the
network needs only small tables indexed by byte pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.corpus import documents, id_bucket
from cartlens.llm.textscan import text_buffer

WINDOW = 192  # bytes
WIDTHS = (2, 3, 4)
FILTERS = 12  # of each width
CLASSES = 64
MAX_EXAMPLES = 6000  # labelled windows the network is fitted on
EPOCHS = 6
HELD_OUT_BUCKETS, HELD_OUT_BUCKET = 5, 0
UNDETERMINED = "und"
BLOCK = 1 << 19  # bytes classified at once


def byte_classes() -> np.ndarray:
    """Bytes folded to 64 classes.

    0 anything else, 1-26 letters without case, 27 digits, 28-31 first bytes
    of longer characters by length and block, 32-63 continuation bytes.
    """
    table = np.zeros(256, np.uint8)
    for i in range(26):
        table[[65 + i, 97 + i]] = 1 + i
    table[48:58] = 27
    table[0xC2:0xC4], table[0xC4:0xD0], table[0xD0:0xE0], table[0xE0:] = 28, 29, 30, 31
    table[0x80:0xC0] = 32 + np.arange(64) % 32
    return table


CLASS_OF_BYTE = byte_classes()


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte classes of all windows, the text of each, and its number of real bytes.

    Windows lie back to back and cover every byte; the last one of a text is
    filled up with class 0.  An empty text has no window.
    """
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), counts)
    first = np.concatenate(([0], np.cumsum(counts)))[:-1]
    place = np.arange(len(owner)) - first[owner]
    filled = np.minimum(WINDOW, sizes[owner] - place * WINDOW)
    out = np.zeros((len(owner), WINDOW), np.uint8)
    out[np.arange(WINDOW) < filled[:, None]] = CLASS_OF_BYTE[data]
    return out, owner, filled


class ByteNetwork:
    """Weights: one table (position, class, filter) per width, and the output layer."""

    def __init__(self, languages: list[str], seed: int = 0):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [random.normal(0, 0.3, (w, CLASSES, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = random.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def answers(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """Per width, each filter's answer at every position: (windows, positions, filters)."""
        for own in self.filters:
            width = len(own)
            end = x.shape[1] - width + 1
            yield sum(own[j][x[:, j : j + end]] for j in range(width))

    def step(self, x: np.ndarray, y: np.ndarray, squares: list[np.ndarray], rate: float) -> None:
        """One AdaGrad step on a batch; max pooling passes errors to the best position only."""
        best, pooled = [], []
        for answer in self.answers(x):
            at = answer.argmax(axis=1)
            best.append(at)
            pooled.append(np.take_along_axis(answer, at[:, None], 1)[:, 0])
        hidden = np.maximum(np.concatenate(pooled, 1), 0)
        error = softmax(hidden @ self.out + self.bias)
        error[np.arange(len(y)), y] -= 1
        error /= len(y)
        back = (error @ self.out.T) * (hidden > 0)
        gradients = []
        for i, (own, at) in enumerate(zip(self.filters, best)):
            part = back[:, i * FILTERS : (i + 1) * FILTERS]
            gradient = np.zeros_like(own)
            for j in range(len(own)):
                seen = np.take_along_axis(x, at + j, 1)
                np.add.at(gradient[j], (seen, np.arange(FILTERS)[None]), part)
            gradients.append(gradient)
        gradients += [hidden.T @ error, error.sum(0)]
        for weight, gradient, square in zip([*self.filters, self.out, self.bias], gradients, squares):
            square += gradient * gradient
            weight -= rate * gradient / (np.sqrt(square) + 1e-7)

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = EPOCHS, batch: int = 64, rate: float = 0.1) -> ByteNetwork:
        random = np.random.default_rng(1)
        squares = [np.zeros_like(w) for w in (*self.filters, self.out, self.bias)]
        for _ in range(epochs):
            order = random.permutation(len(y))
            for start in range(0, len(y), batch):
                chosen = order[start : start + batch]
                self.step(x[chosen], y[chosen], squares, rate)
        return self

    def pair_tables(self) -> list[list[np.ndarray]]:
        """Each filter width as tables over pairs of neighbouring classes."""
        tables = []
        for own in self.filters:
            padded = [*own, *([np.zeros_like(own[0])] * (len(own) % 2))]
            tables.append(
                [(a[:, None] + b[None]).reshape(CLASSES * CLASSES, FILTERS) for a, b in zip(padded[::2], padded[1::2])]
            )
        return tables

    def predict(self, x: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        """Language probabilities of each window."""
        x = np.pad(x, ((0, 0), (0, 1)))  # an odd width's last pair has no second class
        pairs = x[:, :-1].astype(np.int32) * CLASSES + x[:, 1:]
        pooled = []
        for width, own in zip(WIDTHS, tables):
            end = WINDOW - width + 1
            answer = own[0][pairs[:, :end]]
            for j, table in enumerate(own[1:], 1):
                answer += table[pairs[:, 2 * j : 2 * j + end]]
            pooled.append(answer.max(axis=1))
        return softmax(np.maximum(np.concatenate(pooled, 1), 0) @ self.out + self.bias)


def softmax(x: np.ndarray) -> np.ndarray:
    raised = np.exp(x - x.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def training_windows(labelled: DataFrame, max_examples: int) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """One window from each of at most about ``max_examples`` labelled documents.

    ``labelled`` has doc_id, text and lang.  Every language gets an equal
    part of the bound; a hash of the id picks documents and the place of the
    window in its text.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (F.length("text") > 0))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return np.zeros((0, WINDOW), np.uint8), np.zeros(0, int), []
    each = max(1, max_examples // len(languages))
    shares = F.create_map(*[F.lit(v) for k in languages for v in (k, min(1.0, each / counts[k]))])
    picked = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < shares[F.col("lang")] * (1 << 20))
    text = F.col("text").cast("binary")
    start = 1 + F.pmod(F.xxhash64(F.lit("window"), "doc_id"), F.greatest(F.lit(1), F.octet_length("text") - WINDOW))
    table = picked.select("doc_id", "lang", F.substring(text, start.cast("int"), F.lit(WINDOW)).alias("part")).toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("lang", "ascending")]).combine_chunks()
    x, owner, _ = windows(*text_buffer(table["part"].combine_chunks()))
    names = {name: i for i, name in enumerate(languages)}
    return x, np.array([names[lang] for lang in table["lang"].to_pylist()], int)[owner], languages


def fit_network(labelled: DataFrame, max_examples: int = MAX_EXAMPLES) -> ByteNetwork:
    """A network fitted on a bounded sample of ``labelled`` (doc_id, text, lang)."""
    x, y, languages = training_windows(labelled, max_examples)
    return ByteNetwork(languages).fit(x, y)


def predict_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """(doc_id, lang_pred, score) for every document, from all windows of its text.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if the network knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        tables = net.pair_tables()
        names = np.array([*net.languages, UNDETERMINED], object)
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            total = np.zeros((batch.num_rows, len(net.languages)))
            first = 0
            while first < batch.num_rows and net.languages:
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK, "right")) - 1)
                x, owner, filled = windows(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
                for lo in range(0, len(x), BLOCK // WINDOW):
                    part = slice(lo, lo + BLOCK // WINDOW)
                    np.add.at(total, owner[part] + first, net.predict(x[part], tables) * filled[part, None])
                first = last
            lettered = pc.match_substring_regex(batch.column(1).fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
            sure = lettered & (total.sum(axis=1) > 0)
            share = total / np.maximum(1, np.diff(offsets))[:, None]
            best = np.where(sure, share.argmax(axis=1) if net.languages else 0, len(net.languages))
            score = np.where(sure, share.max(axis=1, initial=0), 0.0).clip(0, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"]
            )

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def identify_languages(docs: DataFrame, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """(doc_id, held_out, lang_pred, score), learnt from the documents that are not held out."""
    held_out = id_bucket(F.col("doc_id"), HELD_OUT_BUCKETS) == HELD_OUT_BUCKET
    network = fit_network(docs.where(~held_out).select("doc_id", "text", "lang"), max_examples)
    return predict_languages(docs, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def run_identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of all documents."""
    return identify_languages(documents(spark, root))
