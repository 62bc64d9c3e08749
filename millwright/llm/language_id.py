"""Language identification by unigram models that sum over all segmentations of a word.

The pieces are the letter strings of a fixed public vocabulary. Each language has its own piece probabilities, learned by
expectation maximization on the counted words of its labelled texts. The forward algorithm adds up the probabilities of
every way to cut a word into pieces; a text scores the sum of the logarithms over its words. The language with the
highest sum wins, and its share among the languages is the score.

Words are runs of letters, in lower case, cut after MAX_WORD letters, because the chance of a longer one would be too small for
a number. A letter outside the vocabulary counts as an unknown piece. Null texts and texts without letters are `und` with score 0,
as is every text if nothing was learned. Texts are read whole, however long. Repeated rows are judged alike. Columns other than
doc_id, text and lang are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.text import letter_words, mix, small

MAX_WORD = 32
ROUNDS = 3
SMOOTHING = 0.5
UNDETERMINED = "und"
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))


def vocabulary(model_file: str) -> list[str]:
    """All letter strings in a sentencepiece vocabulary, in lower case."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {model.id_to_piece(i).strip("▁").lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p.isalpha())


class Lattice:
    """Finds the pieces that end at each letter of many words at once."""

    def __init__(self, pieces: list[str]):
        sizes = np.array([len(p) for p in pieces])
        self.longest = int(sizes.max(initial=1))
        self.keys, self.numbers = [], []
        for size in range(1, self.longest + 1):
            own = np.flatnonzero(sizes == size)
            upto = self._sums(np.array([ord(c) for i in own for c in pieces[i]], np.uint64))
            keys = self._between(upto, np.arange(len(own)) * size, size)
            order = np.argsort(keys)
            self.keys.append(keys[order])
            self.numbers.append(own[order])
        self.unknown, self.none, self.size = len(pieces), len(pieces) + 1, len(pieces) + 2

    @staticmethod
    def _sums(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Polynomial hashes of everything before each letter, and the factors that move a letter's term to the start."""
        terms = mix(letters + FACTOR) * np.cumprod(np.full(len(letters), FACTOR))
        return np.append(np.zeros(1, np.uint64), np.cumsum(terms)), np.append(np.ones(1, np.uint64), np.cumprod(np.full(len(letters), INVERSE)))

    @staticmethod
    def _between(upto: tuple[np.ndarray, np.ndarray], start: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the `size` letters from each start on, wherever they stand."""
        sums, back = upto
        return (sums[start + size] - sums[start]) * back[start]

    def find(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, list[list[np.ndarray]]]:
        """Words by falling length: their order, lengths, and piece numbers by end position and piece length."""
        lengths = np.array([len(w) for w in words])
        order = np.argsort(-lengths, kind="stable")
        flat = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        starts = (np.cumsum(lengths) - lengths)[order]
        lengths, upto = lengths[order], self._sums(flat)
        edges = []
        for end in range(1, int(lengths[0]) + 1 if len(lengths) else 1):
            live = starts[:np.searchsorted(-lengths, -end, "right")]
            total: list[np.ndarray] = []
            for size in range(1, min(end, self.longest) + 1):
                keys, numbers = self.keys[size - 1], self.numbers[size - 1]
                found = np.full(len(live), self.unknown if size == 1 else self.none)
                if len(keys):
                    key = self._between(upto, live + end - size, size)
                    at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                    found = np.where(keys[at] == key, numbers[at], found)
                total.append(found)
            edges.append(total)
        return order, lengths, edges


def forward(edges: list[list[np.ndarray]], chance, count: int, width: int) -> np.ndarray:
    """Probability of each prefix of each word. `chance(numbers)` gives the piece probabilities."""
    reach = np.zeros((len(edges) + 1, count, width))
    reach[0] = 1
    for end, pieces in enumerate(edges, 1):
        for size, numbers in enumerate(pieces, 1):
            reach[end, :len(numbers)] += reach[end - size, :len(numbers)] * chance(numbers)
    return reach


def _expected(lattice: Lattice, words: list[str], weights: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """How often each piece is expected in the weighted words of one language."""
    order, lengths, edges = lattice.find(words)
    chance = lambda numbers: chances[numbers][:, None]
    reach = forward(edges, chance, len(words), 1)[:, :, 0]
    rest = np.zeros_like(reach)
    rest[lengths, np.arange(len(lengths))] = weights[order] / reach[lengths, np.arange(len(lengths))]
    found = np.zeros(lattice.size)
    for end in range(len(edges), 0, -1):
        for size, numbers in enumerate(edges[end - 1], 1):
            n = len(numbers)
            onward = chances[numbers] * rest[end, :n]
            found += np.bincount(numbers, reach[end - size, :n] * onward, lattice.size)
            rest[end - size, :n] += onward
    return found


def _cut(words: Column) -> Column:
    """Words of at most MAX_WORD letters; longer ones are cut into several."""
    parts = F.transform(words, lambda w: F.regexp_extract_all(w, F.lit(f"(.{{1,{MAX_WORD}}})")))
    return F.when(F.exists(words, lambda w: F.length(w) > MAX_WORD), F.flatten(parts)).otherwise(words)


def learn(labelled: DataFrame, model_file: str) -> tuple[list[str], np.ndarray]:
    """Languages and their piece probabilities, one column each, from all rows of `labelled` (text, lang)."""
    pieces = vocabulary(model_file)
    counted = (labelled.where("lang is not null").select("lang", letter_words(F.col("text")).alias("w"))
               .select("lang", _cut(F.col("w")).alias("w")).select("lang", F.explode("w").alias("word"))
               .groupBy("lang", "word").agg(F.count("*").alias("n")).checkpoint())
    languages = sorted(r[0] for r in counted.select("lang").distinct().collect())
    size = len(pieces) + 2
    chances = np.full((size, len(languages)), 1 / size)
    chances[-1] = 0
    for _ in range(ROUNDS if languages else 0):
        current = chances

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lattice, total = Lattice(pieces), np.zeros_like(current)
            for batch in small(batches, 10_000):
                names, weights = np.array(batch.column("lang").to_pylist()), batch.column("n").to_numpy().astype(float)
                words = batch.column("word").to_pylist()
                for number, language in enumerate(languages):
                    mine = np.flatnonzero(names == language)
                    if len(mine):
                        total[:, number] += _expected(lattice, [words[i] for i in mine], weights[mine], current[:, number])
            at = np.flatnonzero(total)
            yield pa.record_batch([pa.array(at), pa.array(total.ravel()[at])], ["cell", "n"])

        sums = counted.mapInArrow(expect, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
        total = np.zeros(size * len(languages))
        total[sums["cell"]] = sums["n"]
        total = total.reshape(size, -1) + SMOOTHING
        total[-1] = 0
        chances = total / total.sum(axis=0)
    return languages, chances


def identify(docs: DataFrame, languages: list[str], chances: np.ndarray, model_file: str) -> DataFrame:
    """doc_id, lang_pred and score for every row of `docs` (doc_id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary(model_file), languages, chances))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, names, table = shared.value
        lattice = Lattice(pieces)
        for batch in small(batches, 3000):
            offsets = batch.column("w").offsets.to_numpy()
            coded = batch.column("w").values[offsets[0]:offsets[-1]].dictionary_encode()
            offsets = offsets - offsets[0]
            best, score = np.full(batch.num_rows, len(names)), np.zeros(batch.num_rows)
            if len(coded) and names:
                words = coded.dictionary.to_pylist()
                logs = np.empty((len(words), len(names)))
                for at in range(0, len(words), 20_000):
                    order, lengths, edges = lattice.find(words[at:at + 20_000])
                    reach = forward(edges, table.__getitem__, len(order), len(names))
                    logs[at + order] = np.log(reach[lengths, np.arange(len(order))])
                sums = np.zeros((len(coded) + 1, len(names)))
                np.cumsum(logs[coded.indices.to_numpy()], axis=0, out=sums[1:])
                totals = sums[offsets[1:]] - sums[offsets[:-1]]
                shares = np.exp(totals - totals.max(axis=1, keepdims=True))
                full = np.diff(offsets) > 0
                best[full] = totals.argmax(axis=1)[full]
                score[full] = (1 / shares.sum(axis=1))[full]
            predicted = pa.array([*names, UNDETERMINED]).take(pa.array(best))
            yield pa.record_batch([batch.column("doc_id"), predicted, pa.array(score)], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = docs.select("doc_id", letter_words(F.col("text")).alias("w")).select("doc_id", _cut(F.col("w")).alias("w"))
    return parts.mapInArrow(judge, f"doc_id {kind}, lang_pred string, score double")
