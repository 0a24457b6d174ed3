"""Toxicity scores from a string-subsequence kernel and a linear support vector machine.

Two words are alike when they share three-letter subsequences, gaps allowed:
each gap costs a factor, so 'id-iot' and 'idxiot' stay close to 'idiot'. Runs
of signs inside a word count as one gap however long they are, and words that
are spelled out ('i d i o t', 'i--d--i--o--t') are joined first. The kernel of
two sentences is the sum over their word pairs. Nyström landmarks, taken from
labelled texts, turn it into a short feature vector per word, and the machine
learned on those scores every sentence of a text. A text is as toxic as its
most toxic sentence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.textbytes import NOT_SPACE, TextBlock, blocks

#: Bytes of a word compared at once; longer words are covered by overlapping pieces.
PIECE = 24
GAP_COST = 0.7
#: The kernel's power: a higher one ignores loose resemblance.
SHARPNESS = 3
#: A lower likeness counts as none.
LEAST_LIKENESS = 0.4
LANDMARKS = 64
#: Labelled texts of each class that training may use.
TEXTS_PER_CLASS = 1000
#: A word can serve as a landmark if it occurs in as many toxic texts of the sample.
LEAST_TEXTS = 3

_SYMBOLS = np.zeros(256, np.int64)
_SYMBOLS[97:123] = _SYMBOLS[65:91] = np.arange(1, 27)
_SYMBOLS[128:] = 27 + np.arange(128) % 4
_EDGE = 31
_STEPS = [(a, b) for a in (1, 2) for b in (1, 2)]


def _pieces(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letter symbols (piece, position) of the words, 0 for others, and the word of each piece.

    A word's two ends count as a letter of their own.
    """
    begin, end = begin - 1, end + 1
    count = 1 + np.maximum(0, -(-(end - begin - PIECE) // (PIECE // 2)))
    word = np.repeat(np.arange(len(begin)), count)
    at = begin[word] + PIECE // 2 * (np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count))
    places = at[:, None] + np.arange(PIECE)
    last = end[word][:, None] - 1
    symbols = np.where(places < last, _SYMBOLS[data[places.clip(0, len(data) - 1)]], 0)
    symbols[(places == begin[word][:, None]) | (places == last)] = _EDGE
    return symbols, word


def _subsequences(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, code and weight of each gapped three-letter subsequence."""
    parts = []
    for a, b in _STEPS:
        first, second, third = symbols[:, : PIECE - a - b], symbols[:, a : PIECE - b], symbols[:, a + b :]
        row, column = np.nonzero((first > 0) & (second > 0) & (third > 0))
        code = (first[row, column] << 10) | (second[row, column] << 5) | third[row, column]
        parts.append((row, code, np.full(len(row), GAP_COST ** (a + b - 2), np.float32)))
    return tuple(np.concatenate(x) for x in zip(*parts))


def _norms(row: np.ndarray, code: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    """Length of each row's vector of subsequence weights."""
    key = (row << 15) | code
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    total = np.add.reduceat(weight[order], first) if len(first) else np.zeros(0)
    return np.sqrt(np.bincount(key[first] >> 15, total * total, n)) + 1e-9


@dataclass(frozen=True)
class ToxicityModel:
    """Landmark words as a table (code, landmark), their weights in the score, and its scale."""

    landmarks: np.ndarray
    weights: np.ndarray
    slope: float
    shift: float

    def likeness(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Kernel (word, landmark) of each word with each landmark; a long word counts by its best piece."""
        out = np.zeros((len(begin), self.landmarks.shape[1]), np.float32)
        symbols, word = _pieces(data, begin, end)
        row, code, weight = _subsequences(symbols)
        # No landmark can be closer than this, so most words need no comparison.
        most = np.bincount(row, weight * self.landmarks.max(1)[code], len(word))
        near = most >= LEAST_LIKENESS * np.sqrt(np.bincount(row, weight * weight, len(word))) + 1e-9
        keep = near[row]
        row, code, weight = row[keep], code[keep], weight[keep]
        if len(row):
            norms = _norms(row, code, weight, len(word))
            order = np.argsort(row, kind="stable")
            row = row[order]
            first = np.flatnonzero(np.diff(row, prepend=-1))
            shared = np.add.reduceat(self.landmarks[code[order]] * weight[order, None], first)
            shared /= norms[row[first], None]
            shared[shared < LEAST_LIKENESS] = 0
            np.maximum.at(out, word[row[first]], shared**SHARPNESS)
        return out

    def all_likeness(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """As likeness, in parts that take little memory."""
        parts = np.array_split(np.arange(len(begin)), len(begin) // 20_000 + 1)
        return np.concatenate([self.likeness(data, begin[part], end[part]) for part in parts])

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score from 0 to 1 of each text; an empty text scores as one without any toxic word."""
        block = _close_gaps(texts)
        begin, end, text = block.words(NOT_SPACE)
        worst = np.full(len(texts), -np.inf)
        if len(begin):
            first, same = _distinct_words(block, begin, end)
            scores = self.all_likeness(block.data, begin[first], end[first]) @ self.weights
            sentence, of = _sentences(block.data, end, text)
            active = _once_a_sentence(sentence, same, scores != 0)
            np.maximum.at(worst, of, np.bincount(sentence[active], scores[same[active]], len(of)))
        worst[np.isinf(worst)] = 0
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.shift, -30, 30)))


def _close_gaps(texts: pa.Array) -> TextBlock:
    """The texts with spelled-out words joined and each run of signs inside a word cut to its last one."""
    block = TextBlock(texts)
    begin, end, text = block.words(_SYMBOLS > 0)
    if not len(begin):
        return block
    # Of a longer character only the first byte counts.
    sums = np.r_[0, np.cumsum((block.data < 128) | (block.data >= 192))]
    single = sums[end] - sums[begin] == 1
    joins = single[:-1] & single[1:] & (text[:-1] == text[1:])
    run = np.cumsum(np.r_[True, ~joins]) - 1
    joins &= np.bincount(run)[run[1:]] >= 3
    between = np.zeros(len(block.data) + 1, np.int8)
    between[end[:-1][joins]] += 1
    between[begin[1:][joins]] -= 1
    _keep(block, np.cumsum(between[:-1]) == 0)
    sign = NOT_SPACE[block.data] & (_SYMBOLS[block.data] == 0)
    followed = np.r_[sign[1:], False]
    followed[block.starts[block.starts > 0] - 1] = False
    _keep(block, ~(sign & followed))
    return block


def _keep(block: TextBlock, kept: np.ndarray) -> None:
    block.starts = np.r_[0, np.cumsum(kept)][block.starts]
    block.data = block.data[kept]


def _sentences(data: np.ndarray, end: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each word's sentence, and the text of each sentence."""
    stops = np.isin(data[end - 1], np.frombuffer(b".!?", np.uint8))
    new = np.r_[True, stops[:-1] | (text[1:] != text[:-1])]
    return np.cumsum(new) - 1, text[new]


def _distinct_words(block: TextBlock, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct word stands first, and the number of each word among them."""
    return np.unique(block.hashes(begin, end), return_index=True, return_inverse=True)[1:]


def _once_a_sentence(sentence: np.ndarray, same: np.ndarray, matters: np.ndarray) -> np.ndarray:
    """Places of the words that matter, each distinct one once in a sentence."""
    places = np.flatnonzero(matters[same])
    return places[np.unique(sentence[places] * len(matters) + same[places], return_index=True)[1]]


def _choose_landmarks(first: np.ndarray, same: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Words that mark toxic texts, the clearest first."""
    pairs = np.unique(same.astype(np.int64) * len(toxic) + text)
    inside = np.bincount(pairs // len(toxic), toxic[pairs % len(toxic)], len(first))
    clean = np.bincount(pairs // len(toxic), minlength=len(first)) - inside
    ratio = np.log((inside + 0.5) / (toxic.sum() + 1)) - np.log((clean + 0.5) / ((~toxic).sum() + 1))
    ranked = np.argsort(-ratio * np.sqrt(inside), kind="stable")
    return first[ranked[((inside >= LEAST_TEXTS) & (ratio > 1))[ranked]][: 4 * LANDMARKS]]


def train(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Fit landmarks, a linear support vector machine over sentences, and the score's scale."""
    marked = np.array(toxic, bool)
    block = _close_gaps(pa.array(texts, pa.string()))
    begin, end, text = block.words(NOT_SPACE)
    blank = ToxicityModel(np.zeros((1 << 15, 1), np.float32), np.zeros(1, np.float32), 1.0, -3.0)
    if not len(begin) or marked.all() or not marked.any():
        return blank
    first, same = _distinct_words(block, begin, end)
    chosen = _choose_landmarks(first, same, text, marked)
    if not len(chosen):
        return blank
    symbols, word = _pieces(block.data, begin[chosen], end[chosen])
    symbols = symbols[np.unique(word, return_index=True)[1]]
    row, code, weight = _subsequences(symbols)
    table = np.zeros((1 << 15, len(chosen)), np.float32)
    np.add.at(table, (code, row), weight)
    table /= np.sqrt((table**2).sum(0)) + 1e-9
    alike, kept = table.T @ table, []
    for k in range(len(chosen)):
        if alike[k, k] > 0.5 and len(kept) < LANDMARKS and not (alike[k, kept] > 0.85).any():
            kept.append(k)
    if not kept:
        return blank
    table = np.ascontiguousarray(table[:, kept])
    values, vectors = np.linalg.eigh((table.T @ table).astype(np.float64) ** SHARPNESS)
    whiten = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T

    model = ToxicityModel(table, np.zeros(len(kept), np.float32), 1.0, 0.0)
    likeness = model.all_likeness(block.data, begin[first], end[first])
    sentence, of = _sentences(block.data, end, text)
    features = np.zeros((len(of), len(kept)))
    active = _once_a_sentence(sentence, same, likeness.any(1))
    np.add.at(features, sentence[active], likeness[same[active]])
    features = features @ whiten
    # Of a toxic text, the sentence that scores highest is taken as the toxic one.
    direction = features[marked[of]].mean(0) - features[~marked[of]].mean(0)
    clean = np.flatnonzero(~marked[of] & features.any(1))
    others = max(int((~marked[of]).sum()) - len(clean), 1)
    for _ in range(4):
        worst = np.lexsort((-(features @ direction), of))[np.unique(of, return_index=True)[1]]
        toxic_ones = worst[marked[of[worst]]]
        rows = np.concatenate([features[toxic_ones], features[clean], np.zeros((1, len(kept)))])
        count = np.r_[np.full(len(toxic_ones), 1 / len(toxic_ones)), np.full(len(clean), 1.0), others]
        count[len(toxic_ones) :] /= len(clean) + others
        direction = _support_vectors(rows, np.r_[np.ones(len(toxic_ones)), -np.ones(len(clean) + 1)], count / 2)
    worst = np.full(len(texts), -np.inf)
    np.maximum.at(worst, of, features @ direction)
    worst[np.isinf(worst)] = 0
    slope, shift = _scale(worst, marked)
    return ToxicityModel(table, (whiten @ direction).astype(np.float32), slope, shift)


def _support_vectors(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 300, cost: float = 1e-3) -> np.ndarray:
    """Direction of the linear machine with squared hinge loss over weighted rows."""
    x = np.c_[x, np.ones(len(x))]
    w, ahead = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    rate = 0.5 / (2 * np.linalg.eigvalsh((x * weight[:, None]).T @ x)[-1] + cost)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead + 2 * rate * (x.T @ (weight * y * slack)) - rate * cost * ahead
        w, ahead = new, new + step / (step + 3) * (new - w)
    return w[:-1]


def _scale(score: np.ndarray, marked: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of the logistic curve that turns scores into probabilities."""
    x, w = np.c_[score, np.ones(len(score))], np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        w = w + np.clip(np.linalg.solve(bend, x.T @ (marked - p) - 1e-2 * w), -2, 2)
    return float(w[0]), float(w[1])


def sample_classes(labels: DataFrame) -> DataFrame:
    """About TEXTS_PER_CLASS rows of each class of toxic (0 or 1), or all if there are fewer."""
    counts = {row.toxic: row["count"] for row in labels.where("toxic IN (0, 1)").groupBy("toxic").count().collect()}
    return labels.sampleBy("toxic", {toxic: min(1.0, TEXTS_PER_CLASS / n) for toxic, n in counts.items()} or {0: 0.0}, seed=7)


def train_on(labelled: DataFrame) -> ToxicityModel:
    """Train on a bounded sample of (text, toxic) rows: about TEXTS_PER_CLASS of each class."""
    sample = sample_classes(labelled.where("text IS NOT NULL").select("text", "toxic")).collect()
    return train([row.text for row in sample], [row.toxic for row in sample])


def score_toxicity(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add score (0 to 1) to rows with a text column; a NULL text scores as an empty one.

    Rows are never dropped, and a column named score is replaced.
    """
    texts = texts.drop("score")
    names = texts.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                found = pa.array(model.scores(part.column("text")), pa.float64())
                yield pa.RecordBatch.from_arrays([*part.columns, found], names=[*names, "score"])

    return texts.mapInArrow(score, texts.withColumn("score", F.lit(0.0)).schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones.

    held_out marks the documents whose labels training never saw. A document
    counts as toxic from a score of 0.3.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    # The labels are sampled before they meet the texts, so no text is shuffled.
    chosen = F.broadcast(sample_classes(labels.where(~held_out)))
    model = train_on(documents.select("doc_id", "text").join(chosen, "doc_id"))
    scored = score_toxicity(documents.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
