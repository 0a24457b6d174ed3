"""Language identification with a bidirectional recurrent network over bytes.

Two gated recurrent units read the UTF-8 bytes of a text, one forwards and
one backwards, in windows of a fixed length that together cover the whole
text. Every byte gets a probability for each language; a document's
probabilities are the mean over its bytes. The network is small enough to be
trained in numpy on the driver, by backpropagation through time over a
bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.textbytes import TextBlock, blocks

UNDETERMINED = "und"
WINDOW = 64
HIDDEN = 8
#: Labelled texts per language that training may use, and characters of each, in passages from random places.
TEXTS_PER_LANGUAGE = 400
CHARACTERS_PER_TEXT = 1024
PASSAGES_PER_TEXT = 8


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _initial(rng: np.random.Generator, hidden: int, n_languages: int) -> dict[str, np.ndarray]:
    """Weights of both directions: f reads forwards, b backwards."""
    shapes = {"out": (n_languages, 2 * hidden), "bias": (n_languages, 1)}
    for way in "fb":
        shapes |= {f"{way}_in_gates": (2 * hidden, 256), f"{way}_in_new": (hidden, 256)}
        shapes |= {f"{way}_gates": (2 * hidden, hidden), f"{way}_new": (hidden, hidden)}
    return {name: rng.normal(0, 0.3, shape).astype(np.float32) for name, shape in shapes.items()}


def _states(weights: dict, way: str, columns: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Hidden states (unit, time, row) for byte columns (time, row)."""
    hidden = len(weights[f"{way}_new"])
    state = np.zeros((hidden, columns.shape[1]), np.float32)
    out = np.empty((hidden, *columns.shape), np.float32)
    in_gates, in_new = weights[f"{way}_in_gates"], weights[f"{way}_in_new"]
    for t in range(len(columns)) if way == "f" else range(len(columns) - 1, -1, -1):
        gates = weights[f"{way}_gates"] @ state
        gates += in_gates.take(columns[t], axis=1)
        gates = _sigmoid(gates)
        reset, update = gates[:hidden], gates[hidden:]
        carried = weights[f"{way}_new"] @ state
        new = reset * carried
        new += in_new.take(columns[t], axis=1)
        np.tanh(new, out=new)
        if keep is not None:
            keep.append((t, state, gates, carried, new))
        state = new + update * (state - new)
        out[:, t] = state
    return out


def _probabilities(states: np.ndarray, weights: dict) -> np.ndarray:
    """Probability (language, time, row) of each language at each byte."""
    scores = weights["out"] @ states.reshape(len(states), -1) + weights["bias"]
    np.exp(scores - scores.max(0), out=scores)
    scores /= scores.sum(0)
    return scores.reshape(-1, *states.shape[1:])


def _gradients(weights: dict, columns: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy over all bytes, through time."""
    kept: dict[str, list] = {"f": [], "b": []}
    states = np.concatenate([_states(weights, way, columns, kept[way]) for way in "fb"])
    error = _probabilities(states, weights)
    error[labels, :, np.arange(len(labels))] -= 1
    error = error.reshape(len(error), -1) / columns.size
    found = {"out": error @ states.reshape(len(states), -1).T, "bias": error.sum(1, keepdims=True)}
    from_output = (weights["out"].T @ error).reshape(states.shape)
    hidden = len(states) // 2
    seen = np.eye(256, dtype=np.float32)
    for way, part in (("f", slice(None, hidden)), ("b", slice(hidden, None))):
        names = [f"{way}_in_gates", f"{way}_in_new", f"{way}_gates", f"{way}_new"]
        found |= {name: np.zeros_like(weights[name]) for name in names}
        later = 0.0
        for t, before, gates, carried, new in reversed(kept[way]):
            reset, update = gates[:hidden], gates[hidden:]
            here = from_output[part, t] + later
            to_new = here * (1 - update) * (1 - new * new)
            to_gates = np.concatenate([to_new * carried, here * (before - new)]) * gates * (1 - gates)
            to_carried = to_new * reset
            found[names[0]] += to_gates @ seen[columns[t]]
            found[names[1]] += to_new @ seen[columns[t]]
            found[names[2]] += to_gates @ before.T
            found[names[3]] += to_carried @ before.T
            later = here * update + weights[names[2]].T @ to_gates + weights[names[3]].T @ to_carried
    return found


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the languages that it tells apart."""

    languages: tuple[str, ...]
    weights: dict[str, np.ndarray]

    def probabilities(self, block: TextBlock, rows: int = 768) -> np.ndarray:
        """Mean probability of each language over each text's bytes (zeros for an empty text)."""
        sizes = np.diff(block.starts)
        counts = -(-sizes // WINDOW)
        text = np.repeat(np.arange(len(sizes)), counts)
        begin = block.starts[text] + WINDOW * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts))
        length = np.minimum(WINDOW, block.starts[text + 1] - begin)
        padded = np.concatenate([block.data, np.full(WINDOW, 32, np.uint8)])
        total = np.zeros((len(sizes), len(self.languages)))
        steps = np.arange(WINDOW)[:, None]
        for at in range(0, len(text), rows):
            part = slice(at, at + rows)
            inside = (steps < length[part]).astype(np.float32)
            columns = np.where(inside > 0, padded[begin[part] + steps], 32).astype(np.intp)
            states = np.concatenate([_states(self.weights, way, columns) for way in "fb"])
            pooled = np.einsum("ktr,tr->rk", _probabilities(states, self.weights), inside)
            np.add.at(total, text[part], pooled)
        return total / np.maximum(sizes, 1)[:, None]


def train(texts: list[str], languages: list[str], *, steps: int = 250, rows: int = 128, seed: int = 5) -> LanguageModel:
    """Fit the network to texts of known language; each language is drawn equally often."""
    rng = np.random.default_rng(seed)
    known = sorted(set(languages))
    windows: list[np.ndarray] = []
    for language in known:
        data = b"".join(t.encode().ljust(WINDOW) for t, own in zip(texts, languages) if own == language)
        windows.append(np.frombuffer(data, np.uint8))
    weights = _initial(rng, HIDDEN, max(len(known), 1))
    moments = {name: (np.zeros_like(value), np.zeros_like(value)) for name, value in weights.items()}
    for step in range(1, steps + 1 if known else 1):
        labels = rng.integers(0, len(known), rows)
        begins = [rng.integers(0, len(windows[k]) - WINDOW + 1) for k in labels]
        columns = np.stack([windows[k][b : b + WINDOW] for k, b in zip(labels, begins)], axis=1)
        rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
        for name, slope in _gradients(weights, columns, labels).items():
            mean, square = moments[name]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            scale = np.sqrt(square / (1 - 0.99**step)) + 1e-7
            weights[name] = (weights[name] - rate * mean / (1 - 0.9**step) / scale).astype(np.float32)
    return LanguageModel(tuple(known), weights)


def train_on(labelled: DataFrame) -> LanguageModel:
    """Train on a bounded sample of (text, lang) rows: TEXTS_PER_LANGUAGE of each language, about.

    Of a long text, training reads PASSAGES_PER_TEXT passages from random places of
    the whole text, CHARACTERS_PER_TEXT together.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    counts = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    shares = {lang: min(1.0, TEXTS_PER_LANGUAGE / n) for lang, n in counts.items()}
    size = CHARACTERS_PER_TEXT // PASSAGES_PER_TEXT
    passages = [F.expr(f"substr(text, 1 + int(rand({k}) * (length(text) - {size - 1})), {size})") for k in range(PASSAGES_PER_TEXT)]
    read = F.when(F.length("text") <= CHARACTERS_PER_TEXT, F.col("text")).otherwise(F.concat(*passages))
    sample = labelled.sampleBy("lang", shares, seed=3).select(read.alias("text"), "lang").collect() if shares else []
    return train([row.text for row in sample], [row.lang for row in sample])


def identify_languages(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score (0 to 1) to rows with a text column.

    A NULL text, a text without letters, and any text when the model knows no
    language get lang_pred 'und' and score 0. Rows are never dropped, and
    columns of the same names are replaced.
    """
    texts = texts.drop("lang_pred", "score")
    names = texts.columns

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                column = part.column("text")
                lettered = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                best, score = np.full(part.num_rows, UNDETERMINED, object), np.zeros(part.num_rows)
                if model.languages:
                    found = model.probabilities(TextBlock(column))
                    best = np.where(lettered, np.array(model.languages, object)[found.argmax(1)], UNDETERMINED)
                    score = np.where(lettered, found.max(1), 0.0).clip(0, 1)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(best, pa.string()), pa.array(score, pa.float64())],
                    names=[*names, "lang_pred", "score"],
                )

    schema = texts.withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)}).schema
    return texts.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones.

    held_out marks the documents whose labels training never saw.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train_on(documents.where(~held_out))
    return (
        identify_languages(documents.select("doc_id", "text"), model)
        .select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
    )
