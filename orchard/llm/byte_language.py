"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a word's letters as UTF-8 bytes in both directions and gives
every byte a probability for each language; the mean over all bytes of a text
is the text's distribution. Its state starts afresh at each word, so equal
words get equal answers, and each distinct word of a batch is read once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orchard.llm.labelled import letters, sample_by_class, word_list
from orchard.llm.words import in_slices, split_words

UNKNOWN = "und"
PIECE = 24  # longer words are read in pieces of so many bytes
Model = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def recur(x: np.ndarray, table: np.ndarray, inner: np.ndarray, keep: bool = False):
    """Hidden states of gated recurrent units over the columns of ``x`` [steps, words]; ``keep``: also the gates."""
    size = inner.shape[0]
    h = np.zeros((x.shape[1], size), np.float32)
    states, gates = np.empty((len(x), x.shape[1], size), np.float32), []
    for t, byte in enumerate(x):
        given, own = table[byte], h @ inner
        both = sigmoid(given[:, :2 * size] + own[:, :2 * size])
        update, reset = both[:, :size], both[:, size:]
        new = np.tanh(given[:, 2 * size:] + reset * own[:, 2 * size:])
        if keep:
            gates.append((h, update, reset, new, own[:, 2 * size:]))
        h = new + update * (h - new)
        states[t] = h
    return (states, gates) if keep else states


def back(x: np.ndarray, inner: np.ndarray, gates: list, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagation through time: gradients of the byte table and the inner weights."""
    d_table, d_inner = np.zeros((256, inner.shape[1]), np.float32), np.zeros_like(inner)
    later = np.zeros_like(d_states[0])
    for t in range(len(x) - 1, -1, -1):
        h, update, reset, new, own = gates[t]
        d = d_states[t] + later
        d_new = d * (1 - update) * (1 - new * new)
        d_update = d * (h - new) * update * (1 - update)
        d_reset = d_new * own * reset * (1 - reset)
        d_table += (np.arange(256)[:, None] == x[t]).astype(np.float32) @ np.concatenate([d_update, d_reset, d_new], 1)
        d_own = np.concatenate([d_update, d_reset, d_new * reset], 1)
        d_inner += h.T @ d_own
        later = d * update + d_own @ inner.T
    return d_table, d_inner


def byte_probabilities(x: np.ndarray, model: Model) -> np.ndarray:
    """Language distribution at every byte: [steps, words, languages]."""
    states = np.concatenate([recur(x, model["table_f"], model["inner_f"]),
                             recur(x[::-1], model["table_b"], model["inner_b"])[::-1]], 2)
    out = states @ model["out"] + model["bias"]
    out = np.exp(out - out.max(2, keepdims=True))
    return out / out.sum(2, keepdims=True)


def fit(words: list[bytes], target: np.ndarray, weight: np.ndarray, classes: int, hidden: int = 16,
        steps: int = 800, batch: int = 256, rate: float = 0.01, seed: int = 0) -> Model:
    """Train on single words with Adam; a batch holds words of one length, drawn by weight."""
    rng = np.random.default_rng(seed)
    scale = {"table": 0.3, "inner": hidden ** -0.5}
    model = {f"{name}_{way}": rng.normal(0, scale[name], shape).astype(np.float32)
             for way in "fb" for name, shape in (("table", (256, 3 * hidden)), ("inner", (hidden, 3 * hidden)))}
    model |= {"out": rng.normal(0, 0.1, (2 * hidden, classes)).astype(np.float32), "bias": np.zeros(classes, np.float32)}
    mean, square = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    size = np.array([len(w) for w in words])
    groups = {n: np.flatnonzero(size == n) for n in np.unique(size)}
    bytes_of = {n: np.frombuffer(b"".join(words[i] for i in rows), np.uint8).reshape(-1, n) for n, rows in groups.items()}
    odds = {n: np.cumsum(weight[rows]) for n, rows in groups.items()}
    lengths, share = list(groups), np.array([odds[n][-1] for n in groups])
    for step in range(1, steps + 1):
        n = lengths[rng.choice(len(lengths), p=share / share.sum())]
        rows = np.minimum(np.searchsorted(odds[n], rng.random(batch) * odds[n][-1]), len(odds[n]) - 1)
        x, y = bytes_of[n][rows].T, target[groups[n][rows]]
        forward, gates_f = recur(x, model["table_f"], model["inner_f"], keep=True)
        backward, gates_b = recur(x[::-1], model["table_b"], model["inner_b"], keep=True)
        states = np.concatenate([forward, backward[::-1]], 2)
        out = states @ model["out"] + model["bias"]
        out = np.exp(out - out.max(2, keepdims=True))
        error = out / out.sum(2, keepdims=True)
        error[:, np.arange(batch), y] -= 1
        error /= n * batch
        d_states = error @ model["out"].T
        grad = {"out": np.tensordot(states, error, ((0, 1), (0, 1))), "bias": error.sum((0, 1))}
        grad["table_f"], grad["inner_f"] = back(x, model["inner_f"], gates_f, d_states[:, :, :hidden])
        grad["table_b"], grad["inner_b"] = back(x[::-1], model["inner_b"], gates_b, d_states[::-1, :, hidden:])
        for k, g in grad.items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            move = mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
            model[k] -= rate * (1 - 0.9 * step / steps) * move
    return model


def read_words(words: list[bytes], model: Model, chunk: int = 4096) -> np.ndarray:
    """Sums of each word's byte probabilities: [words, languages]."""
    total = np.zeros((len(words), len(model["bias"])))
    owner = np.repeat(np.arange(len(words)), [max(1, -(-len(w) // PIECE)) for w in words])
    pieces = [w[i:i + PIECE] for w in words for i in range(0, max(1, len(w)), PIECE)]
    size = np.array([len(p) for p in pieces])
    for n in np.unique(size[size > 0]):
        rows = np.flatnonzero(size == n)
        for at in range(0, len(rows), chunk):
            some = rows[at:at + chunk]
            x = np.frombuffer(b"".join([pieces[i] for i in some.tolist()]), np.uint8).reshape(-1, n).T
            np.add.at(total, owner[some], byte_probabilities(x, model).sum(0))
    return total


def identify_language(docs: DataFrame, training: Column, documents_per_language: int = 500,
                      words_per_language: int = 20_000, carry: tuple[str, ...] = ()) -> DataFrame:
    """Learn languages from the rows where ``training`` holds and name every text's language.

    Takes ``doc_id``, ``text`` and ``lang``. Learns from the most frequent
    words of about ``documents_per_language`` whole texts of each language,
    a fixed bound. Returns per row ``doc_id``, ``lang_pred``, ``score``, the
    language's mean probability, and ``carried``, a struct of the columns
    named in ``carry``. Texts that are null or hold no letter get
    ``und`` and score 0, as do all texts if there is nothing to learn from.
    """
    rows, _ = sample_by_class(docs.where(training & F.col("text").isNotNull()), "lang", documents_per_language)
    counted = rows.select("lang", F.explode(word_list()).alias("word")).groupBy("lang", "word").count()
    names = [r[0] for r in counted.select("lang").distinct().orderBy("lang").collect()]
    words, target, weight = [], [], []
    for i, name in enumerate(names):
        top = counted.where(F.col("lang") == name).orderBy(F.desc("count"), "word").limit(words_per_language).collect()
        own = np.sqrt([r["count"] for r in top])
        words += [r["word"].encode()[:PIECE] for r in top]
        target += [i] * len(top)
        weight.append(own / own.sum())
    model = fit(words, np.array(target), np.concatenate(weight), len(names)) if names else None

    def read(batches):
        for batch in in_slices(batches, "text", 8_000_000):
            split = split_words(batch.column("text"))
            plain = letters(split.distinct).dictionary_encode()
            spelled = [w.encode() for w in plain.dictionary.to_pylist()]
            n = batch.num_rows
            score, best, size = np.zeros(n), np.zeros(n, np.int64), np.zeros(n)
            if names and spelled:
                each = np.concatenate([read_words(spelled, model), [[len(w)] for w in spelled]], 1)
                each *= pc.match_substring_regex(plain.dictionary, r"\p{L}").to_numpy(zero_copy_only=False)[:, None]  # not marks alone
                codes = plain.indices.to_numpy()[split.codes]
                some = split.lengths > 0
                total = np.zeros((n, each.shape[1]))
                total[some] = np.stack([np.add.reduceat(column[codes], split.starts[:-1][some]) for column in each.T], 1)
                size = total[:, -1]
                share = total[:, :-1] / np.maximum(size, 1)[:, None]
                best, score = share.argmax(1), share.max(1)
            found = [names[b] if s > 0 else UNKNOWN for b, s in zip(best.tolist(), size.tolist())]
            held = pa.StructArray.from_arrays([batch.column(c) for c in carry], carry) if carry else pa.nulls(n, pa.string())
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.string()), pa.array(np.clip(score, 0, 1)), held],
                                  ["doc_id", "lang_pred", "score", "carried"])

    kept = T.StructType([docs.schema[c] for c in carry]) if carry else T.StringType()
    return docs.select(*dict.fromkeys(("doc_id", "text", *carry))).mapInArrow(read, T.StructType([
        docs.schema["doc_id"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
        T.StructField("carried", kept)]))
