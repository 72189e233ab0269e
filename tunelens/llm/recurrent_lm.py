"""Log-likelihood of whole documents under a gated recurrent language model.

The output softmax is factored by word class: P(word | history) = P(class |
history) * P(word | class, history). The recurrent network reads words and
predicts both parts. The most frequent words are classes of their own; the
others are classed by their ending. In such a class the network chooses among
its most frequent words and one output for all others, which bounds its size
whatever the vocabulary. Those others follow their counts over the whole corpus
plus one, and one more count is shared by all words never seen.

The network learns from every training document: tasks run truncated
backpropagation over their share from the same weights, which are then averaged.
Its state is carried over all windows of a text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.llm.tables import ascii_lower, saved
from tunelens.llm.words import WordTable

#: Words that a task learns from before weights are averaged, and rounds over all training documents.
TASK_WORDS, ROUNDS = 4_000_000, 1
#: Size of the state; classes of one word, and classes by ending; class 0 is the end of a text.
STATE, OWN_CLASSES, ENDING_CLASSES = 16, 31, 32
CLASSES = 1 + OWN_CLASSES + ENDING_CLASSES
ENDING_BYTES = 3
#: Outputs inside a class by ending: output 0 is for all words without one of their own.
#: A token is the number ``class + CLASSES * output``.
OUTPUTS = 32
#: Most texts that learn side by side, steps over which errors flow back, and updates that even few words should give.
STREAMS, STEPS, UPDATES = 512, 16, 200
#: Learning rate of the first round; each further one halves it.
RATE = 0.02
#: About how many tokens' outputs are computed at once, and texts read or scored side by side.
WINDOW, TEXTS = 16_000, 2_000
#: Most frequent words whose counts every task holds, about 100 bytes each; other words are counted by a join.
COMMON_WORDS = 50_000
END = 0


class GatedNetwork:
    """A gated recurrent unit over tokens, with a softmax over the next class and one over the words inside it.

    ``shares`` (class by ending, output) has the natural logarithms of the outputs' shares of their class by counts.
    """

    def __init__(self, arrays: dict[str, np.ndarray] | None = None, shares: np.ndarray | None = None, seed: int = 1):
        random = np.random.default_rng(seed)
        shapes = {
            "inputs": (CLASSES * OUTPUTS, 3 * STATE), "state": (STATE, 3 * STATE), "outputs": (STATE, CLASSES), "bias": (CLASSES,),
            "words": (ENDING_CLASSES, STATE, OUTPUTS),
        }
        self.arrays = arrays or {name: random.normal(0, 0.1, shape).astype(np.float32) for name, shape in shapes.items()}
        self.shares = np.zeros((ENDING_CLASSES, OUTPUTS), np.float32) if shares is None else shares

    def step(self, read: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, ...]:
        """New states after an input, given as its row of ``inputs``; then what backpropagation needs: gates, candidate, recurrent part."""
        kept = before @ self.arrays["state"]
        # The logistic function by way of tanh, in place.
        gates = read[:, : 2 * STATE] + kept[:, : 2 * STATE]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        recurrent = kept[:, 2 * STATE :]
        candidate = gates[:, STATE:] * recurrent
        candidate += read[:, 2 * STATE :]
        np.tanh(candidate, out=candidate)
        state = before - candidate
        state *= gates[:, :STATE]
        state += candidate
        return state, gates, candidate, recurrent

    def weigh(self, states: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Weights of every class after each state, their sums, and the natural logarithm of the target's share."""
        weights = states @ self.arrays["outputs"]
        weights += self.arrays["bias"]
        weights -= weights.max(axis=1, keepdims=True)
        picked = weights[np.arange(len(targets)), targets]
        np.exp(weights, out=weights)
        totals = weights.sum(axis=1)
        return weights, totals, picked - np.log(totals)

    def weigh_words(self, states: np.ndarray, targets: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For every class by ending among the target tokens: its number, the rows that have it, then as :meth:`weigh` for its outputs."""
        classes = targets % CLASSES
        order = np.argsort(classes, kind="stable")
        bounds = np.searchsorted(classes[order], np.arange(1 + OWN_CLASSES, CLASSES + 1)).tolist()
        for number, (start, end) in enumerate(zip(bounds, bounds[1:])):
            if start == end:
                continue
            rows = order[start:end]
            weights = states[rows] @ self.arrays["words"][number]
            weights += self.shares[number]
            weights -= weights.max(axis=1, keepdims=True)
            picked = weights[np.arange(len(rows)), targets[rows] // CLASSES]
            np.exp(weights, out=weights)
            totals = weights.sum(axis=1)
            yield number, rows, weights, totals, picked - np.log(totals)

    def gradients(self, tokens: np.ndarray, state: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, float]:
        """Gradients of the mean loss over a window (steps + 1, streams), the last state and the loss."""
        steps, streams = len(tokens) - 1, tokens.shape[1]
        read, inside = self.arrays["inputs"][tokens[:-1]], (tokens[:-1] != END)[:, :, None].astype(state.dtype)
        befores, states, candidates, recurrents = np.empty((4, steps, streams, STATE), state.dtype)
        gates = np.empty((steps, streams, 2 * STATE), state.dtype)
        for i in range(steps):
            np.multiply(state, inside[i], out=befores[i])
            state, gates[i], candidates[i], recurrents[i] = self.step(read[i], befores[i])
            states[i] = state
        update, reset = gates[:, :, :STATE], gates[:, :, STATE:]
        flat, targets = states.reshape(-1, STATE), tokens[1:].reshape(-1)
        wrong, totals, logs = self.weigh(flat, targets % CLASSES)
        wrong /= (totals * len(targets))[:, None]
        wrong[np.arange(len(targets)), targets % CLASSES] -= 1 / len(targets)
        errors, words = wrong @ self.arrays["outputs"].T, np.zeros_like(self.arrays["words"])
        for number, rows, missed, totals, more in self.weigh_words(flat, targets):
            missed /= (totals * len(targets))[:, None]
            missed[np.arange(len(rows)), targets[rows] // CLASSES] -= 1 / len(targets)
            words[number] = flat[rows].T @ missed
            errors[rows] += missed @ self.arrays["words"][number].T
            logs[rows] += more
        errors = errors.reshape(steps, streams, STATE)
        # What an error of the new state is worth to the candidate and the gates.
        to_inner, to_update, to_reset = (1 - update) * (1 - candidates * candidates), (befores - candidates) * update * (1 - update), recurrents * reset * (1 - reset)
        from_inputs, kept = np.empty((2, steps, streams, 3 * STATE), state.dtype)
        back, later = np.ascontiguousarray(self.arrays["state"].T), np.zeros_like(state)
        for i in reversed(range(steps)):
            error = errors[i]
            error += later
            inner = np.multiply(error, to_inner[i], out=from_inputs[i, :, 2 * STATE :])
            np.multiply(error, to_update[i], out=kept[i, :, :STATE])
            np.multiply(inner, to_reset[i], out=kept[i, :, STATE : 2 * STATE])
            np.multiply(inner, reset[i], out=kept[i, :, 2 * STATE :])
            error *= update[i]
            later = kept[i] @ back
            later += error
            later *= inside[i]
        from_inputs[:, :, : 2 * STATE] = kept[:, :, : 2 * STATE]
        # Sums over the steps that read the same token.
        inputs, order = np.zeros_like(self.arrays["inputs"]), np.argsort(tokens[:-1], axis=None, kind="stable")
        found, starts = np.unique(tokens[:-1].reshape(-1)[order], return_index=True)
        inputs[found] = np.add.reduceat(from_inputs.reshape(-1, 3 * STATE)[order], starts)
        result = {"outputs": flat.T @ wrong, "bias": wrong.sum(axis=0), "state": befores.reshape(-1, STATE).T @ kept.reshape(-1, 3 * STATE), "inputs": inputs, "words": words}
        return result, state, float(-logs.mean())

    def fit(self, texts: list[np.ndarray], rate: float = RATE) -> float:
        """Learn from texts of tokens, each closed by ``END``; returns the mean loss."""
        whole = np.concatenate([np.array([END], np.uint16), *texts])
        streams = min(STREAMS, max(1, (len(whole) - 1) // (STEPS * UPDATES)))
        length = (len(whole) - 1) // streams
        means = {name: np.zeros((2, *array.shape), np.float32) for name, array in self.arrays.items()}
        state, losses = np.zeros((streams, STATE), np.float32), []
        starts = np.arange(streams) * length
        for count, start in enumerate(range(0, length, STEPS), 1):
            steps = np.arange(start, min(start + STEPS, length) + 1)
            gradients, state, loss = self.gradients(whole[starts + steps[:, None]], state)
            losses.append(loss)
            pace = rate * np.sqrt(1 - 0.99**count) / (1 - 0.9**count)
            for name, gradient in gradients.items():
                # In place, as most of the weights are those of single words.
                first, second = means[name]
                first *= 0.9
                first += 0.1 * gradient
                second *= 0.99
                second += 0.01 * np.square(gradient, out=gradient)
                change = np.sqrt(second, out=gradient)
                change += 1e-8
                np.divide(first, change, out=change)
                change *= pace
                self.arrays[name] -= change
        return float(np.mean(losses)) if losses else 0.0

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log-likelihood of the tokens of each text, whole, from an empty state."""
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        lengths = np.array([len(texts[i]) for i in order])
        flat = np.concatenate([texts[i] for i in order])
        starts, sums = np.cumsum(lengths) - lengths, np.zeros(len(texts))
        # Texts that still go on at each step.
        active = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
        windows = np.split(active, np.flatnonzero(np.diff(np.cumsum(active) // WINDOW)) + 1)
        state, last = np.zeros((len(texts), STATE), np.float32), np.full(len(texts), END, np.uint16)
        now = 0
        for window in map(np.ndarray.tolist, windows):
            states, targets = [], []
            for going in window:
                state = self.step(self.arrays["inputs"][last[:going]], state[:going])[0]
                last = flat[starts[:going] + now]
                now += 1
                states.append(state)
                targets.append(last)
            states, targets, at = np.concatenate(states), np.concatenate(targets), 0
            logs = self.weigh(states, targets % CLASSES)[2]
            for _, rows, _, _, more in self.weigh_words(states, targets):
                logs[rows] += more
            for going in window:
                sums[:going] += logs[at : at + going]
                at += going
        result = np.empty(len(texts))
        result[order] = sums
        return result


def _ending_class(word: bytes) -> int:
    return 1 + OWN_CLASSES + zlib.crc32(word[-ENDING_BYTES:]) % ENDING_CLASSES


def own_tokens(common: dict[bytes, int]) -> dict[bytes, int]:
    """Tokens that stand for one word each, from words in order of their frequency."""
    tokens, used = {}, [0] * CLASSES
    for word in common:
        group = _ending_class(word)
        if len(tokens) < OWN_CLASSES:
            tokens[word] = 1 + len(tokens)
        elif used[group] < OUTPUTS - 1:
            used[group] += 1
            tokens[word] = group + CLASSES * used[group]
    return tokens


class TokenTable(WordTable):
    """Rows (token, log10 of count plus one, whether the count is known here) of lower-cased words in UTF-8."""

    def __init__(self, common: dict[bytes, int]):
        self.common = common
        self.own = own_tokens(common)
        super().__init__()

    def describe(self, words: list[bytes]) -> np.ndarray:
        tokens = [self.own.get(word) or _ending_class(word) for word in words]
        counts = np.fromiter((self.common.get(word, 0) for word in words), np.int64, len(words))
        return np.column_stack([tokens, np.log10(counts + 1), counts > 0]).reshape(-1, 3)


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def word_counts(docs: DataFrame) -> DataFrame:
    """Rows (word, count) over all texts of ``docs``, A-Z lower-cased."""
    words = F.explode(F.split(ascii_lower(F.col("text")), r"[\x20\x09-\x0D]+"))
    return saved(docs.select(words.alias("word")).filter("word <> ''").groupBy("word").count(), "word-counts")


READ = "row long, doc_id long, learn boolean, n_tokens long, known long, logs double, tokens binary, rare array<string>"


def word_tokens(docs: DataFrame, common: dict[bytes, int]) -> DataFrame:
    """Rows ``READ``, one per row of ``docs`` (doc_id, text, learn), saved.

    ``tokens`` has two bytes for every word and the end, ``known`` and ``logs`` sum up
    the ``common`` words, and ``rare`` lists all others.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, row = TokenTable(common), TaskContext.get().partitionId() << 40
        for batch in batches:
            for start in range(0, len(batch), TEXTS):
                part = batch[start : start + TEXTS]
                texts = [_words(text) for text in part.column(1).to_pylist()]
                found = [table.rows[words] for words in table.look_up(texts)]
                tokens = [np.append(rows[:, 0], END).astype(np.uint16).tobytes() for rows in found]
                rare = [[words[i] for i in np.flatnonzero(rows[:, 2] == 0).tolist()] for words, rows in zip(texts, found)]
                columns = [
                    pa.array(np.arange(row, row + len(part))), part.column(0), part.column(2), pa.array([len(rows) + 1 for rows in found]),
                    pa.array([int(rows[:, 2].sum()) for rows in found]), pa.array([float(rows[:, 1].sum()) for rows in found]),
                    pa.array(tokens, pa.binary()), pa.array(rare, pa.list_(pa.string())),
                ]
                row += len(part)
                yield pa.record_batch(columns, ["row", "doc_id", "learn", "n_tokens", "known", "logs", "tokens", "rare"])

    return saved(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), "learn").mapInArrow(read, READ), "word-tokens")


def learn_round(network: GatedNetwork, texts: DataFrame, rate: float) -> GatedNetwork:
    """Learn from each part of ``texts`` (part, tokens) on its own and average the weights by the parts' words."""
    arrays, shares = network.arrays, network.shares

    def learn(part: pa.Table) -> pa.Table:
        own = GatedNetwork({name: array.copy() for name, array in arrays.items()}, shares)
        texts = sorted(part.column("tokens").to_pylist(), key=lambda text: (zlib.crc32(text), text))
        own.fit([np.frombuffer(text, np.uint16) for text in texts], rate)
        weights = np.concatenate([own.arrays[name].ravel() for name in arrays])
        return pa.table({"words": [sum(map(len, texts)) // 2], "weights": pa.array([weights], pa.list_(pa.float32()))})

    learnt = texts.groupBy("part").applyInArrow(learn, "words long, weights array<float>")
    each = learnt.select("words", F.posexplode("weights").alias("place", "weight"))
    mean = F.sum(F.col("words") * F.col("weight").cast("double")) / F.sum("words")
    flat = np.array([row.weight for row in sorted(each.groupBy("place").agg(mean.alias("weight")).collect())], np.float32)
    ends = np.cumsum([array.size for array in arrays.values()])[:-1]
    return GatedNetwork({name: part.reshape(arrays[name].shape) for name, part in zip(arrays, np.split(flat, ends))}, shares)


def _token_weights(counts: DataFrame, common: dict[bytes, int], ends: int) -> np.ndarray:
    """Counts plus one of the words of every token, summed, and one more where unseen words belong."""
    ending = F.substring(F.col("word").cast("binary"), -ENDING_BYTES, ENDING_BYTES)
    group = F.pmod(F.crc32(ending), F.lit(ENDING_CLASSES))
    weights = np.zeros(CLASSES * OUTPUTS)
    weights[END], weights[1 + OWN_CLASSES : CLASSES] = ends + 1, 1
    for number, weight in counts.groupBy(group).agg(F.sum(F.col("count") + 1)).collect():
        weights[1 + OWN_CLASSES + number] += weight
    for word, token in own_tokens(common).items():
        weights[token] = common[word] + 1
        weights[_ending_class(word)] -= common[word] + 1
    return weights


def log_likelihood(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text), learning from the rows for which ``learn`` holds.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    that occur in training texts), ``train_tokens``, ``base_score`` (log10
    likelihood under word counts plus one) and ``score`` (under the recurrent
    model). Null texts are empty. Without training texts both scores give all
    tokens the same chance.
    """
    training = docs.filter(learn).select("doc_id", "text")
    counts, ends = word_counts(training), training.count()
    tokens, kinds = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    tokens, kinds = tokens + ends, kinds + (ends > 0)
    whole = tokens + kinds + 1
    common = counts.orderBy(F.desc("count"), "word").limit(COMMON_WORDS)
    common_words = {row.word.encode(): row["count"] for row in common.collect()}  # bounded by COMMON_WORDS

    weights = _token_weights(counts, common_words, ends)
    inside = weights.reshape(OUTPUTS, CLASSES)[:, 1 + OWN_CLASSES :]
    shares = np.log(np.maximum(inside / inside.sum(axis=0), 1e-300)).T.astype(np.float32)
    log_shares = np.log10(np.maximum(weights / whole, 1e-300))

    read = word_tokens(docs.withColumn("learn", F.coalesce(learn, F.lit(False))), common_words)
    network = GatedNetwork(shares=shares)
    if ends:
        part = F.pmod(F.xxhash64("doc_id", "tokens"), F.lit(-(-tokens // TASK_WORDS)))
        texts = read.filter("learn").select(part.alias("part"), "tokens")
        for count in range(ROUNDS):
            network = learn_round(network, texts, RATE * 0.5**count)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS):
                part = batch[start : start + TEXTS]
                tokens = [np.frombuffer(text, np.uint16) for text in part.column(5).to_pylist()]
                gains = network.score(tokens) / np.log(10) - np.array([log_shares[x].sum() for x in tokens])
                yield pa.record_batch([*part.columns[:5], pa.array(gains)], [*part.schema.names[:5], "gain"])

    scored = read.select("row", "doc_id", "n_tokens", "known", "logs", "tokens").mapInArrow(
        score, "row long, doc_id long, n_tokens long, known long, logs double, gain double"
    )
    rare = (
        read.select("row", F.explode("rare").alias("word")).join(counts, "word")
        .groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("count") + 1)).alias("more_logs"))
    )
    zero = lambda name: F.coalesce(F.col(name), F.lit(0))
    base = F.col("logs") + zero("more_logs") + float(np.log10(ends + 1)) - F.col("n_tokens") * float(np.log10(whole))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + zero("more_known") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"),
        (base + (F.col("gain") if ends else F.lit(0.0))).alias("score"),
    )
