"""Language-model scoring by logistic mixing of context predictors, bit by bit.

Words that the training texts use at least twice have a code: their rank by
frequency, written as its number of binary digits (five bits) and then those
digits. Any other word is an escape code and its bytes, spelled out bit by bit, so
every text has a probability in one and the same distribution. Each bit of a code
is predicted from the one, two or three actual words before, from the frequency
class of the word before, from the mean class of late, and from nothing; each
bit of a spelled byte from up to three bytes before. The predictions are mixed in
the logistic domain with learned weights, and those of codes refined by how often
bits with such a mixture came out as one.

What follows which words is counted where all uses of the last of these words meet.
Every word goes there once, with the words before it, and is scored there, so only
sums for each text come back and no machine holds all counts. Only tables of fixed
size (classes, the most frequent words, spelling, weights) go to every task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import read, stored
from storelens.llm.sequences import mixed as scatter

CLASS_BITS, CODE_BITS = 5, 32  # a code's bits: its number of digits, then the digits after the first
ESCAPE = 1
ORDERS = 3  # words before
PIECE, LETTERS = 1_000_000, 6_000_000  # words handled at once, and bytes of text
COMMON = 1 << 20  # words whose codes go to every task; those of all others are looked up by a join
SHARE = 500_000  # words whose contexts are counted together
# What follows the words with codes below this, and pairs of words below that, is counted in a table, not where all its
# uses meet.
FREQUENT, PAIRS = 64, 16
# Slots of the class tables: places in a code times the values of their contexts.
PLACES = 32 + 32 * 64
CONTEXTS = 1 + 32 + 64 + FREQUENT + 1 + PAIRS * PAIRS
CLASS_SIZE = PLACES * CONTEXTS
INPUTS = ORDERS + 4
HASHED = 1 << 17
SPELL_SIZES = (256, 1 << 16, HASHED, HASHED)
CODE_GATES, SPELL_GATES = CODE_BITS << ORDERS, 8
BITS = 400_000  # mixed at once
CACHED = 8192  # bits whose predictions fit into a processor's cache
STEPS = 33  # of the refinement, over mixtures from -8 to 8 in the logistic domain
SCALE = 16  # of predictions kept as one byte


def packed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, bytes of equal weight side by side."""
    data = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return data.nbytes.to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    raw = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def stretches(sizes: np.ndarray, each: int) -> Iterator[tuple[int, int]]:
    """Rows a to b at a time, of about ``each`` in size together."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // each)) + 1
    return ((int(a), int(b)) for a, b in zip([0, *cuts], [*cuts, len(sizes)]) if a < b)


def tokens(texts: pa.Array) -> Iterator[tuple[int, int, list[bytes], np.ndarray, np.ndarray]]:
    """Texts a to b at a time: distinct words, the place of each word among them, and where each text's end.

    A text's words are followed by an empty one, its end.
    """
    texts = pc.fill_null(texts, "")
    for a, b in stretches(np.asarray(pc.binary_length(texts)), LETTERS):
        spaced = pc.binary_join_element_wise(pc.ascii_lower(texts.slice(a, b - a)), "", " ")
        found = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(spaced))
        words = found.flatten().cast(pa.binary()).dictionary_encode()
        yield a, b, words.dictionary.to_pylist(), np.asarray(words.indices), np.cumsum(pc.list_value_length(found))


def names(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(blake2b(w, digest_size=8).digest() for w in words), np.int64)


def squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def digits(codes: np.ndarray) -> np.ndarray:
    """Binary digits after the first: the exponents of codes as floating-point numbers."""
    return (codes.astype(np.float64).view(np.int64) >> 52) - 1023


def paths(codes: np.ndarray) -> np.ndarray:
    """The bits of codes, from the highest of 32 on."""
    n = digits(codes)
    return n << 27 | (codes - (1 << n)) << (27 - n)


def earlier(values: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """The values one, two and three places before in the same text, or 0."""
    first, out = np.concatenate([[0], ends[:-1]]).astype(np.int64), []
    for back in range(1, ORDERS + 1):
        out.append(np.roll(values, back))
        for at in range(back):
            out[-1][first[first + at < len(values)] + at] = 0
    return out


def late_classes(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Twice the mean class of up to 16 words before each word."""
    total = np.concatenate([[0], np.cumsum(digits(codes))])
    first = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    span = np.minimum(np.arange(len(codes)) - np.repeat(first, ends - first), 16)
    return 2 * (total[:-1] - total[np.arange(len(codes)) - span]) // np.maximum(span, 1)


def frequent_pairs(past: list[np.ndarray] | np.ndarray) -> np.ndarray:
    return (past[0] < PAIRS) & (past[1] < PAIRS)


def class_contexts(past: list[np.ndarray] | np.ndarray, late: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which class tables predict each word, beside the first one, which predicts all."""
    word = np.where(frequent_pairs(past), FREQUENT + 1 + past[1] * PAIRS + past[0], np.minimum(past[0], FREQUENT))
    return 1 + digits(np.maximum(past[0], 1)), 33 + late, 97 + word


class CodeBits:
    """The bits of codes, place by place: first the first bit of all words, then the second, and so on.

    Words are in ``order``, those with the longest codes first, so the words that have a bit at some place are always
    the first ones.
    """

    def __init__(self, codes: np.ndarray, past: list[np.ndarray] | np.ndarray, late: np.ndarray):
        n = digits(codes)
        self.order = np.argsort((31 - n).astype(np.uint8), kind="stable")
        self.path, self.n = paths(codes).astype(np.uint32)[self.order], n.astype(np.int32)[self.order]
        self.contexts = [(2 * PLACES * x[self.order]).astype(np.int32) for x in class_contexts(past, late)]

    def __iter__(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each place with the class slots and the values of its bits; a slot has one number for each value."""
        for depth in range(CODE_BITS):
            m = int(np.searchsorted(-self.n, CLASS_BITS - depth, "left"))
            if not m:
                return
            path, digit = self.path[:m], depth - CLASS_BITS
            value, start = (path >> (31 - depth) & 1).astype(np.int32), (path >> 1 >> (31 - depth)).astype(np.int32)
            if digit < 0:
                place = 1 << depth | start
            else:
                place = 32 + self.n[:m] * 64 + ((1 << digit | start & ((1 << digit) - 1)) if digit < 6 else 0)
            one = 2 * place + value
            yield depth, np.stack([one, *(one + x[:m] for x in self.contexts)]), value


def some_words(spelled: np.ndarray) -> Iterator[np.ndarray]:
    """Spelled words, whole ones, with about as many bits at a time as are mixed at once.

    No context reaches beyond a word, so the bits are the same as those of all words together.
    """
    ends = np.flatnonzero(spelled == 32) + 1
    cuts = ends[np.searchsorted(ends, np.arange(BITS // 8, len(spelled), BITS // 8))]
    for part in np.split(spelled, np.unique(cuts)):
        if len(part):
            yield part


def spelled_bits(data: np.ndarray, places: Iterable[int] = range(8)) -> Iterator[np.ndarray]:
    """The bits of spelled words, each closed by a space, at one place in the byte after the other: their slots.

    A slot has one number for each value. Numbers wrap at 32 bits, of which the hashes use the lower 29.
    """
    letters, space = data.astype(np.uint32), np.uint32(32)
    past, one = [], letters
    for back in (1, 2, 3):
        shifted = np.concatenate([np.full(back, space), letters])[:len(letters)]
        one = np.where(one == space, space, shifted) if back > 1 else shifted
        past.append(one)
    two = past[1] << 8 | past[0]
    contexts = two << 8, (past[2] << 16 | two) << 8
    for place in places:
        node = 1 << place | letters >> (8 - place)
        hashed = [(x | node) * np.uint32(2654435761) >> 12 & (HASHED - 1) for x in contexts]
        slots = np.stack([node, 256 + (past[0] << 8) + node, 256 + (1 << 16) + hashed[0], 256 + (1 << 16) + HASHED + hashed[1]])
        yield 2 * slots + (letters >> (7 - place) & 1)


def leaning(same: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How far counts speak for a bit, in the logistic domain."""
    return np.log((same + 0.4) / (other + 0.4))


def leanings(table: np.ndarray, own: bool) -> np.ndarray:
    """How far a table's counts speak for each value at each slot, without a text's own use of them."""
    counts = np.stack([table[1] - table[0], table[0]], axis=1)
    return leaning(np.maximum(counts - own, 0), counts[:, ::-1]).astype(np.float32).ravel()


def fitted(x: np.ndarray, rounds: int = 3) -> np.ndarray:
    """Mixing weights under which the actual bits, all of them, are likeliest (Newton's method).

    ``x`` has a row for each prediction and a column for each bit.
    """
    k = len(x)
    weights = start = np.full(k, 1.5 / k)
    for _ in range(rounds if x.shape[1] else 0):
        slope, curve = 10 * (start - weights), 10 * np.eye(k)
        for a in range(0, x.shape[1], CACHED):
            part = x[:, a:a + CACHED]
            p = squash(weights.astype(np.float32) @ part)
            slope += part @ (1 - p)
            curve += (part * (p * (1 - p))) @ part.T
        weights = np.clip(weights + np.linalg.solve(curve, slope), -2, 4)
    return weights


def fit(inputs: np.ndarray, gate: np.ndarray, gates: int) -> np.ndarray:
    """The mixing weights of each gate."""
    return np.stack([fitted(np.compress(gate == g, inputs.T, axis=1)) for g in range(gates)])


def mix(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.clip(weights.astype(np.float32) @ inputs, -8, 8)


def _sums(slot: np.ndarray, *values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(slot), *(pa.array(v.astype(float)) for v in values)], ["slot", "x", "y"])


def _gather(reports: DataFrame, size: int) -> np.ndarray:
    """Sum what tasks report for each slot of a table of fixed size."""
    out = np.zeros((2, size))
    totals = reports.groupBy("slot").agg(F.sum("x").alias("x"), F.sum("y").alias("y")).toArrow()
    out[:, np.asarray(totals["slot"])] = np.asarray(totals["x"]), np.asarray(totals["y"])
    return out


def _pieces(rows: pa.Table | pa.RecordBatch) -> Iterator[tuple[dict, np.ndarray, np.ndarray, np.ndarray]]:
    """Each piece's row, its codes, where each text ends, and its spelled words."""
    for row in rows.to_pylist():
        yield row, unpacked(row["codes"], np.int32), np.cumsum(row["n_tokens"]), unpacked(row["spelled"], np.uint8)


def _class_counts(codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each class context: how many codes begin with which bits, and how many later digits of them are one."""
    path, n = paths(codes), digits(codes)
    starts, ones = np.zeros(CONTEXTS * 2048), np.zeros(CONTEXTS * 32)
    later = np.bitwise_count(path & (1 << 21) - 1)
    for context in class_contexts(earlier(codes, ends), late_classes(codes, ends)):
        starts += np.bincount(context * 2048 + (path >> 21), minlength=len(starts))
        ones += np.bincount(context * 32 + n, later, len(ones))
    return starts, ones


def _class_slots(starts: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Counts of zeros and ones at every slot of the class tables, from those of whole codes."""
    starts, ones, out = starts.reshape(-1, 32, 64), ones.reshape(-1, 32), np.zeros((CONTEXTS, PLACES, 2))
    for table in (starts, ones):
        table[0] = table[33:97].sum(axis=0)  # every word has one mean class of late
    for depth in range(CLASS_BITS):
        out[:, 1 << depth:2 << depth] = starts.reshape(CONTEXTS, 1 << depth, 2, -1).sum(axis=-1)
    by_digits = out[:, 32:].reshape(CONTEXTS, 32, 64, 2)
    for digit in range(6):
        by_digits[:, digit + 1:, 1 << digit:2 << digit] = starts.reshape(CONTEXTS, 32, 1 << digit, 2, -1).sum(axis=-1)[:, digit + 1:]
    by_digits[:, 6:, 0, 1] = ones[:, 6:]
    by_digits[:, 6:, 0, 0] = starts.sum(axis=-1)[:, 6:] * np.arange(26) - ones[:, 6:]
    return out.ravel()


def _count_bits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    starts, later, spelling = np.zeros(CONTEXTS * 2048), np.zeros(CONTEXTS * 32), np.zeros(2 * sum(SPELL_SIZES))
    for batch in batches:
        for _, codes, ends, spelled in _pieces(batch):
            for total, found in zip((starts, later), _class_counts(codes, ends)):
                total += found
            for part in some_words(spelled):
                spelling += np.bincount(np.concatenate(list(spelled_bits(part)), axis=None), minlength=len(spelling))
    counts = np.concatenate([_class_slots(starts, later), spelling]).reshape(-1, 2)
    every = counts.sum(axis=1)
    seen = np.flatnonzero(every)
    yield _sums(seen, counts[seen, 1], every[seen])


def _deal_words(shares: int):
    """Send every word with the three before to where all uses of the word before meet.

    Uses of the most frequent words meet in many places, one for each word before them, and those of their pairs in one
    for each word before the pair. Unknown words in a row tell nothing, so what follows three of them is dealt by all that
    the text said before.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, codes, ends, _ in _pieces(batch):
                past = earlier(codes, ends)
                text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
                total = np.concatenate([[0], np.cumsum(codes)])
                said = total[:-1] - total[np.concatenate([[0], ends[:-1]])][text]
                to = scatter(past[0].astype(np.uint64))
                for rare, word in ((past[0] >= FREQUENT, past[1]), (~frequent_pairs(past), past[2]),
                                   (np.any([x != ESCAPE for x in past], axis=0), said)):
                    to = np.where(rare, to, scatter(to + word.astype(np.uint64) + np.uint64(1)))
                share = (to % np.uint64(shares)).astype(np.min_scalar_type(shares))
                at = np.argsort(share, kind="stable")
                found, first = np.unique(share[at], return_index=True)
                columns = [x[at].astype(np.int32, copy=False) for x in (codes, *past, late_classes(codes, ends), text)]
                columns[-1] = np.diff(columns[-1], prepend=np.int32(0))
                columns[-1][first] = text[at[first]]  # texts as steps from one word's to the next
                parts = [[packed(x[a:b]) for x in columns] for a, b in zip(first, [*first[1:], len(at)])]
                n = len(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.astype(np.int64)), pa.array(np.full(n, row["piece"])), pa.array(np.full(n, row["held_out"])),
                     pa.array(parts, pa.list_(pa.binary()))], ["share", "piece", "held_out", "words"])
    return run


def follow(keys: np.ndarray, training: np.ndarray, told: np.ndarray | None = None) -> np.ndarray:
    """Predictions of all bits of words from what else follows the same context in training texts.

    A key is a context's hash and a code's bits. In order, keys that share a context and the first bits of a code lie
    side by side, so the counts behind each bit are the sums of such runs. Words that are not ``told`` get none.
    """
    out = np.zeros((CODE_BITS, len(keys)), np.int8)
    at = np.arange(len(keys)) if told is None else np.flatnonzero(told)
    at = at[np.argsort(keys[at])]
    key, own, count = keys[at], training[at].astype(np.int32), None
    for depth in range(-1, CODE_BITS):
        if not len(key):
            break
        start = key >> np.uint64(31 - depth)
        first = np.flatnonzero(np.concatenate([[True], start[1:] != start[:-1]]))
        length = np.diff(first, append=len(key))
        uses = np.add.reduceat(own, first)
        same = np.repeat(uses, length)
        if count is not None:
            speaks = leaning((same - own).astype(np.float32), (count - same).astype(np.float32))
            out[depth, at] = np.rint(np.clip(SCALE * speaks, -127, 127))
        # Runs without another use, and codes that end here, have nothing more to tell.
        more = np.repeat((uses > 0) & (length > 1), length)
        if depth >= CLASS_BITS - 1:
            more &= (key >> np.uint64(27) & np.uint64(31)).astype(np.int8) > depth + 1 - CLASS_BITS
        key, own, at, count = key[more], own[more], at[more], same[more]
    return out.T


def _learn(table: np.ndarray):
    """Log probabilities of a share's words, summed for each text of each piece.

    The weights are those that suit all training bits of the share; ``y`` says how many bits stand behind each of them.
    """
    table = np.concatenate([leanings(table, own) for own in (False, True)])
    start = squash(np.linspace(-8, 8, STEPS))

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("piece")
        parts = [[unpacked(x, np.int32) for x in row] for row in rows.column("words").to_pylist()]
        codes, *past, late = (np.concatenate(x) for x in list(zip(*parts))[:-1])
        texts, sizes = [x[-1] for x in parts], [len(x[0]) for x in parts]
        del parts  # the columns stand in one piece now
        code_bits = CodeBits(codes, past, late)
        order = code_bits.order
        training = np.repeat(~np.asarray(rows.column("held_out")), sizes)[order]
        path, known, predicted = paths(codes)[order].astype(np.uint64), np.zeros(len(codes), np.uint64), []
        for word, told in zip(past, (past[0] >= FREQUENT, ~frequent_pairs(past), np.any([x != ESCAPE for x in past], axis=0))):
            known = scatter(known + word[order].astype(np.uint64) + np.uint64(1))
            predicted.append(follow(known >> np.uint64(32) << np.uint64(32) | path, training, told[order]).T)
        own, logs, used = training * np.int32(len(table) // 2), np.zeros(len(codes)), np.zeros((CODE_BITS, 1 << ORDERS, INPUTS))
        for depth, slots, value in code_bits:
            m = len(value)
            gate = (~training[:m]).astype(np.uint8)
            for i, found in enumerate(predicted):
                gate |= (found[depth, :m] != 0).astype(np.uint8) << np.uint8(ORDERS - i)
            at, mixture = np.argsort(gate, kind="stable"), np.empty(m, np.float32)
            inputs = np.empty((INPUTS, m), np.float32)  # by gates
            for i, found in enumerate(predicted):
                np.multiply(found[depth, :m][at], np.float32(1 / SCALE), out=inputs[i])
            for i, slot in enumerate(slots, ORDERS):
                np.take(table, (slot + own[:m])[at], out=inputs[i], mode="clip")
            ends = np.cumsum(np.bincount(gate, minlength=2 << ORDERS))
            for g, (a, learned, b) in enumerate(zip([0, *ends[1:-1:2]], ends[::2], ends[1::2])):
                mixture[at[a:b]] = mix(inputs[:, a:b], fitted(inputs[:, a:learned]))
                used[depth, g] = learned - a
            mixture *= 2 * value - 1
            step = np.rint((mixture + 8) * 2).astype(np.int32)
            _, learned = np.bincount(4 * step + 2 * training[:m] + value, minlength=4 * STEPS).reshape(STEPS, 2, 2).swapaxes(0, 1)
            ones, every = learned[:, 1], learned.sum(axis=1)
            one = (squash(mixture) + ((ones + 4 * start) / (every + 4)).astype(np.float32)[step]) / 2
            logs[:m] += np.log(np.where(value == 1, one, 1 - one))
        score = np.empty(len(logs))
        score[order] = logs / np.log(10)
        sums = []
        for steps, a in zip(texts, np.cumsum([0, *sizes])):
            text, first = np.unique(np.cumsum(steps), return_index=True)
            sums.append([packed(text.astype(np.int32)), packed(np.add.reduceat(score[a:a + len(steps)], first).astype(np.float32))])
        return pa.table({"piece": pa.array([rows.column("piece").to_pylist()]), "logs": pa.array([sums], pa.list_(pa.list_(pa.binary()))),
                         "y": pa.array([used.ravel()])})
    return run


def _learn_spelling(spelling: np.ndarray):
    """The weights that suit all bits of a piece's spelled words, worked out for one place in the byte at a time."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = leanings(spelling, True)
        for batch in batches:
            for data in batch.column(0).to_pylist():
                if len(spelled := unpacked(data, np.uint8)):
                    parts, weights = list(some_words(spelled)), []
                    for place in range(SPELL_GATES):
                        inputs = np.concatenate([table[slots] for part in parts for slots in spelled_bits(part, [place])], axis=1)
                        weights.append(fit(inputs.T, np.zeros(inputs.shape[1], np.int8), 1))
                    used = np.full(SPELL_GATES * len(SPELL_SIZES), len(spelled))
                    yield _sums(np.arange(len(used)), np.concatenate(weights).ravel() * used, used)
    return run


def _sum_up(spelling: np.ndarray, weights: np.ndarray):
    """The scores of a piece's texts: those of their words' codes, and of the words spelled out."""
    tables = [leanings(spelling, own) for own in (False, True)]

    def run(key: tuple, pieces: pa.Table, scored: pa.Table) -> pa.Table:
        row, = pieces.select(["held_out", "spelled", "letters"]).to_pylist()
        logs = [np.zeros(1)]
        for part in some_words(unpacked(row["spelled"], np.uint8)):
            table = tables[not row["held_out"]]
            logs.append(sum(np.log10(squash(mix(table[slots], w))).astype(float) for slots, w in zip(spelled_bits(part), weights)))
        score = np.diff(np.cumsum(np.concatenate(logs))[np.cumsum([0, *row["letters"]])])
        for text, found in sorted(scored.column("logs").to_pylist()):
            score[unpacked(text, np.int32)] += unpacked(found, np.float32)
        kept = ["doc_id", "n_tokens", "n_known", "base_log", "size"]
        return pa.Table.from_arrays([*(pieces.column(c).combine_chunks().flatten() for c in kept),
                                     pa.array(np.full(len(score), row["held_out"])), pa.array(score)], [*kept, "held_out", "score"])
    return run


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of about a million words at a time, with their number."""
    for batch in batches:
        for _, _, words, at, _ in tokens(batch.column(0)):
            yield pa.RecordBatch.from_arrays([pa.array(names(words)), pa.array(np.bincount(at))], ["word", "n"])


def _with_codes(uses: DataFrame) -> DataFrame:
    """Add each word's code: ranks by frequency from 2 on, or the escape code for words used once."""
    rank = stored(uses.filter("uses > 1").orderBy(F.desc("uses"), "word").select(
        "word", "uses", F.spark_partition_id().alias("part"),
        F.expr("monotonically_increasing_id() & 8589934591").alias("at")), "word-ranks")
    sizes = {r.part: r.n for r in rank.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}
    before = np.concatenate([[0], np.cumsum([sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)])])
    code = F.col("at") + ESCAPE + 1 + F.element_at(F.lit([int(x) for x in before]).cast("array<bigint>"), F.col("part") + 1)
    return (rank.select("word", "uses", F.when(code < 1 << 27, code).otherwise(ESCAPE).cast("bigint").alias("code"))
            .unionByName(uses.filter("uses = 1").select("word", "uses", F.lit(ESCAPE).cast("bigint").alias("code"))))


class Codes:
    """Uses and codes of some words by their hashes; other words have neither."""

    def __init__(self, table: pa.Table):
        word, uses, code = (np.asarray(table.column(c).combine_chunks()) for c in ("word", "uses", "code"))
        order = np.argsort(word)
        self.word, self.uses, self.code = np.append(word[order], 2**63 - 1), np.append(uses[order], 0), np.append(code[order], 0)

    def __call__(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        name = names(words)
        row = np.searchsorted(self.word, name)
        known = self.word[row] == name
        return np.where(known, self.uses[row], 0), np.where(known, self.code[row], 0)


def _encode(common: Codes):
    """Texts as codes of common words, with count sums of these; other words stand as 0 there and are kept in full."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, words, at, ends in tokens(batch.column("text")):
                uses, code = common(words)
                codes, first = code[at].astype(np.int32), np.concatenate([[0], ends[:-1]])
                rare = np.flatnonzero(codes == 0)
                spelled, cuts = [words[i] + b" " for i in at[rare]], np.searchsorted(rare, [0, *ends])
                columns = {
                    "n_tokens": pa.array(ends - first), "n_known": pa.array(np.add.reduceat((codes > 0).astype(np.int64), first)),
                    "base_log": pa.array(np.add.reduceat(np.where(code > 0, np.log10(uses + 0.5), 0)[at], first)),
                    "codes": pa.array([packed(codes[i:j]) for i, j in zip(first, ends)], pa.binary()),
                    "rare": pa.array([b"".join(spelled[i:j]) for i, j in zip(cuts, cuts[1:])], pa.binary())}
                kept = batch.slice(a, b - a).drop_columns(["text"])
                yield pa.RecordBatch.from_arrays([*kept.columns, *columns.values()], [*kept.schema.names, *columns])
    return run


def _rare_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of texts with the words that they keep in full."""
    for batch in batches:
        rare = batch.column("rare").to_pylist()
        block = np.repeat(np.asarray(batch.column("block")), [x.count(b" ") for x in rare])
        yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(names(b"".join(rare).split(b" ")[:-1]))], ["block", "word"])


def _look_up(key: tuple, texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Codes, spelled words and count sums of the texts of one block, in pieces, from the counts of the block's rare words."""
    look_up, out = Codes(counts), []
    for held_out in (False, True):
        rows = texts.filter(pc.equal(texts.column("held_out"), held_out)).combine_chunks()
        for a, b in stretches(np.asarray(rows.column("n_tokens")), PIECE):
            part = rows.slice(a, b - a)
            n_tokens, n_known, base_log = (np.asarray(part.column(c)) for c in ("n_tokens", "n_known", "base_log"))
            codes = np.concatenate([unpacked(x, np.int32) for x in part.column("codes").to_pylist()])
            rare, words = np.flatnonzero(codes == 0), b"".join(part.column("rare").to_pylist()).split(b" ")[:-1]
            uses, code = look_up(words)
            codes[rare] = code = np.maximum(code, ESCAPE)
            text = np.searchsorted(np.cumsum(n_tokens), rare, "right")
            spelled = [words[i] + b" " for i in np.flatnonzero(code == ESCAPE)]
            add = lambda of, values: np.bincount(of, values, b - a)
            columns = {"doc_id": part.column("doc_id").combine_chunks(), "n_tokens": pa.array(n_tokens),
                       "n_known": pa.array(n_known + add(text, uses > 0).astype(np.int64)),
                       "base_log": pa.array(base_log + add(text, np.log10(uses + 0.5))),
                       "size": part.column("size").combine_chunks(),
                       "letters": pa.array(add(text[code == ESCAPE], [len(x) for x in spelled]).astype(np.int64))}
            out.append(pa.RecordBatch.from_arrays(
                [pa.array([key[0].as_py() << 24 | len(out)]), pa.array([held_out]), pa.array([packed(codes)], pa.binary()),
                 pa.array([packed(np.frombuffer(b"".join(spelled), np.uint8))], pa.binary()),
                 *(pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), x) for x in columns.values())],
                ["piece", "held_out", "codes", "spelled", *columns]))
    return pa.Table.from_batches(out)


def score_texts(docs: DataFrame, held_out_part: int = 1, parts: int = 5, block: int = 5000) -> DataFrame:
    """Score every text by a model learned from the training texts.

    Columns: doc_id, held_out (crc32 of the id leaves ``held_out_part`` modulo
    ``parts``), n_tokens (words, A-Z in lower case, and one end), n_known,
    train_tokens, base_score (smoothed word frequencies), score (log10
    probability) and bits_per_byte (of UTF-8; null for an empty text). Words that
    training texts use less than twice are spelled out. Training texts are scored
    without their own use of each word and context. Null and empty texts are a
    lone end; a null id is in training; repeated rows count and are scored each;
    other columns are ignored. ``block`` is the mean number of texts whose word
    counts are looked up together.
    """
    rest = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(parts))
    rows = docs.select("doc_id", (F.col("doc_id").isNotNull() & (rest == held_out_part)).alias("held_out"), "text")
    uses = stored(rows.filter("NOT held_out").select("text").mapInArrow(_count_words, "word bigint, n bigint")
                  .groupBy("word").agg(F.sum("n").alias("uses")), "word-uses")
    total = uses.agg(F.coalesce(F.sum("uses"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("kinds")).first()
    n, kinds = total.n, total.kinds

    blocks, codes, kind = max(1, round(docs.count() / block)), _with_codes(uses), dict(docs.dtypes)["doc_id"]
    common = Codes(codes.filter(F.col("code").between(ESCAPE + 1, ESCAPE + COMMON)).toArrow())
    dealt = (rows.withColumn("block", F.pmod(F.xxhash64("doc_id", F.xxhash64("text")), F.lit(blocks)))
             .select("block", "doc_id", "held_out", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("size"), "text")
             .mapInArrow(_encode(common), f"block bigint, doc_id {kind}, held_out boolean, size bigint, n_tokens bigint, "
                                          "n_known bigint, base_log double, codes binary, rare binary")
             .repartition(blocks, "block"))  # both uses below take all columns, so they share this one shuffle
    needed = dealt.mapInArrow(_rare_words, "block bigint, word bigint").distinct().join(codes, "word")
    piece = (f"piece bigint, held_out boolean, codes binary, spelled binary, doc_id array<{kind}>, n_tokens array<bigint>, "
             "n_known array<bigint>, base_log array<double>, size array<bigint>, letters array<bigint>")
    pieces = stored(dealt.groupBy("block").cogroup(needed.groupBy("block")).applyInArrow(_look_up, piece), "word-codes")
    shares = max(1, round(n / SHARE))
    report, split = "slot bigint, x double, y double", CLASS_SIZE
    counts = _gather(pieces.filter("NOT held_out").select("piece", "codes", "spelled", "n_tokens").mapInArrow(_count_bits, report),
                     split + sum(SPELL_SIZES))
    table, spelling = counts[:, :split], counts[:, split:]
    learned = (pieces.select("piece", "held_out", "codes", "spelled", "n_tokens")
               .mapInArrow(_deal_words(shares), "share bigint, piece bigint, held_out boolean, words array<binary>")
               .groupBy("share").applyInArrow(_learn(table), "piece array<bigint>, logs array<array<binary>>, y array<double>"))
    letters = len(SPELL_SIZES)
    sums, used = _gather(pieces.filter("NOT held_out").select("spelled").mapInArrow(_learn_spelling(spelling), report),
                         SPELL_GATES * letters)
    spell_weights = np.where(used > 0, sums / np.maximum(used, 1), 1.5 / letters).reshape(SPELL_GATES, letters)
    scores = learned.select(F.explode(F.arrays_zip("piece", "logs")).alias("of")).select("of.piece", "of.logs")
    scored = pieces.drop("codes").groupBy("piece").cogroup(scores.groupBy("piece")).applyInArrow(
        _sum_up(spelling, spell_weights),
        f"doc_id {kind}, n_tokens bigint, n_known bigint, base_log double, size bigint, held_out boolean, score double")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
                         (F.col("base_log") - F.col("n_tokens") * float(np.log10(n + 0.5 * (kinds + 1)))).alias("base_score"),
                         "score", F.try_divide(F.col("score") * float(-np.log2(10)), F.col("size")).alias("bits_per_byte"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents."""
    return score_texts(read(spark, folder, "documents"))
