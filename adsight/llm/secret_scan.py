"""Finding secrets in texts: fixed patterns, and a small character network for the rest.

Three patterns always count: a value assigned to a name such as `password` or
`api_key`, an access key id, and a long run of hexadecimal digits.  Any other
long run of token characters is a candidate.  The network reads windows over
the whole candidate and the characters around it.  It learns from labelled
findings, and from variants of them: secrets in other alphabets without the
words that announced them, and ordinary words in other spellings.  So it finds
secrets that the patterns miss.  Every distinct finding counts: groups of them train
copies of the network side by side, and after each pass their mean goes on.  Its score
is calibrated on whole candidates it was not trained on, and the threshold is the
highest that still finds the wanted share of the secrets among those.

Spans are in code points, end exclusive.  Null and empty texts have none, and
rows that repeat have the same.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsight.llm.arrays import map_texts, runs, text_function
from adsight.session import cut_lineage

KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
LEAST_ASSIGNED, LEAST_ACCESS, LEAST_HEX, LEAST_CANDIDATE = 12, 18, 16, 16
REPLACEMENT = "[SECRET]"

WINDOW, BEFORE, STRIDE = 64, 16, 40
REACH, FILTERS = 5, 24
# About as many findings train one copy of the network.
GROUP_FINDINGS = 8_000
PASSES, RATE = 12, 0.02
# Means of the copies are sums of whole numbers of this size, which come out the same in any order.
UNIT = 2.0 ** -40
WANTED_RECALL = 0.98


def _members(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


HEX = _members(b"0123456789abcdef")
LOWER, UPPER, DIGITS = b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"
TOKEN = _members(LOWER + UPPER + DIGITS + b"+/_=-")
# What random secrets are made of.
ALPHABETS = (LOWER + UPPER + DIGITS, LOWER + DIGITS, UPPER + DIGITS, LOWER + UPPER + DIGITS + b"+/", LOWER + UPPER + DIGITS + b"_-")


def pattern_spans(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rows (start, end, kind) in bytes of the texts on end, by start and then kind."""
    raw = text.tobytes()
    lower = raw.lower()
    found = []
    # Only documents that hold a name at all are searched for assignments.
    named, at = set(), {name: 0 for name in NAMES}
    for name in NAMES:
        here = lower.find(name)
        while here >= 0:
            document = int(np.searchsorted(offsets, here, "right")) - 1
            named.add(document)
            here = lower.find(name, int(offsets[document + 1]))
    for document in named:
        a, b = int(offsets[document]), int(offsets[document + 1])
        found += [(m.start() + a, m.end() + a, 0) for m in ASSIGN.finditer(raw[a:b]) if len(m[2]) >= LEAST_ASSIGNED]
    here = raw.find(b"AKIA")
    while here >= 0:
        end = min(ACCESS.match(raw, here).end() if ACCESS.match(raw, here) else here + 4, int(offsets[np.searchsorted(offsets, here, "right")]))
        if end - here >= LEAST_ACCESS:
            found.append((here, end, 1))
        here = raw.find(b"AKIA", max(end, here + 1))
    starts, ends = runs(HEX[text], offsets)
    long = ends - starts >= LEAST_HEX
    found += [(a, b, 2) for a, b in zip(starts[long].tolist(), ends[long].tolist())]
    return np.array(sorted(found, key=lambda f: (f[0], f[2])), np.int64).reshape(-1, 3)


def candidate_spans(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) of every maximal run of token characters that is long enough."""
    starts, ends = runs(TOKEN[text], offsets)
    long = ends - starts >= LEAST_CANDIDATE
    return starts[long], ends[long]


def windows(text: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(characters, candidate): windows that cover each candidate and its surroundings within its own text."""
    counts = 1 + np.maximum(0, ends - starts - (WINDOW - BEFORE) + STRIDE - 1) // STRIDE
    candidate = np.repeat(np.arange(len(starts)), counts)
    nth = np.arange(len(candidate)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (starts[candidate] - BEFORE + STRIDE * nth)[:, None] + np.arange(WINDOW)
    document = np.searchsorted(offsets, starts[candidate], "right") - 1
    inside = (at >= offsets[document][:, None]) & (at < offsets[document + 1][:, None])
    chars = text[np.clip(at, 0, len(text) - 1)]
    return np.where(inside, np.minimum(chars, 127), 0).astype(np.uint8), candidate


@dataclass
class CharacterNetwork:
    """One convolution over characters, the strongest response of each filter, and a weighted sum of those."""
    filters: np.ndarray    # (REACH, 128, FILTERS)
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    scale: float = 1.0     # calibration: probability = sigmoid(scale * output + shift)
    shift: float = 0.0
    threshold: float = 0.5

    def responses(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(strongest response, its position) of each filter in each window."""
        width = chars.shape[1] - REACH + 1
        out = sum(self.filters[i][chars[:, i:i + width]] for i in range(REACH)) + self.bias
        at = out.argmax(1)
        return np.maximum(np.take_along_axis(out, at[:, None], 1)[:, 0], 0), at

    def chances(self, chars: np.ndarray) -> np.ndarray:
        """Calibrated probability that each window shows a secret."""
        parts = [self.responses(chars[i:i + 1024])[0] @ self.weights + self.offset for i in range(0, len(chars), 1024)]
        return _sigmoid(self.scale * np.concatenate(parts or [np.zeros(0)]) + self.shift)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def variants(chars: np.ndarray, later: np.ndarray, labels: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Each window with its candidate respelled: random characters for a secret, other letter case or a joining mark for the rest.

    `later` marks windows that begin within their candidate.  Others also get
    the characters around some candidate that is no secret.
    """
    others = np.flatnonzero((labels == 0) & ~later)
    plain = chars[rng.choice(others if len(others) else np.flatnonzero(~later), len(chars))]
    column = np.arange(WINDOW)
    before = ~later[:, None] & (column < BEFORE)
    inside = np.logical_and.accumulate(TOKEN[chars] | before, 1) & ~before
    # Shorter secrets than those found must count too: some end early, with a space and other text after them.
    end = np.where((labels == 1) & ~later, BEFORE + rng.integers(LEAST_CANDIDATE, WINDOW, len(chars)), WINDOW)[:, None]
    out = np.where(before | (column > end), plain, np.where(inside & (column == end), ord(" "), chars))
    inside &= column < end
    made = np.stack([np.frombuffer(letters, np.uint8)[rng.integers(0, len(letters), chars.shape)] for letters in ALPHABETS])
    random = made[rng.integers(0, len(ALPHABETS), len(chars)), np.arange(len(chars))]
    small = (chars >= ord("a")) & (chars <= ord("z"))
    share = rng.choice([0.0, 0.15, 1.0], len(chars))[:, None]
    spelled = np.where(small & (rng.random(chars.shape) < share), chars - 32, chars)
    spelled = np.where(rng.random(chars.shape) < rng.choice([0, 0.1], len(chars))[:, None], rng.choice(np.frombuffer(b"_-/", np.uint8), len(chars))[:, None], spelled)
    return np.where(inside, np.where(labels[:, None] == 1, random, spelled), out).astype(np.uint8)


@dataclass
class Lesson:
    """The windows of a group of findings and of their variants, and which are held back from training."""
    chars: np.ndarray
    labels: np.ndarray
    later: np.ndarray
    held: np.ndarray

    @classmethod
    def of(cls, group: dict) -> Lesson:
        """The same for the same group every time.  One fifth of the findings of each label is held back."""
        rng = np.random.default_rng(group["part"])
        windows_of = [np.frombuffer(f["chars"], np.uint8).reshape(-1, WINDOW) for f in group["found"]]
        finding_labels = np.array([f["label"] for f in group["found"]])
        chars, finding = np.concatenate(windows_of), np.repeat(np.arange(len(windows_of)), [len(w) for w in windows_of])
        held = np.zeros(len(finding_labels), bool)
        for label in (0, 1):
            held[rng.permutation(np.flatnonzero(finding_labels == label))[::5]] = True
        later, labels = np.diff(finding, prepend=-1) == 0, finding_labels[finding]
        return cls(np.concatenate([chars, variants(chars, later, labels, rng)]), np.tile(labels, 2), np.tile(later, 2), np.tile(held[finding], 2))


def _state(net: CharacterNetwork, scale: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([np.ravel(part) for name in scale for part in (getattr(net, name), scale[name])]).astype(float)


def _from_state(state: np.ndarray) -> tuple[CharacterNetwork, dict[str, np.ndarray]]:
    """(network, mean squared slopes) of what is learned."""
    parts, at = {}, 0
    for name, shape in (("filters", (REACH, 128, FILTERS)), ("bias", (FILTERS,)), ("weights", (FILTERS,)), ("offset", ())):
        size = int(np.prod(shape))
        parts[name] = [state[at + i * size:at + (i + 1) * size].reshape(shape) for i in (0, 1)]
        at += 2 * size
    learned = {name: value.astype(np.float32) for name, (value, _) in parts.items()}
    return CharacterNetwork(**learned), {name: np.maximum(scale, 1e-12) for name, (_, scale) in parts.items()}


def train(state: np.ndarray, lesson: Lesson, shares: dict[int, float], rate: float, seed: int) -> np.ndarray:
    """The state after one pass over a lesson.  `shares` has each label's share of all findings: both count the same."""
    net, scale = _from_state(state)
    rows_in = np.flatnonzero(~lesson.held & ~lesson.later)
    balance = np.where(lesson.labels == 1, 0.5 / shares[1], 0.5 / shares[0])

    def move(name: str, slope) -> None:
        scale[name] = scale[name] * 0.98 + 0.02 * slope ** 2
        setattr(net, name, getattr(net, name) - (rate * slope / np.sqrt(scale[name] + 1e-8)).astype(np.float32))

    for rows in np.array_split(np.random.default_rng(seed).permutation(rows_in), max(1, len(rows_in) // 128)):
        if not len(rows):
            continue
        top, at = net.responses(lesson.chars[rows])
        miss = (_sigmoid(top @ net.weights + net.offset) - lesson.labels[rows]) * balance[rows] / len(rows)
        back = miss[:, None] * net.weights * (top > 0)
        slope = np.zeros_like(net.filters)
        for i in range(REACH):
            np.add.at(slope[i], (lesson.chars[rows[:, None], at + i], np.arange(FILTERS)), back)
        move("weights", miss @ top)
        move("offset", np.float64(miss.sum()))
        move("bias", back.sum(0))
        move("filters", slope)
    return _state(net, scale)


def held_outputs(net: CharacterNetwork, lesson: Lesson) -> tuple[np.ndarray, np.ndarray]:
    """(output, label) of the findings held back; a finding counts as its most suspicious window."""
    rest = np.flatnonzero(lesson.held)
    if not len(rest):
        return np.zeros(0), np.zeros(0, np.int64)
    raw = np.concatenate([net.responses(lesson.chars[rest[i:i + 1024]])[0] @ net.weights + net.offset for i in range(0, len(rest), 1024)])
    first = np.flatnonzero(~lesson.later[rest])
    return np.maximum.reduceat(raw, first), lesson.labels[rest[first]]


def calibrate(net: CharacterNetwork, raw: np.ndarray, truth: np.ndarray, n: np.ndarray, wanted_recall: float) -> None:
    """Fit the network's probability and threshold to outputs and labels that occur `n` times each."""
    for _ in range(200):
        miss = (_sigmoid(net.scale * raw + net.shift) - truth) * n / n.sum()
        net.scale, net.shift = max(0.05, net.scale - 0.05 * float((miss * raw).sum())), net.shift - 0.5 * float(miss.sum())
    order = np.argsort(raw)
    order = order[truth[order] == 1]
    below = np.cumsum(n[order])
    least = raw[order[np.searchsorted(below, int(below[-1] * (1 - wanted_recall)), "right")]]
    net.threshold = float(_sigmoid(net.scale * least + net.shift))


def findings(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """(chars binary, label): the windows of every candidate on end, labelled 1 where a fixed pattern finds a secret in it."""
    def work(data: np.ndarray, offsets: np.ndarray) -> dict:
        starts, ends = candidate_spans(data, offsets)
        known = pattern_spans(data, offsets)
        inside = np.zeros(len(data) + 1, np.int64)
        np.add.at(inside, known[:, 0], 1)
        np.add.at(inside, known[:, 1], -1)
        covered = np.concatenate([[0], np.cumsum(np.cumsum(inside[:-1]) > 0)])
        labels = (covered[ends] - covered[starts] > 0).astype(np.int32)
        chars, candidate = windows(data, offsets, starts, ends)
        bounds = np.searchsorted(candidate, np.arange(len(starts) + 1))
        document = np.searchsorted(offsets, starts, "right") - 1
        cells = [[] for _ in range(len(offsets) - 1)]
        for d, a, b, label in zip(document.tolist(), bounds[:-1].tolist(), bounds[1:].tolist(), labels.tolist()):
            cells[d].append({"chars": chars[a:b].tobytes(), "label": label})
        return {"found": pa.array(cells, pa.list_(pa.struct([("chars", pa.binary()), ("label", pa.int32())])))}

    return map_texts(docs, work, "found array<struct<chars:binary,label:int>>", keep=(), text=text).select(F.explode("found").alias("f")).select("f.*")


def fit_scanner(labelled: DataFrame, *, group_findings: int = GROUP_FINDINGS, wanted_recall: float = WANTED_RECALL, seed: int = 0) -> CharacterNetwork | None:
    """Train on all distinct findings (chars, label), about `group_findings` in a group.  None if a label has under ten."""
    once = cut_lineage(labelled.select("chars", "label").distinct())
    counts = {row["label"]: row["count"] for row in once.groupBy("label").count().collect()}
    if min(counts.get(0, 0), counts.get(1, 0)) < 10:
        return None
    total = sum(counts.values())
    shares = {label: count / total for label, count in counts.items()}
    groups = cut_lineage(once.groupBy(F.pmod(F.xxhash64("chars", "label"), F.lit(-(-total // group_findings))).alias("part"))
                         .agg(F.sort_array(F.collect_list(F.struct("label", "chars"))).alias("found")))
    rng = np.random.default_rng(seed)
    net = CharacterNetwork(rng.normal(0, 0.1, (REACH, 128, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.3, FILTERS), 0.0)
    state = _state(net, {name: np.full(np.shape(getattr(net, name)), 1e-8) for name in ("filters", "bias", "weights", "offset")})

    for nth in range(PASSES):
        def learn(batches: Iterator[pa.RecordBatch], state: np.ndarray = state, nth: int = nth) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    group = batch.slice(i, 1).to_pylist()[0]
                    after = train(state, Lesson.of(group), shares, RATE * 0.8 ** nth, nth)
                    yield pa.RecordBatch.from_arrays([pa.array([np.rint(after / UNIT).astype(np.int64)], pa.list_(pa.int64()))], ["state"])

        means = (groups.mapInArrow(learn, "state array<long>").select(F.posexplode("state").alias("at", "value"))
                 .groupBy("at").agg(F.sum(F.col("value").cast("decimal(38,0)")).cast("double").alias("total"), F.count("*").alias("n")).toArrow().sort_by("at"))
        state = means["total"].to_numpy() / means["n"].to_numpy() * UNIT
    net = _from_state(state)[0]

    def outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                raw, truth = held_outputs(net, Lesson.of(batch.slice(i, 1).to_pylist()[0]))
                yield pa.RecordBatch.from_arrays([pa.array(np.rint(raw * 1000).astype(np.int64)), pa.array(truth.astype(np.int64))], ["raw", "label"])

    # Outputs count in thousandths, so there are few different ones however many findings there are.
    held = groups.mapInArrow(outputs, "raw long, label long").groupBy("raw", "label").count().toArrow().sort_by([("raw", "ascending"), ("label", "ascending")])
    calibrate(net, held["raw"].to_numpy() / 1000, held["label"].to_numpy(), held["count"].to_numpy(), wanted_recall)
    return net


def spans_of(text: np.ndarray, offsets: np.ndarray, network: CharacterNetwork | None) -> np.ndarray:
    """Rows (start, end, kind) in bytes of the texts on end: the patterns' spans, and candidates that only the network flags."""
    known = pattern_spans(text, offsets)
    starts, ends = candidate_spans(text, offsets)
    if network is None or not len(starts):
        return known
    chars, candidate = windows(text, offsets, starts, ends)
    flagged = np.unique(candidate[network.chances(chars) >= network.threshold])
    covered = np.zeros(len(text) + 1, np.int64)
    np.add.at(covered, known[:, 0], 1)
    np.add.at(covered, known[:, 1], -1)
    before = np.concatenate([[0], np.cumsum(np.cumsum(covered[:-1]) > 0)])
    flagged = flagged[before[ends[flagged]] == before[starts[flagged]]]
    added = np.column_stack([starts[flagged], ends[flagged], np.full(len(flagged), 3)])
    both = np.concatenate([known, added])
    return both[np.lexsort((both[:, 2], both[:, 0]))]


def scan_secrets(docs: DataFrame, network: CharacterNetwork | None, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, spans array<struct<kind, start, end>>) for every document, by start and then kind."""
    def work(data: np.ndarray, offsets: np.ndarray) -> dict:
        found = spans_of(data, offsets, network)
        document = np.searchsorted(offsets, found[:, 0], "right") - 1
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        base = points[offsets[document]]
        items = pa.StructArray.from_arrays([pa.array(KINDS).take(pa.array(found[:, 2])), pa.array(points[found[:, 0]] - base), pa.array(points[found[:, 1]] - base)], ["kind", "start", "end"])
        ends = np.searchsorted(document, np.arange(len(offsets)))
        return {"spans": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), items)}

    return map_texts(docs, work, "spans array<struct<kind:string,start:long,end:long>>", keep=(key,), text=text)


def redact_secrets(docs: DataFrame, network: CharacterNetwork | None, *, text: str = "text") -> DataFrame:
    """The documents, all columns, with every secret replaced by a mark."""
    def work(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        found, raw = spans_of(data, offsets, network), data.tobytes()
        document = np.searchsorted(offsets, found[:, 0], "right") - 1
        by_text: dict[int, list] = {}
        for d, span in zip(document.tolist(), found[:, :2].tolist()):
            by_text.setdefault(d, []).append(span)
        out = []
        for d, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            parts = []
            for start, end in by_text.get(d, ()):
                if start >= a:
                    parts += [raw[a:start].decode(), REPLACEMENT]
                a = max(a, end)
            out.append("".join([*parts, raw[a:b].decode()]))
        return pa.array(out, pa.string())

    redacted = text_function(work, "string")
    return docs.withColumn(text, F.when(docs[text].isNotNull(), redacted(docs[text])))
