"""A small gated recurrent language model in numpy, with a class-factored output.

The next token's class comes first, then the token among those of its class, so a step looks at
two short rows instead of the whole vocabulary. Documents are laid into lanes, one after the
other, and read in windows of a few steps. The state is carried from window to window and starts
anew with each document, so a document is scored as a whole whatever its length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

HIDDEN = 32
CLASSES = 64
CLASS_SIZE = 64
#: The tokens that have an output of their own. All others share the next number.
VOCABULARY = CLASSES * CLASS_SIZE
WINDOW = 16
LANES = 512
#: Steps of training on one stretch of text, at least about so many if it is long enough.
STEPS = 128
RATE = 0.1
#: The last row of each output holds its biases: a state ends with a one.
_SHAPES = {"gates": (VOCABULARY + 2, 3 * HIDDEN), "recurrent": (HIDDEN, 3 * HIDDEN), "classes": (HIDDEN + 1, CLASSES + 1),
           "tokens": (CLASSES, HIDDEN + 1, CLASS_SIZE)}
SIZE = sum(int(np.prod(s)) for s in _SHAPES.values())
_GATES = int(np.prod(_SHAPES["gates"]))
_START = VOCABULARY + 1
#: Holds every token number; numbers of 16 bits are sorted several times faster than longer ones.
_NUMBER = np.min_scalar_type(_START)
#: Rows of an output that are worked on together, so that they stay in the processor's cache.
_ROWS = 512


def views(vector: np.ndarray) -> dict[str, np.ndarray]:
    """The model's parameters as named parts of one vector."""
    parts, at = {}, 0
    for name, shape in _SHAPES.items():
        parts[name] = vector[at:at + int(np.prod(shape))].reshape(shape)
        at += int(np.prod(shape))
    return parts | {"to_class": parts["classes"][:-1], "class_bias": parts["classes"][-1],
                    "to_token": parts["tokens"][:, :-1], "token_bias": parts["tokens"][:, -1]}


def initial(counts: np.ndarray, others: int) -> np.ndarray:
    """A model that knows how frequent tokens are and nothing about their order yet."""
    vector = np.zeros(SIZE, np.float32)
    part, rng = views(vector), np.random.default_rng(11)
    part["gates"][:] = rng.normal(0, 0.3, part["gates"].shape)
    part["recurrent"][:] = rng.normal(0, HIDDEN ** -0.5, part["recurrent"].shape)
    known = np.full(VOCABULARY, 1e-6)
    known[:len(counts)] += counts
    known = known.reshape(CLASSES, CLASS_SIZE)
    part["token_bias"][:] = np.log(known / known.sum(1, keepdims=True))
    sizes = np.append(known.sum(1), others + 0.1)
    part["class_bias"][:] = np.log(sizes / sizes.sum())
    return vector


@dataclass
class Window:
    """Some steps of all lanes: for each step and lane the token before, the token itself, its
    place in the stream of all documents (-1: none), and whether the document goes on."""

    before: np.ndarray
    token: np.ndarray
    place: np.ndarray
    goes_on: np.ndarray

    def used(self) -> np.ndarray | slice:
        """Which of its places, one step after the other, hold a token."""
        used = self.place.ravel() >= 0
        return slice(None) if used.all() else used


def windows(tokens: np.ndarray, lengths: np.ndarray, lanes: int = LANES) -> Iterator[Window]:
    """Windows over documents that lie in ``tokens`` one after the other.

    The longest documents are dealt first, each to the shortest lane. Lanes that have ended
    drop out, so one very long document doesn't keep the others busy."""
    starts = np.cumsum(lengths) - lengths
    dealt: list[list[int]] = [[] for _ in range(min(lanes, len(lengths)))]
    heap = [(0, k) for k in range(len(dealt))]
    for d in np.argsort(-lengths, kind="stable"):
        size, k = heapq.heappop(heap)
        dealt[k].append(d)
        heapq.heappush(heap, (size + int(lengths[d]), k))
    tokens = tokens.astype(_NUMBER)
    before = np.r_[_NUMBER.type(_START), tokens[:-1]]
    before[starts] = _START
    dealt.sort(key=lambda lane: -int(lengths[lane].sum()))
    sizes = np.array([lengths[lane].sum() for lane in dealt])
    places = np.concatenate([np.arange(starts[d], starts[d] + lengths[d], dtype=np.int32) for lane in dealt for d in lane])
    begins = np.cumsum(sizes) - sizes
    for t in range(0, int(sizes[0]), WINDOW):
        active = int(np.searchsorted(-sizes, -t, "left"))
        step = np.arange(t, t + WINDOW)[:, None]
        place = places.take(begins[:active] + step, mode="clip")
        place[step >= sizes[:active]] = -1
        goes_on = (before[place] != _START).astype(np.float32)[:, :, None]
        yield Window(before[place], tokens[place], place, goes_on)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x *= np.float32(0.5)
    np.tanh(x, out=x)
    x += np.float32(1)
    x *= np.float32(0.5)
    return x


def _log_shares(odds: np.ndarray, chosen: np.ndarray, weight: float) -> np.ndarray:
    """The log of the chosen column's share in each row of exponentials.

    ``odds`` is overwritten, with a ``weight`` by the derivatives of the loss times it. States lie
    within 1, so odds stay small; the limit only keeps a model gone astray finite."""
    own = np.arange(len(odds)), chosen
    np.minimum(odds, np.float32(80), out=odds)
    found = odds[own]
    np.exp(odds, out=odds)
    total = odds @ np.ones(odds.shape[1], odds.dtype)
    if weight:
        odds *= (np.float32(weight) / total)[:, None]
        odds[own] -= np.float32(weight)
    return found - np.log(total)


def _sums(rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the runs of rows that begin at ``first``: short runs together, long ones by themselves."""
    sizes, short = np.diff(first, append=len(rows)), 8
    result = rows.take(first, 0)
    for k in range(1, short):
        longer = np.flatnonzero(sizes > k)
        result[longer] += rows.take(first[longer] + k, 0)
    for i in np.flatnonzero(sizes > short):
        result[i] += rows[first[i] + short:first[i] + sizes[i]].sum(0)
    return result


class Reader:
    """Runs the model over windows; ``state`` is that of the lanes after the last one."""

    def __init__(self, vector: np.ndarray):
        self.vector, self.part, self.state = vector, views(vector), None

    def states(self, window: Window, keep: bool = True) -> tuple[np.ndarray, list]:
        """The state before each token, followed by a one, and with ``keep`` what the way back needs."""
        steps, lanes = window.token.shape
        h = np.zeros((lanes, HIDDEN), np.float32) if self.state is None else self.state[:lanes]
        gates, recurrent = self.part["gates"], self.part["recurrent"]
        out, kept = np.ones((steps, lanes, HIDDEN + 1), np.float32), []
        for t in range(steps):
            h = h * window.goes_on[t]
            own, inputs = h @ recurrent, gates.take(window.before[t], 0)
            update, reset = (_sigmoid(inputs[:, k:k + HIDDEN] + own[:, k:k + HIDDEN]) for k in (0, HIDDEN))
            new = reset * own[:, 2 * HIDDEN:]
            new += inputs[:, 2 * HIDDEN:]
            np.tanh(new, out=new)
            if keep:
                kept.append((h, update, reset, new, own[:, 2 * HIDDEN:]))
            h = h - new
            h *= update
            h += new
            out[t, :, :HIDDEN] = h
        self.state = h
        return out, kept

    def log_shares(self, states: np.ndarray, tokens: np.ndarray, slopes: dict[str, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log-probability of each token after its state; for a token outside the
        vocabulary, that of being one of those.

        With ``slopes``, all zeros, puts the mean loss's derivatives there and returns that by the states."""
        classes, inner, derive = self.part["classes"], self.part["tokens"], slopes is not None
        weight = 1 / len(tokens) if derive else 0
        order = np.argsort(tokens, kind="stable")
        x = states.take(order, 0)
        group, place = np.divmod(tokens.take(order), _NUMBER.type(CLASS_SIZE))
        edges = np.searchsorted(group, np.arange(CLASSES + 1, dtype=group.dtype)).tolist()
        runs = [(c, slice(a, b)) for c, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
        classes_back = np.ascontiguousarray(classes[:-1].T)
        found, back = np.empty(len(x), x.dtype), np.empty((len(x), HIDDEN), x.dtype) if derive else None
        for at in range(0, len(x), _ROWS):
            rows = slice(at, at + _ROWS)
            odds = x[rows] @ classes
            found[rows] = _log_shares(odds, group[rows], weight)
            if derive:
                slopes["classes"] += x[rows].T @ odds
                np.matmul(odds, classes_back, out=back[rows])
        within = np.empty((edges[-1], CLASS_SIZE), x.dtype)
        for c, rows in runs:
            np.matmul(x[rows], inner[c], out=within[rows])
        for at in range(0, len(within), _ROWS):
            rows = slice(at, min(at + _ROWS, len(within)))
            found[rows] += _log_shares(within[rows], place[rows], weight)
        result = np.empty_like(found)
        result[order] = found
        if not derive:
            return result, None
        for c, rows in runs:
            np.matmul(x[rows].T, within[rows], out=slopes["tokens"][c])
            back[rows] += within[rows] @ inner[c, :-1].T
        unsorted = np.empty_like(back)
        unsorted[order] = back
        return result, unsorted


def score(vector: np.ndarray, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Natural log-probability of every token of the documents, each read from its start."""
    reader, result = Reader(vector), np.zeros(len(tokens))
    for window in windows(tokens, lengths):
        states, _ = reader.states(window, keep=False)
        used = window.used()
        result[window.place.ravel()[used]] = reader.log_shares(states.reshape(-1, HIDDEN + 1)[used], window.token.ravel()[used])[0]
    return result


def slopes_of(reader: Reader, window: Window, vector: np.ndarray | None = None) -> tuple[np.ndarray, int]:
    """Derivatives of a window's mean loss by all parameters, back to the start of the window,
    and the number of its tokens. ``vector``, all zeros, is filled instead of a new one."""
    vector = np.zeros(SIZE, np.float32) if vector is None else vector
    slopes, part = views(vector), reader.part
    states, kept = reader.states(window)
    used, shape = window.used(), window.place.shape
    found, slope = reader.log_shares(states.reshape(-1, HIDDEN + 1)[used], window.token.ravel()[used], slopes)
    count = len(found)
    if count < window.place.size:
        back = np.zeros((window.place.size, HIDDEN), np.float32)
        back[used] = slope
        slope = back
    back = slope.reshape(*shape, HIDDEN)
    # Places after a lane's last document add nothing: no loss comes back to them.
    ahead, inputs = np.zeros_like(back[0]), np.empty((*shape, 3 * HIDDEN), np.float32)
    recurrent_back = np.ascontiguousarray(part["recurrent"].T)
    for t in reversed(range(len(kept))):
        h, update, reset, new, own = kept[t]
        d = back[t]
        d += ahead
        stay = 1 - update
        d_new = new * new
        np.subtract(1, d_new, out=d_new)
        d_new *= stay
        d_new *= d
        stay *= update
        stay *= d
        gates = inputs[t]
        np.multiply(stay, h - new, out=gates[:, :HIDDEN])
        turned = d_new * reset
        gates[:, 2 * HIDDEN:] = turned
        turned *= own
        np.multiply(turned, 1 - reset, out=gates[:, HIDDEN:2 * HIDDEN])
        slopes["recurrent"] += h.T @ gates
        ahead = gates @ recurrent_back
        gates[:, 2 * HIDDEN:] = d_new
        d *= update
        ahead += d
        ahead *= window.goes_on[t]
    before = window.before.ravel()
    order = np.argsort(before, kind="stable")
    ordered = before.take(order)
    first = np.flatnonzero(np.diff(ordered, prepend=-1))
    slopes["gates"][ordered[first]] = _sums(inputs.reshape(-1, 3 * HIDDEN).take(order, 0), first)
    return vector, count


def _improve(values: np.ndarray, seen: np.ndarray, slope: np.ndarray, rate: float) -> None:
    """One step in place, at the pace that the squared derivatives ``seen`` so far set."""
    seen += slope * slope
    pace = np.sqrt(seen + np.float32(1e-8))
    np.divide(slope, pace, out=pace)
    pace *= np.float32(rate)
    values -= pace


def learn(vector: np.ndarray, seen: np.ndarray, tokens: np.ndarray, lengths: np.ndarray, lanes: int | None = None) -> int:
    """Improve ``vector`` in place on the documents, one step a window; returns their tokens.

    Much text is read in more lanes at once, but never in so many that few steps are left or that
    most lanes end long before the longest document.

    ``seen`` sums the squared derivatives, which set each parameter's own pace. A window with
    few tokens takes a shorter step, so that a single document doesn't bend the model to itself."""
    lanes = lanes or min(LANES, max(32, len(tokens) // max(STEPS * WINDOW, int(lengths.max()))))
    reader, total, slope = Reader(vector), 0, np.zeros(SIZE, np.float32)
    gates, gates_seen, gates_slope = (views(v)["gates"] for v in (vector, seen, slope))
    for window in windows(tokens, lengths, lanes):
        _, count = slopes_of(reader, window, slope)
        rate = RATE * min(1, count / (lanes * WINDOW))
        # Only tokens that the window holds have derivatives of their gates.
        held = np.flatnonzero(np.bincount(window.before.ravel()))
        values, sums = gates.take(held, 0), gates_seen.take(held, 0)
        _improve(values, sums, gates_slope.take(held, 0), rate)
        gates[held], gates_seen[held], gates_slope[held] = values, sums, 0
        _improve(vector[_GATES:], seen[_GATES:], slope[_GATES:], rate)
        slope[_GATES:] = 0
        total += count
    return total
