"""A gated recurrent network over word numbers with a class-factored softmax.

The network reads a word, updates its state, and predicts the class of the next
word and then the word among those of its class. Some classes have no words of
their own here; only the class is predicted for those.

Weights are a dictionary of arrays, so they can be sent, averaged and trained on.
"""

from __future__ import annotations

import numpy as np

STATE = 24
#: Steps that errors are carried back, and sequences trained side by side.
WINDOW, LANES = 16, 256
#: States whose outputs are computed at once when scoring, about.
SPAN = 1 << 13
#: Texts of like length that are scored side by side.
ABREAST = 1 << 10
RATE, CLIP = 0.1, 1.0
#: Weights stay within these, biases within ``LEAST_BIAS`` and ``MOST``. So no
#: output is over 75, and its exponential is a number.
MOST, LEAST_BIAS = 3.0, -30.0

Weights = dict[str, np.ndarray]


def keep_freed_memory() -> None:
    """The C library gives arrays over 128 kB back to the system when they are
    freed, so each new one is paged in again, which takes a third of the time of
    training. Once an array of some MB was freed, it keeps those up to that size."""
    np.empty(31 << 20, np.uint8)


def _inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a.T @ b`` by blocks of rows, which is faster for long arrays."""
    n = len(a) // LANES * LANES
    blocks = a[:n].reshape(-1, LANES, a.shape[1]).transpose(0, 2, 1) @ b[:n].reshape(-1, LANES, b.shape[1])
    return blocks.sum(0) + a[n:].T @ b[n:]


def _sigmoid(x: np.ndarray) -> None:
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    np.reciprocal(x, out=x)


class GatedNetwork:
    """``counts``: how common each word is; ``first``: the first word of each
    class that has words, which follow each other; ``bare``: how common each
    class without words is. Word numbers from ``len(counts)`` on stand for
    those classes, the last one for the begin of a text."""

    def __init__(self, counts: np.ndarray, first: np.ndarray, bare: np.ndarray):
        self.words, self.first, self.until = len(counts), first, np.append(first[1:], len(counts))[:len(first)]
        self.start = len(counts) + len(bare)
        own = np.repeat(np.arange(len(first)), self.until - first)
        # The smallest type is sorted soonest.
        self.word_class = np.concatenate([own, len(first) + np.arange(len(bare))]).astype(np.min_scalar_type(len(first) + len(bare)))
        mass = np.append(np.bincount(own, counts, len(first)), bare) + 0.5
        rng = np.random.default_rng(1)
        # Three gates each. With outputs of zero the network starts as the plain
        # frequencies; the last weight of each is its bias.
        read, keep = rng.normal(0, 0.3, (self.start + 1, 3, STATE)), rng.normal(0, 0.2, (STATE, 3, STATE))
        self.p: Weights = {
            "read": read.transpose(1, 0, 2), "keep": keep.transpose(1, 0, 2),
            "class": np.zeros((STATE + 1, len(mass))), "word": np.zeros((STATE + 1, len(counts)))}
        self.p["class"][STATE] = np.log(mass / mass.sum())
        self.p["word"][STATE] = np.log(counts / mass[own]) if len(counts) else 0
        self.p = {k: np.ascontiguousarray(v, np.float32) for k, v in self.p.items()}

    def _step(self, word: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self._pass(self.p["read"].take(word, axis=1), h)

    def _pass(self, gates: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """New states, and what ``h`` gives to the fresh ones. ``gates`` are the
        weights of the words read; update, reset and fresh state replace them."""
        keep = h @ self.p["keep"]
        gates[:2] += keep[:2]
        _sigmoid(gates[:2])
        update, reset, fresh = gates
        fresh += reset * keep[2]
        np.tanh(fresh, out=fresh)
        new = fresh - h
        new *= update
        new += h
        return new, keep[2]

    def _outputs(self, h: np.ndarray, target: np.ndarray, learn: bool = False):
        """Natural logarithms of the probability of ``target`` after the states
        ``h``. With ``learn`` also the gradients: for ``h`` and for outputs."""
        # Sorted by class, so each class is a slice.
        classes = self.word_class[target]
        order = np.argsort(classes, kind="stable")
        states, target, classes = h.take(order, axis=0), target[order].astype(np.int64), classes[order].astype(np.int64)
        # A one after each state is what the bias is multiplied by.
        h = np.ones((len(states), STATE + 1), h.dtype)
        h[:, :STATE] = states
        cuts = np.searchsorted(classes, np.arange(len(self.first) + 1))
        rows, of_class, of_word = np.arange(len(target)), self.p["class"], self.p["word"]
        x = h @ of_class
        total = x[rows, classes]
        np.exp(x, out=x)
        sums = x @ np.ones(x.shape[1], x.dtype)
        total -= np.log(sums)

        # The outputs of all classes lie end to end, those of a state together.
        n, width = cuts[-1], self.until - self.first
        begins = np.cumsum(np.append(0, width[classes[:n]]))
        asked = begins[:-1] + target[:n] - self.first[classes[:n]]
        y = np.empty(begins[-1], x.dtype)
        parts = [(slice(a, b), np.s_[:, first:until], y[begins[a]:begins[b]].reshape(b - a, until - first))
                 for a, b, first, until in zip(cuts[:-1].tolist(), cuts[1:].tolist(), self.first.tolist(), self.until.tolist(),
                                               strict=True) if a < b]
        for own, words, part in parts:
            np.matmul(h[own], of_word[words], out=part)
        found = y[asked]
        np.exp(y, out=y)
        word_sums = np.add.reduceat(y, begins[:-1]) if n else y
        total[:n] += found - np.log(word_sums)
        place = np.empty_like(order)
        place[order] = rows
        if not learn:
            return total[place]

        # Errors are left as multiples of the sums; states are divided by these instead.
        x[rows, classes] -= sums
        y[asked] -= word_sums
        share, word_share = np.reciprocal(sums)[:, None], np.reciprocal(word_sums)[:, None]
        back, more = x @ of_class.T, np.empty((n, h.shape[1]), x.dtype)
        gradient = {"class": _inner(h * share, x), "word": np.zeros_like(of_word)}
        shared = h[:n] * word_share
        for own, words, part in parts:
            np.matmul(shared[own].T, part, out=gradient["word"][words])
            np.matmul(part, of_word[words].T, out=more[own])
        back *= share
        more *= word_share
        back[:n] += more
        return total[place], back.take(place, axis=0)[:, :STATE], gradient

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """For each text (word numbers), the natural logarithm of its
        probability. States are carried through the whole text."""
        keep_freed_memory()
        order, out = sorted(range(len(texts)), key=lambda k: -len(texts[k])), np.empty(len(texts))
        for at in range(0, len(order), ABREAST):
            own = order[at:at + ABREAST]
            out[own] = self._score([texts[k] for k in own])
        return out

    def _score(self, texts: list[np.ndarray]) -> np.ndarray:
        """:meth:`score` for texts of which none is longer than the one before."""
        sizes = np.array([len(t) for t in texts])
        words = np.concatenate(texts)
        begins = np.cumsum(sizes) - sizes
        found, negative = np.zeros(len(texts)), -sizes
        h, word = np.zeros((len(texts), STATE), np.float32), np.full(len(texts), self.start)
        states, targets, owners, held = [], [], [], 0
        longest = int(sizes[0])
        for t, live in enumerate(np.searchsorted(negative, -np.arange(longest)).tolist()):
            h = self._step(word[:live], h[:live])[0]
            word = words[begins[:live] + t]
            states.append(h)
            targets.append(word)
            owners.append(live)
            held += live
            if held >= SPAN or t == longest - 1:
                total = self._outputs(np.concatenate(states), np.concatenate(targets))
                found += np.bincount(np.concatenate([np.arange(n) for n in owners]), total, len(texts))
                states, targets, owners, held = [], [], [], 0
        return found

    def train(self, texts: list[np.ndarray]) -> None:
        """One pass over texts by truncated backpropagation. They are laid end
        to end in ``LANES`` lanes; the state starts afresh with each text."""
        keep_freed_memory()
        stream = np.concatenate([x for t in texts for x in ([self.start], t)])
        steps = -(-len(stream) // LANES)
        lanes = np.full(steps * LANES, self.start, np.min_scalar_type(self.start))
        lanes[:len(stream)] = stream
        lanes = lanes.reshape(LANES, steps).T
        seen = {k: np.full_like(v, 1e-3) for k, v in self.p.items()}
        h = np.zeros((LANES, STATE), np.float32)
        for at in range(0, steps - 1, WINDOW):
            h = self._learn(lanes[at:at + WINDOW + 1], h, seen)

    def _learn(self, words: np.ndarray, h: np.ndarray, seen: Weights) -> np.ndarray:
        read, target = words[:-1], words[1:].ravel()
        begun = read == self.start
        gates = self.p["read"].take(read, axis=1)
        before, kept, kept_fresh = (np.empty(gates.shape[1:], gates.dtype) for _ in range(3))
        for k in range(len(read)):
            before[k] = h
            before[k, begun[k]] = 0
            h, kept_fresh[k] = self._pass(gates[:, k], before[k])
            kept[k] = h
        asked = np.flatnonzero(target != self.start)
        _, own, gradient = self._outputs(kept.reshape(-1, STATE).take(asked, axis=0), target[asked], learn=True)
        errors = np.zeros_like(kept)
        errors.reshape(-1, STATE)[asked] = own
        # What a state's error is multiplied by on its way to each gate.
        update, reset, fresh = gates
        stay, to_fresh, ways = 1 - update, update * (1 - fresh * fresh), np.empty_like(gates)
        np.multiply((fresh - before) * update, stay, out=ways[0])
        np.multiply(to_fresh, reset, out=ways[2])
        np.multiply(ways[2] * kept_fresh, 1 - reset, out=ways[1])
        returned, error = self.p["keep"].transpose(0, 2, 1).copy(), np.zeros_like(h)
        for k in reversed(range(len(read))):
            errors[k] += error
            ways[:, k] *= errors[k]
            error = errors[k] * stay[k]
            for way in ways[:, k] @ returned:
                error += way
            error[begun[k]] = 0
        gradient["keep"] = (before.transpose(0, 2, 1) @ ways).sum(1)
        np.multiply(to_fresh, errors, out=ways[2])
        found = np.flatnonzero(np.bincount(read.ravel()))
        place = np.empty(self.start + 1, np.int64)
        place[found] = STATE * np.arange(len(found))
        # ``bincount`` adds up the rows of each word sooner than ``reduceat``.
        place = (place[read].reshape(-1, 1) + np.arange(STATE)).ravel()
        reads = np.stack([np.bincount(place, way.ravel()).reshape(-1, STATE) for way in ways]).astype(ways.dtype)
        size = np.float32(1 / len(h))
        self._change("read", (slice(None), found), reads * size, seen)
        for name, g in gradient.items():
            self._change(name, slice(None), g * size, seen)
        return h

    def _change(self, name: str, rows, gradient: np.ndarray, seen: Weights) -> None:
        """A step against the gradient, shorter where gradients were large."""
        np.clip(gradient, -CLIP, CLIP, out=gradient)
        total = gradient * gradient
        total += seen[name][rows]
        seen[name][rows] = total
        gradient *= RATE
        gradient /= np.sqrt(total, out=total)
        moved = np.subtract(self.p[name][rows], gradient, out=gradient)
        biases = moved[STATE:] if name in ("class", "word") else moved[:0]
        kept = np.clip(biases, LEAST_BIAS, MOST)
        np.clip(moved, -MOST, MOST, out=moved)
        biases[:] = kept
        self.p[name][rows] = moved
