"""A gated recurrent language model with a class-factored softmax, in numpy.

The state after a token predicts the next one in two steps: the token's class, then
the token among its class.  With ``CLASSES`` classes of ``MEMBERS`` tokens, a
prediction costs the sum of these numbers, not their product.  Tokens are in order of
frequency, so a class holds tokens about equally frequent.  One more class stands for
all tokens outside the vocabulary, and whoever asks for a text's probability adds what
each of them takes within that class.

Output biases start as the logarithms of the tokens' shares and all other outputs as
zero, so an untrained model gives every token its share in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CLASSES, MEMBERS = 48, 48
VOCABULARY = CLASSES * MEMBERS
#: The token that stands for all others, also the number of its class.
OTHER, OTHER_CLASS = VOCABULARY, CLASSES
#: Size of the state.
STATE = 16
#: Steps that an error is followed back, and documents that are read side by side.
WINDOW, SIDE_BY_SIDE = 64, 256
#: Steps between outputs where nothing is learned; more steps make larger products.
LONG_WINDOW = 128
RATE = 0.05
#: Added to the sum of squared gradients that divides each step.
CALM = 1.0


class LanguageModel:
    """Weights by name, each an array of 32-bit floats."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights

    @classmethod
    def from_shares(cls, shares: np.ndarray, other: float, seed: int = 11) -> LanguageModel:
        """An untrained model; ``shares``: of each vocabulary token in the corpus."""
        random = np.random.default_rng(seed)
        members = np.full(VOCABULARY, 1e-12)
        members[: len(shares)] = np.maximum(shares, 1e-12)
        members = members.reshape(CLASSES, MEMBERS)
        classes = members.sum(axis=1)
        members = np.log(members / classes[:, None]), np.log(np.append(classes, max(other, 1e-12)))
        weights = {
            "input": random.normal(0, 0.2, (VOCABULARY + 1, 3 * STATE)),
            "state": random.normal(0, 0.7 * STATE**-0.5, (STATE, 3 * STATE)),
            # The last row of the outputs is their bias.
            "class": np.vstack([np.zeros((STATE, CLASSES + 1)), members[1]]),
            "member": np.concatenate([np.zeros((CLASSES, STATE, MEMBERS)), members[0][:, None]], axis=1),
        }
        return cls({name: w.astype(np.float32) for name, w in weights.items()})

    def _states(self, inputs: np.ndarray, active: list[int], state: np.ndarray, kept: list | None = None) -> np.ndarray:
        """States after each step of a window, with a column of ones for the biases.

        ``inputs`` holds the tokens of all steps one after another; step t reads the
        first ``active[t]`` documents.  ``state`` is brought up to date in place.
        ``kept`` gets what is needed to follow errors back.
        """
        fed, recurrent = self.weights["input"].take(inputs, axis=0), self.weights["state"]
        found, start = np.ones((len(inputs), STATE + 1), np.float32), 0
        before = state
        for n in active:
            before, step = before[:n], fed[start : start + n]
            own = before @ recurrent
            # A logistic function of twice the sum, by the faster tangent.
            gates = np.tanh(step[:, : 2 * STATE] + own[:, : 2 * STATE])
            gates += 1
            gates *= 0.5
            reset, keep = gates[:, :STATE], gates[:, STATE:]
            new = reset * own[:, 2 * STATE :]
            new += step[:, 2 * STATE :]
            np.tanh(new, out=new)
            after = before - new
            after *= keep
            after += new
            if kept is not None:
                kept.append((before, own[:, 2 * STATE :], reset, keep, new))
            found[start : start + n, :STATE] = after
            before = after
            start += n
        # Documents that ended on the way keep an older state, which nothing reads.
        state[: len(before)] = before
        return found

    def _outputs(self, states: np.ndarray, targets: np.ndarray, gradients: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Log-probability of each target, and the errors that reach the states."""
        w, learning = self.weights, gradients is not None
        classes = targets // MEMBERS
        found, errors = _log_chances(states, w["class"], classes, learning)
        back = None
        if learning:
            gradients["class"] = states.T @ errors
            gradients["member"] = np.zeros_like(w["member"])
            back = errors @ w["class"].T
        order = np.argsort(classes.astype(np.uint8), kind="stable")
        ends = np.searchsorted(classes[order], np.arange(CLASSES + 1)).tolist()
        seen, members = states.take(order, axis=0), (targets - classes * MEMBERS).take(order)
        within = np.zeros(len(order), np.float32)
        for c, weights in enumerate(w["member"]):
            own = slice(ends[c], ends[c + 1])
            if own.start == own.stop:
                continue
            within[own], errors = _log_chances(seen[own], weights, members[own], learning)
            if learning:
                gradients["member"][c] = seen[own].T @ errors
                back[order[own]] += errors @ weights.T
        found[order] += within
        return found, back

    def _inputs_back(self, kept: list, errors: np.ndarray, inputs: np.ndarray, gradients: dict) -> None:
        """Follow the errors at the states back through a window."""
        recurrent = self.weights["state"].T.copy()
        before, old, reset, keep, new = map(np.concatenate, zip(*kept))
        # What reaches the gates and the new state for each unit of error at a state.
        inner = (1 - keep) * (1 - new * new)
        scaled = inner * reset
        shares = np.stack([2 * scaled * old * (1 - reset), 2 * keep * (before - new) * (1 - keep), scaled], axis=1)
        own, totals = np.empty_like(shares), np.empty_like(keep)
        carried, stop = np.zeros_like(kept[0][0]), len(inputs)
        for n in (len(k[0]) for k in reversed(kept)):
            at = slice(stop - n, stop)
            error = np.add(errors[at, :STATE], carried[:n], out=totals[at])
            np.multiply(shares[at], error[:, None], out=own[at])
            carried[:n] = error * keep[at] + own[at].reshape(n, -1) @ recurrent
            stop -= n
        own = own.reshape(len(inputs), -1)
        gradients["state"] = before.T @ own
        fed = own
        fed[:, 2 * STATE :] = totals * inner
        # The one token that stands for many is summed apart, as a product.
        other = (inputs == OTHER).astype(np.float32)
        order = np.argsort(inputs.astype(np.uint16), kind="stable")[: len(inputs) - np.count_nonzero(other)]
        tokens, starts = np.unique(inputs[order], return_index=True)
        gradients["input"] = np.zeros_like(self.weights["input"])
        if len(order):
            gradients["input"][tokens] = np.add.reduceat(fed.take(order, axis=0), starts)
        gradients["input"][OTHER] = other @ fed

    def log_probabilities(self, documents: list[np.ndarray]) -> np.ndarray:
        """Natural log-probability of each document, given as its tokens.

        The last token must be the one that ends documents; it also starts them.
        """
        totals = np.zeros(len(documents))
        for rows, windows in _side_by_side(documents, LONG_WINDOW):
            state = np.zeros((len(rows), STATE), np.float32)
            for inputs, targets, active in windows:
                found, _ = self._outputs(self._states(inputs, active, state), targets)
                places = np.concatenate([rows[:n] for n in active])
                totals += np.bincount(places, found, len(documents))
        return totals

    def learn(self, documents: list[np.ndarray], squares: dict[str, np.ndarray]) -> None:
        """Go through ``documents`` once; ``squares``: of all gradients so far."""
        for rows, windows in _side_by_side(documents, WINDOW):
            state = np.zeros((len(rows), STATE), np.float32)
            for inputs, targets, active in windows:
                gradients, kept = {}, []
                states = self._states(inputs, active, state, kept)
                _, errors = self._outputs(states, targets, gradients)
                self._inputs_back(kept, errors, inputs, gradients)
                for name, gradient in gradients.items():
                    squares[name] += gradient * gradient
                    self.weights[name] -= RATE * gradient / np.sqrt(squares[name] + CALM)

    def no_squares(self) -> dict[str, np.ndarray]:
        return {name: np.zeros_like(w) for name, w in self.weights.items()}

    def packed(self, squares: dict[str, np.ndarray]) -> np.ndarray:
        """All weights and squares in one array."""
        return np.concatenate([w.ravel() for w in (*self.weights.values(), *squares.values())])

    def unpacked(self, values: np.ndarray) -> tuple[LanguageModel, dict[str, np.ndarray]]:
        """A model of the same shapes, and squares, from what ``packed`` gave."""
        shapes = [(name, w.shape, w.size) for name, w in self.weights.items()]
        parts = np.split(values, np.cumsum([size for _, _, size in shapes] * 2)[:-1])
        arrays = [part.reshape(shape).copy() for part, (_, shape, _) in zip(parts, shapes * 2)]
        names, half = [name for name, _, _ in shapes], len(shapes)
        return LanguageModel(dict(zip(names, arrays[:half]))), dict(zip(names, arrays[half:]))


def _log_chances(states: np.ndarray, weights: np.ndarray, targets: np.ndarray, learning: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probability of each target under a softmax, and the errors of its inputs."""
    scores = states @ weights
    own = np.arange(len(targets)) * scores.shape[1] + targets
    found = scores.ravel()[own]
    # Scores are logarithms of shares plus what was learned, far below overflow.
    chances = np.exp(np.minimum(scores, 80, out=scores), out=scores)
    sums = chances @ np.ones(chances.shape[1], np.float32)
    found -= np.log(sums)
    if not learning:
        return found, None
    chances /= sums[:, None]
    chances.ravel()[own] -= 1
    return found, chances


Window = tuple[np.ndarray, np.ndarray, list[int]]


def _side_by_side(documents: list[np.ndarray], window: int) -> Iterator[tuple[np.ndarray, Iterator[Window]]]:
    """Documents in groups of about equal length, longest first, cut into windows.

    Yields the numbers of a group's documents and its windows: inputs, targets and
    the number of documents active at each step.
    """
    lengths = np.fromiter(map(len, documents), np.int64, len(documents))
    order = np.argsort(-lengths, kind="stable")
    for start in range(0, len(order), SIDE_BY_SIDE):
        rows = order[start : start + SIDE_BY_SIDE]
        yield rows, _windows([documents[i] for i in rows], lengths[rows], window)


def _windows(documents: list[np.ndarray], lengths: np.ndarray, window: int) -> Iterator[Window]:
    for start in range(0, int(lengths[0]), window):
        steps = np.arange(start, min(start + window, int(lengths[0])))
        active = np.searchsorted(-lengths, -steps, side="left")
        tokens = np.zeros((int(active[0]), len(steps) + 1), np.int32)
        for row, document in zip(tokens, documents):
            part = document[start : start + window]
            row[1 : len(part) + 1] = part
            row[0] = document[start - 1]  # the end of the document at its start
        read = np.arange(len(tokens)) < active[:, None]
        yield tokens[:, :-1].T[read], tokens[:, 1:].T[read], active.tolist()
