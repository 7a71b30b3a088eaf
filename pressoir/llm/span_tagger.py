"""A character-level bidirectional LSTM with a CRF on top, in numpy, that tags spans in text.

Texts are looked at through windows of ``WINDOW`` characters that start every ``STEP``.  Every character
takes its scores from the one window in whose middle it lies.  All windows in a row are then decoded
as one sequence, so spans may be longer than a window and don't change their kind at its edge.
"""

from __future__ import annotations

import numpy as np

from pressoir.llm.training import descend, sigmoid

WINDOW, STEP = 64, 32
MARGIN = (WINDOW - STEP) // 2
#: Characters as the model sees them: outside, line feed, lower case (and all beyond ASCII), upper
#: case, digit, control; then one class for each mark.
CLASSES = np.full(128, 5)
CLASSES[97:123], CLASSES[65:91], CLASSES[48:58], CLASSES[10] = 2, 3, 4, 1
_MARKS = " !\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
CLASSES[[ord(c) for c in _MARKS]] = 6 + np.arange(len(_MARKS))
N_CLASSES = 6 + len(_MARKS)


def classify(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return np.where(codes < 128, CLASSES[np.minimum(codes, 127)], 2)


def windows(values: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """The windows around the given cells of ``STEP`` characters; 0 outside the text."""
    padded = np.concatenate([np.zeros(MARGIN, values.dtype), values, np.zeros(WINDOW, values.dtype)])
    return padded[cells[:, None] * STEP + np.arange(WINDOW)]


class Tagger:
    """Tags 2k + 1 and 2k + 2 begin and continue a span of kind k; tag 0 is outside."""

    def __init__(self, kinds: int, hidden: int = 16):
        self.kinds, self.hidden, self.tags = kinds, hidden, 2 * kinds + 1
        h, t = hidden, self.tags
        self._shapes = [(2, N_CLASSES, 4 * h), (2, h, 4 * h), (2 * h, t), (t,), (t, t)]
        draw = np.random.default_rng(7)
        self.weights = np.concatenate([draw.normal(0, s, np.prod(shape)) for s, shape in
                                       zip((0.3, 0.2, 0.2, 0, 0), self._shapes)]).astype(np.float32)
        # A span can't be continued that hasn't begun.
        tag = np.arange(t)
        goes_on = (tag > 0) & (tag % 2 == 0)
        self._barred = goes_on & ~((tag[:, None] == tag) | (tag[:, None] == tag - 1))

    def _unpack(self, weights: np.ndarray) -> list[np.ndarray]:
        ends = np.cumsum([np.prod(s) for s in self._shapes])
        return [part.reshape(shape) for part, shape in zip(np.split(weights, ends[:-1]), self._shapes)]

    def _forward(self, weights, x):
        by_class, by_state, out, bias, moves = self._unpack(weights)
        both, h = np.stack([x, x[:, ::-1]]), self.hidden
        state = cell = np.zeros((2, len(x), h), np.float32)
        steps, states = [], np.empty((2, *x.shape, h), np.float32)
        for t in range(x.shape[1]):
            z = np.stack([by_class[d, both[d, :, t]] for d in (0, 1)]) + state @ by_state
            gates, new = sigmoid(z[..., :3 * h]), np.tanh(z[..., 3 * h:])
            before, cell = cell, gates[..., h:2 * h] * cell + gates[..., :h] * new
            squashed = np.tanh(cell)
            steps.append((state, before, gates, new, squashed))
            state = states[:, :, t] = gates[..., 2 * h:] * squashed
        features = np.concatenate([states[0], states[1, :, ::-1]], 2)
        return both, steps, features, features @ out + bias, np.where(self._barred, -1e4, moves)

    def _gradient(self, weights, x, y):
        by_class, by_state, out, _, _ = self._unpack(weights)
        both, steps, features, scores, moves = self._forward(weights, x)
        n, length, h = len(x), x.shape[1], self.hidden
        # CRF: expected minus observed tags and moves.
        emit, move = np.exp(scores - scores.max(2, keepdims=True)), np.exp(moves)
        ahead, back = emit.copy(), np.ones_like(emit)
        ahead[:, 0] /= ahead[:, 0].sum(1, keepdims=True)
        for t in range(1, length):
            ahead[:, t] *= ahead[:, t - 1] @ move
            ahead[:, t] /= ahead[:, t].sum(1, keepdims=True)
        by_move = np.zeros_like(move)
        for t in range(length - 1, 0, -1):
            later = emit[:, t] * back[:, t]
            back[:, t - 1] = later @ move.T
            total = (ahead[:, t - 1] * back[:, t - 1]).sum(1, keepdims=True)
            by_move += (ahead[:, t - 1] / total).T @ later * move
            back[:, t - 1] /= back[:, t - 1].sum(1, keepdims=True)
        slope = ahead * back
        slope /= slope.sum(2, keepdims=True)
        slope[np.arange(n)[:, None], np.arange(length), y] -= 1
        np.add.at(by_move, (y[:, :-1], y[:, 1:]), -1)
        # LSTM, backwards in each direction.
        by_feature = slope @ out.T
        into = np.stack([by_feature[..., :h], by_feature[:, ::-1, h:]])
        d_class, d_state = np.zeros_like(by_class), np.zeros_like(by_state)
        d_h = d_c = np.zeros((2, n, h), np.float32)
        for t in range(length - 1, -1, -1):
            state, before, gates, new, squashed = steps[t]
            i, f, o = gates[..., :h], gates[..., h:2 * h], gates[..., 2 * h:]
            d_h = d_h + into[:, :, t]
            d_c = d_c + d_h * o * (1 - squashed ** 2)
            d_z = np.concatenate([d_c * new * i * (1 - i), d_c * before * f * (1 - f),
                                  d_h * squashed * o * (1 - o), d_c * i * (1 - new ** 2)], 2)
            for d in (0, 1):
                d_class[d] += np.eye(N_CLASSES, dtype=np.float32)[both[d, :, t]].T @ d_z[d]
            d_state += state.transpose(0, 2, 1) @ d_z
            d_h, d_c = d_z @ by_state.transpose(0, 2, 1), d_c * f
        d_out = features.reshape(-1, 2 * h).T @ slope.reshape(-1, self.tags)
        return np.concatenate([g.ravel() for g in (d_class, d_state, d_out, slope.sum((0, 1)), by_move)]) / n

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 500, batch: int = 96) -> None:
        """Learn from windows of classes ``x`` and their tags ``y``."""
        draw = np.random.default_rng(11)

        def gradient(weights):
            rows = draw.integers(0, len(x), batch)
            g = self._gradient(weights, x[rows], y[rows])
            return g * min(1, 5 / (np.linalg.norm(g) + 1e-9))

        self.weights = descend(self.weights, gradient, steps, 0.01).astype(np.float32)

    @staticmethod
    def _ways(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
        """Score of the best way through each cell, by the tag before it and the tag at its end."""
        by_tag = np.ascontiguousarray(scores.transpose(1, 2, 0))  # cells last, as numpy is quickest along them
        ways = moves[:, :, None] + by_tag[0]
        for row in by_tag[1:]:
            ways = np.stack([(ways + to[:, None]).max(1) for to in moves.T], 1) + row
        return ways.transpose(2, 0, 1)

    def decode(self, scores: np.ndarray, follows: np.ndarray) -> np.ndarray:
        """The most likely tags of all cells, given the ``scores`` of their characters and which cells
        continue the one before.  The best ways through each cell, for every pair of tags before and at
        its end, are found for all cells at once; only these are then followed from cell to cell."""
        moves = np.where(self._barred, -1e4, self._unpack(self.weights)[4])
        n, length, tags = scores.shape
        ways = np.concatenate([self._ways(scores[i:i + 1024], moves) for i in range(0, n, 1024)])
        came, best, closing = np.zeros((n, tags), np.int64), None, np.zeros(n, np.int64)
        for c in range(n):
            if follows[c]:
                paths = best[:, None] + ways[c]
                came[c], best = paths.argmax(0), paths.max(0)
            else:
                best = ways[c, 0]
            best = best - best.max()
            closing[c] = best.argmax()
        for c in range(n - 1, 0, -1):
            if follows[c]:
                closing[c - 1] = came[c, closing[c]]
        entry = np.where(follows, np.append(0, closing[:-1]), 0)
        best, back = moves[entry] + scores[:, 0], []
        for t in range(1, length):
            paths = best[:, :, None] + moves
            back.append(paths.argmax(1))
            best = paths.max(1) + scores[:, t]
        found = [closing]
        for step in reversed(back):
            found.append(step[np.arange(n), found[-1]])
        return np.stack(found[::-1], 1)

    def spans(self, classes: list[np.ndarray], cells: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
        """Spans (kind, start, end) of several texts, looking at the given cells of each."""
        parts = [windows(c, at) for c, at in zip(classes, cells)]
        x = np.concatenate(parts)
        scores = np.concatenate([self._forward(self.weights, x[i:i + 1024])[3][:, MARGIN:MARGIN + STEP]
                                 for i in range(0, len(x), 1024)])
        tags = self.decode(scores, np.concatenate([np.diff(at, prepend=-2) == 1 for at in cells]))
        found, used = [], 0
        for c, at in zip(classes, cells):
            whole = np.zeros((len(c) // STEP + 2) * STEP, np.int64)
            whole[at[:, None] * STEP + np.arange(STEP)] = tags[used:used + len(at)]
            used += len(at)
            kind = np.where(whole[:len(c)] > 0, (whole[:len(c)] - 1) // 2, -1)
            starts = np.flatnonzero((kind >= 0) & ((whole[:len(c)] % 2 == 1) | (np.append(-1, kind[:-1]) != kind)))
            edges = np.append(np.flatnonzero(np.append(-1, kind[:-1]) != kind), len(c))
            ends = np.minimum(np.append(starts[1:], len(c)), edges[np.searchsorted(edges, starts, "right")]) if len(starts) else starts
            found.append([(int(kind[s]), int(s), int(e)) for s, e in zip(starts, ends)])
        return found
