"""Small NumPy model kernels fitted inside one Spark group.

Spark groups the training rows (one room, or one room and bootstrap
replicate, per group) and calls these kernels from `applyInPandas`; the
kernels never see more than one group. Models are dictionaries of NumPy
arrays, serialized with `to_bytes` so that a model table can be written as
Parquet and read back for scoring.

Randomness comes from `rng(seed, *keys)`, so a fit depends only on its group's
rows and keys, never on partitioning or row order.
"""

from __future__ import annotations

import hashlib
import io

import numpy as np


def rng(seed: int, *keys) -> np.random.Generator:
    """A generator seeded from the seed and the group's keys."""
    h = hashlib.md5(("|".join(str(k) for k in (seed, *keys))).encode("utf-8")).hexdigest()
    return np.random.default_rng(int(h[:16], 16))


def to_bytes(model: dict) -> bytes:
    buf = io.BytesIO()
    np.savez_compressed(buf, **{k: np.asarray(v) for k, v in model.items()})
    return buf.getvalue()


def from_bytes(blob: bytes) -> dict:
    with np.load(io.BytesIO(blob), allow_pickle=False) as z:
        return {k: z[k] for k in z.files}


# ---------------------------------------------------------------- linear models

def ridge_fit(z: np.ndarray, y: np.ndarray, w: np.ndarray, alpha: float) -> tuple[float, np.ndarray]:
    """Minimize sum w (y - b - z.beta)^2 + alpha |beta|^2, intercept unpenalized."""
    sw = w.sum()
    zbar = (w[:, None] * z).sum(axis=0) / sw
    ybar = float((w * y).sum() / sw)
    zc = z - zbar
    a = zc.T @ (w[:, None] * zc) + alpha * np.eye(z.shape[1])
    beta = np.linalg.solve(a, zc.T @ (w * (y - ybar)))
    return ybar - float(zbar @ beta), beta


def softmax_fit(z: np.ndarray, y: np.ndarray, w: np.ndarray, k: int, l2: float = 1.0,
                max_iter: int = 100, tol: float = 1e-10) -> tuple[np.ndarray, np.ndarray]:
    """Multinomial logistic regression by Newton's method.

    Minimizes sum w * cross-entropy + l2/2 |W|^2 over coefficients W (d x k)
    and unpenalized intercepts c (k). Intercepts are centred to sum to zero,
    which fixes the one free direction of the softmax without changing any
    probability.
    """
    n, d = z.shape
    x = np.hstack([z, np.ones((n, 1))])
    p_dim = (d + 1) * k
    theta = np.zeros((d + 1, k))
    onehot = np.eye(k)[y]
    pen = np.full(d + 1, l2)
    pen[-1] = 1e-9  # keeps the Hessian invertible along the intercept direction

    def loss(t):
        s = x @ t
        s -= s.max(axis=1, keepdims=True)
        lse = np.log(np.exp(s).sum(axis=1))
        return float((w * (lse - (s * onehot).sum(axis=1))).sum() + 0.5 * (pen[:, None] * t * t).sum())

    cur = loss(theta)
    for _ in range(max_iter):
        s = x @ theta
        s -= s.max(axis=1, keepdims=True)
        p = np.exp(s)
        p /= p.sum(axis=1, keepdims=True)
        grad = x.T @ (w[:, None] * (p - onehot)) + pen[:, None] * theta
        h = np.zeros((p_dim, p_dim))
        for a in range(k):
            for b in range(a, k):
                coef = w * p[:, a] * ((1.0 if a == b else 0.0) - p[:, b])
                blk = x.T @ (coef[:, None] * x)
                h[a * (d + 1):(a + 1) * (d + 1), b * (d + 1):(b + 1) * (d + 1)] = blk
                h[b * (d + 1):(b + 1) * (d + 1), a * (d + 1):(a + 1) * (d + 1)] = blk.T
        h += np.diag(np.tile(pen, k))
        g = grad.T.reshape(-1)
        step = np.linalg.solve(h, g).reshape(k, d + 1).T
        t = 1.0
        while True:
            cand = theta - t * step
            new = loss(cand)
            if new <= cur or t < 1e-8:
                break
            t *= 0.5
        theta = cand
        done = cur - new <= tol * max(1.0, abs(cur))
        cur = new
        if done:
            break
    coef = theta[:-1]
    icpt = theta[-1] - theta[-1].mean()
    return coef, icpt


def softmax_predict(z: np.ndarray, coef: np.ndarray, icpt: np.ndarray) -> np.ndarray:
    s = z @ coef + icpt
    s -= s.max(axis=1, keepdims=True)
    p = np.exp(s)
    return p / p.sum(axis=1, keepdims=True)


# ---------------------------------------------------------------- histogram trees

MAX_BINS = 32


def bin_edges(x: np.ndarray, max_bins: int = MAX_BINS) -> list[np.ndarray]:
    """Per feature, the split points between distinct quantile values of the training rows."""
    edges = []
    for j in range(x.shape[1]):
        u = np.unique(x[:, j])
        if len(u) > max_bins:
            u = np.unique(np.quantile(x[:, j], np.linspace(0, 1, max_bins + 1)))
        edges.append((u[:-1] + u[1:]) / 2.0)
    return edges


def apply_bins(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    out = np.empty(x.shape, dtype=np.int16)
    for j, e in enumerate(edges):
        out[:, j] = np.searchsorted(e, x[:, j], side="right")
    return out


def _pack_edges(edges: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lens = np.array([len(e) for e in edges], dtype=np.int64)
    flat = np.concatenate(edges) if len(edges) and lens.sum() else np.zeros(0)
    return flat, lens


def unpack_edges(flat: np.ndarray, lens: np.ndarray) -> list[np.ndarray]:
    out, i = [], 0
    for n in lens:
        out.append(flat[i:i + n])
        i += n
    return out


def _take(values: np.ndarray, at: np.ndarray, axis: int = 0) -> np.ndarray:
    """values[at] for places known to exist: unchecked, they are fetched several times faster."""
    return values.take(at, axis=axis, mode="clip")


#: Binned values counted at once, so that they stay in the processor's cache.
CHUNK = 16_384


def _histograms(bins, slot: np.ndarray, n_slots: int, nb: int, n_features: int, stats: list) -> list[np.ndarray]:
    """Sums of each of `stats` (None counts rows) by bin, feature and slot; `bins(a, b)` gives the rows' bins in features a to b."""
    step = max(1, min(n_features, CHUNK // max(len(slot), 1)))
    tiled = [None if s is None else np.tile(s, step) for s in stats]
    out = [np.empty((nb, n_features, n_slots)) for _ in stats]
    for a in range(0, n_features, step):
        e = min(a + step, n_features)
        size = (e - a) * n_slots
        key = bins(a, e) * size
        key += slot + np.arange(e - a)[:, None] * n_slots
        key = key.ravel()
        for h, s in zip(out, tiled):
            h[:, a:e] = np.bincount(key, None if s is None else s[:len(key)], minlength=nb * size).reshape(nb, e - a, n_slots)
    return out


def _best_splits(hists: list[np.ndarray], cn: np.ndarray, wn: np.ndarray, sn: np.ndarray, min_leaf: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gain, feature and bin of each slot's best split, from its histograms and totals of rows, weights and weighted targets.

    Of equal gains, the first feature's lowest bin wins. The histograms are overwritten.
    """
    for h in hists:
        if h[0].size < 512:
            np.cumsum(h, axis=0, out=h)
            continue
        for below, own in zip(h, h[1:]):
            own += below
    count, weight, *sums = hists
    bad = (count < min_leaf) | (count > cn - min_leaf)
    rest = wn - weight
    bad |= rest <= 0
    gain = right = None
    for j, s in enumerate(sums):
        other = sn[:, j] - s
        other *= other
        s *= s
        gain, right = (s, other) if gain is None else (np.add(gain, s, out=gain), np.add(right, other, out=right))
    with np.errstate(divide="ignore", invalid="ignore"):
        gain /= weight
        right /= rest
        gain += right
        gain -= (sn ** 2).sum(axis=1) / np.where(wn > 0, wn, 1.0)
    np.copyto(gain, -np.inf, where=bad)
    top = gain.max(axis=0)
    feature, slots = top.argmax(axis=0), np.arange(top.shape[1])
    return top[feature, slots], feature, gain[:, feature, slots].argmax(axis=0)


#: Sums of (feature, node, bin) compared at once, for the same reason.
CELLS = 65_536


def _search(bins, slot: np.ndarray, totals: tuple, nb: int, n_features: int, stats: list, min_leaf: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gain, feature and bin of each slot's best split, searched through in blocks of features."""
    n_slots = len(totals[0])
    step, best = max(1, min(n_features, CELLS // (n_slots * nb))), None
    for a in range(0, n_features, step):
        hists = _histograms(lambda i, j: bins(a + i, a + j), slot, n_slots, nb, min(step, n_features - a), stats)
        gain, feature, threshold = _best_splits(hists, *totals, min_leaf)
        if best is None:
            best = gain, feature, threshold
            continue
        more = gain > best[0]
        best = tuple(np.where(more, new, old) for new, old in zip((gain, feature + a, threshold), best))
    return best


def grow_trees(bt: np.ndarray, nb: int, target: np.ndarray, w: np.ndarray, root: np.ndarray, n_trees: int, max_depth: int,
               min_leaf: int, columns: np.ndarray, draw=None) -> dict:
    """Grow independent trees together, level by level, each on the rows that `root` gives it.

    `bt` has the rows' bins by feature, as whole numbers of 64 bits. A node considers `columns`, or what `draw` gives for the
    trees of some nodes. Each tree is the one that it would be if grown alone. The nodes 0 to `n_trees` - 1 are the roots,
    `tree` names each node's tree, and a tree's nodes keep their order.
    """
    n, m = bt.shape[1], target.shape[1]
    rows = np.flatnonzero(w > 0)
    weight = _take(w, rows).astype(float)
    sums = [weight * _take(target[:, j], rows) for j in range(m)]
    slot, na, first, tree = _take(root, rows), n_trees, 0, np.arange(n_trees)
    levels = []
    for depth in range(max_depth + 1):
        cn, wn = np.bincount(slot, minlength=na), np.bincount(slot, weight, minlength=na)
        sn = np.stack([np.bincount(slot, s, minlength=na) for s in sums], axis=1)
        some = np.where(wn > 0, wn, 1.0)
        level = {"feature": np.full(na, -1), "threshold": np.full(na, -1), "left": np.full(na, -1), "right": np.full(na, -1),
                 "value": sn / some[:, None], "gain": np.zeros(na), "tree": tree}
        levels.append(level)
        if depth == max_depth or len(rows) == 0 or len(columns) == 0:
            break
        if draw:
            filled = np.flatnonzero(cn)
            drawn = draw(tree[filled])
            allowed = np.zeros((na, drawn.shape[1]), dtype=np.int64)
            allowed[filled] = drawn
        open_ = np.flatnonzero(cn >= 2 * min_leaf)
        if len(open_) == 0:
            break
        place = np.full(na, -1)
        place[open_] = np.arange(len(open_))
        s = _take(place, slot)
        own = np.flatnonzero(s >= 0)
        r, s = _take(rows, own), _take(s, own)
        if draw:
            chosen = allowed[open_].T
            bins = lambda a, e: _take(bt.ravel(), _take(chosen[a:e], s, 1) * n + r)
        elif len(r) == n:
            bins = lambda a, e: bt[columns[a:e]]
        else:
            bins = lambda a, e: _take(bt[columns[a:e]], r, 1)
        gain, feature, threshold = _search(bins, s, (cn[open_], wn[open_], sn[open_]), nb, allowed.shape[1] if draw else len(columns),
                                           [None, *(_take(x, own) for x in (weight, *sums))], min_leaf)
        good = gain > 1e-12
        split = open_[good]
        if len(split) == 0:
            break
        f = feature[good]
        level["feature"][split] = allowed[split, f] if draw else columns[f]
        level["threshold"][split], level["gain"][split] = threshold[good], gain[good]
        child = np.full(na, -1)
        child[split] = 2 * np.arange(len(split))
        level["left"][split] = first + na + child[split]
        level["right"][split] = level["left"][split] + 1
        stays = np.flatnonzero(_take(child, slot) >= 0)
        if len(stays) < len(slot):
            rows, slot, weight, *sums = (_take(x, stays) for x in (rows, slot, weight, *sums))
        goes_right = _take(bt.ravel(), _take(level["feature"] * n, slot) + rows) > _take(level["threshold"], slot)
        slot = _take(child, slot) + goes_right
        first, na, tree = first + na, 2 * len(split), np.repeat(tree[split], 2)
    return {k: np.concatenate([x[k] for x in levels]) for k in levels[0]}


def grow_tree(b: np.ndarray, nbins: np.ndarray, target: np.ndarray, w: np.ndarray, max_depth: int,
              min_leaf: int, gen: np.random.Generator | None = None, max_features: int | None = None,
              columns: np.ndarray | None = None, by_feature: np.ndarray | None = None) -> dict:
    """Grow one tree level by level on binned features.

    `target` is (n, m): m outputs, one-hot classes for a classifier (the
    split criterion is then Gini) or one column for a regressor (variance).
    Rows with zero weight do not count. Splits leave at least `min_leaf`
    counted rows on each side. Each node considers `max_features` features
    drawn from `columns` (all features by default); histograms are built only
    for the features a node considers. `by_feature` is `b.T` as whole numbers of 64
    bits, for callers that grow many trees on the same rows. Returns
    arrays feature, threshold (bin), left, right, value (node mean of the
    target) and gain (what the node's split takes off the impurity).
    """
    n, d = b.shape
    bt = np.ascontiguousarray(b.T, dtype=np.int64) if by_feature is None else by_feature
    cols = np.arange(d) if columns is None else np.asarray(columns)
    drawn = gen is not None and max_features is not None and max_features < len(cols)
    draw = (lambda trees: np.array([gen.choice(cols, max_features, replace=False) for _ in trees])) if drawn else None
    nb = int(max(nbins.max(), 1)) if d else 1
    tree = grow_trees(bt, nb, target, w, np.zeros(n, dtype=np.int64), 1, max_depth, min_leaf, cols, draw)
    tree.pop("tree")
    return tree


def tree_leaves(tree: dict, b: np.ndarray, root: np.ndarray | None = None) -> np.ndarray:
    """The leaf that each row reaches. A node's right child follows its left one, and a leaf leads to itself.

    For several trees in one, `root` has each row's first node, or a column of first nodes for all rows, and `b` the bins by feature.
    """
    inner = tree["feature"] >= 0
    feature = np.where(inner, tree["feature"], 0).astype(np.int64)
    threshold = np.where(inner, tree["threshold"], np.iinfo(np.int16).max).astype(b.dtype)
    left = np.where(inner, tree["left"], np.arange(len(inner))).astype(np.int64)
    flat = b.ravel()
    if root is None:
        row, node = np.arange(b.shape[0]) * b.shape[1], np.zeros(b.shape[0], dtype=np.int64)
    else:
        row, feature = np.arange(b.shape[1]), feature * b.shape[1]
        node = root + np.zeros_like(row)
    while _take(inner, node).any():
        node = _take(left, node) + (_take(flat, row + _take(feature, node)) > _take(threshold, node))
    return node


def distinct_columns(b: np.ndarray) -> np.ndarray:
    """The columns that can split rows, without those that split them just like an earlier one."""
    _, first = np.unique(b, axis=1, return_index=True)
    first.sort()
    return first[np.ptp(b[:, first], axis=0) > 0] if len(b) else first


def _stack_trees(trees: list[dict]) -> dict:
    """Many trees as flat arrays with per-tree offsets, for one model file."""
    sizes = np.array([len(t["feature"]) for t in trees], dtype=np.int64)
    return {"t_sizes": sizes, **{f"t_{k}": _narrow(np.concatenate([t[k] for t in trees])) for k in trees[0]}}


def _narrow(values: np.ndarray) -> np.ndarray:
    """Whole numbers in 16 or 32 bits, if they fit, since a model is copied to every week it scores."""
    if values.dtype.kind != "i":
        return values
    size = np.abs(values).max(initial=0)
    return values.astype(np.int16 if size < 1 << 15 else np.int32 if size < 1 << 31 else np.int64)


def unstack_trees(model: dict) -> list[dict]:
    out, i = [], 0
    for s in model["t_sizes"]:
        out.append({k: model["t_" + k][i:i + s] for k in ("feature", "threshold", "left", "right", "value")})
        i += s
    return out


def _drawn_weights(gen: np.random.Generator, w: np.ndarray, classes: np.ndarray | None, k: int) -> np.ndarray:
    """Weights of a bootstrap draw: how often each row was drawn times its weight, with equal shares for `classes` if given."""
    n = len(w)
    counts = np.bincount(gen.integers(0, n, n), minlength=n).astype(float)
    tw = w * counts
    if classes is None:
        return tw
    per = np.bincount(classes, counts, minlength=k)
    scale = np.where(per > 0, n / (np.count_nonzero(per) * np.where(per > 0, per, 1)), 0.0)
    return tw * scale[classes]


class _Together:
    """Binned training rows of several models side by side, so that their trees grow together.

    Each model has its own rows, bins and features; `columns` names the features that its trees may use, by default those that
    differ. Missing features of a model are in one bin throughout, where nothing splits.
    """

    def __init__(self, xs: list[np.ndarray], all_columns: bool = False):
        self.edges = [bin_edges(x) for x in xs]
        binned = [apply_bins(x, e) for x, e in zip(xs, self.edges)]
        self.columns = [np.arange(b.shape[1]) if all_columns else distinct_columns(b) for b in binned]
        self.sizes = np.array([len(x) for x in xs])
        self.model = np.repeat(np.arange(len(xs)), self.sizes)
        self.bins = np.zeros((max(len(c) for c in self.columns) + 1, len(self.model)), dtype=np.int64)
        for b, c, end in zip(binned, self.columns, self.sizes.cumsum()):
            self.bins[:len(c), end - len(b):end] = b[:, c].T
        self.nb = int(self.bins.max(initial=0)) + 1
        self.grown = []

    def keep(self, grown: dict, model: np.ndarray, number: np.ndarray) -> None:
        """Keep grown trees: tree i is the one numbered `number[i]` of model `model[i]`; those of model -1 are dropped."""
        self.grown.append({**grown, "model": model[grown["tree"]], "number": number[grown["tree"]]})

    def models(self, outputs: list[int]) -> list[dict]:
        """Each model's edges and trees in the order of their numbers, as `_stack_trees` gives them."""
        first = np.cumsum([0, *(len(g["feature"]) for g in self.grown)])
        nodes = {k: np.concatenate([g[k] for g in self.grown]) for k in self.grown[0]}
        for side in ("left", "right"):
            nodes[side] = np.where(nodes[side] >= 0, nodes[side] + np.repeat(first[:-1], np.diff(first)), -1)
        order = np.lexsort((nodes["number"], nodes["model"]))
        nodes = {k: v[order] for k, v in nodes.items()}
        starts = np.flatnonzero(np.diff(nodes["number"], prepend=-1) | np.diff(nodes["model"], prepend=-2))
        sizes = np.diff(starts, append=len(order))
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order)) - np.repeat(starts, sizes)
        for side in ("left", "right"):
            nodes[side] = np.where(nodes[side] >= 0, place[nodes[side]], -1)
        out = []
        for i, (edges, columns) in enumerate(zip(self.edges, self.columns)):
            a, e = np.searchsorted(nodes["model"], [i, i + 1])
            own = {k: nodes[k][a:e] for k in ("feature", "threshold", "left", "right", "value", "gain")}
            own["feature"] = np.where(own["feature"] >= 0, np.append(columns, -1)[own["feature"]], -1)
            own["value"] = own["value"][:, :outputs[i]]
            flat, lens = _pack_edges(edges)
            out.append({"edges": flat, "edge_lens": lens, "t_sizes": sizes[nodes["model"][starts] == i], **{f"t_{k}": _narrow(v) for k, v in own.items()}})
        return out


#: Rows of trees that grow together.
ROWS_TOGETHER = 4_096


def forest_fits(xs: list[np.ndarray], targets: list[np.ndarray], ws: list[np.ndarray], n_trees: int, max_depth: int, min_leaf: int,
                gens: list[np.random.Generator], max_features: list[int] | None = None, balance_classes: bool = False) -> list[dict]:
    """Several forests of bagged trees, each the same as if fitted alone.

    Each tree sees a bootstrap draw of its forest's rows (as counts times weight). Where nodes draw their features, one tree of
    each forest grows at a time, since its forest's random numbers come in that order.
    """
    t = _Together(xs, all_columns=max_features is not None)
    k, n = max(y.shape[1] for y in targets), len(t.model)
    classes = [y.argmax(axis=1) if balance_classes else None for y in targets]
    at_once = 1 if max_features else max(1, min(n_trees, ROWS_TOGETHER // n))
    target = np.tile(np.vstack([np.pad(y, ((0, 0), (0, k - y.shape[1]))) for y in targets]), (at_once, 1))
    bins = np.tile(t.bins, at_once)
    root = np.concatenate([t.model + i * len(xs) for i in range(at_once)])
    draw = None
    if max_features:
        # a forest that draws fewer features than others fills up with one that never splits
        most, none = max(max_features), len(bins) - 1

        def draw(trees):
            out = np.full((len(trees), most), none)
            for i, tree in enumerate(trees):
                own, mf = t.columns[tree], max_features[tree]
                out[i, :min(mf, len(own))] = gens[tree].choice(own, mf, replace=False) if mf < len(own) else own
            return out
    for a in range(0, n_trees, at_once):
        some = min(at_once, n_trees - a)
        w = np.concatenate([_drawn_weights(gens[i], ws[i], classes[i], k) for _ in range(some) for i in range(len(xs))])
        trees = some * len(xs)
        grown = grow_trees(bins[:, :some * n] if some < at_once else bins, t.nb, target[:some * n], w, root[:some * n], trees, max_depth,
                           min_leaf, np.arange(len(bins) - 1), draw)
        t.keep(grown, np.tile(np.arange(len(xs)), some), a + np.repeat(np.arange(some), len(xs)))
    return t.models([y.shape[1] for y in targets])


def forest_fit(x: np.ndarray, target: np.ndarray, w: np.ndarray, n_trees: int, max_depth: int, min_leaf: int,
               gen: np.random.Generator, max_features: int | None = None,
               balance_classes: bool = False) -> dict:
    """Bagged trees: each tree sees a bootstrap draw of the rows (as counts times weight)."""
    # a choice among all features never falls on one that repeats an earlier one
    some = None if max_features is None or max_features >= x.shape[1] else [max_features]
    return forest_fits([x], [target], [w], n_trees, max_depth, min_leaf, [gen], some, balance_classes)[0]


def _leaves_by_tree(model: dict, b: np.ndarray, stage: int = 1, trees: int | None = None):
    """The leaf that each row reaches in each tree, for some trees at a time: a multiple of `stage`, few enough for the processor's cache."""
    sizes = model["t_sizes"][:trees]
    root = np.cumsum(sizes) - sizes
    nodes = {k: model[f"t_{k}"][:sizes.sum()].astype(np.int64) for k in ("feature", "threshold", "left")}
    nodes["left"] += np.repeat(root, sizes) * (nodes["left"] >= 0)
    bt, step = np.ascontiguousarray(b.T), stage * max(1, CHUNK // max(len(b) * stage, 1))
    for a in range(0, len(sizes), step):
        first, end = root[a], root[a:a + step][-1] + sizes[a:a + step][-1]
        own = {k: v[first:end] for k, v in nodes.items()}
        own["left"] = own["left"] - first
        yield first + tree_leaves(own, bt, (root[a:a + step] - first)[:, None])


def forest_predict(model: dict, x: np.ndarray) -> np.ndarray:
    b = apply_bins(x, unpack_edges(model["edges"], model["edge_lens"]))
    acc = np.zeros((x.shape[0], model["t_value"].shape[1]))
    for leaves in _leaves_by_tree(model, b):
        acc = np.concatenate([acc[None], model["t_value"][leaves]]).sum(axis=0)
    return acc / len(model["t_sizes"])


def _reachable(tree: dict, d: int, nb: int) -> tuple[np.ndarray, np.ndarray]:
    """For each feature and bin the set of leaves that a row with this bin can still reach, as bits, and the leaves' values.

    What all features of a row have in common is the one leaf that it reaches.
    """
    inner = np.flatnonzero(tree["feature"] >= 0)
    leaves = np.flatnonzero(tree["feature"] < 0)
    below = [0] * len(tree["feature"])
    for bit, leaf in enumerate(leaves):
        below[leaf] = 1 << bit
    masks = np.full((d, nb), (1 << len(leaves)) - 1, dtype=np.uint64)
    every = (1 << len(leaves)) - 1
    for i in inner[::-1]:
        left, right = below[tree["left"][i]], below[tree["right"][i]]
        below[i] = left | right
        cut = int(tree["threshold"][i]) + 1
        masks[tree["feature"][i], :cut] &= np.uint64(every & ~right)
        masks[tree["feature"][i], cut:] &= np.uint64(every & ~left)
    return masks, tree["value"][leaves]


def forest_predict_replaced(model: dict, x: np.ndarray, donors: np.ndarray) -> np.ndarray:
    """What `forest_predict` gives for each feature and repeat if that feature alone is taken from `donors` (rows, repeats, features).

    Returns (features, repeats, rows, outputs). Trees of up to 64 leaves are followed once for all features together.
    """
    (n, repeats, d), edges, trees = donors.shape, unpack_edges(model["edges"], model["edge_lens"]), unstack_trees(model)
    b = apply_bins(x, edges)
    other = apply_bins(donors.reshape(n * repeats, d), edges).reshape(n, repeats, d).transpose(2, 1, 0)
    acc = np.zeros((trees[0]["value"].shape[1], d, repeats, n))
    nb = max((len(e) for e in edges), default=0) + 1
    for t in trees:
        if (t["feature"] < 0).sum() > 64:
            for j in range(d):
                for r in range(repeats):
                    own = b.copy()
                    own[:, j] = other[j, r]
                    acc[:, j, r] += t["value"][tree_leaves(t, own)].T
            continue
        masks, values = _reachable(t, d, nb)
        own = [_take(masks[j], b[:, j]) for j in range(d)]
        # the leaves left by all features but one: those before it and those after it
        before, after = [np.full(n, np.iinfo(np.uint64).max)], [np.full(n, np.iinfo(np.uint64).max)]
        for j in range(d - 1):
            before.append(before[-1] & own[j])
            after.append(after[-1] & own[d - 1 - j])
        for j in range(d):
            leaf = np.bitwise_count((_take(masks[j], other[j]) & (before[j] & after[d - 1 - j])) - np.uint64(1)).astype(np.int64)
            for k in range(len(acc)):
                acc[k, j] += _take(values[:, k], leaf)
    return acc.transpose(1, 2, 3, 0) / len(trees)


def _leaf_values(tree: dict, leaves: np.ndarray, num: np.ndarray, den: np.ndarray) -> None:
    """Replace leaf values by sum(num) / sum(den) over the rows in each leaf."""
    size = len(tree["feature"])
    s_num = np.bincount(leaves, num, minlength=size)
    s_den = np.bincount(leaves, den, minlength=size)
    tree["value"] = np.where(s_den > 1e-12, s_num / np.where(s_den > 1e-12, s_den, 1.0), 0.0)[:, None]


def boost_fit(x: np.ndarray, y: np.ndarray, w: np.ndarray, n_stages: int, learning_rate: float, max_depth: int,
              min_leaf: int, loss: str, k: int = 1, gen: np.random.Generator | None = None,
              subsample: float = 1.0, colsample: float = 1.0, pos_weight: float = 1.0) -> dict:
    """Gradient boosting with Newton leaf values.

    loss 'squared' (regression), 'logistic' (binary, y in {0, 1}, positives
    weighted by pos_weight) or 'softmax' (k classes, one tree per class and
    stage). Each stage may use a random share of rows and of features.
    """
    edges = bin_edges(x)
    b = apply_bins(x, edges)
    nbins = np.array([len(e) + 1 for e in edges])
    n, d = x.shape
    if loss == "logistic":
        w = w * np.where(y > 0, pos_weight, 1.0)
    if loss == "squared":
        init = np.array([np.sum(w * y) / np.sum(w)])
        outs = 1
    elif loss == "logistic":
        p0 = np.clip(np.sum(w * y) / np.sum(w), 1e-6, 1 - 1e-6)
        init = np.array([np.log(p0 / (1 - p0))])
        outs = 1
    else:
        prior = np.array([np.sum(w * (y == c)) for c in range(k)]) / np.sum(w)
        init = np.log(np.clip(prior, 1e-6, None))
        init -= init.mean()
        outs = k
    f = np.tile(init, (n, 1))
    by_feature = np.ascontiguousarray(b.T, dtype=np.int64)
    every = np.arange(d) if colsample < 1.0 else distinct_columns(b)
    trees = []
    for _ in range(n_stages):
        sw = w
        if subsample < 1.0 and gen is not None:
            sw = w * (gen.random(n) < subsample)
        cols = every
        if colsample < 1.0 and gen is not None and d > 1:
            cols = np.sort(gen.choice(d, max(1, int(round(colsample * d))), replace=False))
        if loss == "softmax":
            p = np.exp(f - f.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
        for c in range(outs):
            if loss == "squared":
                g, h = y - f[:, 0], np.ones(n)
            elif loss == "logistic":
                p1 = 1.0 / (1.0 + np.exp(-f[:, 0]))
                g, h = y - p1, p1 * (1 - p1)
            else:
                g = (y == c).astype(float) - p[:, c]
                h = p[:, c] * (1 - p[:, c])
            tree = grow_tree(b, nbins, g[:, None], sw, max_depth, min_leaf, columns=cols, by_feature=by_feature)
            scale = (k - 1) / k if loss == "softmax" else 1.0
            leaves = tree_leaves(tree, b)
            _leaf_values(tree, leaves, sw * g * scale, sw * h)
            f[:, c] += learning_rate * tree["value"][leaves, 0]
            tree["class"] = c
            trees.append(tree)
    flat, lens = _pack_edges(edges)
    return {"edges": flat, "edge_lens": lens, "init": init, "rate": np.array([learning_rate]),
            "classes": np.array([t.pop("class") for t in trees]), **_stack_trees(trees)}


def boost_fits(xs: list[np.ndarray], ys: list[np.ndarray], ws: list[np.ndarray], n_stages: int, learning_rate: float, max_depth: int,
               min_leaf: int, loss: str, ks: list[int] | None = None) -> list[dict]:
    """Several boosted models with loss 'squared' or 'softmax', each the same as `boost_fit` gives, fitted stage by stage together."""
    if len(xs) == 1 and len(xs[0]) > ROWS_TOGETHER:  # each class would need a copy of the rows
        return [boost_fit(xs[0], ys[0], ws[0], n_stages, learning_rate, max_depth, min_leaf, loss, ks[0] if ks else 1)]
    t = _Together(xs)
    ks = np.array(ks or [1] * len(xs))
    k, y, w = int(ks.max()), np.concatenate(ys), np.concatenate(ws)
    inits = []
    for x, own_w, outs in zip(ys, ws, ks):
        if loss == "squared":
            inits.append(np.array([np.sum(own_w * x) / np.sum(own_w)]))
            continue
        prior = np.array([np.sum(own_w * (x == c)) for c in range(outs)]) / np.sum(own_w)
        init = np.log(np.clip(prior, 1e-6, None))
        inits.append(init - init.mean())
    # a class that a model lacks has no chance in its rows
    f = np.vstack([np.pad(init, (0, k - len(init)), constant_values=-np.inf) for init in inits])[t.model]
    output, row = np.nonzero(np.arange(k)[:, None] < ks[t.model])
    root, w, bins = t.model[row] * k + output, w[row], t.bins[:, row]
    scale = ((ks - 1) / ks)[t.model[row]] if loss == "softmax" else 1.0
    tree = np.arange(len(xs) * k)
    model, number = np.where(tree % k < ks[tree // k], tree // k, -1), tree % k
    every = np.arange(len(bins) - 1)
    for stage in range(n_stages):
        if loss == "squared":
            g, h = y - f[:, 0], np.ones(len(y))
        else:
            p = np.exp(f - f.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p = p[row, output]
            g, h = (y[row] == output).astype(float) - p, p * (1 - p)
        grown = grow_trees(bins, t.nb, g[:, None], w, root, len(tree), max_depth, min_leaf, every)
        leaves = tree_leaves(grown, bins, root)
        _leaf_values(grown, leaves, w * g * scale, w * h)
        f[row, output] += learning_rate * grown["value"][leaves, 0]
        t.keep(grown, model, stage * k + number)
    found = t.models([1] * len(xs))
    return [{"edges": m.pop("edges"), "edge_lens": m.pop("edge_lens"), "init": init, "rate": np.array([learning_rate]),
             "classes": np.tile(np.arange(outs), n_stages), **m} for m, init, outs in zip(found, inits, ks)]


def boost_raw(model: dict, x: np.ndarray, stages: int | None = None) -> np.ndarray:
    """Raw scores of a boosted model, optionally of its first `stages` stages only
    (the model a shorter run with the same settings and seed would have fitted)."""
    b = apply_bins(x, unpack_edges(model["edges"], model["edge_lens"]))
    f = np.tile(model["init"], (x.shape[0], 1)).astype(float)
    rate = float(model["rate"][0])
    per_stage = int(model["classes"].max()) + 1 if len(model["classes"]) else 1
    for leaves in _leaves_by_tree(model, b, per_stage, None if stages is None else stages * per_stage):
        steps = rate * model["t_value"][leaves, 0].reshape(len(leaves) // per_stage, per_stage, len(x))
        f = np.concatenate([f.T[None], steps]).sum(axis=0).T
    return f


# ---------------------------------------------------------------- isolation forest

def _c(n) -> np.ndarray:
    """Average path length of an unsuccessful search in a binary search tree of n points."""
    n = np.asarray(n, dtype=float)
    out = np.where(n > 2, 2.0 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2.0 * (n - 1) / np.maximum(n, 1),
                   np.where(n == 2, 1.0, 0.0))
    return out


def isolation_forest_fit(samples: list[np.ndarray], gen: np.random.Generator) -> dict:
    """One isolation tree per sample of rows (Liu, Ting and Zhou, 2008)."""
    trees = []
    for s in samples:
        limit = int(np.ceil(np.log2(max(len(s), 2))))
        feat, thr, left, right, size = [], [], [], [], []

        def build(rows, depth):
            i = len(feat)
            feat.append(-1)
            thr.append(0.0)
            left.append(-1)
            right.append(-1)
            size.append(len(rows))
            if depth >= limit or len(rows) <= 1:
                return i
            lo, hi = rows.min(axis=0), rows.max(axis=0)
            cand = np.where(hi > lo)[0]
            if len(cand) == 0:
                return i
            j = int(gen.choice(cand))
            t = float(gen.uniform(lo[j], hi[j]))
            feat[i], thr[i] = j, t
            mask = rows[:, j] < t
            left[i] = build(rows[mask], depth + 1)
            right[i] = build(rows[~mask], depth + 1)
            return i

        build(s, 0)
        trees.append({"feature": np.array(feat), "threshold": np.array(thr), "left": np.array(left),
                      "right": np.array(right), "value": np.array(size, dtype=float)[:, None]})
    psi = np.array([float(max(len(s), 1)) for s in samples])
    return {"psi": psi, **_stack_trees(trees)}


def isolation_scores(model: dict, x: np.ndarray) -> np.ndarray:
    """Anomaly score 2^(-E[h(x)] / c(psi)): near 1 is anomalous, well below 0.5 is normal."""
    n = x.shape[0]
    total = np.zeros(n)
    for t in unstack_trees(model):
        node = np.zeros(n, dtype=np.int64)
        depth = np.zeros(n)
        for _ in range(64):
            inner = t["feature"][node] >= 0
            if not inner.any():
                break
            go = x[np.arange(n), np.maximum(t["feature"][node], 0)] < t["threshold"][node]
            node = np.where(inner, np.where(go, t["left"][node], t["right"][node]), node)
            depth = depth + inner
        total += depth + _c(t["value"][node, 0])
    mean_path = total / len(model["t_sizes"])
    return np.power(2.0, -mean_path / _c(np.mean(model["psi"])))
