"""NumPy kernels for isolation trees: growing one tree, path lengths and Tree SHAP.

They run inside Spark tasks on Arrow batches; a tree never holds more than
its subsample (at most a few hundred rows).
"""

from __future__ import annotations


import numpy as np

EULER_GAMMA = 0.5772156649015329


def average_path_length(n):
    """``c(n)``: mean path length of an unsuccessful search in a binary tree of ``n`` points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    two = n == 2
    big = n > 2
    out[two] = 1.0
    nb = n[big]
    out[big] = 2.0 * (np.log(nb - 1.0) + EULER_GAMMA) - 2.0 * (nb - 1.0) / nb
    return out


def grow_tree(X: np.ndarray, rng: np.random.Generator, max_depth: int):
    """One isolation tree as arrays (feature, threshold, left, right, size, value).

    At each node a random non-constant feature is split uniformly between
    its minimum and maximum; ``x <= threshold`` goes left. Leaves (feature
    -1) carry ``value = depth + c(size)``, the path length of a point there.
    """
    feature, threshold, left, right, size, value = [], [], [], [], [], []

    def new_node():
        for lst, v in ((feature, -1), (threshold, 0.0), (left, -1), (right, -1), (size, 0), (value, 0.0)):
            lst.append(v)
        return len(feature) - 1

    stack = [(new_node(), np.arange(len(X)), 0)]
    while stack:
        node, idx, depth = stack.pop()
        size[node] = len(idx)
        leaf = depth >= max_depth or len(idx) <= 1
        if not leaf:
            sub = X[idx]
            lo, hi = sub.min(axis=0), sub.max(axis=0)
            candidates = np.flatnonzero(hi > lo)
            if len(candidates) == 0:
                leaf = True
            else:
                f = int(candidates[rng.integers(len(candidates))])
                t = float(rng.uniform(lo[f], hi[f]))
                go = sub[:, f] <= t
                feature[node], threshold[node] = f, t
                l, r = new_node(), new_node()
                left[node], right[node] = l, r
                stack.append((r, idx[~go], depth + 1))
                stack.append((l, idx[go], depth + 1))
                continue
        value[node] = depth + float(average_path_length([len(idx)])[0])
    return (
        np.array(feature, dtype=np.int32),
        np.array(threshold, dtype=float),
        np.array(left, dtype=np.int32),
        np.array(right, dtype=np.int32),
        np.array(size, dtype=float),
        np.array(value, dtype=float),
    )


# Rows taken down the trees at a time, so that their values stay in the processor's cache.
ROW_BLOCK = 16_384


def path_lengths(X: np.ndarray, feature, threshold, left, right, value, max_depth: int) -> np.ndarray:
    """Mean over trees of each row's path length; tree arrays are (trees, nodes).

    A node has two entries in the tables of its tree, which name where its right and its
    left child begin. A leaf leads back to itself.
    """
    m, d = X.shape
    n_trees, width = feature.shape
    leaf = feature < 0
    own = np.arange(width)
    column = np.repeat(np.where(leaf, d, feature), 2, axis=1).astype(np.intp)  # leaves compare a column of zeros
    cut = np.repeat(np.where(leaf, np.inf, threshold), 2, axis=1)
    child = np.stack([np.where(leaf, own, right), np.where(leaf, own, left)], axis=2).reshape(n_trees, -1).astype(np.intp) * 2
    ends = np.repeat(value, 2, axis=1)
    out = np.empty(m)
    for start in range(0, m, ROW_BLOCK):
        block = X[start : start + ROW_BLOCK]
        b = len(block)
        values = np.vstack([block.T, np.zeros(b)]).ravel()
        rows, begins = np.arange(b), column * b
        node, at = np.empty(b, np.intp), np.empty(b, np.intp)
        x, limit, is_left = np.empty(b), np.empty(b), np.empty(b, bool)
        found = np.empty((n_trees, b))
        for t in range(n_trees):
            node[:] = 0
            for _ in range(max_depth):
                # Every index is in range, so clipping changes none; it is faster than raising.
                begins[t].take(node, out=at, mode="clip")
                at += rows
                values.take(at, out=x, mode="clip")
                cut[t].take(node, out=limit, mode="clip")
                np.less_equal(x, limit, out=is_left)
                node += is_left
                child[t].take(node, out=at, mode="clip")
                node, at = at, node
            ends[t].take(node, out=found[t], mode="clip")
        out[start : start + b] = np.ascontiguousarray(found.T).mean(axis=1)
    return out


def expected_value(feature, size, value) -> float:
    """Mean over trees of the cover-weighted leaf value (the SHAP base value)."""
    leaf = feature < 0
    root = size[:, :1]
    return float((np.where(leaf, value * size, 0.0).sum(axis=1) / root[:, 0]).mean())


def _extend(path, depth, zf, of, feat):
    feats, zs, os_, ws = path
    feats = feats + [feat]
    zs = zs + [zf]
    os_ = os_ + [of]
    ws = [w.copy() for w in ws] + [np.ones_like(of) if depth == 0 else np.zeros_like(of)]
    for i in range(depth - 1, -1, -1):
        ws[i + 1] = ws[i + 1] + of * ws[i] * ((i + 1) / (depth + 1))
        ws[i] = zf * ws[i] * ((depth - i) / (depth + 1))
    return feats, zs, os_, ws


def _safe_div(a, b):
    return np.divide(a, b, out=np.zeros_like(a), where=b != 0)


def _unwind(path, depth, k):
    feats, zs, os_, ws = path
    of, zf = os_[k], zs[k]
    ws = [w.copy() for w in ws]
    nxt = ws[depth]
    one = of != 0
    for i in range(depth - 1, -1, -1):
        tmp = ws[i]
        with_one = _safe_div(nxt * (depth + 1), (i + 1) * of)
        without = ws[i] * (depth + 1) / (zf * (depth - i)) if zf != 0 else np.zeros_like(ws[i])
        new_w = np.where(one, with_one, without)
        nxt = np.where(one, tmp - new_w * zf * (depth - i) / (depth + 1), nxt)
        ws[i] = new_w
    feats = feats[:k] + feats[k + 1:]
    zs = zs[:k] + zs[k + 1:]
    os_ = os_[:k] + os_[k + 1:]
    ws = ws[:depth]
    return feats, zs, os_, ws


def _unwound_sum(path, depth, k):
    feats, zs, os_, ws = path
    of, zf = os_[k], zs[k]
    nxt = ws[depth]
    total = np.zeros_like(nxt)
    one = of != 0
    for i in range(depth - 1, -1, -1):
        tmp = _safe_div(nxt * (depth + 1), (i + 1) * of)
        zero_part = (ws[i] / zf) / ((depth - i) / (depth + 1)) if zf != 0 else np.zeros_like(ws[i])
        total = total + np.where(one, tmp, zero_part)
        nxt = np.where(one, ws[i] - tmp * zf * ((depth - i) / (depth + 1)), nxt)
    return total


def tree_shap(X: np.ndarray, feature, threshold, left, right, size, value) -> np.ndarray:
    """Path-dependent Tree SHAP (Lundberg et al.) of one tree, vectorised over rows.

    Returns ``(rows, features)`` attributions of the tree's output (path
    length); per row they sum to the output minus the cover-weighted mean.
    """
    m, d = X.shape
    phi = np.zeros((m, d))
    ones = np.ones(m)

    def recurse(j, path, depth, zf, of, feat):
        path = _extend(path, depth, zf, of, feat)
        if feature[j] < 0:
            for i in range(1, depth + 1):
                w = _unwound_sum(path, depth, i)
                phi[:, path[0][i]] += w * (path[2][i] - path[1][i]) * value[j]
            return
        f = int(feature[j])
        go_left = (X[:, f] <= threshold[j]).astype(float)
        iz, io = 1.0, ones
        feats = path[0]
        if f in feats[1:]:
            k = feats.index(f, 1)
            iz, io = path[1][k], path[2][k]
            path = _unwind(path, depth, k)
            depth -= 1
        l, r = int(left[j]), int(right[j])
        recurse(l, path, depth + 1, iz * size[l] / size[j], io * go_left, f)
        recurse(r, path, depth + 1, iz * size[r] / size[j], io * (1.0 - go_left), f)

    recurse(0, ([], [], [], []), 0, 1.0, ones, -1)
    return phi
