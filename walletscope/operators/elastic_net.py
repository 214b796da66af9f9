"""Exact elastic-net solves for models with a handful of standardised features.

The objective, on standardised features ``z`` and centred label ``y``::

    RSS / (2n) + a * r * |w|_1 + a * (1 - r) * |w|^2 / 2

depends on the data only through ``Q = Z'Z / n`` and ``q = Z'y / n``. With
``a * (1 - r) > 0`` it is strictly convex, and its minimiser has some sign
pattern ``s`` in {-1, 0, +1}^p. For a fixed pattern the optimum on the active
set solves ``(Q_AA + l2 I) w_A = q_A - l1 s_A``. Solving every pattern whose
solution keeps its signs and taking the lowest objective gives the exact
minimiser: each such candidate is a feasible point and the true optimum is
one of them. With p <= 3 that is at most 27 small solves, done for a whole
batch of problems at once with NumPy.
"""

from __future__ import annotations

import itertools

import numpy as np


def _objective(Q, q, w, l1, l2):
    quad = 0.5 * np.einsum("bi,bij,bj->b", w, Q, w) - np.einsum("bi,bi->b", q, w)
    return quad + l1 * np.abs(w).sum(axis=1) + 0.5 * l2 * (w * w).sum(axis=1)


def solve_batch(Q: np.ndarray, q: np.ndarray, l1: np.ndarray, l2: np.ndarray, usable: np.ndarray) -> np.ndarray:
    """Minimise the elastic-net objective for a batch of problems.

    ``Q``: (b, p, p) Gram matrices / n; ``q``: (b, p); ``l1``, ``l2``: (b,)
    penalties; ``usable``: (b, p) booleans, False for features held at zero
    (constant in the training rows). Returns (b, p) coefficients.
    """
    b, p = q.shape
    best_w = np.zeros((b, p))
    # The all-zero pattern is always feasible.
    best_f = _objective(Q, q, best_w, l1, l2)
    for pattern in itertools.product((-1, 0, 1), repeat=p):
        s = np.array(pattern, dtype=float)
        active = np.flatnonzero(s)
        if active.size == 0:
            continue
        ok = usable[:, active].all(axis=1)
        if not ok.any():
            continue
        A = Q[:, active][:, :, active] + l2[:, None, None] * np.eye(active.size)[None]
        rhs = q[:, active] - l1[:, None] * s[active][None]
        with np.errstate(all="ignore"):
            try:
                wa = np.linalg.solve(A, rhs[..., None])[..., 0]
            except np.linalg.LinAlgError:
                wa = np.stack([
                    np.linalg.lstsq(A[i], rhs[i], rcond=None)[0] for i in range(b)
                ])
        consistent = ok & np.all(np.sign(wa) == s[active][None], axis=1) & np.all(np.isfinite(wa), axis=1)
        if not consistent.any():
            continue
        w = np.zeros((b, p))
        w[:, active] = wa
        f = _objective(Q, q, w, l1, l2)
        better = consistent & (f < best_f)
        best_w[better] = w[better]
        best_f[better] = f[better]
    return best_w


def objective(Q, q, w, l1, l2) -> np.ndarray:
    """Objective value (up to the constant label term) of coefficients ``w``."""
    return _objective(np.asarray(Q, float), np.asarray(q, float), np.asarray(w, float),
                      np.asarray(l1, float), np.asarray(l2, float))
