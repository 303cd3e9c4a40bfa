"""Least-squares fits of exponential smoothing, vectorised over many series.

These NumPy routines run inside Spark tasks on one Arrow batch of series at a
time.  Series of different lengths share one padded matrix: ``Y`` is
``(B, Tmax)`` and ``T`` holds each series' training length; recursions freeze
a series' state once its own data ends, so the final state is ``l[T]``.

Every fit minimises the sum of squared one-step training errors (SSE) over the
smoothing weights *and* the initial states, with ``0 <= beta <= alpha <= 1``
and ``0 <= gamma <= 1 - alpha``:

* Holt is affine in its initial states for fixed weights, so the best initial
  states have a closed form.  Seven weights start there and are refined by
  Levenberg-Marquardt; the best fit is kept.
* Holt-Winters (multiplicative season) is not affine in its states; it starts
  from classical decomposition estimates and runs Levenberg-Marquardt
  (Marquardt 1963) on weights and initial states jointly from eight weights far
  apart.  After a few steps the best of them is refined to convergence.  A weight on a bound whose descent direction leaves the
  box is held for that step (a projected step), which avoids zig-zagging when
  the best trend or season weight is 0.
"""

from __future__ import annotations

import numpy as np

#: Series fitted together.  Most are done early, so few steps have little to do.
CHUNK = 2048
#: A fit runs from several starts.  After so many steps only the best runs on, to the end.
TRIAL_STEPS = 8
#: Series whose starts are tried together.
TRIAL_CHUNK = 512


def _pad(series: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lens = np.array([len(s) for s in series], dtype=np.int64)
    out = np.zeros((len(series), max(1, lens.max(initial=1))))
    for i, s in enumerate(series):
        out[i, : len(s)] = s
    return out, lens


# --------------------------------------------------------------- Holt ----


def _holt_run(Y, T, alpha, beta, l0, b0, with_y=True):
    """One-step residuals (B,G,Tm) and final states of Holt's method."""
    B, Tm = Y.shape
    lvl, tr = l0.copy(), b0.copy()
    res = np.zeros((B, alpha.shape[1], Tm))
    for t in range(Tm):
        live = (t < T)[:, None]
        yhat = lvl + tr
        y = Y[:, t : t + 1] if with_y else 0.0
        e = y - yhat
        res[:, :, t] = np.where(live, e, 0.0)
        new_l = yhat + alpha * e
        new_b = beta * (new_l - lvl) + (1.0 - beta) * tr
        lvl = np.where(live, new_l, lvl)
        tr = np.where(live, new_b, tr)
    return res, lvl, tr


def _holt_stacked(Y, T, alpha, beta):
    """Residuals of Holt's method from the base start ``(y[1], y[2] - y[1])``
    and its responses to a unit change of the initial level and trend, run as
    one stacked recursion; each (B,G,Tm), zero after a series' end."""
    B, Tm = Y.shape
    G = alpha.shape[1]
    a = alpha[..., None]
    b = beta[..., None]
    lvl = np.zeros((B, G, 3))
    tr = np.zeros((B, G, 3))
    lvl[..., 0] = Y[:, :1]
    tr[..., 0] = Y[:, 1:2] - Y[:, :1]
    lvl[..., 1] = 1.0
    tr[..., 2] = 1.0
    # step-major so each step writes one contiguous block
    res = np.zeros((Tm, B, G, 3))
    with_y = np.array([1.0, 0.0, 0.0])
    for t in range(Tm):
        yhat = lvl + tr
        e = res[t]
        np.multiply(Y[:, t, None, None], with_y, out=e)
        e -= yhat
        new_l = yhat + a * e
        tr = b * (new_l - lvl) + (1.0 - b) * tr
        lvl = new_l
    live = (np.arange(Tm)[None, :] < T[:, None])[:, None, :]
    res = res.transpose(1, 2, 3, 0)
    return res[:, :, 0] * live, res[:, :, 1] * live, res[:, :, 2] * live


def _best_start(r, u, v):
    """SSE and start shifts (dl, db) minimising ``|r + u*dl + v*db|^2``."""
    huu, huv, hvv = (u * u).sum(-1), (u * v).sum(-1), (v * v).sum(-1)
    gu, gv = (u * r).sum(-1), (v * r).sum(-1)
    ridge = 1e-12 * (huu + hvv) + 1e-300
    a11, a22 = huu + ridge, hvv + ridge
    det = a11 * a22 - huv * huv
    safe = np.abs(det) > 1e-14 * a11 * a22
    det_s = np.where(safe, det, 1.0)
    dl = np.where(safe, -(a22 * gu - huv * gv) / det_s, -gu / a11)
    db = np.where(safe, -(a11 * gv - huv * gu) / det_s, 0.0)
    e = r + u * dl[..., None] + v * db[..., None]
    return (e * e).sum(-1), dl, db


def _holt_sse(Y, T, alpha, beta):
    """SSE at the best initial (level, trend) for each weight pair."""
    with np.errstate(all="ignore"):
        r, u, v = _holt_stacked(Y, T, alpha, beta)
        sse, dl, db = _best_start(r, u, v)
    l_base = Y[:, :1]
    b_base = Y[:, 1:2] - Y[:, :1]
    return sse, l_base + dl, b_base + db


def _alpha_beta(p):
    a = np.clip(p[..., 0], 0.0, 1.0)
    k = np.clip(p[..., 1], 0.0, 1.0)
    return a, a * k


def _holt_resid(Y, T, P):
    """One-step errors (B,Tm) for rows of alpha, beta / alpha, initial level and trend."""
    return _holt_errors(Y, T, P, slopes=False)


def _holt_slopes(Y, T, P):
    """Derivatives (B,4,Tm) of :func:`_holt_resid` by the four parameters."""
    return _holt_errors(Y, T, P, slopes=True)


def _holt_errors(Y, T, P, slopes):
    B, Tm = Y.shape
    months = np.ascontiguousarray(Y.T)
    alpha, kappa = np.clip(P[:, :2], 0.0, 1.0).T.copy()
    steepen = alpha * alpha * kappa  # of the trend, for each unit of error
    lvl, tr = P[:, 2:].T.copy()
    out = np.empty((Tm, 4, B) if slopes else (Tm, B))
    d_lvl, d_tr = np.zeros((2, 4, B))
    d_lvl[2], d_tr[3] = 1.0, 1.0
    for t in range(Tm):
        base = lvl + tr
        error = months[t] - base
        if slopes:
            d_lvl += d_tr
            np.negative(d_lvl, out=out[t])
            d_tr -= steepen * d_lvl
            d_tr[0] += 2.0 * alpha * kappa * error
            d_tr[1] += alpha * alpha * error
            d_lvl *= 1.0 - alpha
            d_lvl[0] += error
        else:
            out[t] = error
        lvl = base + alpha * error
        tr = tr + steepen * error
    for t in range(int(T.min(initial=Tm)), Tm):
        out[t][..., t >= T] = 0.0
    return np.ascontiguousarray(out.transpose(2, 1, 0) if slopes else out.T)


#: Weights (alpha, beta / alpha) from which Holt's method is fitted.
HOLT_STARTS = np.array([(0.02, 0.5), (0.2, 0.1), (0.2, 0.9), (0.6, 0.02), (0.6, 0.5), (0.98, 0.02), (0.98, 0.6)])


def fit_holt(Y: np.ndarray, T: np.ndarray, horizon: int):
    """Fitted additive-trend smoothing: (forecasts (B,H), sse, alpha, beta, initial
    level, initial trend)."""
    weights = np.repeat(HOLT_STARTS[None], len(Y), axis=0)
    _, l0, b0 = _holt_sse(Y, T, *_alpha_beta(weights))
    start = np.concatenate([weights, l0[..., None], b0[..., None]], axis=2)
    P, _ = _refined(Y, T, start, resid=_holt_resid, slopes=_holt_slopes, bounded=2, patience=5, rtol=1e-9)
    best_p = P[:, :2]
    a, b = _alpha_beta(best_p[:, None, :])
    s, l0, b0 = _holt_sse(Y, T, a, b)
    _, lvl, tr = _holt_run(Y, T, a, b, l0, b0)
    k = np.arange(1, horizon + 1)[None, :]
    fc = lvl + k * tr
    return fc, s[:, 0], a[:, 0], b[:, 0], l0[:, 0], b0[:, 0]


# ------------------------------------------------------- Holt-Winters ----

SEASON = 12
# Holt-Winters is fitted by Levenberg-Marquardt from several weights (alpha,
# beta / alpha, gamma / (1 - alpha)).  Far apart weights find the best fit more
# surely than those that start with the least error, which lie side by side.
HW_STARTS = np.array([
    (0.02, 0.1, 0.1), (0.02, 0.0, 0.1), (0.2, 0.6, 0.1), (0.2, 0.6, 0.0),
    (0.02, 0.0, 0.0), (0.02, 0.1, 0.5), (0.5, 0.6, 0.0), (0.2, 0.1, 0.5),
])


def _hw_run(Y, T, P, m=SEASON):
    """Residuals (N,Tm) and final states for parameter rows P (N, 5+m):
    alpha, kappa, rho, l0, b0, s_1..s_m (seasonal states before t=1)."""
    N, Tm = Y.shape
    alpha = np.clip(P[:, 0], 0.0, 1.0)
    beta = alpha * np.clip(P[:, 1], 0.0, 1.0)
    gamma = (1.0 - alpha) * np.clip(P[:, 2], 0.0, 1.0)
    lvl = P[:, 3].copy()
    tr = P[:, 4].copy()
    seas = P[:, 5 : 5 + m].copy()
    res = np.zeros((N, Tm))
    with np.errstate(all="ignore"):
        for t in range(Tm):
            live = t < T
            j = t % m
            s_old = seas[:, j]
            base = lvl + tr
            y = Y[:, t]
            e = y - base * s_old
            res[:, t] = np.where(live, e, 0.0)
            new_l = alpha * y / s_old + (1.0 - alpha) * base
            new_b = beta * (new_l - lvl) + (1.0 - beta) * tr
            new_s = gamma * y / base + (1.0 - gamma) * s_old
            lvl = np.where(live, new_l, lvl)
            tr = np.where(live, new_b, tr)
            seas[:, j] = np.where(live, new_s, s_old)
    return res, lvl, tr, seas


def _hw_start(Y, T, m=SEASON):
    """Initial level, trend and season from the first whole training years."""
    B = Y.shape[0]
    P = np.zeros((B, 5 + m))
    for i in range(B):
        n = int(T[i])
        years = max(1, n // m)
        y = Y[i, : years * m].reshape(years, m)
        means = y.mean(axis=1)
        trend = (means[-1] - means[0]) / (m * (years - 1)) if years > 1 else 0.0
        centre = np.arange(m) - (m - 1) / 2.0
        ratios = y / (means[:, None] + trend * centre[None, :])
        s = ratios.mean(axis=0)
        s = s / s.mean()
        P[i, 3] = means[0] - trend * (m + 1) / 2.0
        P[i, 4] = trend
        P[i, 5:] = s
    return P


def _sse(res):
    s = (res * res).sum(-1)
    return np.where(np.isfinite(s), s, np.inf)


def _normal_equations(Y, T, P, r, resid, slopes, fd_step):
    """``J J'`` (B, parameters, parameters) and ``J r`` (B, parameters) of the residuals
    ``r`` at ``P``, with ``J`` their derivatives as described in :func:`_lm`."""
    n, nP = P.shape
    if slopes:
        J = slopes(Y, T, P)
    else:
        h = fd_step(P) if fd_step else 1e-6 * np.maximum(np.abs(P), 1e-2)
        rep = np.repeat(P[:, None, :], nP, axis=1) + h[:, :, None] * np.eye(nP)[None]
        rj = resid(np.repeat(Y, nP, axis=0), np.repeat(T, nP), rep.reshape(n * nP, nP))
        J = (rj.reshape(n, nP, -1) - r[:, None, :]) / h[:, :, None]
    if not np.isfinite(J.sum()):
        J = np.where(np.isfinite(J), J, 0.0)
    r = np.where(np.isfinite(r), r, 0.0).astype(J.dtype)
    return J @ J.transpose(0, 2, 1), (J @ r[:, :, None])[:, :, 0]


def _lm(
    Y, T, P, iters=200, resid=None, patience=12, rtol=1e-10, bounded=3, lam0=1e-3,
    fd_step=None, slopes=None, worse=4.0,
):
    """Batched Levenberg-Marquardt on rows of P; the first ``bounded``
    parameters (the weights) stay within [0, 1].  ``lam0`` is the starting
    damping, which a failed step multiplies by ``worse``.  ``slopes`` gives the derivatives (B, parameters, Tm) of the residuals;
    without it they are finite differences, whose steps ``fd_step`` derives from
    the parameters.

    A series leaves the working set once its damping is very large or its SSE
    has not improved by more than ``rtol`` (relative) for ``patience``
    iterations, so later iterations only pay for series still moving.
    """
    B, nP = P.shape
    P = P.copy()
    lam = np.full(B, lam0)
    r_all = resid(Y, T, P)
    cur = _sse(r_all)
    ref = cur.copy()
    stale = np.zeros(B, dtype=int)
    eye = np.eye(nP)
    # Normal equations of each row, made anew only where the last step moved it.
    normal, slope = np.empty((B, nP, nP)), np.empty((B, nP))
    moved_on = np.ones(B, dtype=bool)
    for _ in range(iters):
        act = np.flatnonzero((lam < 1e8) & (stale < patience))
        if act.size == 0:
            break
        new = act[moved_on[act]]
        if new.size:
            normal[new], slope[new] = _normal_equations(Y[new], T[new], P[new], r_all[new], resid, slopes, fd_step)
            moved_on[new] = False
        Pa, Ya, Ta = P[act], Y[act], T[act]
        n = act.size
        JJ, g = normal[act], slope[act]
        diag = np.einsum("bpp->bp", JJ)
        A = JJ + (lam[act][:, None] * np.maximum(diag, 1e-12))[:, :, None] * eye[None]
        # Weights on a bound whose descent direction leaves the box stay put
        # for this step (projected step on the free parameters).
        held = np.zeros((n, nP), dtype=bool)
        held[:, :bounded] = ((Pa[:, :bounded] <= 0.0) & (g[:, :bounded] > 0.0)) | (
            (Pa[:, :bounded] >= 1.0) & (g[:, :bounded] < 0.0)
        )
        A = np.where(held[:, :, None] | held[:, None, :], 0.0, A) + held[:, :, None] * eye[None]
        g = np.where(held, 0.0, g)
        try:
            step = -np.linalg.solve(A, g[..., None])[..., 0]
        except np.linalg.LinAlgError:
            step = -np.einsum("bpq,bq->bp", np.linalg.pinv(A), g)
        trial = Pa + np.where(np.isfinite(step), step, 0.0)
        trial[:, :bounded] = np.clip(trial[:, :bounded], 0.0, 1.0)
        rt = resid(Ya, Ta, trial)
        st = _sse(rt)
        better = st < cur[act]
        idx = act[better]
        P[idx] = trial[better]
        r_all[idx] = rt[better]
        moved_on[idx] = True
        cur[idx] = st[better]
        lam[act] = np.where(better, np.maximum(lam[act] / 3.0, 1e-12), np.minimum(lam[act] * worse, 1e12))
        moved = cur[act] < ref[act] * (1.0 - rtol)
        ref[act] = np.where(moved, cur[act], ref[act])
        stale[act] = np.where(moved, 0, stale[act] + 1)
    return P, cur


def _refined(Y, T, P, **search):
    """Best fit of each series, (B, parameters), and its SSE from the starts ``P``
    (B, starts, parameters).  After :data:`TRIAL_STEPS` only the best runs on."""
    count = P.shape[1]
    best = P[:, 0].copy()
    for first in range(0, len(Y), TRIAL_CHUNK):
        some = slice(first, first + TRIAL_CHUNK)
        starts = P[some].reshape(-1, P.shape[2])
        tried, sse = _lm(
            np.repeat(Y[some], count, axis=0), np.repeat(T[some], count), starts, iters=TRIAL_STEPS, worse=10.0, **search
        )
        least = sse.reshape(-1, count).argmin(axis=1)
        best[some] = tried.reshape(-1, count, P.shape[2])[np.arange(len(least)), least]
    return _lm(Y, T, best, iters=100, worse=10.0, **search)


def _hw_full(P, m=SEASON):
    """Expand reduced parameters (last initial season implied by
    ``sum(s) = m``) to the full row used by :func:`_hw_run`.  The model is
    invariant to scaling the season up and level and trend down, so pinning
    the seasonal sum removes a flat direction without losing any fit."""
    last = m - P[:, 5 : 5 + m - 1].sum(axis=1, keepdims=True)
    return np.concatenate([P, last], axis=1)


def _hw_resid(Y, T, P, m=SEASON):
    """One-step errors (B,Tm) for reduced parameter rows, zero after a series' end."""
    return _hw_errors(Y, T, P, m, slopes=False)


def _hw_slopes(Y, T, P, m=SEASON):
    """Derivatives (B, parameters, Tm) of :func:`_hw_resid` by the reduced parameters."""
    return _hw_errors(Y, T, P, m, slopes=True)


def _hw_errors(Y, T, P, m, slopes):
    """The recursion of :func:`_hw_run` for all series at once, a month at a time.

    With ``slopes`` the derivatives of level, trend and season by every parameter
    are carried along, which costs far less than a run for each parameter.  They
    only steer the search, so single precision is enough.
    """
    B, Tm = Y.shape
    nP = P.shape[1]
    months = np.ascontiguousarray(Y.T)
    alpha, kappa, rho = np.clip(P[:, :3], 0.0, 1.0).T.copy()
    gamma = (1.0 - alpha) * rho
    lvl, tr = P[:, 3].copy(), P[:, 4].copy()
    seas = _hw_full(P, m)[:, 5:].T.copy()
    out = np.empty((Tm, nP, B), np.float32) if slopes else np.empty((Tm, B))
    if slopes:
        d_lvl, d_tr, part = np.zeros((3, nP, B), np.float32)
        d_seas = np.zeros((m, nP, B), np.float32)
        d_lvl[3], d_tr[4] = 1.0, 1.0
        for j in range(m - 1):
            d_seas[j, 5 + j] = 1.0
        d_seas[m - 1, 5:] = -1.0
        beta = (alpha * kappa).astype(np.float32)
    with np.errstate(all="ignore"):
        for t in range(Tm):
            s_old, base = seas[t % m], lvl + tr
            error = months[t] - base * s_old
            gain, drift = error / s_old, error / base  # of level and season
            if slopes:
                d_base, d_s, d_error = d_lvl, d_seas[t % m], out[t]
                d_base += d_tr
                per_level, per_season, a, level_s, season_b, keep = np.array(
                    [-s_old, base, alpha, alpha * (base + gain) / s_old, gamma * (s_old + drift) / base, 1.0 - gamma],
                    np.float32,
                )
                np.multiply(d_base, per_level, out=d_error)
                d_error -= np.multiply(d_s, per_season, out=part)
                np.multiply(d_s, level_s, out=part)
                d_s *= keep
                d_s -= d_base * season_b
                d_s[0] -= rho * drift
                d_s[2] += (1.0 - alpha) * drift
                part += d_base * a  # how much less than the base the level rises
                d_base -= part
                d_base[0] += gain
                part *= beta
                d_tr -= part
                d_tr[0] += 2.0 * alpha * kappa * gain
                d_tr[1] += alpha * alpha * gain
            else:
                out[t] = error
            lvl = base + alpha * gain
            tr = tr + alpha * kappa * alpha * gain
            seas[t % m] = s_old + gamma * drift
        for t in range(int(T.min(initial=Tm)), Tm):
            out[t][..., t >= T] = 0.0
    return np.ascontiguousarray(out.T if not slopes else out.transpose(2, 1, 0))


def fit_holt_winters(Y: np.ndarray, T: np.ndarray, horizon: int, m: int = SEASON):
    """Fitted additive-trend, multiplicative-season smoothing.

    Returns (forecasts (B,H), sse, parameters (B, 5+m)).  Callers pass only
    series with at least two full training seasons of positive values.
    """
    B = Y.shape[0]
    start = np.repeat(_hw_start(Y, T, m)[:, None, : 4 + m], len(HW_STARTS), axis=1)
    start[:, :, :3] = HW_STARTS
    best_P, best_s = _refined(Y, T, start, resid=_hw_resid, slopes=_hw_slopes, patience=5, rtol=1e-5)
    best_P = _hw_full(best_P, m)
    _, lvl, tr, seas = _hw_run(Y, T, best_P, m)
    fc = np.zeros((B, horizon))
    for k in range(1, horizon + 1):
        # season state of month T - m + 1 + (k - 1) mod m sits at slot (T + k - 1) mod m
        slot = (T + k - 1) % m
        fc[:, k - 1] = (lvl + k * tr) * seas[np.arange(B), slot]
    return fc, best_s, best_P


def hw_weights(P: np.ndarray) -> np.ndarray:
    """``alpha``, ``beta`` and ``gamma`` (B, 3) of parameter rows of :func:`fit_holt_winters`."""
    alpha, trend, season = np.clip(P[:, :3], 0.0, 1.0).T
    return np.column_stack([alpha, alpha * trend, (1.0 - alpha) * season])


def chunked(fn, series: list[np.ndarray], horizon: int, **kw):
    """Apply a batched fit to ``series`` in chunks; returns the fit's outputs
    (forecasts, SSE values and parameters) for all series."""
    parts = [
        fn(*_pad(series[start : start + CHUNK]), horizon, **kw) for start in range(0, len(series), CHUNK)
    ]
    return tuple(np.concatenate(column) for column in zip(*parts, strict=True))
