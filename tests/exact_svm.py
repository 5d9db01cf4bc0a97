"""A small exact kernel SVM (SMO on the dual, maximal violating pair) used as a test oracle."""

import numpy as np

def rbf(a, b, gamma):
    """Gaussian kernel matrix exp(-gamma |a_i - b_j|^2)."""
    d = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T
    return np.exp(-gamma * np.maximum(d, 0))

def smo(X, y01, c, gamma, tol=1e-3, max_iter=200000):
    """Dual coefficients (alpha * y) and bias of the soft-margin SVM with 0/1 labels."""
    y = np.where(np.asarray(y01) > 0.5, 1.0, -1.0)
    K = rbf(X, X, gamma)
    n = len(y)
    a = np.zeros(n)
    F = np.zeros(n)
    for _ in range(max_iter):
        e = F - y
        up = ((a < c) & (y > 0)) | ((a > 0) & (y < 0))
        low = ((a < c) & (y < 0)) | ((a > 0) & (y > 0))
        v = -e
        i = np.where(up, v, -np.inf).argmax()
        j = np.where(low, v, np.inf).argmin()
        if v[i] - v[j] < tol:
            break
        if y[i] != y[j]:
            L, H = max(0.0, a[j] - a[i]), min(c, c + a[j] - a[i])
        else:
            L, H = max(0.0, a[i] + a[j] - c), min(c, a[i] + a[j])
        eta = max(K[i, i] + K[j, j] - 2 * K[i, j], 1e-12)
        aj = np.clip(a[j] + y[j] * (e[i] - e[j]) / eta, L, H)
        ai = a[i] + y[i] * y[j] * (a[j] - aj)
        F += (ai - a[i]) * y[i] * K[i] + (aj - a[j]) * y[j] * K[j]
        a[i], a[j] = ai, aj
    free = (a > 1e-8) & (a < c - 1e-8)
    b = float(np.mean(y[free] - F[free])) if free.any() else 0.0
    return a * y, b

def predict(X, coef, b, Z, gamma):
    """0/1 predictions of the fitted SVM for the rows of Z."""
    return (rbf(Z, X, gamma) @ coef + b > 0).astype(float)
