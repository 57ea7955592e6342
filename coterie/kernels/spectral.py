"""Lanczos iteration for the Fiedler vector (second eigenvector) of a component's normalised Laplacian."""

import numpy as np

from coterie.kernels.blocks import Block

# The iteration restarts from the current Ritz vector once the basis reaches this size.
MAX_BASIS_SIZE = 150


def compute_ritz_vector(
    alphas: list[float], betas: list[float]
) -> tuple[np.ndarray, float]:
    """Return the leading Ritz vector's coefficients in the Lanczos basis, and its relative residual."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.diag(alphas) + np.diag(betas[:-1], -1)
    )
    return eigenvectors[:, -1], abs(betas[-1] * eigenvectors[-1, -1]) / (
        1 - eigenvalues[-1]
    )


def compute_spectral_positions(block: Block) -> np.ndarray:
    """Compute a 1-D spectral embedding of each component, in which sparse cuts separate intervals."""
    positions = np.zeros(block.size)
    arc_component = block.component[block.source]
    order = np.argsort(arc_component, kind="stable")
    for arcs in np.split(order, np.flatnonzero(np.diff(arc_component[order])) + 1):
        vertices, source = np.unique(block.source[arcs], return_inverse=True)
        positions[vertices] = _compute_fiedler_positions(
            source, np.searchsorted(vertices, block.target[arcs])
        )
    return positions


def _compute_fiedler_positions(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    sqrt_degree = np.sqrt(np.bincount(source))
    trivial_vector = sqrt_degree / np.linalg.norm(sqrt_degree)
    vector = np.random.default_rng(0).standard_normal(len(sqrt_degree))
    while True:
        vector -= (vector @ trivial_vector) * trivial_vector
        basis, alphas, betas = [vector / np.linalg.norm(vector)], [], []
        for basis_size in range(1, MAX_BASIS_SIZE + 1):
            next_vector = (
                np.bincount(source, (basis[-1] / sqrt_degree)[target]) / sqrt_degree
            )
            alphas.append(next_vector @ basis[-1])
            for basis_vector in (*basis[-2:], trivial_vector):
                next_vector -= (next_vector @ basis_vector) * basis_vector
            betas.append(np.linalg.norm(next_vector))
            if basis_size % 10 == 0 or betas[-1] < 1e-9:
                weights, residual = compute_ritz_vector(alphas, betas)
                vector = sum(
                    weight * basis_vector
                    for weight, basis_vector in zip(weights, basis)
                )
                if residual < 1e-3 or betas[-1] < 1e-9:
                    return vector / sqrt_degree
            basis.append(next_vector / betas[-1])
