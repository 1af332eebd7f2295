"""L-BFGS optimiser for small models with smooth loss functions."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimise(
    objective: Objective,
    initial_params: np.ndarray,
    max_iterations: int,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Run L-BFGS until convergence or ``max_iterations``. ``objective`` returns (loss, gradient)."""
    params, (loss, gradient) = initial_params, objective(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=6)
    for _ in range(max_iterations):
        direction = _descent_direction(gradient, history)
        step = 1.0
        slope = direction @ gradient
        while True:
            new_params = params + step * direction
            new_loss, new_gradient = objective(new_params)
            if new_loss <= loss + 1e-4 * step * slope:
                break
            step /= 4
            if step < 1e-8:
                return params
        param_delta = new_params - params
        grad_delta = new_gradient - gradient
        if (curvature := param_delta @ grad_delta) > 0:
            history.append((param_delta, grad_delta, curvature))
        if loss - new_loss <= tolerance * abs(loss):
            return new_params
        params = new_params
        loss = new_loss
        gradient = new_gradient
    return params


def _descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(float(np.linalg.norm(gradient)), 1.0)
    direction, alphas = -gradient, []
    for param_delta, grad_delta, curvature in reversed(history):
        alphas.append(param_delta @ direction / curvature)
        direction -= alphas[-1] * grad_delta
    _, grad_delta, curvature = history[-1]
    direction *= curvature / (grad_delta @ grad_delta)
    for param_delta, grad_delta, curvature in history:
        direction += (alphas.pop() - grad_delta @ direction / curvature) * param_delta
    return direction
